"""Scalar expressions.

Each helper takes SQL expressions, usually column names, and returns one. The same definition therefore
serves ``selectExpr``, ``where`` and the text of a catalog view, and all of it runs inside the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Columns for the DataFrame methods that do not take SQL text, such as ``agg``."""
    return [F.expr(expression) for expression in expressions]


def once(expression: str) -> str:
    """Evaluate a costly expression once per row: a later filter on it is not given a copy of its own."""
    return f"explode_outer(array({expression}))"


def quote_literal(text: str) -> str:
    """Any text as an SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
