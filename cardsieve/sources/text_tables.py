r"""Hive-style text tables: one line per row, Ctrl-A as the field delimiter, and ``\N`` for null.

Backslashes, delimiters, line breaks and byte order marks in a value are escaped with a backslash. Declare a Hive table
over these files with ``ESCAPED BY '\\'`` and the ``serialization.escape.crlf`` property.
"""

from pyspark.sql import DataFrame

from cardsieve.functions import quote_literal

_SEPARATOR = "\x01"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_NULL = quote_literal(r"\N")
_BACKSLASH = quote_literal("\\")
_ESCAPES = {
    _SEPARATOR: f"\\{_SEPARATOR}",
    "\n": r"\n",
    "\r": r"\r",
    _BYTE_ORDER_MARK: f"\\{_BYTE_ORDER_MARK}",
}
_FIELD = r"((?:[^\\\x01]++|\\.)*+)\x01"


def _escape_expr(expr: str) -> str:
    for char, escaped in {"\\": r"\\", **_ESCAPES}.items():
        expr = f"replace({expr}, {quote_literal(char)}, {quote_literal(escaped)})"
    return f"coalesce({expr}, {_NULL})"


def _unescape_expr(field: str) -> str:
    replace_expr = "piece"
    for char, escaped in _ESCAPES.items():
        replace_expr = (
            f"replace({replace_expr}, {quote_literal(escaped)}, {quote_literal(char)})"
        )
    split_expr = rf"split(nullif({field}, {_NULL}), r'\\\\')"
    unescaped = (
        f"array_join(transform({split_expr}, piece -> {replace_expr}), {_BACKSLASH})"
    )
    return f"if(contains({field}, {_BACKSLASH}), {unescaped}, {field})"


def write(rows: DataFrame, folder: str) -> None:
    escaped_columns = ", ".join(
        _escape_expr(f"string(`{column}`)") for column in rows.columns
    )
    rows.selectExpr(
        f"concat_ws({quote_literal(_SEPARATOR)}, {escaped_columns}) AS line"
    ).write.text(folder)


def view_text(lines_table: str, types: list[tuple[str, str]]) -> str:
    """Return view SQL that parses a catalog table's single ``line`` column of delimited text into typed columns."""
    column_exprs = (
        f"CAST({_unescape_expr(f'fields[{index}]')} AS {data_type}) AS `{name}`"
        for index, (name, data_type) in enumerate(types)
    )
    fields_expr = f"regexp_extract_all(line || {quote_literal(_SEPARATOR)}, r'{_FIELD}') AS fields"
    return f"SELECT {', '.join(column_exprs)} FROM (SELECT {fields_expr} FROM {lines_table})"
