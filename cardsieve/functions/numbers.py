"""Numeric SQL expressions. Parsing is strict: invalid input returns null and never raises."""

from collections.abc import Sequence

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INTEGER_PATTERN = r"[+-]?\d++"


def is_finite(number: str) -> str:
    """Check that a number is not null, NaN or infinite."""
    return f"({number} IS NOT NULL AND abs({number}) < double('inf'))"


def double(value: float) -> str:
    """Format a Python number as an exact SQL double literal."""
    return f"double('{float(value)!r}')"


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a finite double, allowing a sign, an exponent and surrounding spaces."""
    number = f"try_cast({text} AS DOUBLE)"
    return rf"if({text} RLIKE r'^ *+{_DECIMAL_PATTERN} *+\z' AND abs({number}) < double('inf'), {number}, NULL)"


def parse_integer(text: str, sql_type: str = "bigint", padded: bool = False) -> str:
    """Parse optionally signed ASCII digits that fit in ``sql_type``; ``padded`` allows surrounding spaces."""
    padding = " *+" if padded else ""
    return rf"if({text} RLIKE r'^{padding}{_INTEGER_PATTERN}{padding}\z', try_cast({text} AS {sql_type}), NULL)"


def truncate_to_bigint(number: str) -> str:
    """Truncate a double toward zero, returning null on 64-bit overflow."""
    bound = double(2**63)
    return f"if({number} >= -{bound} AND {number} < {bound}, try_cast({number} AS BIGINT), NULL)"


def format_double(number: str) -> str:
    """Format a double as its shortest round-trip string in Java notation (100.0, 1.0E7).

    A plain cast emits extra digits for some large values on JDKs before 19, so this calls the
    shortest-representation formatter in Jackson, which ships with Spark.
    """
    return f"java_method('com.fasterxml.jackson.core.io.NumberOutput', 'toString', {number}, true)"


def bucket_index(bounds: Sequence[str], value: str) -> str:
    """Count the sorted literal ``bounds`` that are less than or equal to ``value``, using binary search."""
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(bounds).bit_length()))
    )
    advance_condition = (
        f"get(array({', '.join(bounds)}), _below + _stride - 1) <= {value}"
    )
    return f"aggregate(array({strides}), 0, (_below, _stride) -> if({advance_condition}, _below + _stride, _below))"
