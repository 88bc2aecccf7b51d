"""Decode JSON payloads from POS terminals."""

from pyspark.sql import DataFrame

from cardsieve.functions import once
from cardsieve.functions.numbers import parse_decimal, parse_integer
from cardsieve.functions.times import parse_time

FIELDS = ("card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt")

# Spark's JSON parser rejects numbers longer than 1,000 digits. All fields are read as strings, so quote those numbers.
# Each match starts where the previous one ended and skips whole strings and shorter numbers, leaving strings unchanged.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_NUMBER = r"[\d-][\d.eE+-]{0,999}+(?![\d.eE+-])"
_NUMBER_VALUE = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
_UP_TO_LONG_NUMBER = rf'\G((?:{_STRING}|{_SHORT_NUMBER}|[^"\d-]++)*+)({_NUMBER_VALUE})'
_PAYLOAD = f"""if(octet_length(payload) > 1000, regexp_replace(payload, r'{_UP_TO_LONG_NUMBER}', '$1"$2"'), payload)"""

# The parser ignores trailing content after the first value, so wrap the payload in an array between two sentinels.
# The payload is exactly one value if the sentinels parse as the first and third elements. The sentinel is the
# payload's own hash, which the payload cannot contain, so a sender cannot close the array and inject a fake one.
_SENTINEL = "md5(payload)"
_WRAPPED_PAYLOAD = f"""concat('{{"items":[{{"card_id":"', {_SENTINEL}, '"}},', {_PAYLOAD}, ',{{"card_id":"', {_SENTINEL}, '"}}]}}')"""

# Read all fields as strings so that an unquoted 16-digit card number loses no precision. The parser tolerates
# some syntax errors and reports them only in the corrupt-record column.
_JSON_SCHEMA = f"items array<struct<{', '.join(f'{field}: string' for field in FIELDS)}>>, corrupt string"
_JSON_OPTIONS = """map('allowSingleQuotes', 'false',
                  'allowNonNumericNumbers', 'false',
                  'columnNameOfCorruptRecord', 'corrupt')"""
_PARSED = f"from_json({_WRAPPED_PAYLOAD}, '{_JSON_SCHEMA}', {_JSON_OPTIONS})"
_IS_SINGLE_JSON_VALUE = f"""_json.corrupt IS NULL AND array_size(_json.items) = 3
    AND get(_json.items, 0).card_id = get(_json.items, 2).card_id AND get(_json.items, 0).card_id = {_SENTINEL}"""


def decode(records_df: DataFrame) -> DataFrame:
    """Parse ``payload`` and add the six message fields, the timestamp ``ts`` and an ``error`` column.

    ``error`` is ``bad_json``, ``bad_number``, ``bad_time`` or null. Parseable fields are kept even on error.
    A payload nested nearly 1,000 levels deep or more is flagged as ``bad_json``. Supports batch and streaming input.
    """
    field_exprs = {field: f"_object.{field}" for field in FIELDS}
    field_exprs["amount"] = parse_decimal("_object.amount")
    field_exprs["ts"] = parse_time("_object.transaction_dt")
    projection = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    error_expr = f"""CASE WHEN _object IS NULL THEN 'bad_json'
                     WHEN amount IS NULL OR {parse_integer("card_id")} IS NULL THEN 'bad_number'
                     WHEN ts IS NULL THEN 'bad_time' END"""
    return (
        records_df.selectExpr("*", f"{once(_PARSED)} AS _json")
        .selectExpr(
            *records_df.columns,
            f"if({_IS_SINGLE_JSON_VALUE}, get(_json.items, 1), NULL) AS _object",
        )
        .selectExpr("*", f"inline_outer(array(struct({projection})))")
        .selectExpr(*records_df.columns, *field_exprs, f"{once(error_expr)} AS error")
    )


def decode_valid_messages(records_df: DataFrame) -> DataFrame:
    """Decode the records and return only the messages without errors."""
    return decode(records_df).where("error IS NULL").drop("error", "payload")
