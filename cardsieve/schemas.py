"""Explicit schemas for the inputs and shared tables. Schema inference is never used."""

from pyspark.sql import DataFrame

TRANSACTION = (
    "card_id string, member_id string, amount double, postcode string, pos_id bigint, "
    "transaction_dt string, status string"
)
MEMBER = "card_id string, member_id string, joindate string, last_update string, country string, city string"
SCORE = "member_id string, score int"
POSTCODE = "postcode string, lat double, lon double"
RECORD = "seq bigint, topic_partition int, arrival_ts timestamp, payload string"
DUMP_LINE = "file_name string, delivered_on date, line_no bigint, line_text string"
RESTART = "run_no bigint, last_seq bigint"
REBUILD = "rebuild_no bigint, read_seq bigint, takeover_seq bigint"

LEDGER = f"{TRANSACTION}, ts timestamp"
MESSAGE = (
    "seq bigint, card_id string, member_id string, amount double, postcode string, pos_id string, "
    "transaction_dt string, ts timestamp"
)
PROFILE = (
    "card_id string, member_id string, joining_date string, purchase_date string, country string, "
    "city string, amount bigint, postcode string, transaction_date string, limit bigint, score int"
)
POSITION = (
    "card_id string, postcode string, lat double, lon double, transaction_date string"
)
VERDICT = (
    "limit bigint, score int, elapsed_seconds bigint, allowance_km bigint, distance_km double, "
    "amount_ok boolean, score_ok boolean, travel_ok boolean, status string"
)

# Deduplication key for transactions. The timestamp comes first so that files sorted by the key can be pruned by time.
TRANSACTION_KEY = ("ts", "card_id", "amount")


def fields(schema: str) -> dict[str, str]:
    """Map column names to types for a flat DDL schema string in the format used above."""
    return dict(field.split() for field in schema.split(","))


def names(schema: str) -> list[str]:
    return list(fields(schema))


def of(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in df.dtypes)
