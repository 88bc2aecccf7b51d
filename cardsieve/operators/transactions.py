"""Validation, deduplication and upsert of postings into the ledger, keyed by card, amount and time."""

from pyspark.sql import DataFrame

from cardsieve.functions import once
from cardsieve.functions.numbers import is_finite
from cardsieve.functions.times import parse_time
from cardsieve.operators.relational import first_row_per_key, without
from cardsieve.schemas import TRANSACTION_KEY
from cardsieve.storage.buckets import SHARD

# Columns that can differ between duplicates. The row that sorts first is kept, so FRAUD takes precedence over GENUINE.
DETAIL_COLUMNS = ("status", "postcode", "pos_id", "member_id")
DEDUP_ORDER = ", ".join(f"{column} NULLS LAST" for column in DETAIL_COLUMNS)

_DELIVERY_WINDOW = f"OVER (PARTITION BY {', '.join(TRANSACTION_KEY)} ORDER BY delivered_on NULLS FIRST)"


def validate_postings(postings: DataFrame) -> DataFrame:
    """Add the parsed timestamp ``ts`` and a rejection ``reason``, which is null if the transaction key is valid."""
    return postings.selectExpr(
        "*", f"{once(parse_time('transaction_dt'))} AS ts"
    ).selectExpr(
        "*",
        f"""CASE WHEN card_id IS NULL THEN 'no_card'
                 WHEN NOT {is_finite("amount")} THEN 'bad_amount'
                 WHEN ts IS NULL THEN 'bad_time' END AS reason""",
    )


def filter_valid_postings(postings: DataFrame) -> DataFrame:
    return validate_postings(postings).where("reason IS NULL").drop("reason")


def unkeyed(postings: DataFrame) -> DataFrame:
    return validate_postings(postings).where("reason IS NOT NULL").drop("ts")


def get_distinct_transaction_keys(postings: DataFrame) -> DataFrame:
    """Return the distinct transaction keys, for jobs that need no detail columns and so need not rank duplicates."""
    return filter_valid_postings(postings).select(*TRANSACTION_KEY).distinct()


def deduplicate_postings(history: DataFrame) -> DataFrame:
    """Keep the first valid posting per transaction by ``DEDUP_ORDER``, regardless of input order or repetition."""
    shard_columns = [SHARD] if SHARD in history.columns else []
    return first_row_per_key(
        filter_valid_postings(history), [*TRANSACTION_KEY, *shard_columns], DEDUP_ORDER
    )


def deduplicate_per_delivery(postings: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_postings``, but separately for each ``delivered_on`` date."""
    return first_row_per_key(
        filter_valid_postings(postings), [*TRANSACTION_KEY, "delivered_on"], DEDUP_ORDER
    )


def apply_deliveries(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the ledger with each transaction's latest delivery upserted."""
    latest = first_row_per_key(
        deliveries, TRANSACTION_KEY, f"delivered_on DESC, {DEDUP_ORDER}"
    )
    unmatched = without(
        ledger, deliveries.select(*TRANSACTION_KEY).distinct(), TRANSACTION_KEY
    )
    return unmatched.unionByName(latest, allowMissingColumns=True)


def _change_type_expr(before_column: str) -> str:
    return f"""CASE WHEN {before_column} IS NULL THEN 'inserted'
                    WHEN {before_column} = struct({", ".join(DETAIL_COLUMNS)}) THEN 'unchanged'
                    ELSE 'updated' END AS change"""


def classify_net_changes(merged: DataFrame, initial_ledger: DataFrame) -> DataFrame:
    """Classify each row of a merged ledger as inserted, updated or unchanged relative to the initial ledger."""
    unaffected = merged.where("delivered_on IS NULL").selectExpr(
        "*", "'unchanged' AS change"
    )
    before = initial_ledger.selectExpr(
        *TRANSACTION_KEY, f"struct({', '.join(DETAIL_COLUMNS)}) AS before"
    )
    upserted = merged.where("delivered_on IS NOT NULL").join(
        before, list(TRANSACTION_KEY), "left"
    )
    return unaffected.unionByName(
        upserted.selectExpr(*merged.columns, _change_type_expr("before"))
    )


def build_delivery_changelog(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return every state of each delivered transaction, with its ``change`` type relative to the previous state.

    Rows from the initial ledger have a null ``delivered_on``. Each transaction's window holds one row per date.
    """
    originals = ledger.join(
        deliveries.select(*TRANSACTION_KEY).distinct(),
        list(TRANSACTION_KEY),
        "left_semi",
    )
    delivered = first_row_per_key(
        deliveries, [*TRANSACTION_KEY, "delivered_on"], DEDUP_ORDER
    )
    states = delivered.unionByName(originals, allowMissingColumns=True)
    with_previous = states.selectExpr(
        "*", f"lag(struct({', '.join(DETAIL_COLUMNS)})) {_DELIVERY_WINDOW} AS before"
    )
    return with_previous.selectExpr(*states.columns, _change_type_expr("before"))


def build_version_history(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each corrected transaction, with version numbers and validity dates."""
    versions = (
        build_delivery_changelog(ledger, deliveries)
        .where("change <> 'unchanged'")
        .selectExpr(
            "card_id",
            "amount",
            "ts",
            f"row_number() {_DELIVERY_WINDOW} AS version",
            "member_id",
            "postcode",
            "pos_id",
            "status",
            "delivered_on AS valid_from",
            f"lead(delivered_on) {_DELIVERY_WINDOW} AS valid_to",
        )
    )
    return versions.where("version > 1 OR valid_to IS NOT NULL")
