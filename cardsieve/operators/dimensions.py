"""Upsert incremental deliveries into the card and score dimensions."""

from pyspark.sql import DataFrame

from cardsieve import schemas
from cardsieve.functions import exprs
from cardsieve.functions.rules import score_ok
from cardsieve.functions.times import parse_time
from cardsieve.operators.relational import first_row_per_key
from cardsieve.policy import DEFAULT_POLICY, Policy


def merge_members(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the most recently updated row per card, with its ``delivered_on`` (null if not from a delivery).

    An unparseable ``last_update`` sorts as oldest. Ties are broken by latest delivery, then by the remaining columns
    in ascending order. This is a total order, so the merge is idempotent and order-independent, and merging
    deliveries incrementally gives the same result as merging them all at once.
    """
    candidates = _union_merge_candidates(stored, delivered, schemas.MEMBER).where(
        "card_id IS NOT NULL"
    )
    sort_keys = [
        f"{parse_time('last_update')} DESC",
        "delivered_on DESC",
        *schemas.names(schemas.MEMBER)[1:],
    ]
    return first_row_per_key(
        candidates,
        ["card_id"],
        ", ".join(f"{sort_key} NULLS LAST" for sort_key in sort_keys),
    )


def merge_scores(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return each member's lowest score from its latest delivery, with ``delivered_on``, regardless of merge order."""
    candidates = _union_merge_candidates(stored, delivered, schemas.SCORE).where(
        "member_id IS NOT NULL AND score IS NOT NULL"
    )
    return first_row_per_key(
        candidates, ["member_id"], "delivered_on DESC NULLS LAST, score"
    )


def _union_merge_candidates(
    stored: DataFrame, delivered: DataFrame, schema: str
) -> DataFrame:
    return delivered.select(*schemas.names(schema), "delivered_on").unionByName(
        stored, allowMissingColumns=True
    )


def classify_member_changes(merged: DataFrame, original: DataFrame) -> DataFrame:
    """Classify each merged row as inserted, updated or unchanged (equal to one of the card's original rows)."""
    columns = schemas.names(schemas.MEMBER)
    row = f"struct({', '.join(columns)}) AS row"
    compared = merged.selectExpr("*", row).join(
        original.selectExpr(row, "true AS is_equal").distinct(), "row", "left"
    )
    return compared.join(
        original.selectExpr("card_id", "true AS is_listed").distinct(),
        "card_id",
        "left",
    ).selectExpr(
        *columns,
        "CASE WHEN is_equal THEN 'unchanged' WHEN is_listed THEN 'updated' ELSE 'inserted' END AS change",
    )


def classify_score_changes(
    merged: DataFrame, original: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each merged score with the member's original minimum and label threshold crossings blocked or cleared."""
    previous = get_min_scores(original).withColumnRenamed("score", "previous_score")
    previous_ok = score_ok("previous_score", policy)
    current_ok = score_ok("score", policy)
    crossing = f"if({previous_ok} <> {current_ok}, if({current_ok}, 'cleared', 'blocked'), NULL) AS crossing"
    return merged.join(previous, "member_id", "left").selectExpr(
        "member_id", "score", "previous_score", crossing
    )


def get_min_scores(scores: DataFrame) -> DataFrame:
    return scores.groupBy("member_id").agg(*exprs("min(score) AS score"))


def get_home_locations(members: DataFrame) -> DataFrame:
    """Return the country and city from each card's most recently updated row."""
    order_by = f"{parse_time('last_update')} DESC NULLS LAST, country NULLS LAST, city NULLS LAST"
    return first_row_per_key(members, ["card_id"], order_by).select(
        "card_id", "country", "city"
    )
