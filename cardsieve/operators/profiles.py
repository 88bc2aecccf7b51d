"""Card profiles: the spending limit, the location and time of the last accepted transaction, and the holder's score."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions import exprs
from cardsieve.functions.numbers import truncate_to_bigint
from cardsieve.functions.rules import IS_ACCEPTED, control_limit, spending_limit
from cardsieve.functions.times import start_of_day, parse_time
from cardsieve.operators import sieve
from cardsieve.operators.relational import attach, first_row_per_key
from cardsieve.policy import DEFAULT_POLICY, Policy
from cardsieve.schemas import TRANSACTION_KEY
from cardsieve.storage import buckets, scratch

PROFILE_COLUMNS = schemas.names(schemas.PROFILE)
_HOLDER_COLUMNS = (
    "member_id",
    "joindate AS joining_date",
    "last_update AS purchase_date",
    "country",
    "city",
)
_ACTIVITY_COLUMNS = ("card_id", "amount", "postcode", "transaction_date", "limit")
_LATEST_FIRST = "ts DESC NULLS LAST, amount DESC"


def get_recent_transactions(ledger: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` accepted rows per card, including ties, with their ``recency_rank``."""
    rank = (
        "rank() OVER (PARTITION BY card_id ORDER BY ts DESC NULLS LAST) AS recency_rank"
    )
    return (
        ledger.where(IS_ACCEPTED)
        .selectExpr("*", rank)
        .where(f"recency_rank <= {count}")
    )


def flag_profile_basis(
    ledger: DataFrame, before: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``is_basis`` to a stored ledger: true for ``get_recent_transactions`` rows dated before ``before``.

    The input should be co-located by bucket. Co-location is preserved, and only rows that may be flagged are shuffled.
    """
    old_basis = get_recent_transactions(ledger, policy.recent).where(
        f"ts < {start_of_day(before)}"
    )
    old_basis = scratch.materialize(
        old_basis.selectExpr(*TRANSACTION_KEY, "true AS is_basis")
    )
    candidates, unmatched = sieve.split(
        ledger, old_basis, TRANSACTION_KEY, old_basis.count()
    )
    flagged = candidates.join(old_basis, list(TRANSACTION_KEY), "left").fillna(
        False, "is_basis"
    )
    return buckets.colocate_by_bucket(
        flagged, "card_id", in_place=unmatched.selectExpr("*", "false AS is_basis")
    )


def limit_basis(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the rows used to compute each card's limit, with their recency rank and row number."""
    row_number = f"row_number() OVER (PARTITION BY card_id ORDER BY {_LATEST_FIRST}) AS recency_number"
    recent = get_recent_transactions(ledger, policy.recent)
    return recent.selectExpr(
        "card_id", "ts", "amount", "postcode", "recency_rank", row_number
    )


def get_last_transactions(ledger: DataFrame) -> DataFrame:
    """Return the latest accepted row per card, breaking ties within a second by the highest amount."""
    latest = first_row_per_key(ledger.where(IS_ACCEPTED), ["card_id"], _LATEST_FIRST)
    return latest.select("card_id", "transaction_dt", "postcode", "amount")


def compute_card_activity(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the ledger-derived profile fields (control limit and last transaction) in a single shuffle."""
    summary = (
        get_recent_transactions(ledger, policy.recent)
        .groupBy("card_id")
        .agg(
            *exprs(
                "avg(amount) AS average",
                "stddev_pop(amount) AS stddev",
                "max(struct(ts, amount, postcode, transaction_dt)) AS latest",
            )
        )
    )
    ucl = f"{control_limit('average', 'stddev', policy.sigmas)} AS ucl"
    return select_activity_columns(summary.selectExpr("*", "latest.*", ucl))


def select_activity_columns(card_summary: DataFrame) -> DataFrame:
    """Map the control limit and last transaction to profile columns, truncating the limit and amount to integers."""
    return card_summary.selectExpr(
        "card_id",
        "average",
        "stddev",
        "ucl",
        f"{spending_limit('ucl')} AS limit",
        f"{truncate_to_bigint('amount')} AS amount",
        "postcode",
        "transaction_dt AS transaction_date",
    )


def build_all_profiles(
    activity: DataFrame, members: DataFrame, scores: DataFrame
) -> DataFrame:
    """Build a profile for every combination of a card's member rows and their score rows, including duplicates."""
    holders = attach(
        members.selectExpr("card_id", *_HOLDER_COLUMNS),
        activity,
        "card_id",
        how="inner",
    )
    return attach(holders, scores, "member_id", how="inner").select(PROFILE_COLUMNS)


def build_card_holders(members: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the minimum holder record for each card with a scored holder, setting ``is_ambiguous`` on conflicts.

    Only the minimum and maximum records are compared, which avoids join fan-out between card rows and member scores.
    """
    member_scores = scores.groupBy("member_id").agg(
        *exprs(
            "min(score) AS score",
            "count(score) BETWEEN 1 AND count(*) - 1 OR min(score) < max(score) AS varies",
        )
    )
    holder = f"struct({', '.join(_HOLDER_COLUMNS)}, score)"
    return (
        attach(
            members.where("card_id IS NOT NULL"),
            member_scores,
            "member_id",
            how="inner",
        )
        .groupBy("card_id")
        .agg(
            *exprs(
                f"min({holder}) AS holder",
                f"max({holder}) AS other",
                "count_if(varies) > 0 AS score_varies",
            )
        )
        .selectExpr(
            "card_id", "holder.*", "holder < other OR score_varies AS is_ambiguous"
        )
    )


def build_candidate_profiles(activity: DataFrame, holders: DataFrame) -> DataFrame:
    """Build one profile per card that has both activity and a holder, including ambiguous cards."""
    return holders.join(activity, "card_id")


def filter_unambiguous_profiles(candidates: DataFrame) -> DataFrame:
    return candidates.where("NOT is_ambiguous")


def get_ambiguous_card_ids(candidates: DataFrame) -> DataFrame:
    return candidates.where("is_ambiguous").select("card_id")


def build_lookup(
    ledger: DataFrame, holders: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the lookup table of all cards that have exactly one profile."""
    return filter_unambiguous_profiles(
        build_candidate_profiles(compute_card_activity(ledger, policy), holders)
    ).select(PROFILE_COLUMNS)


def refresh_lookup(
    published: DataFrame,
    ledger: DataFrame,
    changed_cards: DataFrame,
    holders: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute ``build_lookup`` incrementally, ranking only the ledger rows of changed or unpublished cards."""
    unchanged = published.select(*_ACTIVITY_COLUMNS).join(
        changed_cards, "card_id", "left_anti"
    )
    stale_cards = scratch.materialize(
        filter_unambiguous_profiles(holders)
        .select("card_id")
        .join(unchanged, "card_id", "left_anti")
    )
    # Joining before ranking would shuffle the whole ledger instead of only each card's latest rows.
    candidates = sieve.apply_bloom_filter(
        ledger, stale_cards, ["card_id"], stale_cards.count()
    )
    rebuilt = compute_card_activity(candidates, policy).join(stale_cards, "card_id")
    activity = unchanged.unionByName(rebuilt.select(*_ACTIVITY_COLUMNS))
    return filter_unambiguous_profiles(
        build_candidate_profiles(activity, holders)
    ).select(PROFILE_COLUMNS)


def compare_lookups(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the cards whose profile was added, changed or removed, with the new profile if there is one."""
    profile_struct = f"struct({', '.join(PROFILE_COLUMNS[1:])})"
    joined = old.selectExpr("card_id", f"{profile_struct} AS before").join(
        new.selectExpr("card_id", f"{profile_struct} AS after"), "card_id", "full"
    )
    return joined.where("before IS DISTINCT FROM after").selectExpr(
        "card_id",
        "after.*",
        "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS change",
    )


def update_profile_positions(
    profiles: DataFrame, positions: DataFrame, even_backward: bool = False
) -> DataFrame:
    """Update each profile with the card's screened position.

    A profile with a strictly later transaction is left unchanged unless ``even_backward`` is set.
    """
    update_cols = [
        name
        for name in positions.columns
        if name in profiles.columns and name != "card_id"
    ]
    updates = positions.selectExpr(
        "card_id", *(f"{name} AS new_{name}" for name in update_cols)
    )
    is_same_or_later = (
        f"{parse_time('new_transaction_date')} >= {parse_time('transaction_date')}"
    )
    has_moved = f"{'new_transaction_date IS NOT NULL' if even_backward else is_same_or_later} AS has_moved"
    update_exprs = {
        name: F.expr(f"if(has_moved, new_{name}, {name})") for name in update_cols
    }
    compared = profiles.join(updates, "card_id", "left").selectExpr("*", has_moved)
    return compared.withColumns(update_exprs).select(profiles.columns)
