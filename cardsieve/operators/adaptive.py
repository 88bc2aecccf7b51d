"""Screening with adaptive limits that are updated after every genuine transaction.

A card's *basis* is an array with one ``[row count, mean, sum of squared deviations]`` entry for each of the latest
seconds with accepted transactions, newest first. It has at most ``Policy.recent`` entries, regardless of how many
rows share a timestamp.
"""

from collections.abc import Sequence
from functools import partial
from math import sqrt

from pyspark.sql import DataFrame

from cardsieve.functions import exprs, rules
from cardsieve.operators.profiles import get_recent_transactions
from cardsieve.operators.recurrence import Recurrence, fold
from cardsieve.operators.relational import top_n_per_key
from cardsieve.operators.screening import TRAVEL_SCHEMA, travel_step, with_verdict
from cardsieve.operators.timeline import Timeline
from cardsieve.policy import Policy

BASIS_SCHEMA = "card_id string, basis array<array<double>>"


def _collect_newest_first(order_col: str, entry_expr: str) -> str:
    return f"sort_array(collect_list(struct({order_col}, {entry_expr} AS entry)), false).entry"


def build_initial_basis(ledger: DataFrame, policy: Policy) -> DataFrame:
    per_second_stats = (
        get_recent_transactions(ledger, policy.recent)
        .groupBy("card_id", "ts")
        .agg(
            *exprs("array(count(*), avg(amount), var_pop(amount) * count(*)) AS entry")
        )
    )
    return per_second_stats.groupBy("card_id").agg(
        *exprs(f"{_collect_newest_first('ts', 'entry')} AS basis")
    )


def update_basis(basis: DataFrame, verdicts: DataFrame, policy: Policy) -> DataFrame:
    """Return the updated basis for cards with genuine verdicts.

    Each genuine transaction is strictly later than the card's previous ones, so it gets its own entry.
    """
    latest = top_n_per_key(
        verdicts.where(rules.IS_GENUINE),
        ["card_id"],
        "seq DESC",
        policy.recent,
        "place",
    )
    added = latest.groupBy("card_id").agg(
        *exprs(f"{_collect_newest_first('seq', 'array(1D, amount, 0D)')} AS added")
    )
    return added.join(basis, "card_id").selectExpr(
        "card_id", f"slice(added || basis, 1, {policy.recent}) AS basis"
    )


def _compute_limit(
    policy: Policy, basis: Sequence[Sequence[float]] | None
) -> int | None:
    window, count = [], 0
    for entry in basis or ():
        if count < policy.recent:
            window.append(entry)
            count += entry[0]
    if not count:
        return None
    average = sum(n * mean for n, mean, _ in window) / count
    total_sq_dev = sum(
        sq_dev + n * (mean - average) * (mean - average) for n, mean, sq_dev in window
    )
    ucl = round(
        average + policy.sigmas * sqrt(total_sq_dev / count), rules.LIMIT_DECIMALS
    )
    return int(ucl) if -(2**63) <= ucl < 2**63 else None


def _step(policy: Policy, state: Sequence, event: tuple) -> tuple[Sequence, tuple]:
    *position, basis, limit = state
    *event_position, amount, score_ok = event
    if limit is None:
        limit = _compute_limit(policy, basis)
    passes_checks = score_ok and limit is not None and amount < limit
    position, trip = travel_step(
        policy.seconds_per_km, position, (*event_position, passes_checks)
    )
    if trip[-1]:
        return (*position, [(1.0, amount, 0.0), *basis[: policy.recent - 1]], None), (
            *trip,
            limit,
        )
    return (*position, basis, limit), (*trip, limit)


def judge(messages: Timeline, basis: DataFrame, policy: Policy) -> DataFrame:
    """Screen messages like ``screening.judge``, computing each ``limit`` from the card's basis as of that message."""
    recurrence = Recurrence(
        name="trip",
        start=(
            "unix_seconds(from_ts)",
            "from_lat",
            "from_lon",
            "bigint(NULL)",
            "basis",
            "bigint(NULL)",
        ),
        event=(
            "unix_seconds(ts)",
            "lat",
            "lon",
            "seq",
            "amount",
            rules.score_ok("score", policy),
        ),
        step=partial(_step, policy),
        result=f"{TRAVEL_SCHEMA}, limit bigint",
    )
    with_trips = fold(
        messages.attach(basis, "card_id"), [recurrence], drop=["basis", "limit"]
    )
    return with_verdict(
        with_trips.select("*", "trip.*").drop("trip", "is_genuine"), policy
    )
