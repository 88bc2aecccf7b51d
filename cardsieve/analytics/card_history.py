"""Point-in-time features for each ledger row, computed from its card's transaction history."""

from pyspark.sql import DataFrame

from cardsieve.functions import exprs, rules
from cardsieve.functions.geo import distance_km
from cardsieve.functions.rules import IS_ACCEPTED, IS_FRAUD
from cardsieve.functions.times import DAY, HOUR, floor_seconds
from cardsieve.operators.places import geocode
from cardsieve.operators.relational import attach
from cardsieve.operators.timeline import (
    ROWS_BEFORE_CURRENT,
    RANGE_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    RANGE_THROUGH_CURRENT,
    Timeline,
)
from cardsieve.policy import DEFAULT_POLICY, Policy


def build_card_timeline(
    ledger: DataFrame, *extra_cols: str, ties_by_amount: bool = True
) -> Timeline:
    """Build a per-card timeline ordered by ``second``, optionally breaking ties by ascending amount."""
    transactions = ledger.selectExpr(
        "card_id", "unix_seconds(ts) AS second", "amount", *extra_cols
    )
    order_cols = ("second", "amount") if ties_by_amount else ("second",)
    return Timeline.store(transactions, ["card_id"], *order_cols).select(
        "*", "timestamp_seconds(second) AS ts"
    )


def _with_origin(history: Timeline) -> Timeline:
    accepted_origin = f"if({IS_ACCEPTED}, struct(second, postcode), NULL)"
    preceding_window = history.window("second", "amount", frame=ROWS_BEFORE_CURRENT)
    return history.select(
        "*", f"last({accepted_origin}) IGNORE NULLS {preceding_window} AS origin"
    )


def _with_travel_metrics(
    df: DataFrame, postcodes: DataFrame, policy: Policy
) -> DataFrame:
    legs = df.selectExpr(
        "*",
        "origin.postcode AS from_postcode",
        "second - origin.second AS elapsed_seconds",
    )
    return geocode(geocode(legs, postcodes), postcodes, "from_").selectExpr(
        *legs.columns,
        f"{rules.allowance_km('elapsed_seconds', policy)} AS allowance_km",
        f"{distance_km('from_lat', 'from_lon', 'lat', 'lon')} AS distance_km",
        "distance_km < allowance_km AS travel_ok",
    )


def _with_limit(history: Timeline, policy: Policy) -> Timeline:
    """Add the spending limit computed from accepted rows with a strictly earlier ``second``.

    An accepted row's ``ordinal`` is the running count of accepted rows through its second. Tied rows share it, so
    a range frame over it selects exactly the latest n rows, including ties. Other rows get widely spaced negative
    ordinals, which excludes them from every other row's frame.
    """
    accepted_ordinal = f"count_if({IS_ACCEPTED}) {history.window('second', frame=RANGE_THROUGH_CURRENT)}"
    sentinel_ordinal = f"-{policy.recent}L * row_number() {history.window('second')}"
    recent_window = history.window(
        "ordinal", frame=f"RANGE BETWEEN {policy.recent - 1} PRECEDING AND CURRENT ROW"
    )
    ucl = rules.control_limit(
        f"avg(amount) {recent_window}",
        f"stddev_pop(amount) {recent_window}",
        policy.sigmas,
    )
    return (
        history.select(
            "*", f"if({IS_ACCEPTED}, {accepted_ordinal}, {sentinel_ordinal}) AS ordinal"
        )
        .select(
            "*",
            f"if({IS_ACCEPTED}, struct(count(*) {recent_window} AS size, {ucl} AS ucl), NULL) AS afterwards",
        )
        .select(
            "*",
            f"last(afterwards) IGNORE NULLS {history.window('second', frame=RANGE_BEFORE_CURRENT)} AS basis",
        )
        .select("*", "coalesce(basis.size, 0) AS basis_rows", "basis.ucl AS ucl")
        .select("*", f"{rules.spending_limit('ucl')} AS limit")
    )


def compute_travel_legs(
    ledger: DataFrame, postcodes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each transaction's distance and elapsed time from the card's previous accepted transaction."""
    history = build_card_timeline(ledger, "postcode", "status").with_lookback(
        1, IS_ACCEPTED
    )
    legs = _with_travel_metrics(
        _with_origin(history).result().where("origin IS NOT NULL"), postcodes, policy
    )
    return legs.selectExpr(
        "card_id",
        "ts",
        "amount",
        "from_postcode",
        "postcode AS to_postcode",
        "elapsed_seconds",
        "allowance_km",
        "distance_km",
        "travel_ok",
    )


def compute_limit_history(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the card's spending limit in effect just before each transaction."""
    history = build_card_timeline(ledger, "status", ties_by_amount=False).with_lookback(
        policy.recent, IS_ACCEPTED
    )
    return (
        _with_limit(history, policy)
        .result()
        .select("card_id", "ts", "amount", "basis_rows", "ucl", "limit")
    )


def rule_evidence(
    ledger: DataFrame,
    profiles: DataFrame,
    postcodes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Enrich each labelled row of a stored ledger with its rule inputs: limit, score and travel metrics."""
    transactions = ledger.selectExpr(
        "card_id", "unix_seconds(ts) AS second", "amount", "postcode", "status"
    )
    history = Timeline.of(transactions, ["card_id"], "second").with_lookback(
        policy.recent, IS_ACCEPTED
    )
    labelled = (
        _with_limit(_with_origin(history), policy).result().where(rules.IS_LABELLED)
    )
    return attach(
        _with_travel_metrics(labelled, postcodes, policy),
        profiles.select("card_id", "score"),
        "card_id",
    )


def compute_card_velocity(ledger: DataFrame) -> DataFrame:
    """Compute the card's rolling 1-hour and 24-hour count and spend at each row, and the idle time before it."""
    metrics = {"count": "1", "spend": "greatest(amount, 0)"}
    durations = {"1h": HOUR, "24h": DAY}
    sum_specs = {
        f"{name}_{label}": (expr, duration)
        for name, expr in metrics.items()
        for label, duration in durations.items()
    }
    history = build_card_timeline(ledger, ties_by_amount=False)
    velocity = history.trailing_sums(**sum_specs).running(
        RANGE_BEFORE_CURRENT, previous=("max", "second")
    )
    idle_expr = "second - previous AS idle_seconds"
    return velocity.result().selectExpr(
        "card_id", "ts", "amount", *sum_specs, idle_expr
    )


def find_fraud_episodes(ledger: DataFrame, gap_seconds: int = DAY) -> DataFrame:
    """Sessionize each card's consecutive fraud transactions into episodes with gaps of at most ``gap_seconds``."""
    is_same_episode = f"second - last_fraud.second <= {gap_seconds} AND (last_good IS NULL OR last_good < last_fraud)"
    sessionized = (
        build_card_timeline(ledger, "pos_id", "status")
        .running(
            ROWS_BEFORE_CURRENT,
            last_good=("max", f"if({IS_ACCEPTED}, struct(second, amount), NULL)"),
            last_fraud=("max", f"if({IS_FRAUD}, struct(second, amount), NULL)"),
        )
        .where(IS_FRAUD)
        .running(ROWS_THROUGH_CURRENT, episode=("sum", f"if({is_same_episode}, 0, 1)"))
    )
    return (
        sessionized.result()
        .groupBy("card_id", *exprs("int(episode) AS episode"))
        .agg(
            *exprs(
                "min(ts) AS first_ts",
                "max(ts) AS last_ts",
                "count(*) AS transactions",
                "sum(amount) AS total_amount",
                "count(DISTINCT pos_id) AS terminals",
                "timestamp_seconds(max(last_good.second)) AS last_good_ts",
            )
        )
    )


def find_duplicate_charges(ledger: DataFrame, within_seconds: int = 120) -> DataFrame:
    """Find accepted charges that repeat the same card, terminal and amount within ``within_seconds``.

    Charges are bucketed by day, and those near the end of a bucket are replicated into the next one. This bounds
    each window partition to one row per second of that span, however often a card repeats a charge.
    """
    bucket_seconds = max(DAY, within_seconds)
    bucket_start = floor_seconds("ts", bucket_seconds)
    is_near_boundary = (
        f"unix_seconds(ts) + {within_seconds} >= {bucket_start} + {bucket_seconds}"
    )
    buckets_expr = f"explode(if({is_near_boundary}, array({bucket_start}, {bucket_start} + {bucket_seconds}), array({bucket_start}))) AS span"
    previous_ts_expr = "lag(ts) OVER (PARTITION BY card_id, pos_id, amount, span ORDER BY ts) AS previous_ts"
    return (
        ledger.where(f"amount > 0 AND pos_id IS NOT NULL AND {IS_ACCEPTED}")
        .selectExpr("card_id", "ts", "amount", "pos_id", buckets_expr)
        .selectExpr("*", previous_ts_expr)
        .selectExpr("*", "unix_seconds(ts) - unix_seconds(previous_ts) AS gap_seconds")
        .where(f"span = {bucket_start} AND gap_seconds <= {within_seconds}")
        .drop("span")
    )
