"""Reports on ``screening.judge`` verdicts, and replays with alternative rules, timestamp parsing and ordering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardsieve.functions import exprs, rules
from cardsieve.functions.rules import IS_FRAUD, IS_GENUINE
from cardsieve.functions.times import twelve_hour_clock, utc_date
from cardsieve.operators.recurrence import fold
from cardsieve.operators.relational import create_literal_df, top_n_per_key
from cardsieve.operators.screening import (
    IS_SCORED,
    build_multi_policy_recurrence,
    judge,
    build_travel_recurrence,
)
from cardsieve.operators.timeline import Timeline
from cardsieve.policy import DEFAULT_POLICY, Policy
from cardsieve.schemas import TRANSACTION_KEY
from cardsieve.storage import scratch

# A card is considered blocked when this many of its latest verdicts are all declines.
BLOCKING_DECLINES = 3
_RULE_FLAGS = ("amount_ok", "score_ok", "travel_ok")


def _sum_amount_where(condition: str) -> str:
    return f"coalesce(sum(amount) FILTER (WHERE {condition}), 0)"


def find_late_transactions(verdicts: DataFrame) -> DataFrame:
    """Find out-of-order messages, declined because they predate their card's last genuine message."""
    return verdicts.where("elapsed_seconds < 0").selectExpr(
        "seq",
        "card_id",
        "ts",
        "-elapsed_seconds AS seconds_late",
        "origin_seq AS overtaken_by",
        "amount_ok AND score_ok AS otherwise_ok",
    )


def summarize_rule_failures(verdicts: DataFrame) -> DataFrame:
    """Aggregate volume by purchase date and combination of rule results."""
    combinations = verdicts.groupBy(
        *exprs(f"{utc_date('ts')} AS day"), *_RULE_FLAGS
    ).agg(
        *exprs(
            "count(*) AS transactions",
            "count(DISTINCT card_id) AS cards",
            "sum(amount) AS total_amount",
        )
    )
    return combinations.selectExpr(
        "*", "transactions / sum(transactions) OVER (PARTITION BY day) AS day_share"
    )


def find_blocked_cards(
    verdicts: DataFrame, min_declines: int = BLOCKING_DECLINES
) -> DataFrame:
    """Find cards whose verdicts end in a streak of declines. Streaks are keyed by the preceding genuine message."""
    decline_filter = f"FILTER (WHERE {IS_FRAUD})"
    streaks = verdicts.groupBy(
        "card_id", *exprs(f"if({IS_GENUINE}, seq, origin_seq) AS after_seq")
    ).agg(
        *exprs(
            f"count(*) {decline_filter} AS declines",
            f"min(seq) {decline_filter} AS first_seq",
            f"sum(amount) {decline_filter} AS declined_amount",
            "count_if(NOT amount_ok) AS amount_failures",
            "count_if(NOT score_ok) AS score_failures",
            "count_if(NOT travel_ok) AS travel_failures",
            "count_if(elapsed_seconds < 0) AS late",
        )
    )
    latest_streaks = top_n_per_key(
        streaks, ["card_id"], "after_seq DESC NULLS LAST", 1, "place"
    )
    return latest_streaks.where(f"declines >= {min_declines}").drop(
        "after_seq", "place"
    )


def review_sample(
    verdicts: DataFrame, per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample stratified by rule results. Ordering by a hash of ``seq`` makes it deterministic."""
    population = scratch.materialize(
        verdicts.select("seq", "card_id", *_RULE_FLAGS, "status")
    )
    stratum_sizes = population.groupBy(*_RULE_FLAGS).agg(
        *exprs("count(*) AS stratum_rows")
    )
    sampled = top_n_per_key(
        population, _RULE_FLAGS, f"xxhash64(seq, {seed}), seq", per_stratum, "draw"
    )
    return sampled.join(stratum_sizes, list(_RULE_FLAGS)).selectExpr(
        *population.columns,
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {per_stratum}) AS weight",
    )


def compute_member_exposure(profiles: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Aggregate limits, accepted spend and declines across each member's cards."""
    card_totals = verdicts.groupBy("card_id").agg(
        *exprs(
            f"{_sum_amount_where(IS_GENUINE)} AS spent",
            f"{_sum_amount_where(IS_FRAUD)} AS declined",
            f"count_if({IS_FRAUD}) AS declines",
        )
    )
    return (
        profiles.join(card_totals, "card_id", "left")
        .groupBy("member_id")
        .agg(
            *exprs(
                "count(*) AS cards",
                "coalesce(sum(double(`limit`)), 0) AS total_limit",
                "coalesce(sum(spent), 0) AS genuine_amount",
                "coalesce(sum(declined), 0) AS fraud_amount",
                "coalesce(sum(declines), 0) AS fraud_transactions",
                "count_if(declines > 0) AS fraud_cards",
            )
        )
    )


def summarize_card_outcomes(
    lookup: DataFrame, verdicts: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return message counts by outcome and the latest postcode and transaction date for each card in the lookup."""
    messages = verdicts.unionByName(
        quarantine.select("card_id"), allowMissingColumns=True
    )
    outcome_counts = messages.groupBy("card_id").agg(
        *exprs(
            f"count_if({IS_GENUINE}) AS genuine",
            f"count_if({IS_FRAUD}) AS fraud",
            "count_if(status IS NULL) AS set_aside",
            "max(seq) AS last_seq",
        )
    )
    cards = lookup.join(outcome_counts, "card_id", "left").fillna(
        0, ["genuine", "fraud", "set_aside"]
    )
    return cards.select(*outcome_counts.columns, "postcode", "transaction_date")


def build_reconciliation_report(
    outcomes: DataFrame, verdicts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Aggregate message counts and amounts by arrival date and disposition: stored, already in the ledger or unscored."""
    joined = verdicts.join(
        ledger.selectExpr(*TRANSACTION_KEY, "true AS is_known"),
        list(TRANSACTION_KEY),
        "left",
    )
    disposition = (
        "if(is_known, 'already_in_ledger', 'stored_' || lower(status)) AS disposition"
    )
    return (
        outcomes.where(f"NOT {IS_SCORED}")
        .selectExpr("arrival_ts", "amount", "outcome AS disposition")
        .union(joined.selectExpr("arrival_ts", "amount", disposition))
        .groupBy(*exprs(f"{utc_date('arrival_ts')} AS arrival_date"), "disposition")
        .agg(*exprs("count(*) AS messages", "sum(amount) AS total_amount"))
    )


def backtest(evidence: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compare recorded labels with each rule's result. A rule with missing input evaluates to null."""
    flags = exprs(
        "amount < `limit` AS amount_ok",
        f"{rules.score_ok('score', policy)} AS score_ok",
        "travel_ok",
    )
    totals = evidence.groupBy("status", *flags).agg(
        *exprs("count(*) AS transactions", "sum(amount) AS total_amount")
    )
    predicted = f"CASE ({' AND '.join(_RULE_FLAGS)}) WHEN true THEN 'GENUINE' WHEN false THEN 'FRAUD' END AS predicted"
    return totals.selectExpr(
        "status", *_RULE_FLAGS, predicted, "transactions", "total_amount"
    )


def compare_policies(
    messages: Timeline,
    activity: DataFrame,
    policies: Sequence[Policy],
    baseline: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each policy's verdict counts, declined amount and changes from the baseline in a single pass.

    Args:
        activity: each card's ``average`` and ``stddev``, used to compute its limit under each policy.
    """
    policy_bits = {
        policy: index
        for index, policy in enumerate(dict.fromkeys([*policies, baseline]))
    }
    limit_cols = {
        sigmas: f"limit_{index}"
        for index, sigmas in enumerate({policy.sigmas for policy in policy_bits})
    }
    ucls = {
        name: rules.control_limit("average", "stddev", sigmas)
        for sigmas, name in limit_cols.items()
    }
    card_limits = activity.selectExpr(
        "card_id",
        *(f"{rules.spending_limit(ucl)} AS {name}" for name, ucl in ucls.items()),
    )
    recurrence = build_multi_policy_recurrence(
        "trip", {policy: limit_cols[policy.sigmas] for policy in policy_bits}
    )
    with_limits = messages.attach(card_limits, "card_id")
    keep_cols = ("card_id", "amount")
    evaluated = fold(
        with_limits,
        [recurrence],
        drop=[column for column in with_limits.rows.columns if column not in keep_cols],
    )
    is_genuine = {
        policy: f"getbit(trip.genuine, {bit}) = 1"
        for policy, bit in policy_bits.items()
    }
    policy_verdicts = f"posexplode(array({', '.join(map(is_genuine.get, policies))}))"
    baseline_verdict = is_genuine[baseline]
    totals = (
        evaluated.selectExpr(
            "amount",
            f"{baseline_verdict} AS was_genuine",
            f"{policy_verdicts} AS (policy, is_genuine)",
        )
        .groupBy("policy")
        .agg(
            *exprs(
                "count_if(is_genuine) AS genuine",
                "count_if(NOT is_genuine) AS fraud",
                f"{_sum_amount_where('NOT is_genuine')} AS fraud_amount",
                "count_if(was_genuine AND NOT is_genuine) AS newly_declined",
                "count_if(is_genuine AND NOT was_genuine) AS newly_accepted",
            )
        )
    )
    sigma_type = (
        "int"
        if all(isinstance(policy.sigmas, int) for policy in policies)
        else "double"
    )
    policies_df = create_literal_df(
        activity.sparkSession,
        f"policy int, sigmas {sigma_type}, score_floor int, seconds_per_km int",
        (
            (index, policy.sigmas, policy.score_floor, policy.seconds_per_km)
            for index, policy in enumerate(policies)
        ),
    )
    return policies_df.join(totals, "policy", "left").drop("policy").fillna(0)


def compare_clocks(messages: Timeline, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compare each message's verdict under correct timestamps and legacy parsing, which reads hour 12 as hour 00."""
    legacy_ts = twelve_hour_clock("ts")
    recurrences = [
        build_travel_recurrence("correct", policy),
        build_travel_recurrence(
            "legacy", policy, ts=legacy_ts, from_ts=twelve_hour_clock("from_ts")
        ),
    ]
    return fold(messages, recurrences).selectExpr(
        "seq",
        "card_id",
        "ts",
        f"{legacy_ts} AS legacy_ts",
        f"{rules.verdict('correct.is_genuine')} AS status",
        f"{rules.verdict('legacy.is_genuine')} AS legacy_status",
    )


def compare_orders(messages: Timeline, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Find messages whose verdict differs between arrival order and event-time order."""
    with_event_time = messages.result().selectExpr("*", "unix_seconds(ts) AS second")
    event_timeline = Timeline.of(with_event_time, ["card_id"], "second", "seq")
    arrival_verdicts = judge(messages, policy).selectExpr(
        "seq", "card_id", "ts", "amount", "status AS arrival_status"
    )
    event_verdicts = judge(event_timeline, policy).selectExpr(
        "seq", "status AS event_status"
    )
    return arrival_verdicts.join(event_verdicts, "seq").where(
        "arrival_status <> event_status"
    )


def compare_future_guard(
    messages: Timeline, tolerance_seconds: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find verdicts that would change if messages dated over ``tolerance_seconds`` after arrival were always declined."""
    is_future_dated = (
        f"unix_seconds(ts) - unix_seconds(arrival_ts) > {tolerance_seconds}"
    )
    recurrences = [
        build_travel_recurrence("plain", policy),
        build_travel_recurrence(
            "guarded", policy, limit=f"if({is_future_dated}, NULL, `limit`)"
        ),
    ]
    changed = fold(messages, recurrences).where(
        "plain.is_genuine <> guarded.is_genuine"
    )
    return changed.selectExpr(
        "seq",
        "card_id",
        "ts",
        "amount",
        f"{is_future_dated} AS is_future_dated",
        f"{rules.verdict('plain.is_genuine')} AS status",
        f"{rules.verdict('guarded.is_genuine')} AS guarded_status",
    )
