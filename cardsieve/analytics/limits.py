"""Alternative spending limit models, parameter tuning and drift monitoring."""

from collections.abc import Sequence
from datetime import date
from itertools import product
from math import inf

from pyspark.sql import DataFrame

from cardsieve.functions import exprs, rules
from cardsieve.functions.numbers import double
from cardsieve.functions.rules import IS_ACCEPTED, IS_FRAUD, IS_GENUINE
from cardsieve.functions.times import start_of_day, utc_week
from cardsieve.operators.profiles import get_recent_transactions
from cardsieve.operators.recurrence import Recurrence, fold
from cardsieve.operators.relational import attach, create_literal_df
from cardsieve.operators.timeline import ROWS_THROUGH_CURRENT, Timeline
from cardsieve.policy import DEFAULT_POLICY, Policy
from cardsieve.storage import scratch

# Clip an amount only if it exceeds the limit by more than this, so that rounding error cannot trigger clipping.
_CLIP_TOLERANCE = 1e-6
_BANDS = 10


def sweep_limit_parameters(
    ledger: DataFrame, test_from: date, lengths: Sequence[int], sigmas: Sequence[int]
) -> DataFrame:
    """Evaluate limits for each history length ``n`` and sigma multiplier ``k`` on labelled rows from ``test_from`` on."""
    param_grid = list(product(lengths, sigmas))
    moment_exprs = [
        f"{moment}(amount) FILTER (WHERE recency_rank <= {n}) AS {moment}_{n}"
        for n in lengths
        for moment in ("avg", "stddev_pop")
    ]
    ucls = ", ".join(
        rules.control_limit(f"avg_{n}", f"stddev_pop_{n}", k) for n, k in param_grid
    )
    rounded_ucls = (
        f"transform(array({ucls}), ucl -> round(ucl, {rules.LIMIT_DECIMALS}))"
    )
    limits = (
        get_recent_transactions(
            ledger.where(f"ts < {start_of_day(test_from)}"), max(lengths)
        )
        .groupBy("card_id")
        .agg(*exprs(*moment_exprs))
        .selectExpr(
            "card_id",
            f"transform({rounded_ucls}, ucl -> ucl - nanvl(ucl % 1, 0)) AS limits",
        )
    )
    test_set = ledger.where(f"ts >= {start_of_day(test_from)} AND {rules.IS_LABELLED}")
    outcome_conditions = {
        "fraud_caught": f"{IS_FRAUD} AND amount >= tried",
        "fraud_missed": f"{IS_FRAUD} AND amount < tried",
        "genuine_declined": f"{IS_GENUINE} AND amount >= tried",
        "genuine_passed": f"{IS_GENUINE} AND amount < tried",
    }
    grid_rows = [(index, n, k) for index, (n, k) in enumerate(param_grid)]
    grid_df = create_literal_df(
        ledger.sparkSession, "cell int, n int, k int", grid_rows
    )
    counts = (
        attach(test_set, limits, "card_id", how="inner")
        .selectExpr("amount", "status", "posexplode(limits) AS (cell, tried)")
        .groupBy("cell")
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in outcome_conditions.items()
                )
            )
        )
    )
    return grid_df.join(counts, "cell", "left").drop("cell").fillna(0)


def _clip_step(state: Sequence, event: tuple) -> tuple[Sequence, tuple]:
    """Flag an amount if it is the maximum remaining in a clipping iteration. Expects descending amounts."""
    (resume_depth,) = state
    depth, ucl = event
    if depth < resume_depth:
        return state, (False,)
    threshold = ucl + _CLIP_TOLERANCE
    return (-threshold if -depth > threshold else inf,), (True,)


def compute_sigma_clipped_limits(
    ledger: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each card's limit over all accepted amounts, iteratively dropping those above it until convergence.

    Each iteration leaves a prefix of the sorted amounts. The limit is therefore computed once per prefix, and a
    single descending scan visits the prefixes that the iterations would produce.
    """
    amount_counts = (
        ledger.where(IS_ACCEPTED)
        .groupBy("card_id", "amount")
        .agg(*exprs("count(*) AS copies"))
    )
    # Shift by the card's minimum amount to avoid catastrophic cancellation in the variance of near-equal amounts.
    prefix_sums = (
        Timeline.store(amount_counts, ["card_id"], "amount")
        .running(ROWS_THROUGH_CURRENT, base=("min", "amount"))
        .running(
            ROWS_THROUGH_CURRENT,
            kept=("sum", "copies"),
            excess=("sum", "copies * (amount - base)"),
            squares=("sum", "copies * (amount - base) * (amount - base)"),
        )
        .result()
    )
    stddev = "sqrt(greatest(squares / kept - pow(excess / kept, 2), 0))"
    ucl = rules.control_limit("base + excess / kept", stddev, policy.sigmas)
    prefix_limits = prefix_sums.selectExpr(
        "card_id", "-amount AS depth", "kept", f"{ucl} AS ucl"
    )
    clip_recurrence = Recurrence(
        "clip", [double(-inf)], ["depth", "ucl"], _clip_step, "is_top boolean"
    )
    return (
        fold(Timeline.store(prefix_limits, ["card_id"], "depth"), [clip_recurrence])
        .where("clip.is_top")
        .groupBy("card_id")
        .agg(
            *exprs(
                "int(count(*) - 1) AS rounds",
                "min(kept) AS kept",
                "max(kept) - min(kept) AS dropped",
                "min_by(ucl, kept) AS ucl",
            )
        )
    )


def compute_card_percentiles(
    ledger: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each card's median, 95th and 99th percentile of accepted amounts using mergeable sketches."""
    quantiles_expr = f"approx_percentile(amount, array(0.5D, 0.95D, 0.99D), {round(1 / rank_error)}) AS q"
    card_stats = (
        ledger.where(IS_ACCEPTED)
        .groupBy("card_id")
        .agg(*exprs("count(*) AS transactions", quantiles_expr))
    )
    return card_stats.selectExpr(
        "card_id", "transactions", "q[0] AS p50", "q[1] AS p95", "q[2] AS p99"
    )


def amount_drift(ledger: DataFrame, streamed: DataFrame) -> DataFrame:
    """Compute population stability index (PSI) terms for streamed amounts by arrival week and exact historical decile."""
    amount_counts = ledger.groupBy("amount").agg(*exprs("count(*) AS copies"))
    amount_counts, (history_count,) = scratch.materialize_with_metrics(
        amount_counts, "coalesce(sum(copies), 0)"
    )
    ranked = Timeline.of(amount_counts, [], "amount").running(
        ROWS_THROUGH_CURRENT, reached=("sum", "copies")
    )
    deciles = ranked.result().selectExpr(
        *(
            f"min(struct(amount, reached)) FILTER (WHERE reached * {_BANDS} >= {band * history_count}L)"
            for band in range(1, _BANDS)
        )
    )
    boundaries = [boundary or (0.0, 0) for boundary in deciles.first()]
    cumulative_counts = [0, *(row_count for _, row_count in boundaries), history_count]

    band_expr = " + ".join(
        f"int(amount > {double(amount)})" for amount, _ in boundaries
    )
    band_structs = ", ".join(
        f"struct({band} AS band, {cumulative_counts[band + 1] - cumulative_counts[band]}L AS history_rows,"
        f" count_if(amount_band = {band}) AS stream_rows)"
        for band in range(_BANDS)
    )
    # Additive smoothing: a pseudocount of 0.5 per band keeps the logarithm finite for empty bands.
    p = f"((history_rows + 0.5D) / {double(history_count + _BANDS / 2)})"
    q = f"((stream_rows + 0.5D) / (week_rows + {double(_BANDS / 2)}))"
    return (
        (streamed if history_count else streamed.limit(0))
        .selectExpr(
            f"{utc_week('arrival_ts')} AS week_start", f"{band_expr} AS amount_band"
        )
        .groupBy("week_start")
        .agg(*exprs("count(*) AS week_rows", f"array({band_structs}) AS bands"))
        .selectExpr("week_start", "week_rows", "inline(bands)")
        .selectExpr(
            "week_start",
            "band",
            "history_rows",
            "stream_rows",
            f"({q} - {p}) * ln({q} / {p}) AS psi_term",
        )
    )
