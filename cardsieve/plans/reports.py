"""Reporting jobs for data quality, historical fraud and rule backtesting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsieve.analytics import card_history, limits, quality, summaries
from cardsieve.analytics.verdicts import backtest
from cardsieve.operators import profiles, screening, transactions
from cardsieve.plans.ledger import get_current_ledger
from cardsieve.plans.profiles import (
    get_current_dimensions,
    get_current_holders,
    get_current_lookup,
)
from cardsieve.plans.registry import job
from cardsieve.sources.inputs import Inputs
from cardsieve.sources.messages import decode, decode_valid_messages
from cardsieve.storage import scratch
from cardsieve.storage.warehouse import Warehouse

# Train/test split: limits and models are fitted on the history before this date and evaluated on the rest.
TEST_FROM = date(2024, 5, 1)


def _load_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> list[DataFrame]:
    return get_current_dimensions(Inputs(spark, data_dir), Warehouse(spark, output_dir))


def build_history_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the labelled history with point-in-time features for each rule."""
    inputs = Inputs(spark, data_dir)
    ledger_df = scratch.materialize(
        get_current_ledger(spark, data_dir, output_dir).drop("member_id", "pos_id")
    )
    lookup_df = profiles.build_lookup(
        ledger_df, get_current_holders(inputs, Warehouse(spark, output_dir))
    )
    return card_history.rule_evidence(ledger_df, lookup_df, inputs.postcodes())


@job
def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts of history defects that cause dropped rows or degrade profiles.

    One row per month, plus one with a null month for invalid timestamps. A posting can have several defects, and
    duplicates are counted separately.
    """
    inputs = Inputs(spark, data_dir)
    return quality.count_history_defects(
        inputs.history(), inputs.members(), inputs.postcodes()
    )


@job
def profile_coverage_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which source is missing, ambiguous or unusable for each known card that cannot be screened.

    One row per card, with the first matching ``reason``, from ``not_listed`` to ``unlocated``, and its ledger row
    count.
    """
    inputs = Inputs(spark, data_dir)
    ledger_df = scratch.materialize(
        get_current_ledger(spark, data_dir, output_dir).drop("member_id", "pos_id")
    )
    members_df, scores_df = _load_dimensions(spark, data_dir, output_dir)
    return quality.find_coverage_gaps(
        inputs.history(), ledger_df, members_df, scores_df, inputs.postcodes()
    )


@job
def unknown_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List cards that have transactions but cannot be screened because the lookup has no score for them.

    One row per card, aggregated over its valid messages, including duplicates. ``listed`` indicates whether the card
    exists in the card dimension.
    """
    inputs = Inputs(spark, data_dir)
    members_df, _ = _load_dimensions(spark, data_dir, output_dir)
    return quality.find_unscored_cards(
        decode_valid_messages(inputs.records()),
        get_current_lookup(inputs, output_dir),
        members_df,
    )


@job
def member_mismatches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find transactions whose member is not a holder of the card, which the three rules do not check.

    One row per mismatched message, deduplicated to its first occurrence, with the claimed member, the card's lowest
    holder ID, and whether the claimed member holds any card.
    """
    inputs = Inputs(spark, data_dir)
    members_df, _ = _load_dimensions(spark, data_dir, output_dir)
    return quality.find_holder_mismatches(
        screening.deduplicate_messages(decode_valid_messages(inputs.records())),
        members_df,
    )


@job
def faulty_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, incomplete and future-dated messages per terminal to identify those needing repair.

    One row per terminal with a defective message. Messages without a terminal ID cannot be counted.
    """
    inputs = Inputs(spark, data_dir)
    return quality.find_faulty_terminals(decode(inputs.records()), inputs.postcodes())


@job
def daily_fraud_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report daily volume, fraud and losses, with a trailing seven-day fraud rate.

    One row per day with a ledger row. The rate covers that day and the six calendar days before it.
    """
    return summaries.summarize_by_day(get_current_ledger(spark, data_dir, output_dir))


@job
def fraud_by_geography(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up fraud counts and losses by cardholder city and country, with a grand total.

    One row per ``level`` and location. Null locations form their own group, so every level sums to the ledger total.
    """
    members_df, _ = _load_dimensions(spark, data_dir, output_dir)
    return summaries.summarize_by_geography(
        get_current_ledger(spark, data_dir, output_dir), members_df
    )


@job
def terminal_fraud_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the twenty terminals with the most defrauded cards in each month.

    Ties are broken by higher fraud transaction count, then by lower terminal ID. Terminals without fraud are not
    ranked.
    """
    return summaries.rank_terminals(get_current_ledger(spark, data_dir, output_dir))


@job
def score_band_fraud_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report historical fraud rates by member score band to validate the credit score threshold.

    One row per 100-point band, labelled by its upper bound, plus one with a null band for members without a score.
    """
    _, scores_df = _load_dimensions(spark, data_dir, output_dir)
    return summaries.summarize_by_score_band(
        get_current_ledger(spark, data_dir, output_dir), scores_df
    )


@job
def approx_active_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active cards per postcode and month, with totals, from stored mergeable sketches.

    A null postcode or month marks a total over that dimension. ``transactions`` is exact; ``cards`` has a standard
    error below 1%.
    """
    sketches_df = summaries.activity_sketches(
        get_current_ledger(spark, data_dir, output_dir)
    )
    return summaries.estimate_active_cards(
        Warehouse(spark, output_dir).save("activity_sketches", sketches_df)
    )


@job
def approx_card_percentiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each card's median and upper spending percentiles, as an alternative to the three-sigma limit.

    One row per card with an accepted transaction. Each percentile is an observed amount for that card, with a rank
    error well below 0.5%.
    """
    return limits.compute_card_percentiles(
        get_current_ledger(spark, data_dir, output_dir)
    )


@job
def point_in_time_limits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconstruct the card's limit immediately before each historical transaction.

    One row per ledger row, with the number of prior accepted rows used to compute the limit. If there are none, the
    limit is null.
    """
    return card_history.compute_limit_history(
        get_current_ledger(spark, data_dir, output_dir)
    )


@job
def clipped_control_limits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute limits with iterative sigma clipping so that mislabelled outliers cannot inflate them.

    Amounts above the limit are dropped until none exceeds it. One row per card with an accepted transaction, over its
    full history: the final limit, the counts of retained and dropped amounts, and how many iterations dropped any.
    """
    return limits.compute_sigma_clipped_limits(
        get_current_ledger(spark, data_dir, output_dir)
    )


@job
def limit_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Evaluate a grid of window sizes and sigma multipliers for the control limit on held-out labelled history.

    One row per window size ``n`` and multiplier ``k``. Limits are fitted on the rows before ``test_from``, and the
    confusion matrix counts come from the remaining rows.
    """
    ledger_df = get_current_ledger(spark, data_dir, output_dir).select(
        "card_id", "ts", "amount", "status"
    )
    return limits.sweep_limit_parameters(
        scratch.materialize(ledger_df),
        test_from,
        lengths=(5, 10, 20, 50),
        sigmas=(1, 2, 3, 4),
    )


@job
def history_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the three rules against recorded labels to measure detected fraud, missed fraud and false declines.

    One row per label and combination of rule results. Each card's prior state is derived from the recorded labels,
    not the predictions.
    """
    return backtest(build_history_features(spark, data_dir, output_dir))


@job
def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly drift of streamed amounts from the history used to build the limits.

    One row per arrival week and historical decile. A week's ``psi_term`` values sum to its
    population stability index.
    """
    inputs = Inputs(spark, data_dir)
    messages_df = screening.deduplicate_messages(
        decode_valid_messages(inputs.records())
    )
    return limits.amount_drift(
        transactions.get_distinct_transaction_keys(inputs.history()), messages_df
    )
