"""Unsupervised anomaly scoring of transactions against each card's history.

Each signal increases with a transaction's deviation from its card's baseline. Signals are converted to surprisals,
the negative log of their empirical tail probability over the ledger, and the anomaly score is
the sum of the surprisals (Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative
Distribution Functions", 2022).
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.functions.numbers import double
from cardsieve.models.features import log_distance_from, with_card_history_features
from cardsieve.operators.relational import attach
from cardsieve.storage import scratch

_OUTPUT_COLUMNS = ("card_id", "ts", "amount", "status")
_BINS = 128
_BINS_PER_UNIT = 8

_SIGNALS = {
    "odd_amount": "abs(level - usual_level) / usual_spread",
    "far_from_home": log_distance_from("home_x", "home_y", "home_z"),
    "sudden": "log1p(usual_idle / (1 + idle_seconds))",
    "quiet_terminal": "16 / (1 + ln(terminal_rows))",
}


def compute_anomaly_scores(ledger: DataFrame, postcodes: DataFrame) -> DataFrame:
    features_df = with_card_history_features(ledger, postcodes)
    card_baselines_df = features_df.groupBy("card_id").agg(
        *exprs(
            "avg(level) AS usual_level",
            "sqrt((var_pop(level) * count(*) + 1) / (count(*) + 2)) AS usual_spread",
            "(max(second) - min(second)) / count(*) AS usual_idle",
            *(f"sum({axis}) AS home_{axis}" for axis in "xyz"),
        )
    )
    terminal_counts_df = features_df.groupBy("pos_id").agg(
        *exprs("count(*) AS terminal_rows")
    )
    bin_exprs = (
        f"int(least(floor(coalesce({signal}, 0) * {_BINS_PER_UNIT}), {_BINS - 1})) AS {name}"
        for name, signal in _SIGNALS.items()
    )
    enriched_df = attach(
        attach(features_df, card_baselines_df, "card_id"), terminal_counts_df, "pos_id"
    )
    binned_df = scratch.materialize(
        enriched_df.selectExpr(*_OUTPUT_COLUMNS, *bin_exprs, "int(hour) AS hour")
    )
    surprisal_exprs = (
        f"array({', '.join(map(double, surprisals))})[{name}]"
        for name, surprisals in _fit_bin_surprisals(binned_df).items()
    )
    return binned_df.selectExpr(
        *_OUTPUT_COLUMNS, f"{' + '.join(surprisal_exprs) or '0D'} AS anomaly_score"
    )


def _fit_bin_surprisals(binned_df: DataFrame) -> dict[str, np.ndarray]:
    """Estimate each signal's per-bin surprisal from a fixed-size histogram."""
    signal_names = [*_SIGNALS, "hour"]
    histograms = defaultdict(lambda: np.full(_BINS, 1 / _BINS))
    for signal, bin_index, row_count in (
        binned_df.unpivot([], signal_names, "signal", "bin")
        .groupBy("signal", "bin")
        .count()
        .collect()
    ):
        histograms[signal][bin_index] += row_count
    surprisals = {}
    for name, counts in sorted(histograms.items()):
        # Hour of day is not ordinal, so rank it by frequency: rarer hours are more anomalous.
        rank_keys = -counts if name == "hour" else np.arange(_BINS)
        surprisals[name] = -np.log(
            [counts[rank_keys >= key].sum() / counts.sum() for key in rank_keys]
        )
    return surprisals
