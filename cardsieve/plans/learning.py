"""Jobs that train models on the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsieve.models import (
    anomalies,
    classifier,
    rule_weights,
    segments,
    spending_limits,
)
from cardsieve.plans.ledger import get_current_ledger
from cardsieve.plans.registry import job
from cardsieve.plans.reports import TEST_FROM, build_history_features
from cardsieve.sources.inputs import Inputs
from cardsieve.storage.warehouse import Warehouse


@job
def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train a fraud classifier on labelled history as a challenger to the rules, and evaluate it on later months.

    One row per labelled ledger row on or after ``test_from``. No future label or transaction leaks into a predicted
    probability. The model and its evaluation metrics are saved under ``models/``.
    """
    inputs = Inputs(spark, data_dir)
    ledger = get_current_ledger(spark, data_dir, output_dir)
    examples = classifier.build_examples(
        ledger, inputs.members(), inputs.scores(), inputs.postcodes()
    )
    return classifier.train_and_test(examples, test_from, Warehouse(spark, output_dir))


@job
def rule_weight_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit weights on labelled history to combine the three screening rules into a risk score.

    One row per logistic regression term: intercept, amount, score and travel. The result is empty unless both classes
    are present. The weights are saved for scoring the stream.
    """
    weights = rule_weights.fit(build_history_features(spark, data_dir, output_dir))
    return rule_weights.save(Warehouse(spark, output_dir), weights)


@job
def learned_spending_limits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Fit a per-card spending limit that covers 95% of genuine purchases, even for cards with little history.

    One row per card with accepted transactions before ``test_from``. Only those transactions are used for training.
    """
    limits = spending_limits.fit_limits(
        get_current_ledger(spark, data_dir, output_dir), before=test_from
    )
    return Warehouse(spark, output_dir).save("learned_spending_limits", limits)


@job
def transaction_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction relative to its card, to detect unlabelled fraud.

    One row per ledger row; a higher score is more anomalous. ``status`` is passed through only so that the scores can
    be evaluated.
    """
    return anomalies.compute_anomaly_scores(
        get_current_ledger(spark, data_dir, output_dir),
        Inputs(spark, data_dir).postcodes(),
    )


@job
def card_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster cards into five segments by spending behaviour, so that thresholds can be tuned per segment.

    One row per card, with its transaction count and the mean and spread of its log amounts. Centroids and
    scaling parameters are saved under ``models/``.
    """
    segmented_cards, centroids = segments.segment_cards(
        get_current_ledger(spark, data_dir, output_dir)
    )
    Warehouse(spark, output_dir).save("models/segment_centres", centroids)
    return segmented_cards
