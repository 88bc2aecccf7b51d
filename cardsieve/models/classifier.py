"""Fraud classifier trained on labelled transaction history."""

import logging
from datetime import date
from uuid import uuid4

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from cardsieve.functions import exprs, rules
from cardsieve.functions.times import start_of_day
from cardsieve.models.features import log_distance_from, with_card_history_features
from cardsieve.operators.dimensions import get_min_scores
from cardsieve.operators.relational import attach
from cardsieve.policy import DEFAULT_POLICY
from cardsieve.storage import scratch
from cardsieve.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_OUTPUT_COLUMNS = ("card_id", "ts", "amount", "status")
_EVALUATION_BINS = 10_000

# Hinge features let the linear model fit piecewise-linear effects. Null features are imputed as 0.
_FEATURES = {
    "size": "least(level, 10)",
    "tiny": "int(amount > 0 AND amount <= 2)",
    "refund": "int(amount < 0)",
    "above_usual": "least(greatest(deviation, 0), 4)",
    "far_above_usual": "least(greatest(deviation / past_spread - 2, 0), 6)",
    "far_below_usual": "least(greatest(-deviation - 1, 0), 4)",
    "after_unusual": "least(greatest(abs(previous.level - past_levels / past_rows), 0), 4)",
    "experience": "log1p(past_rows)",
    "very_busy": "greatest(log1p(past_rows) - 5, 0)",
    "within_hours": "greatest(9 - log1p(idle_seconds), 0)",
    "within_minutes": "greatest(6 - log1p(idle_seconds), 0)",
    "same_terminal": "int(pos_id = previous.pos_id)",
    "speed": "log1p(3600 * step_km / (1 + idle_seconds))",
    "away_from_home": f"greatest({log_distance_from('past_x', 'past_y', 'past_z')} - 5, 0)",
    "night": "int(hour < 6)",
    "score_level": "(least(greatest(coalesce(score, 500), 0), 1000) - 500) / 100",
    "low_score": f"int(NOT {rules.score_ok('score', DEFAULT_POLICY)})",
}


def build_examples(
    ledger: DataFrame, members: DataFrame, scores: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Return the labelled ledger rows with their label and feature columns."""
    scores_by_card = attach(members, get_min_scores(scores), "member_id").groupBy(
        "card_id"
    )
    features_df = attach(
        with_card_history_features(ledger, postcodes),
        scores_by_card.agg(*exprs("min(score) AS score")),
        "card_id",
    )
    return (
        features_df.where(rules.IS_LABELLED)
        .selectExpr(
            "*",
            "level - past_levels / past_rows AS deviation",
            "sqrt((abs(past_squares - past_levels * past_levels / past_rows) + 1) / (past_rows + 2)) AS past_spread",
        )
        .selectExpr(
            *_OUTPUT_COLUMNS,
            f"double({rules.IS_FRAUD}) AS label",
            *(
                f"double(coalesce({expr}, 0)) AS {name}"
                for name, expr in _FEATURES.items()
            ),
        )
    )


def evaluate_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return a single row with the ROC AUC, computed from binned probabilities, and calibration metrics."""
    bins_df = predictions_df.groupBy(
        *exprs(f"floor(sqrt(probability) * {_EVALUATION_BINS}) AS bin")
    ).agg(
        *exprs(
            f"double(count_if({rules.IS_FRAUD})) AS fraud",
            f"double(count_if({rules.IS_GENUINE})) AS genuine",
            "sum(probability) AS expected",
        )
    )
    concordant_pairs = """aggregate(
        sort_array(collect_list(struct(bin, fraud, genuine))),
        struct(0D AS below, 0D AS pairs),
        (sum, bin) -> struct(sum.below + bin.genuine AS below,
                             sum.pairs + bin.fraud * (sum.below + bin.genuine / 2) AS pairs)).pairs"""
    return bins_df.selectExpr(
        "bigint(sum(fraud + genuine)) AS test_rows",
        f"try_divide({concordant_pairs}, sum(fraud) * sum(genuine)) AS area_under_roc",
        "sum(fraud) / sum(fraud + genuine) AS fraud_share",
        "sum(expected) / sum(fraud + genuine) AS mean_probability",
    )


def train_and_test(
    examples_df: DataFrame, test_start_date: date, warehouse: Warehouse
) -> DataFrame:
    """Train on the ``build_examples`` rows before ``test_start_date`` and predict on those from that date onward.

    Saves the model, the predictions and an evaluation report that records the model's directory name.
    """
    is_training = f"ts < {start_of_day(test_start_date)}"
    examples_df, counts = scratch.materialize_with_metrics(
        examples_df, f"count_if({is_training}) AS training"
    )
    test_df = examples_df.where(f"NOT {is_training}")
    if not counts["training"]:
        log.warning(
            "no labelled rows before %s: every probability is one half", test_start_date
        )
        return test_df.selectExpr(*_OUTPUT_COLUMNS, "0.5D AS probability")

    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    regression = LogisticRegression(regParam=1 / counts["training"])
    model = Pipeline(stages=[assembler, regression]).fit(examples_df.where(is_training))
    model_id = uuid4().hex
    model.save(warehouse.path(f"models/classifiers/{model_id}"))

    predictions_df = model.transform(test_df).select(
        *_OUTPUT_COLUMNS, vector_to_array("probability")[1].alias("probability")
    )
    predictions_df = warehouse.save("classifier_predictions", predictions_df)
    report_df = warehouse.save(
        "models/classifier_quality",
        evaluate_predictions(predictions_df).selectExpr(f"'{model_id}' AS model", "*"),
    )
    log.info(
        "classifier quality from %s on: %s", test_start_date, report_df.first().asDict()
    )
    return predictions_df
