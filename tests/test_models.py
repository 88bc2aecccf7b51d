"""Tests for the ML models, evaluated on holdout data or against a reference implementation."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from cardsieve.models.segments import segment_cards
from cardsieve.plans import learning
from tests.by_hand import area_under_roc, parametrize_job, is_accepted
from tests.comparing import assert_same_rows, group_rows, select_columns, collect_rows
from tests.made_up import EdgeCaseTables, write_tables

TEST_SPLIT_START = datetime(2024, 5, 1)
TERMS = ("intercept", "amount", "score", "travel")
ROW_COLUMNS = ("card_id", "ts", "amount", "status")


def _feature_vector(row):
    travel_ratio = (1 + row["distance_km"]) / (1 + max(row["allowance_km"], 0))
    return [
        1,
        math.log((1 + abs(row["amount"])) / (1 + abs(row["limit"]))),
        row["score"] <= 200,
        math.log(travel_ratio),
    ]


def _fit_newton_weights(data):
    rows = [
        row
        for row in data.stated("rule_evidence")
        if None not in (row["limit"], row["distance_km"], row["score"])
    ]
    features = np.array([_feature_vector(row) for row in rows])
    labels = np.array([row["status"] == "FRAUD" for row in rows])
    penalty = np.diag([0.0, 1, 1, 1])
    weights = np.zeros(4)
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T @ (features * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + penalty @ weights
        )
    return weights, len(rows)


@parametrize_job("rule_weight_fit")
def test_rule_weights_minimise_regularised_loss(data, job):
    weights, row_count = _fit_newton_weights(data)
    expected = [
        {"term": term, "weight": float(weight), "training_rows": row_count}
        for term, weight in zip(TERMS, weights)
    ]
    assert_same_rows(data.result(job), expected, tolerance=1e-7)


@parametrize_job("stream_model_scoring", "awkward")
def test_stream_scoring_uses_saved_weights_and_preserves_verdicts(data, job):
    weights, _ = _fit_newton_weights(data)
    expected = [
        {**row, "probability": 1 / (1 + math.exp(-weights @ _feature_vector(row)))}
        for row in data.stated("verdicts")
    ]
    assert_same_rows(
        data.result(job),
        select_columns(expected, "seq", "card_id", "status", "probability"),
        tolerance=1e-7,
    )


@parametrize_job("transaction_anomaly_scores")
def test_every_row_gets_a_finite_anomaly_score(data, job):
    rows = data.result(job)
    assert_same_rows(
        select_columns(rows, *ROW_COLUMNS),
        select_columns(data.stated("ledger"), *ROW_COLUMNS),
    )
    assert all(math.isfinite(row["anomaly_score"]) for row in rows)


@parametrize_job("transaction_anomaly_scores", "sample")
def test_anomaly_scores_rank_fraud_above_genuine(data, job):
    assert area_under_roc(data.result(job), "anomaly_score") > 0.75


@parametrize_job("learned_spending_limits")
def test_every_card_with_training_rows_gets_a_positive_finite_limit(data, job):
    training_by_card = group_rows(
        (
            row
            for row in data.stated("ledger")
            if is_accepted(row) and row["ts"] < TEST_SPLIT_START
        ),
        "card_id",
    )
    expected = [
        {"card_id": card_id, "training_rows": len(rows)}
        for card_id, rows in training_by_card.items()
    ]
    assert_same_rows(
        select_columns(data.result(job), "card_id", "training_rows"), expected
    )
    assert all(0 < row["learned_limit"] < math.inf for row in data.result(job))


@parametrize_job("learned_spending_limits", "sample")
def test_learned_limits_meet_holdout_coverage_and_outperform_global_limit(data, job):
    limit_by_card = {row["card_id"]: row["learned_limit"] for row in data.result(job)}
    accepted_rows = list(filter(is_accepted, data.stated("ledger")))
    holdout_rows = [
        row
        for row in accepted_rows
        if row["ts"] >= TEST_SPLIT_START and row["card_id"] in limit_by_card
    ]
    amounts, card_limits = np.array(
        [(row["amount"], limit_by_card[row["card_id"]]) for row in holdout_rows]
    ).T
    global_limit = np.quantile(
        [row["amount"] for row in accepted_rows if row["ts"] < TEST_SPLIT_START], 0.95
    )

    def pinball_loss(limit):
        residuals = np.log1p(np.maximum(amounts, 0)) - np.log1p(limit)
        return np.mean(np.maximum(0.95 * residuals, -0.05 * residuals))

    assert 0.935 < np.mean(amounts < card_limits) < 0.965
    assert pinball_loss(card_limits) < 0.8 * pinball_loss(global_limit)


@parametrize_job("card_segments", "sample")
def test_segments_converge_to_compact_clusters(data, job):
    rows, expected = data.result(job), []
    for card_id, card_rows in group_rows(data.stated("ledger"), "card_id").items():
        log_amounts = np.log1p(np.abs([row["amount"] for row in card_rows]))
        card_stats = {
            "transactions": len(card_rows),
            "level": float(log_amounts.mean()),
            "spread": float(log_amounts.std()),
        }
        expected.append({"card_id": card_id, **card_stats})
    assert_same_rows(select_columns(rows, *expected[0]), expected)

    features = np.array(
        [(math.log(row["transactions"]), row["level"], row["spread"]) for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row["segment"] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) > 0.97
    assert (
        squared_distances[np.arange(len(rows)), segments].sum()
        < 0.5 * (features**2).sum()
    )


@pytest.mark.parametrize(
    "job",
    ["card_segments", "fraud_classifier", "learned_spending_limits", "rule_weight_fit"],
)
@pytest.mark.parametrize("data", ["empty"], indirect=True)
def test_training_on_empty_input_returns_no_rows(data, job):
    assert data.result(job) == []


def test_fewer_cards_than_segments(spark):
    cards_df, centroids_df = segment_cards(
        spark.sql("SELECT '1' AS card_id, 0D AS amount")
    )
    assert cards_df.collect() == [("1", 1, 0.0, 0.0, 0)]
    assert centroids_df.count() == 3


def test_classifier_is_accurate_on_holdout_and_saved_with_metrics(sample, warehouse):
    predictions = collect_rows(
        learning.fraud_classifier(warehouse.spark, sample.folder, warehouse.location)
    )
    holdout_rows = [
        row
        for row in sample.stated("ledger")
        if row["ts"] >= TEST_SPLIT_START and row["status"] in ("GENUINE", "FRAUD")
    ]
    assert_same_rows(
        select_columns(predictions, *ROW_COLUMNS),
        select_columns(holdout_rows, *ROW_COLUMNS),
    )
    fraud_rate = np.mean([row["status"] == "FRAUD" for row in predictions])
    assert area_under_roc(predictions, "probability") > 0.8
    assert 0.6 < np.mean([row["probability"] for row in predictions]) / fraud_rate < 1.6

    metrics = (
        warehouse.table(
            "models/classifier_quality", "model string, area_under_roc double"
        )
        .read()
        .first()
    )
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(predictions, "probability"), abs=1e-3
    )
    assert PipelineModel.load(
        warehouse.path(f"models/classifiers/{metrics.model}")
    ).stages


def test_classifier_has_no_leakage_from_future_labels_or_transactions(
    awkward, tmp_path
):
    def flip_may_label(row):
        is_in_may = (row[5] or "")[3:10] == "05-2024"
        is_unique = (
            sum(other[0] == row[0] and other[5] == row[5] for other in history) == 1
        )
        return (
            (*row[:6], "FRAUD")
            if is_in_may and is_unique and row[6] == "GENUINE"
            else row
        )

    tables = EdgeCaseTables().tables()
    history = tables.pop("card_transactions")
    modified_history = [
        flip_may_label(row) for row in history if (row[5] or "")[3:10] != "06-2024"
    ]
    baseline_run = awkward.start("fraud_classifier")
    data_dir = write_tables(tmp_path, card_transactions=modified_history, **tables)
    actual = collect_rows(learning.fraud_classifier(awkward.session(), str(data_dir)))
    expected = [row for row in baseline_run.result() if row["ts"].month == 5]
    columns = ("card_id", "ts", "amount", "probability")
    assert expected
    assert_same_rows(
        select_columns(actual, *columns),
        select_columns(expected, *columns),
        tolerance=1e-6,
    )
