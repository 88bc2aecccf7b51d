"""Toxicity scoring with a convolutional classifier, and document filtering with per-language thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions import exprs
from cardsieve.llm import corpus, text_cnn
from cardsieve.llm.text_cnn import TextCNN, TrainingConfig
from cardsieve.operators.relational import first_row_per_key, create_literal_df

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 20
# Hash the language to get a fixed-size, null-safe join key.
_LANGUAGE = "xxhash64(string(lang)) AS language"


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 20_000_000,
    config: TrainingConfig = TrainingConfig(),
) -> TextCNN:
    """Fit the classifier on a bounded, deterministic sample of the labelled documents, without truncating texts.

    Args:
        labels: ``doc_id`` and ``toxic``. Null labels and ids are ignored; conflicting labels resolve to toxic.
        max_examples, max_bytes: limits on the sample's document count and total text size in bytes.
    """
    spark = docs.sparkSession
    sampled_labels = (
        _deduplicate_labels(labels)
        .orderBy(F.xxhash64("doc_id", F.lit(config.seed)), "doc_id")
        .limit(max_examples)
    )
    sizes = (
        corpus.select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
    )
    sizes = sizes.agg(
        *exprs(
            "max(octet_length(text)) AS bytes",
            f"xxhash64(doc_id, {config.seed}) AS turn",
        )
    )
    selected, remaining_bytes = [], max_bytes
    for row in sorted(sizes.collect(), key=lambda row: row["turn"]):
        if row["bytes"] <= remaining_bytes:
            selected.append((row["doc_id"], row["toxic"]))
            remaining_bytes -= row["bytes"]

    sample = corpus.select_texts(docs).join(
        F.broadcast(create_literal_df(spark, "doc_id bigint, toxic int", selected)),
        "doc_id",
    )
    sample = (
        sample.groupBy("doc_id", "toxic")
        .agg(*exprs("max(text) AS text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return text_cnn.fit(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy().astype(np.int64),
        config,
    )


def calibrate(
    model: TextCNN, docs: DataFrame, labels: DataFrame, regularization: float = 20.0
) -> DataFrame:
    """Return the ``threshold`` for each ``language``, in steps of 0.05, that minimizes classification errors.

    Errors are counted over all labelled documents, using a histogram of their scores.

    Args:
        regularization: the penalty, in errors, per unit of distance from the default threshold. This keeps languages
            with few labels at 0.5.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text", _LANGUAGE
    )
    labelled = corpus.join_with_adaptive_broadcast(
        texts, _deduplicate_labels(labels), "doc_id", "inner"
    )
    histogram = labelled.groupBy(
        "language",
        "toxic",
        F.floor(_score_column(model) * _THRESHOLD_STEPS).alias("step"),
    ).count()
    candidates = histogram.selectExpr(
        "*", f"explode(sequence(1, {_THRESHOLD_STEPS - 1})) AS cut"
    )
    errors = candidates.groupBy(
        "language", *exprs(f"cut / {_THRESHOLD_STEPS} AS threshold")
    ).agg(*exprs("sum(if(int(step >= cut) <> toxic, count, 0)) AS errors"))
    cost = f"errors + {regularization}D * abs(threshold - {DEFAULT_THRESHOLD}D)"
    return first_row_per_key(errors, ["language"], f"{cost}, threshold DESC").select(
        "language", "threshold"
    )


@dataclass(frozen=True)
class ToxicityFilter:
    """A toxicity classifier with per-language thresholds.

    Rows are scored independently, so duplicate rows and rows with a null id get no special handling. Scores depend
    only on the text, and null text is treated as empty. A null ``lang`` is treated as a separate language. Languages
    with no labels use the default threshold of 0.5.
    """

    model: TextCNN
    thresholds: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame) -> "ToxicityFilter":
        """Train the model and calibrate its thresholds. If there are no toxic labels, the filter rejects nothing."""
        model = train(docs, labels)
        # Arrow would otherwise keep the sample's memory for the rest of the application.
        pa.default_memory_pool().release_unused()
        return cls(model, calibrate(model, docs, labels))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (0 to 1), language ``threshold`` and ``rejected`` flag."""
        return self._judged(docs).selectExpr(
            "bigint(row.doc_id) AS doc_id", "score", "threshold", "rejected"
        )

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Return the rows that are not rejected, preserving all columns."""
        return self._judged(docs).where("NOT rejected").select("row.*")

    def _judged(self, docs: DataFrame) -> DataFrame:
        scored = docs.select(
            *exprs("struct(*) AS row", _LANGUAGE),
            _score_column(self.model).alias("score"),
        )
        threshold = f"coalesce(threshold, {DEFAULT_THRESHOLD}D)"
        return corpus.join_with_adaptive_broadcast(
            scored, self.thresholds, "language", "left"
        ).selectExpr(
            "row",
            "score",
            f"{threshold} AS threshold",
            f"score >= {threshold} AS rejected",
        )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(int(toxic) > 0) AS toxic"
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(*exprs("max(toxic) AS toxic"))


def _score_column(model: TextCNN) -> Column:
    @F.arrow_udf("double")
    def toxicity_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return toxicity_score(F.col("text").cast("string"))
