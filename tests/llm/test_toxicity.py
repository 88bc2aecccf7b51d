import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.llm import queries, text_cnn, toxicity
from cardsieve.llm.text_cnn import TrainingConfig
from cardsieve.llm.toxicity import ToxicityFilter
from cardsieve.operators.relational import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    data_folder,
    documents,
    generate_text,
    stated,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# A made-up word used as the toxic token.
INSULT = "grumblewort"


def example(number: int) -> str:
    return f"{generate_text(number, 20, 300)} {INSULT * (number % 4 == 0)} {generate_text(-number, 20, 300)}"


@pytest.fixture(scope="module")
def model():
    return text_cnn.fit(
        pa.array(map(example, range(200))),
        np.arange(200) % 4 == 0,
        TrainingConfig(steps=150),
    )


def test_detects_toxic_word_at_any_position_in_long_text(model):
    filler = generate_text(1, 30_000, 300).split()
    positions = (0, 8189, 8190, 8191, 8192, len(filler))
    texts = [
        " ".join([*filler[:pos], f"“{INSULT.upper()}”!", *filler[pos:]])
        for pos in positions
    ]
    assert (
        model.score(pa.array(texts)).min()
        > 0.5
        > model.score(pa.array([" ".join(filler), *EDGE_CASE_TEXTS])).max()
    )


def test_batch_scores_match_individual_scores(model):
    texts = [
        INSULT,
        None,
        example(1),
        "",
        example(4),
        generate_text(2, 9000, 300),
        INSULT,
    ]
    individual_scores = [
        model.score(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert model.score(pa.array(texts)) == pytest.approx(individual_scores, abs=1e-6)


def test_wide_kernels_learn_toxic_phrase_of_benign_words():
    def make_text(number: int) -> str:
        middle = ("sour grape", f"grape {generate_text(number, 4, 30)} sour", "", "")[
            number % 4
        ]
        return (
            f"{generate_text(number, 6, 30)} {middle} {generate_text(-number, 6, 30)}"
        )

    classifier = text_cnn.fit(
        pa.array(map(make_text, range(800))),
        np.arange(800) % 4 == 0,
        TrainingConfig(steps=400),
    )
    held_out_ids = np.arange(1000, 1200)
    assert (
        np.mean(
            (classifier.score(pa.array(map(make_text, held_out_ids.tolist()))) >= 0.5)
            == (held_out_ids % 4 == 0)
        )
        > 0.97
    )


def test_k_max_pooling_distinguishes_repeated_word_from_single_occurrence():
    def make_text(number: int) -> str:
        occurrences = (3, 1, 0, 0)[number % 4]
        return " ".join(
            f"{generate_text(3 * number + part, 6, 30)} {INSULT * (part < occurrences)}"
            for part in range(4)
        )

    def evaluate_accuracy(top_k: int) -> float:
        classifier = text_cnn.fit(
            pa.array(map(make_text, range(400))),
            np.arange(400) % 4 == 0,
            TrainingConfig(maxima=top_k),
        )
        held_out_ids = np.arange(1000, 1200)
        return np.mean(
            (classifier.score(pa.array(map(make_text, held_out_ids.tolist()))) >= 0.5)
            == (held_out_ids % 4 == 0)
        )

    assert evaluate_accuracy(3) > 0.97 and evaluate_accuracy(1) < 0.9


def test_scores_match_reference_convolution_regardless_of_block_size(
    model, monkeypatch
):
    def compute_reference_score(text: str | None) -> float:
        hashes, _ = text_cnn._extract_features(
            pa.array([text], pa.string()), model.stems
        )
        width = len(model.kernels)
        top_k = model.weights.shape[1]
        vectors = np.pad(
            model.embeddings[model._rows(hashes)].sum(axis=0),
            [(width + top_k, width), (0, 0)],
        )
        activations = [
            np.tensordot(vectors[start : start + width], model.kernels)
            for start in range(len(vectors) - width)
        ]
        pooled = np.sort(activations, axis=0)[::-1][:top_k]
        return 1 / (1 + np.exp(-(pooled.T * model.weights).sum() - model.bias[0]))

    texts = [
        INSULT,
        None,
        f"{example(4)} {example(8)}",
        "",
        example(1),
        f"{INSULT} " * 9,
        generate_text(2, 300, 300),
    ]
    for block_words in (1, 7, 1000):
        monkeypatch.setattr(text_cnn, "_BLOCK_WORDS", block_words)
        assert model.score(pa.array(texts)) == pytest.approx(
            list(map(compute_reference_score, texts)), abs=1e-6
        )


def test_query_is_accurate_on_held_out_set_without_label_leakage(spark, tmp_path):
    folder = data_folder("sf0.1")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label_expr = f"if({queries.IS_HELD_OUT}, 1 - toxic, toxic) AS toxic"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scored = collect_by_id(queries.toxicity_scores(spark, folder))
    rescored = collect_by_id(queries.toxicity_scores(spark, str(tmp_path)))
    assert all(
        row["score"] == pytest.approx(rescored[doc_id]["score"], abs=1e-6)
        for doc_id, row in scored.items()
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )

    held_out = [
        row
        for row in stated("FROM labels", folder)
        if scored[row["doc_id"]]["held_out"]
    ]
    positive_rates = [
        np.mean(
            [
                scored[row["doc_id"]]["predicted"]
                for row in held_out
                if row["toxic"] == y
            ]
        )
        for y in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.8


def test_calibrates_threshold_per_language(spark):
    class PassthroughModel:
        def score(self, texts):
            return texts.cast(pa.float64()).to_numpy()

    cases = [
        ("0.62", "high", 0),
        ("0.9", "high", 1),
        ("0.1", None, 0),
        ("0.32", None, 1),
    ] * 20 + [("0.8", "few", 0)]
    docs = documents(
        spark,
        [
            (n, text, lang)
            for n, (text, lang, _) in enumerate([*cases, ("0.5", "new", 0)])
        ],
    )
    labels = create_literal_df(
        spark, LABEL_SCHEMA, [(n, label) for n, (*_, label) in enumerate(cases)]
    )
    predictions = collect_by_id(
        ToxicityFilter(
            PassthroughModel(), toxicity.calibrate(PassthroughModel(), docs, labels)
        ).judge(docs)
    )
    assert [predictions[n]["threshold"] for n in (0, 2, 80, 81)] == [
        0.65,
        0.3,
        0.5,
        0.5,
    ]
    assert [predictions[n]["rejected"] for n in (0, 1, 2, 3, 81)] == [
        False,
        True,
        False,
        True,
        True,
    ]


def test_training_sample_respects_example_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        text_cnn, "fit", lambda texts, labels, training: texts.to_pylist()
    )
    docs = documents(
        spark, [(0, "z" * 500), *((n, "ten bytes.") for n in range(1, 50))]
    )
    labels = create_literal_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(50)])
    assert len(toxicity.train(docs, labels, max_examples=7)) == 7
    assert toxicity.train(docs, labels, max_bytes=105) == ["ten bytes."] * 10


def test_filters_edge_case_rows_independently_and_preserves_schema(spark):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS, 1000), (None, "bake"), (1, example(1))]
    docs = with_clashing_columns(
        documents(
            spark, [*((n, example(n)) for n in range(120)), *clean_rows, (None, INSULT)]
        )
    )
    labels = create_literal_df(
        spark,
        LABEL_SCHEMA,
        [*((n, int(n % 4 == 0)) for n in range(120)), (0, 0), (None, 1), (1000, None)],
    )
    clean_df = ToxicityFilter.fit(docs, labels).keep_clean(docs)
    assert clean_df.dtypes == docs.dtypes
    assert len(texts := [row.text or "" for row in clean_df.collect()]) == 90 + len(
        clean_rows
    )
    assert not any(INSULT in text for text in texts)


def test_rejects_nothing_without_training_labels(spark):
    docs = documents(spark, [(1, INSULT)])
    untrained_filter = ToxicityFilter.fit(
        docs, create_literal_df(spark, LABEL_SCHEMA, [])
    )
    assert untrained_filter.keep_clean(docs).count() == 1
    assert untrained_filter.judge(documents(spark, [])).collect() == []


def test_peak_training_memory_per_word_is_bounded():
    texts = pa.array(
        [
            " ".join(f"w{word}" for word in range(number, number + 2000))
            for number in range(1200)
        ]
    )
    tracemalloc.start()
    try:
        text_cnn.fit(texts, np.arange(len(texts)) % 2, TrainingConfig(steps=2))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 * 2000 * len(texts)
