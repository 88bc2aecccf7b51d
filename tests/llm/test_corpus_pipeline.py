from collections import Counter

import pytest

import corpus_pipeline
from cardsieve.operators.relational import create_literal_df
from cardsieve.storage import scratch
from tests.llm.corpora import documents, generate_text, split, with_clashing_columns

# A synthetic toxic word and a synthetic benchmark question.
INSULT = "grumblewort"
QUESTION = generate_text(-1, 25)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (
            n,
            f"{generate_text(n + 2, 80, 400)} {INSULT * (n % 4 == 0)}",
            "en",
            "abc"[n % 3],
        )
        for n in range(120)
    ]
    long_text = generate_text(500, 30_000, 400)
    rows += [
        (200, long_text, None, None),
        (201, f"{long_text} bake", "en", "a"),
        (202, rows[1][1], "de", "b"),
        rows[2],
    ]
    rows += [
        (203, f"{generate_text(501, 50, 400)} {QUESTION}", "en", "a"),
        (204, None),
        (205, ""),
        (None, "bake limo"),
    ]
    tables = {
        "documents": with_clashing_columns(documents(spark, rows)),
        "labels": create_literal_df(
            spark,
            "doc_id bigint, toxic int",
            [(n, int(n % 4 == 0)) for n in range(100)],
        ),
        "benchmark": create_literal_df(
            spark, "item_id bigint, text string", [(1, QUESTION)]
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_transforms_input_and_run_matches_chained_stages(spark, folder):
    docs = input_docs = spark.read.parquet(f"{folder}/documents.parquet")
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in corpus_pipeline.STAGES:
        docs = scratch.materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes + [("shard", "int")] * (
            name == "sharding"
        )
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    assert id_counts[0] - id_counts[1] == Counter(range(0, 120, 4))
    assert id_counts[1] - id_counts[2] == Counter([2, 201, 202, 205])
    assert id_counts[2] - id_counts[3] == Counter([203])
    assert id_counts[4] == id_counts[5] and id_counts[4].keys() == id_counts[
        3
    ].keys() - {None, 204}
    assert sum(len(split(row.text)) for row in docs.collect()) == 1.5 * (
        90 * 80 + 30_000
    )
    result = corpus_pipeline.run(spark, folder)
    assert Counter(result.drop("tags").collect()) == Counter(
        docs.drop("tags").collect()
    )


def test_all_stages_handle_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).collect() == []
