from hashlib import sha256

import pytest
from pyspark.errors import PythonException

from cardsieve.llm import queries, statements
from cardsieve.llm.exact_dedup import find_exact_duplicates, tree_merge_digests
from cardsieve.operators.relational import BROADCAST_ROWS_SETTING, create_literal_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    data_folder,
    documents,
    stated,
    with_clashing_columns,
)

RECORD_SCHEMA = "digest binary, witness bigint, rank bigint"


@pytest.mark.parametrize(
    ("keep", "choose", "broadcast_rows"),
    [("smallest", min, "1000"), ("largest", max, "0")],
)
def test_groups_documents_with_identical_text(spark, keep, choose, broadcast_rows):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, broadcast_rows)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "x ",
        *["flood"] * 200,
        *(str(n % 150) for n in range(400)),
    ]
    rows = [*enumerate(texts), (-(2**63), "x"), (2**63 - 1, "x"), (12, "X")]
    expected = []
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        expected_row = {
            "doc_id": doc_id,
            "keep_id": choose(group),
            "group_size": len(group),
            "kept": doc_id == choose(group),
        }
        expected.append(
            expected_row | {"digest": sha256((text or "").encode()).digest()}
        )
    docs = with_clashing_columns(documents(session, [*rows, (None, "x")], 7))
    assert_same_rows(find_exact_duplicates(docs, keep, fan_in=2), expected)


@pytest.mark.parametrize(
    ("partitions", "fan_in", "rounds"), [(1, 2, 1), (9, 2, 4), (9, 3, 2), (10, 3, 3)]
)
def test_tree_merge_rounds_are_logarithmic_in_partition_count(
    spark, partitions, fan_in, rounds
):
    digests = [
        bytes([first]) + bytes(30) + bytes([last])
        for first in (0, 85, 86, 255)
        for last in (0, 1)
    ]
    records = create_literal_df(
        spark,
        RECORD_SCHEMA,
        [(digests[n % 8], 0, n) for n in range(80)] + [(b"1" * 32, 0, 0)],
    )
    merged_df = tree_merge_digests(records.repartition(partitions), fan_in)
    assert (
        merged_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("FlatMapGroupsInArrow")
        == rounds
    )
    assert sorted(merged_df.collect()) == [
        (digest, n, 10) for n, digest in enumerate(digests)
    ]


def test_digest_collision_raises(spark):
    with pytest.raises(PythonException, match="same SHA-256"):
        tree_merge_digests(
            create_literal_df(
                spark, RECORD_SCHEMA, [(b"1" * 32, 1, 1), (b"1" * 32, 2, 2)]
            ),
            2,
        ).collect()


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    assert_same_rows(
        queries.exact_copies(spark, data_folder()),
        stated(statements.EXACT_COPIES, data_folder()),
    )
