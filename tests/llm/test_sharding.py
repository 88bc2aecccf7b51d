from collections import Counter

import pytest
import xxhash

from cardsieve.llm import queries
from cardsieve.llm.sharding import assign_shards, assign_slots, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    data_folder,
    documents,
    stated,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    ("shards", "slots"), [(1, 2), (7, 7), (10, 1009), (64, 65_537)]
)
def test_slots_are_balanced_across_shards(shards, slots):
    slot_counts = Counter(assign_slots(range(shards), slots))
    assert (
        slot_counts.keys() == set(range(shards))
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_a_shard_reassigns_few_slots_from_other_shards():
    before = assign_slots(range(64), 65_537)
    after = assign_slots(set(range(64)) - {17}, 65_537)
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [(3, 1001), (0, 7), (8, 7), (1, 1), (3, 2**31 - 1)]
)
def test_invalid_shard_or_slot_count_raises(shards, slots):
    with pytest.raises(ValueError):
        assign_slots(range(shards), slots)


def test_query_assigns_shards_by_broadcast_join_without_shuffle_or_python(spark):
    sharded_df = queries.document_shards(spark, data_folder())
    lookup_table = assign_slots(range(64), 65_537)
    ids = sorted(
        row["doc_id"] for row in stated("SELECT doc_id FROM documents", data_folder())
    )
    hashes = [
        int.from_bytes(xxhash.xxh64_digest(n.to_bytes(8, "little"), 42), signed=True)
        for n in ids
    ]
    assert sorted(sharded_df.select("doc_id", "shard").collect()) == [
        (n, lookup_table[h % 65_537]) for n, h in zip(ids, hashes)
    ]
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not any(
        name in plan for name in ("hashpartitioning", "Python", "RDD")
    )


def test_shards_and_writes_all_edge_case_rows(spark, tmp_path):
    docs = with_clashing_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x")] * 2)
    )
    sharded_df = assign_shards(
        docs.selectExpr("*", "'old' AS shard"), [3, 8], slots=101
    )
    assert sharded_df.dtypes == [*docs.dtypes, ("shard", "int")]
    write_shards(sharded_df, str(tmp_path / "shards"))
    row_counts = Counter(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard").collect()
    )
    assert list(row_counts.values()) == [2] * 7 and {
        shard for _, shard in row_counts
    } == {3, 8}
    assert assign_shards(documents(spark, [])).collect() == []
