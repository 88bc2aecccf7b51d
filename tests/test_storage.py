import tempfile
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cardsieve import schemas
from cardsieve.operators.relational import create_literal_df
from cardsieve.operators.transactions import filter_valid_postings
from cardsieve.plans.ledger import load_history
from cardsieve.storage import buckets, files, retention, scratch
from cardsieve.storage.buckets import KeyFilter
from cardsieve.storage.tables import Table
from cardsieve.storage.warehouse import Warehouse

SCHEMA = "k string, v int"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, SCHEMA, rows)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_unwritten_table_is_empty(warehouse):
    assert collect_sorted(warehouse.table("t", SCHEMA).read()) == []
    assert collect_sorted(warehouse.keyed_table("t", SCHEMA, "k").read()) == []


def test_labelled_write_is_idempotent_and_retry_reads_same_snapshot(warehouse, pairs):
    warehouse.table("t", SCHEMA).append(pairs(("a", 1)), "batch-0")
    warehouse.table("t", SCHEMA).append(pairs(("b", 2)), "batch-1")
    table = warehouse.table("t", SCHEMA)
    table.append(pairs(("b", 3)), "batch-1")
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted(table.read(before="batch-1")) == [("a", 1)]
    assert collect_sorted(table.written_by("batch-1")) == [("b", 2)]


def test_readers_see_previous_snapshot_until_replace_commits(
    warehouse, pairs, monkeypatch
):
    table = warehouse.table("t", SCHEMA)
    table.replace(pairs(("a", 1)))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.replace(
            pairs(("b", 2)).union(
                warehouse.spark.range(1).selectExpr("'c'", "int(1 / id)")
            ),
            "new",
        )
    with monkeypatch.context() as patch:
        patch.setattr(files, "move", lambda *_: None)
        warehouse.table("t", SCHEMA).replace(pairs(("x", 0)), "new")
    assert collect_sorted(warehouse.table("t", SCHEMA).read()) == [("a", 1)]

    warehouse.table("t", SCHEMA).replace(pairs(("b", 2)), "new")
    assert collect_sorted(warehouse.table("t", SCHEMA).read()) == [("b", 2)]
    assert collect_sorted(snapshot_df) == [("a", 1)]


@pytest.mark.parametrize("merge_every", [1, 32])
def test_upserts_and_deletes_are_last_write_wins(
    warehouse, pairs, monkeypatch, merge_every
):
    monkeypatch.setattr(Table, "MERGE_EVERY", merge_every)
    table = warehouse.keyed_table("t", SCHEMA, "k")
    table.upsert(pairs(("a", 1), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(pairs(("a", 2), (None, 2)), delete=pairs(("b", 0), ("c", 0)))
    table.upsert(pairs(("a", 3), ("c", 3)), "last")
    reopened_table = warehouse.keyed_table("t", SCHEMA, "k")
    assert collect_sorted(reopened_table.read()) == [("a", 3), ("c", 3), (None, 2)]
    assert collect_sorted(reopened_table.read(before="last")) == [("a", 2), (None, 2)]


def test_append_compaction_preserves_rows_versions_and_labels(
    warehouse, pairs, monkeypatch
):
    monkeypatch.setattr(Table, "MERGE_EVERY", 3)
    for batch_id in range(14):
        warehouse.table("t", SCHEMA).append(pairs(("k", batch_id)), f"batch-{batch_id}")
    table = warehouse.table("t", SCHEMA)
    table.append(pairs(("k", 2)), "batch-2")
    assert sorted(table.written_since(0).select("v", "_version").collect()) == [
        (n, n + 1) for n in range(14)
    ]
    assert collect_sorted(table.written_by("batch-2")) == [("k", 2)]
    assert (
        table.read(before="batch-13").count() == 13
        and table.written_since(10).count() == 4
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4


def test_part_count_stays_bounded_over_many_batches_and_retry_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def write_with_pyarrow(df, folder, *_):
        arrow_table = pa.Table.from_pylist(
            [row.asDict() for row in df.collect()], arrow_schema
        )
        pq.write_to_dataset(arrow_table, urlparse(folder).path)

    arrow_schema = pa.schema(
        {
            "k": pa.string(),
            "v": pa.int32(),
            "_deleted": pa.bool_(),
            "_version": pa.int64(),
        }
    )
    monkeypatch.setattr(buckets, "write", write_with_pyarrow)
    session = spark.newSession()
    session.conf.set(retention.RETAIN_SETTING, "0")
    warehouse = Warehouse(session, str(tmp_path))
    table = warehouse.keyed_table("t", SCHEMA, "k")
    for batch_id in range(200):
        table.upsert(
            session.sql(f"SELECT '{batch_id % 3}' AS k, {batch_id} AS v"),
            f"batch-{batch_id}",
        )
    reopened_table = warehouse.keyed_table("t", SCHEMA, "k")
    reopened_table.upsert(session.sql("SELECT '1' AS k, -1 AS v"), "batch-199")
    assert collect_sorted(reopened_table.read()) == [("0", 198), ("1", 199), ("2", 197)]
    assert (
        len(list(tmp_path.glob("t/0*")))
        == len(reopened_table.parts)
        <= Table.MERGE_EVERY
    )
    assert len(list(tmp_path.glob("t/commits/0*"))) == Table.MERGE_EVERY


def test_parts_from_previous_run_are_reported_but_not_deleted(warehouse, pairs):
    table = warehouse.table("t", SCHEMA)
    table.replace(pairs(("a", 1)))
    previous_part_path = table.folder_of(*table.parts)
    retention._tracked_paths.pop(table.location)
    table.replace(pairs(("b", 2)))
    table.replace(pairs(("c", 3)))
    assert table.free() == [previous_part_path]


@pytest.mark.parametrize("listed", [1, 100])
def test_key_filter_prunes_buckets_and_small_writes_do_not_rewrite_base(
    spark, tmp_path, monkeypatch, listed
):
    monkeypatch.setattr(buckets, "MAX_LISTED_KEYS", listed)
    session = spark.newSession()
    special_char_key = "it's ${odd}\\"
    session.conf.set(buckets.BUCKET_BYTES_SETTING, "20000")
    table = Warehouse(session, str(tmp_path)).keyed_table(
        "t", SCHEMA, "k", cluster_by="k"
    )
    table.replace(
        scratch.materialize(
            session.range(50_000).selectExpr("string(id) AS k", "hash(id) AS v")
        )
    )
    (base_part,) = table.parts
    for i in range(10):
        updates_df = create_literal_df(
            session, SCHEMA, [("7", i), (special_char_key, i)]
        )
        table.upsert(
            updates_df, delete=create_literal_df(session, SCHEMA, [(str(10 + i), 0)])
        )
    keys_df = create_literal_df(
        session, "k string", [["7"], ["10"], [special_char_key], [None]]
    )
    matched_df = table.read(KeyFilter(keys_df, "k"))
    assert set(matched_df.collect()) == {("7", 9), (special_char_key, 9)}
    assert table.parts[0] == base_part and len(table.parts) < 8
    assert (
        sum(base_part.name in file for file in matched_df.inputFiles())
        <= 4
        < base_part.buckets / 2
    )


def test_warehouse_path_supports_special_characters(spark, tmp_path, pairs):
    location = str(tmp_path / "the bank's data")
    assert collect_sorted(
        Warehouse(spark, location).save_as_table("t", pairs(("a", 1)))
    ) == [("a", 1)]
    assert collect_sorted(Warehouse(spark, location).table("t", SCHEMA).read()) == [
        ("a", 1)
    ]


def test_deliveries_override_history_and_both_override_stream(warehouse):
    def make_postings(status, *amounts):
        rows = [
            ("1", "m", float(amount), "1", 1, "01-07-2024 00:00:00", status)
            for amount in amounts
        ]
        return warehouse.spark.createDataFrame(rows, schemas.TRANSACTION).coalesce(1)

    ledger = warehouse.ledger()
    ledger.screened.append(
        filter_valid_postings(make_postings("streamed", 1, 3, 4)).selectExpr(
            "*", "9L AS seq"
        )
    )
    ledger.screened.append(
        filter_valid_postings(make_postings("streamed again", 4)).selectExpr(
            "*", "5L AS seq"
        )
    )
    ledger.deliveries.append(
        filter_valid_postings(make_postings("latest", 2, 3)).selectExpr(
            "*", "DATE '2024-07-09' AS delivered_on"
        )
    )
    ledger.deliveries.append(
        filter_valid_postings(make_postings("earlier", 2)).selectExpr(
            "*", "DATE '2024-07-02' AS delivered_on"
        )
    )
    load_history(warehouse, make_postings("loaded", 0, 1, 2, "nan"))
    load_history(warehouse, make_postings("reloaded", -0.0, "nan"))

    assert collect_sorted(
        warehouse.ledger().read().selectExpr("abs(amount)", "status")
    ) == [
        (0, "reloaded"),
        (1, "loaded"),
        (2, "latest"),
        (3, "latest"),
        (4, "streamed"),
    ]
    assert collect_sorted(
        warehouse.table("quarantine/history", "status string, reason string").read()
    ) == [
        ("loaded", "bad_amount"),
        ("reloaded", "bad_amount"),
    ]


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.scope(spark):
        scoped_file = get_first_input_file(scratch.materialize(spark.range(3)))
        assert scoped_file.exists()
    assert scoped_file.is_relative_to(
        urlparse(spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())).path
    )
    assert unscoped_file.exists() and not scoped_file.exists()
