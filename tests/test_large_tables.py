"""Tests that large-table query plans minimize shuffling and return the same rows as the default plans."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import profiles, recurrence, sieve, timeline, transactions
from cardsieve.plans import live, operations
from cardsieve.plans.ledger import load_history
from cardsieve.plans.registry import get_all_jobs
from cardsieve.session import fork_session
from cardsieve.storage import buckets, files, scratch
from cardsieve.storage.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import write_tables
from tests.test_operations import run_reference_operations

ROWS = 10_000


def large_table_session(
    spark: SparkSession, bucket_bytes: int = 10_000
) -> SparkSession:
    settings = {
        sieve.BLOOM_FILTER_BYTES_SETTING: "0",
        buckets.BUCKET_BYTES_SETTING: str(bucket_bytes),
    }
    return fork_session(
        spark, overrides=settings | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


def count_shuffled_rows(df: DataFrame) -> float:
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return sum(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)", plan
            ),
        )
    )


def postings(spark: SparkSession, card: str = "id % 500") -> DataFrame:
    """Generate synthetic postings with distinct amounts. The half with the lower amounts is dated a year earlier."""
    df = spark.range(ROWS, numPartitions=2).selectExpr(
        f"string({card}) AS card_id",
        "'m' AS member_id",
        "double(id) AS amount",
        "'1' AS postcode",
        "xxhash64(id) AS pos_id",
        f"if(id < {ROWS // 2}, '01-06-2023 10:00:00', '01-06-2024 10:00:00') AS transaction_dt",
        "'GENUINE' AS status",
    )
    return scratch.materialize(df)


def loaded(spark: SparkSession, warehouse_path, card: str = "id % 500") -> Warehouse:
    warehouse = Warehouse(large_table_session(spark, 60_000), str(warehouse_path))
    warehouse.ledger().load(
        transactions.filter_valid_postings(postings(warehouse.spark, card))
    )
    return warehouse


@pytest.fixture
def shuffled_by_writes(monkeypatch) -> list[float]:
    """Record the number of rows shuffled by each subsequent Parquet write."""
    counts, original_writer = [], files.parquet_writer
    monkeypatch.setattr(
        files,
        "parquet_writer",
        lambda df: counts.append(count_shuffled_rows(df)) or original_writer(df),
    )
    return counts


@pytest.mark.parametrize("expected", [0, 1000])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, expected):
    df = spark.range(ROWS).selectExpr("nullif(id, 0) AS key")
    keys_df = df.where("key IS NULL OR key < 1000")
    candidates, excluded = (
        {row.key for row in split_df.collect()}
        for split_df in sieve.split(df, keys_df, ["key"], expected)
    )
    assert (
        candidates >= {None, *range(1, 1000)}
        and len(candidates) + len(excluded) == len(candidates | excluded) == ROWS
    )
    assert len(candidates) < 1100 or not expected


def test_ledger_read_shuffles_only_potential_duplicates(spark, tmp_path):
    warehouse = loaded(spark, tmp_path)
    ledger = warehouse.ledger()
    redelivered_df = ledger.history.read().where("amount < 50")
    redelivered_df = redelivered_df.selectExpr(
        "* EXCEPT (amount)", "if(amount = 0, -amount, amount) AS amount"
    )
    ledger.deliver(redelivered_df.selectExpr("*", "DATE '2024-07-02' AS delivered_on"))
    for ledger_df in (ledger.read(), warehouse.spark.table(warehouse.declare_ledger())):
        assert 0 < count_shuffled_rows(ledger_df) < ROWS / 10
        assert ledger_df.selectExpr("count(*)", "count(delivered_on)").first() == (
            ROWS,
            50,
        )


def test_large_warehouse_operations_match_reference(spark, awkward):
    result_df = get_all_jobs()["warehouse_operation"](
        large_table_session(spark), awkward.folder
    )
    assert_same_rows(result_df, run_reference_operations(awkward))


@pytest.mark.parametrize("is_exact", [True, False])
def test_read_with_many_keys_avoids_shuffling_unmatched_rows(spark, tmp_path, is_exact):
    session = large_table_session(spark, 1 << 20)
    num_keys = buckets.MAX_LISTED_KEYS + 1
    table = Warehouse(session, str(tmp_path)).table("t", "id bigint", cluster_by="id")
    table.replace(session.range(20 * num_keys))
    filtered_df = table.read(buckets.KeyFilter(session.range(num_keys), "id", is_exact))
    assert 0 < count_shuffled_rows(filtered_df) < 6 * num_keys
    assert filtered_df.where(f"id < {num_keys}").count() == num_keys
    assert filtered_df.count() <= (num_keys if is_exact else 1.2 * num_keys)


def test_archiving_leaves_most_rows_in_their_buckets(
    spark, tmp_path, shuffled_by_writes
):
    warehouse = loaded(spark, tmp_path, card="if(id < 5, -1, id % 100)")
    shuffled_by_writes.clear()
    operations.archive(warehouse, date(2024, 1, 1))
    assert 0 < sum(shuffled_by_writes) < ROWS * 0.6
    ledger_df = warehouse.ledger().read_with_archive()
    assert count_shuffled_rows(ledger_df) < ROWS / 10
    assert dict(ledger_df.groupBy("store").count().collect()) == {
        "live": ROWS // 2 + 5,
        "archive": ROWS // 2 - 5,
    }


def test_refresh_shuffles_only_rows_of_changed_cards(spark):
    postings_df = transactions.filter_valid_postings(
        postings(large_table_session(spark), card="id % 100")
    )
    detail_exprs = (
        f"'' AS {name}" for name in ("joindate", "last_update", "country", "city")
    )
    members_df = postings_df.selectExpr(
        "card_id", "member_id", *detail_exprs
    ).distinct()
    holders_df = scratch.materialize(
        profiles.build_card_holders(
            members_df, members_df.selectExpr("member_id", "500 AS score")
        )
    )
    published_df = scratch.materialize(
        profiles.build_lookup(postings_df.where("amount <> 9907"), holders_df)
    )
    refreshed_df = profiles.refresh_lookup(
        published_df,
        postings_df,
        holders_df.where("card_id = '7'").select("card_id"),
        holders_df,
    )
    assert 0 < count_shuffled_rows(refreshed_df) < ROWS / 10
    assert (
        set(refreshed_df.collect())
        == set(profiles.build_lookup(postings_df, holders_df).collect())
        != set(published_df.collect())
    )


def max_rows_per_task(events: timeline.Timeline) -> int:
    rows = events.result().selectExpr("*", "spark_partition_id() AS task").collect()
    return max(Counter(row.task for row in rows).values())


def build_skewed_timeline(spark: SparkSession, monkeypatch) -> timeline.Timeline:
    monkeypatch.setattr(timeline, "_ROWS_PER_TASK", ROWS // 40, raising=False)
    return timeline.Timeline.of(
        spark.range(ROWS).selectExpr("if(id % 5 = 0, 0, id) AS card", "id"),
        ["card"],
        "id",
    )


def test_trailing_sums_parallelism_scales_with_row_count(spark, monkeypatch):
    assert (
        max_rows_per_task(
            build_skewed_timeline(spark, monkeypatch).trailing_sums(recent=("1", 10))
        )
        < ROWS / 8
    )


def test_history_is_loaded_into_buckets_with_one_shuffle(
    spark, tmp_path, shuffled_by_writes
):
    warehouse = Warehouse(large_table_session(spark, 60_000), str(tmp_path))
    history_df = postings(warehouse.spark)
    ledger = load_history(warehouse, history_df.union(history_df))
    assert 2 * ROWS <= sum(shuffled_by_writes) < 2.1 * ROWS
    assert ledger.history.parts[0].buckets > 1 and ledger.read().count() == ROWS


def test_repartition_balances_hot_key_and_skips_heavily_duplicated_data(spark):
    history_df = postings(
        large_table_session(spark, 60_000), card="if(id % 2 = 0, 0, id)"
    )
    shard_counts_df = (
        buckets.repartition_by_shard(history_df, "card_id", "amount")
        .groupBy(buckets.SHARD)
        .count()
    )
    assert shard_counts_df.selectExpr("max(count)").first()[0] < ROWS / 4
    assert buckets.repartition_by_shard(history_df, "card_id", "status") is history_df


@pytest.mark.parametrize(
    "name",
    [
        "ledger_archive",
        "stream_profile_swap",
        "profile_refresh",
        "ledger_merge_dumps",
        "stream_score_updates",
        "card_inquiry",
        "profile_incremental_refresh",
        "stream_restart_recovery",
        "stream_profile_write_back",
        "stream_fraud_screening",
        "stream_hourly_verdicts",
    ],
)
def test_results_match_default_plans(spark, awkward, name):
    assert_same_rows(
        get_all_jobs()[name](large_table_session(spark), awkward.folder),
        awkward.stated(name),
    )


def test_large_batch_stores_same_decisions_and_payloads(spark, awkward):
    baseline, large_screener = (
        live.screened(session, awkward.folder, None)
        for session in (spark, large_table_session(spark))
    )
    columns = ("seq", "outcome", "is_first", "payload", "status")
    assert_same_rows(
        large_screener.decisions.read().select(*columns),
        collect_rows(baseline.decisions.read().select(*columns)),
    )


def test_converged_slices_are_not_reprocessed_in_python(slicing, monkeypatch):
    events = timeline.Timeline.of(
        slicing(10).range(40).selectExpr("'card' AS card", "id"), ["card"], "id"
    )
    df_cls, input_counts = type(events.rows), []
    map_in_arrow = df_cls.mapInArrow
    monkeypatch.setattr(
        df_cls,
        "mapInArrow",
        lambda df, *args: input_counts.append(df.count()) or map_in_arrow(df, *args),
    )
    running_count = recurrence.Recurrence(
        "seen",
        ["0L"],
        ["id"],
        lambda state, _: ([state[0] + 1], (state[0],)),
        "n bigint",
    )
    assert sorted(
        recurrence.fold(events, [running_count]).select("id", "seen.n").collect()
    ) == [(n, n) for n in range(40)]
    assert input_counts[0] == input_counts[-1] == 40 and max(input_counts[1:-1]) <= 20


def test_merge_compares_only_redelivered_history_rows(spark, tmp_path):
    dump_line = (
        "late.csv",
        date(2024, 7, 2),
        2,
        "7,m,7.0,1,1,01-06-2023 10:00:00,FRAUD",
    )
    history = list(map(tuple, postings(spark).collect()))
    data_dir = write_tables(
        tmp_path, card_transactions=history, transaction_dump_lines=[dump_line]
    )
    merged_df = get_all_jobs()["ledger_merge_dumps"](
        large_table_session(spark, 100_000), str(data_dir)
    )
    assert 0 < count_shuffled_rows(merged_df) < ROWS / 10
    assert Counter(row.change for row in merged_df.collect()) == {
        "unchanged": ROWS - 1,
        "updated": 1,
    }


def test_lookback_parallelism_scales_with_row_count(spark, monkeypatch):
    events = build_skewed_timeline(spark, monkeypatch).with_lookback(1, "true")
    assert (
        max_rows_per_task(events.select("*", f"lag(id) {events.window()} AS previous"))
        < ROWS / 8
    )
