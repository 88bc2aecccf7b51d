"""Tests for query plan properties that matter at scale but are not visible in results on small inputs."""

import re
import subprocess
import sys
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from cardsieve import Policy
from cardsieve.operators import components, places, recurrence, screening
from cardsieve.operators.relational import BROADCAST_ROWS_SETTING, attach, top_n_per_key
from cardsieve.plans import backlog, ledger, live, profiles, reports
from cardsieve.session import fork_session
from cardsieve.storage import scratch
from cardsieve.storage.tables import Table
from cardsieve.streaming.monitors import HeavyHitters
from tests.comparing import assert_same_rows

NO_BROADCAST = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_splits_hot_key_when_dimension_is_too_large_to_broadcast(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    facts_df = session.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS card", "xxhash64(id) AS amount"
    )
    dimension_df = facts_df.groupBy("card").count()
    assert "skew=true" in final_plan(
        attach(facts_df, dimension_df, "card", how=how).groupBy("card").max()
    )


def test_skewed_postcode_is_spread_across_partitions_without_aqe(spark):
    streaming_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    session = fork_session(spark, overrides=NO_BROADCAST | streaming_conf)
    messages_df = session.range(9000).selectExpr(
        "id AS seq", "array('1', '1', NULL)[id % 3] AS postcode"
    )
    postcodes_df = session.range(100).selectExpr(
        "string(id) AS postcode", "double(id) AS lat", "0D AS lon"
    )
    geocoded_rows = (
        places.geocode_stream(messages_df, postcodes_df)
        .selectExpr("lat", "spark_partition_id() AS task")
        .collect()
    )
    assert Counter(row.lat for row in geocoded_rows) == {1.0: 6000, None: 3000}
    assert max(Counter(row.task for row in geocoded_rows).values()) < 1500


def test_verdicts_are_unchanged_when_postcode_table_is_too_large_to_broadcast(
    spark, awkward
):
    verdicts_df = live.stream_fraud_screening(
        fork_session(spark, overrides=NO_BROADCAST), awkward.folder
    )
    assert_same_rows(verdicts_df, awkward.stated("stream_fraud_screening"))


def test_recent_transactions_applies_window_group_limit_before_shuffle(spark, awkward):
    plan = final_plan(profiles.recent_transactions(spark, awkward.folder))
    assert re.search(r"WindowGroupLimit \[card_id#\d+\].* rank.*, 10, Partial", plan)


def test_payloads_and_timestamps_are_parsed_once_without_python_udfs(spark, awkward):
    plan = final_plan(reports.member_mismatches(spark, awkward.folder))
    assert plan.count("from_json(") == plan.count(" as timestamp)") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_decoding_prunes_unused_columns(spark, awkward):
    assert "ReadSchema: struct<seq:bigint,payload:string>" in final_plan(
        backlog.message_decode(spark, awkward.folder)
    )


def test_card_and_timestamp_filters_are_pushed_down_to_ledger_scan(
    spark, awkward, capsys
):
    ledger.ledger_load(spark, awkward.folder).where(
        "card_id = '1' AND ts > '2024-05-01'"
    ).explain("formatted")
    (pushed_filters,) = re.findall("PushedFilters.*", capsys.readouterr().out)
    assert (
        "EqualTo(card_id,1)" in pushed_filters and "GreaterThan(ts," in pushed_filters
    )


def test_heavy_hitters_are_limited_per_partition_at_default_error_bound(
    warehouse, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        Table, "replace", lambda table, df, label: plans.append(final_plan(df))
    )
    messages_df = warehouse.spark.range(9000).selectExpr(
        "string(id) AS card_id", "string(id) AS pos_id"
    )
    HeavyHitters(warehouse).process(messages_df, "batch")
    assert plans[0].count("TakeOrderedAndProject(limit=2001") >= 2


def test_large_top_n_first_ranks_within_subpartitions_of_each_key(spark):
    top_n_df = top_n_per_key(
        spark.range(9000).selectExpr("id % 2 AS k", "id"), ["k"], "id", 1500, "place"
    )
    assert "_share" in final_plan(top_n_df)
    assert sorted(top_n_df.select("id", "place").collect()) == [
        (row_id, row_id // 2 + 1) for row_id in range(3000)
    ]


def test_connected_components_converges_in_logarithmic_steps_on_long_chains(
    spark, monkeypatch
):
    materialized_dfs = []
    original_materialize = scratch.materialize
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    edges_df = (
        spark.range(1, 600).where("id <> 500").selectExpr("id AS high", "id - 1 AS low")
    )
    roots = components.find_connected_components(edges_df).collect()
    assert sorted(map(tuple, roots)) == [
        (node, 0 if node < 500 else 500) for node in range(1, 600) if node != 500
    ]
    assert len(materialized_dfs) <= 25


def test_executor_functions_unpickle_without_the_package(tmp_path):
    pickled_functions = cloudpickle.dumps(
        (
            recurrence._fold_slices,
            recurrence._fold_speculatively,
            screening.build_travel_recurrence("trip", Policy()),
        )
    )
    unpickle_script = "import pickle, sys; sys.modules['cardsieve'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_functions,
        cwd=tmp_path,
        check=True,
        timeout=60,
    )


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_forked_session_inherits_runtime_config_without_modifying_parent(spark):
    parent = spark.newSession()
    parent.conf.set("spark.cardsieve.sliceRows", "7")
    parent._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "1g"
    )
    forked = fork_session(
        parent,
        defaults={
            "spark.cardsieve.sliceRows": "1",
            "spark.cardsieve.replaySegments": "5",
        },
    )
    assert [
        forked.conf.get(f"spark.cardsieve.{name}")
        for name in ("sliceRows", "replaySegments")
    ] == ["7", "5"]
    assert parent.conf.get("spark.cardsieve.replaySegments", None) is None
