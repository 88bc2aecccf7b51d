"""Tests for rerunning jobs in the same warehouse, with additional input or different batch boundaries."""

from pathlib import Path
from tempfile import mkdtemp
from threading import Event

import duckdb
import pytest

from cardsieve import schemas
from cardsieve.plans import (
    backlog,
    deliveries,
    ledger,
    live,
    monitoring,
    profiles,
    reports,
    statements,
)
from cardsieve.plans.registry import get_all_jobs
from cardsieve.session import run_concurrently
from cardsieve.sources import feeds
from cardsieve.sources.inputs import Inputs
from cardsieve.sources.replay import SEGMENTS_SETTING
from cardsieve.streaming.screening import Screening
from tests import by_hand
from tests.comparing import DataSet, assert_same_rows, select_columns, collect_rows
from tests.made_up import SCHEMAS

PROFILE_COLUMNS = schemas.names(schemas.PROFILE)
DAYS = ("2024-07-02", "2024-07-09", "2024-07-23", "2024-07-30")


def write_filtered_tables(
    data: DataSet, delivery_predicate: str = "true", **table_predicates: str
) -> str:
    """Filter each table by its SQL predicate, write the results to a new directory and return its path."""
    output_dir = mkdtemp(prefix="part", dir=Path(data.folder).parent)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            predicate = table_predicates.get(
                table, delivery_predicate if table.endswith("_lines") else "true"
            )
            query = f"FROM '{data.folder}/{table}.parquet' WHERE {predicate}"
            connection.execute(f"COPY ({query}) TO '{output_dir}/{table}.parquet'")
    return output_dir


def test_incremental_refresh_matches_full_rebuild_and_is_not_reverted(
    spark, awkward, warehouse
):
    for day in DAYS:
        delivery_dir = write_filtered_tables(awkward, f"delivered_on = '{day}'")
        refreshed_df = profiles.profile_incremental_refresh(
            spark, delivery_dir, warehouse.location
        )
    expected = select_columns(
        awkward.stated("profile_incremental_refresh"), *PROFILE_COLUMNS
    )
    inputs = Inputs(spark, awkward.folder)
    assert_same_rows(refreshed_df.drop("change"), expected)

    blocked_member_ids = {
        row["member_id"]
        for row in awkward.stated("member_scores_merge")
        if row["crossing"] == "blocked"
    }
    assert any(row["member_id"] in blocked_member_ids for row in expected)
    assert_same_rows(profiles.bootstrap_warehouse(inputs, warehouse), expected)
    assert_same_rows(
        profiles.profile_publish(spark, awkward.folder, warehouse.location), expected
    )


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (deliveries.card_members_merge, feeds.MEMBERS),
        (deliveries.member_scores_merge, feeds.SCORES),
    ],
)
def test_merging_deliveries_out_of_order_matches_single_merge(
    spark, awkward, warehouse, job, feed
):
    for day in (DAYS[1], DAYS[2], DAYS[0]):
        merged_df = job(
            spark,
            write_filtered_tables(awkward, f"delivered_on = '{day}'"),
            warehouse.location,
        )
    assert_same_rows(merged_df, awkward.stated(job.__name__))
    dimension = warehouse.dimension(feed)
    assert (
        0 < dimension.written_since(dimension.version - 1).count() < merged_df.count()
    )
    job(spark, awkward.folder, warehouse.location)
    assert warehouse.dimension(feed).version == dimension.version


@pytest.mark.parametrize(
    "job",
    [
        "stream_profile_swap",
        "weekly_screening_cycle",
        "stream_record_numbers",
        "stream_dump_ingest",
    ],
)
def test_rerun_on_appended_input_processes_only_new_records(
    spark, awkward, warehouse, job
):
    baseline_run = awkward.start(job)
    run_job = get_all_jobs()[job]
    data_dir = write_filtered_tables(
        awkward,
        "delivered_on < '2024-07-20' AND line_no < 30",
        pos_messages="seq < 250000",
    )
    assert run_job(spark, data_dir, warehouse.location).count() < len(
        baseline_run.result()
    )
    for table in ("pos_messages", *(feed.archive for feed in feeds.FEEDS)):
        Path(data_dir, f"{table}.parquet").write_bytes(
            Path(awkward.folder, f"{table}.parquet").read_bytes()
        )
    assert_same_rows(
        run_job(spark, data_dir, warehouse.location), baseline_run.result()
    )


def test_rerun_raises_when_new_records_precede_replayed_records(
    spark, awkward, warehouse
):
    monitoring.stream_preview(
        spark,
        write_filtered_tables(awkward, pos_messages="seq <> 0"),
        warehouse.location,
    )
    with pytest.raises(ValueError, match="gained records before"):
        monitoring.stream_preview(spark, awkward.folder, warehouse.location)


def test_changed_history_is_loaded_and_published_and_rejects_are_quarantined_once(
    spark, awkward, warehouse
):
    split_dirs = [
        write_filtered_tables(awkward, card_transactions=f"hash(card_id) % 2 = {split}")
        for split in range(2)
    ]
    for data_dir in (*split_dirs, split_dirs[1]):
        published_df = profiles.bootstrap_warehouse(Inputs(spark, data_dir), warehouse)
    assert warehouse.lookup().profiles.version == 2
    assert_same_rows(published_df, awkward.stated("profile_publish"))
    ledger.ledger_load(spark, awkward.folder, warehouse.location)
    awkward.stated("timed_history")
    invalid_key_predicate = (
        "card_id IS NULL OR amount IS NULL OR NOT isfinite(amount) OR ts IS NULL"
    )
    expected = awkward.query(
        f"SELECT * EXCLUDE (ts) FROM timed_history WHERE {invalid_key_predicate}"
    )
    assert_same_rows(
        warehouse.table("quarantine/history", schemas.TRANSACTION).read(), expected
    )


def test_arrival_time_rebuilds_give_same_verdicts_regardless_of_batch_boundaries(
    awkward, monkeypatch
):
    def run_screening(num_segments: int) -> list[dict]:
        session = awkward.session()
        session.conf.set(SEGMENTS_SETTING, str(num_segments))
        return collect_rows(live.concurrent_refresh_screening(session, awkward.folder))

    monkeypatch.setattr(Inputs, "rebuilds", lambda inputs: None)
    monkeypatch.setattr(live, "REBUILD_EVERY", interval_seconds := 40 * 86400)
    schedule = awkward.query(
        f"""SELECT min(seq) AS read_seq, min(seq) FILTER (epoch(arrival_ts) % {interval_seconds} >= 6 * 3600) AS takeover_seq
        FROM pos_messages GROUP BY floor(epoch(arrival_ts) / {interval_seconds})"""
    )
    for result in run_concurrently(
        awkward.session(),
        lambda: run_screening(4),
        lambda: run_screening(5),
        lambda: run_screening(9),
    ):
        assert_same_rows(result, by_hand.screen_with_rebuilds(awkward, schedule))


def test_slow_rebuild_does_not_block_screening(spark, awkward, warehouse, monkeypatch):
    def submit_delayed_rebuild(pool, session, build):
        batch_processed.clear()
        return original_in_background(
            pool, session, lambda: batch_processed.wait(120) and build()
        )

    batch_processed = Event()
    original_in_background = live.in_background
    original_process = Screening.process
    monkeypatch.setattr(live, "in_background", submit_delayed_rebuild)
    monkeypatch.setattr(
        Screening,
        "process",
        lambda *args: original_process(*args) or batch_processed.set(),
    )
    single_rebuild_dir = write_filtered_tables(
        awkward, lookup_rebuilds="rebuild_no = 1"
    )
    verdicts_df = live.concurrent_refresh_screening(
        spark, single_rebuild_dir, warehouse.location
    )
    assert {row.lookup_version for row in verdicts_df.collect()} == {1, 2}


def test_jobs_read_warehouse_ledger_and_lookup_instead_of_source_history(
    spark, awkward, warehouse
):
    live.stream_fraud_screening(spark, awkward.folder, warehouse.location)
    no_history_dir = write_filtered_tables(awkward, card_transactions="false")
    assert_same_rows(
        backlog.backlog_replay(spark, no_history_dir, warehouse.location),
        awkward.stated("backlog_replay"),
    )
    awkward.stated("stream_ledger_upsert")
    summary_sql = statements.text("daily_fraud_summary")
    expected = awkward.query(
        f"WITH ledger AS (FROM stream_ledger_upsert) FROM ({summary_sql})"
    )
    assert_same_rows(
        reports.daily_fraud_summary(spark, no_history_dir, warehouse.location), expected
    )
