"""Tests for streaming jobs under failure, restart and live operation."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardsieve import schemas
from cardsieve.operators.relational import create_literal_df
from cardsieve.plans import live
from cardsieve.plans.ledger import load_history
from cardsieve.plans.profiles import get_current_lookup
from cardsieve.sources import feeds, topic
from cardsieve.sources.inputs import Inputs
from cardsieve.sources.replay import replay_topic
from cardsieve.storage.tables import Table
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming import monitors, patterns, variants
from cardsieve.streaming.deduplication import Deduplication
from cardsieve.streaming.ingestion import DumpIngestion
from cardsieve.streaming.screening import Screening
from tests.comparing import assert_same_rows, group_rows, select_columns, collect_rows
from tests.made_up import HOT_CARD_ID, JULY_START, payload


@pytest.fixture
def inputs(spark, awkward):
    return Inputs(spark, awkward.folder)


@pytest.mark.parametrize(
    ("statement", "kind", "needs_lookup", "result"),
    [
        (
            "stream_deduplicate",
            Deduplication,
            False,
            lambda job: job.transactions.read(),
        ),
        ("stream_arrival_lag", monitors.ArrivalLag, False, monitors.ArrivalLag.report),
        (
            "stream_card_sessions",
            patterns.CardSessions,
            False,
            patterns.CardSessions.sessions,
        ),
        (
            "stream_record_numbers",
            monitors.RecordNumbers,
            True,
            lambda job: job.trail.read(),
        ),
        (
            "stream_hourly_verdicts",
            variants.DashboardScreening,
            True,
            variants.DashboardScreening.hours,
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_job_recovers_from_crash_after_each_write(
    awkward, inputs, warehouse, monkeypatch, statement, kind, needs_lookup, result
):
    def create_job():
        return kind(warehouse, inputs.postcodes()) if needs_lookup else kind(warehouse)

    def write_once_then_crash(table, df, label, **options):
        if not label.endswith("-1") or table.has(label):
            return original_write(table, df, label, **options)
        if next(write_permits, False):
            original_write(table, df, label, **options)
        raise OSError("crash made up for the test")

    if needs_lookup:
        warehouse.lookup().profiles.replace(get_current_lookup(inputs))
    replay = replay_topic(inputs.topic(), create_job().replay_folder, at_least=3)
    original_write = Table._write
    crash_count = 0
    monkeypatch.setattr(Table, "_write", write_once_then_crash)
    while replay.waiting:
        write_permits = iter([True])
        try:
            create_job().run(replay)
        except StreamingQueryException as exc:
            assert "crash made up" in str(exc)
            crash_count += 1
    assert crash_count
    assert_same_rows(result(create_job()), awkward.stated(statement))


def test_duplicate_from_another_partition_is_dropped_even_with_lower_seq(
    warehouse, tmp_path
):
    job = Deduplication(warehouse)
    message = payload(1, 5, None, "01-07-2024 10:00:00")
    for seqs in ([8, 7], [3]):
        records_df = create_literal_df(
            warehouse.spark,
            schemas.RECORD,
            [(seq, seq, JULY_START, message) for seq in seqs],
        )
        records_df.write.parquet(str(tmp_path / "topic" / f"from{seqs[0]}"))
        with job.running(
            topic.read_folder(warehouse.spark, str(tmp_path / "topic"))
        ) as query:
            query.processAllAvailable()
    assert job.transactions.read().select("seq", "postcode").collect() == [(7, None)]


def test_heavy_hitter_error_bounds_hold_when_cards_far_exceed_counters(
    awkward, inputs, warehouse
):
    job = monitors.HeavyHitters(warehouse, share=0.3, error=0.2)
    job.run(replay_topic(inputs.topic(), job.replay_folder, at_least=4))
    valid_messages = [
        row for row in awkward.stated("message_decode") if row["error"] is None
    ]
    true_count = len(group_rows(valid_messages, "card_id")[HOT_CARD_ID])
    (heavy_hitter,) = job.report().where("kind = 'card'").collect()
    assert (heavy_hitter.entity_id, heavy_hitter.total_messages) == (
        HOT_CARD_ID,
        len(valid_messages),
    )
    assert true_count - 0.1 * len(valid_messages) <= heavy_hitter.messages < true_count


def test_replaying_topic_with_new_checkpoint_adds_no_ledger_rows(
    awkward, inputs, warehouse
):
    live.stream_ledger_upsert(warehouse.spark, awkward.folder, warehouse.location)
    replay_job = Screening(warehouse, inputs.postcodes())
    replay_job.name = "second_reading"
    replay_job.run(replay_topic(inputs.topic(), replay_job.replay_folder))
    assert replay_job.verdicts().count() == 2 * len(awkward.stated("verdicts"))
    assert (
        sum(batch.messages for batch in replay_job.batch_log().collect())
        == 2 * inputs.topic().count()
    )
    ledger_df = warehouse.ledger().read().drop("delivered_on")
    assert_same_rows(ledger_df, awkward.stated("stream_ledger_upsert"))


def test_weekly_cycle_resumes_at_first_unfinished_week(awkward, warehouse, monkeypatch):
    def fail_on_screened_append(table, df, label=""):
        if table.location.endswith("screened") and label.startswith("week-2024-07-01"):
            raise OSError("crash made up for the test")
        return original_append(table, df, label)

    baseline_run = awkward.start("weekly_screening_cycle")
    original_append = Table.append
    baseline_run.result()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", fail_on_screened_append)
        live.weekly_screening_cycle(warehouse.spark, awkward.folder, warehouse.location)
    resumed_df = live.weekly_screening_cycle(
        warehouse.spark, awkward.folder, warehouse.location
    )
    assert_same_rows(resumed_df, baseline_run.result())


def test_delivery_is_ingested_file_by_file_across_restarts(
    awkward, inputs, warehouse, tmp_path
):
    load_history(warehouse, inputs.history())
    archive_rows = awkward.query(
        "SELECT * FROM transaction_dump_lines ORDER BY delivered_on, file_name, line_no"
    )
    for (delivered_on, file_name), lines in group_rows(
        archive_rows, "delivered_on", "file_name"
    ).items():
        folder = tmp_path / "landing" / f"delivered_on={delivered_on}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / file_name).write_text(
            "".join(f"{line['line_text']}\n" for line in lines), encoding="utf-8"
        )
        stream_df = feeds.read_lines(
            warehouse.spark.readStream, str(folder.parent), feeds.TRANSACTIONS
        )
        with DumpIngestion(warehouse).running(stream_df) as query:
            query.processAllAvailable()
    expected = [row for row in awkward.stated("stream_dump_ingest") if row["parsed"]]
    assert_same_rows(DumpIngestion(warehouse).delivery_log(), expected)
    ledger_df = warehouse.ledger().read().drop("seq")
    assert_same_rows(
        ledger_df,
        select_columns(awkward.stated("ledger_merge_dumps"), *ledger_df.columns),
    )


def test_screening_fails_without_published_lookup(inputs, warehouse):
    job = Screening(warehouse, inputs.postcodes())
    with pytest.raises(StreamingQueryException, match="no lookup has been published"):
        job.run(replay_topic(inputs.topic(), job.replay_folder))


def test_service_screens_new_files_and_periodically_rebuilds_lookup(
    spark, awkward, tmp_path
):
    def wait_until(condition):
        deadline = time.monotonic() + 180
        while not condition():
            assert not service_future.done(), service_future.exception()
            assert time.monotonic() < deadline
            time.sleep(0.5)

    def publish_file(file_name, arrow_table):
        pq.write_table(arrow_table, tmp_path / file_name)
        (tmp_path / file_name).rename(topic_dir / file_name)

    session = spark.newSession()
    topic_dir = tmp_path / "topic"
    inputs = Inputs(session, awkward.folder)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    records = pq.read_table(Path(awkward.folder, "pos_messages.parquet"))
    topic_dir.mkdir()
    publish_file("first.parquet", records[:400])
    with ThreadPoolExecutor(1) as pool:
        screening_job = Screening(warehouse, inputs.postcodes())
        stop_event = Event()
        service_future = pool.submit(
            live.screen,
            inputs,
            screening_job,
            topic.read_folder(session, str(topic_dir)),
            2,
            stop_event,
        )
        try:
            wait_until(
                lambda: warehouse.ledger().screened.version
                and warehouse.lookup().profiles.version > 1
            )
            publish_file("second.parquet", records[400:])
            wait_until(lambda: warehouse.ledger().screened.version == 2)
        finally:
            stop_event.set()
    service_future.result()
    verdicts = collect_rows(Screening(warehouse, inputs.postcodes()).verdicts())
    assert_same_rows(
        select_columns(verdicts, "seq"),
        select_columns(awkward.stated("verdicts"), "seq"),
    )
    assert max(row["lookup_version"] for row in verdicts) > 1
