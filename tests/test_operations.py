"""Tests for warehouse operations: end-to-end runs, card inquiries and archiving."""

import re
import shutil
from datetime import date, datetime
from operator import itemgetter
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cardsieve import cli, schemas
from cardsieve.operators.relational import create_literal_df
from cardsieve.plans import ledger, live, operations, profiles, statements
from cardsieve.sources import feeds, topic
from cardsieve.sources.inputs import Inputs
from cardsieve.storage import buckets, scratch
from cardsieve.storage.tables import Table
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming.screening import Screening
from tests import by_hand
from tests.by_hand import parametrize_job, transaction_key
from tests.comparing import DataSet, assert_same_rows, select_columns
from tests.made_up import JULY_START, payload

LEDGER_COLUMNS = schemas.names(schemas.LEDGER)


def run_reference_operations(data: DataSet) -> list[dict]:
    """Compute the expected ledger message by message, using reference SQL to merge deliveries and rebuild the lookup."""
    ledger_table = f"operated_{uuid4().hex}"

    def apply_delivery(delivery_date: date) -> list[dict]:
        as_of_ctes = ", ".join(
            f"{name} AS (FROM main.{name} WHERE delivered_on <= '{delivery_date}')"
            for name in delivery_tables
        )
        for row in data.query(
            f"FROM ledger_states WHERE delivered_on = '{delivery_date}'"
        ):
            ledger_by_key[transaction_key(row)] = row | {
                "source": "delivery",
                "seq": None,
            }
        data.define(
            ledger_table, select_columns(ledger_by_key.values(), *LEDGER_COLUMNS)
        )
        members_sql, scores_sql = (
            statements.text(name)
            for name in ("card_members_merge", "member_scores_merge")
        )
        return data.query(
            f"""WITH {as_of_ctes}, ledger AS (FROM {ledger_table}), members AS ({members_sql}), scores AS ({scores_sql})
            FROM (WITH card_members AS (FROM members), member_scores AS (FROM scores)
                {statements.text("profile_publish")})"""
        )

    delivery_tables = ("delivered_members", "delivered_scores")
    for name in (*delivery_tables, "ledger_states"):
        data.stated(name)
    ledger_by_key = {
        transaction_key(row): row | {"source": "history", "seq": None}
        for row in data.stated("ledger")
    }
    delivery_dates_sql = " UNION ".join(
        f"SELECT delivered_on FROM {feed}_dump_lines"
        for feed in ("transaction", "member", "score")
    )
    pending_dates = sorted(
        row["delivered_on"] for row in data.query(delivery_dates_sql)
    )
    arrival_date_by_seq = {
        row["seq"]: row["arrived"].date() for row in data.stated("arrivals")
    }
    lookup = {row["card_id"]: row for row in data.stated("profile_publish")}
    points = by_hand.get_points_by_postcode(data)
    last_genuine_by_card, scored_keys = {}, set()
    for message in sorted(data.stated("message_decode"), key=itemgetter("seq")):
        while pending_dates and pending_dates[0] < arrival_date_by_seq[message["seq"]]:
            lookup = {
                row["card_id"]: row for row in apply_delivery(pending_dates.pop(0))
            }
        profile = lookup.get(message["card_id"], {})
        required_values = (
            profile.get("score"),
            profile.get("limit"),
            message["member_id"],
            message["pos_id"],
        )
        has_coordinates = (
            message["postcode"] in points and profile.get("postcode") in points
        )
        if (
            message["error"]
            or None in required_values
            or not has_coordinates
            or transaction_key(message) in scored_keys
        ):
            continue
        scored_keys.add(transaction_key(message))
        profile_position = profile | {
            "ts": datetime.strptime(profile["transaction_date"], "%d-%m-%Y %H:%M:%S")
        }
        last_position = max(
            last_genuine_by_card.get(profile["card_id"], profile_position),
            profile_position,
            key=itemgetter("ts"),
        )
        status = by_hand.expected_verdict(
            message | {"score": profile["score"]},
            last_position,
            profile["limit"],
            points,
        )
        if status == "GENUINE":
            last_genuine_by_card[profile["card_id"]] = message
        pos_id = (
            int(message["pos_id"])
            if re.fullmatch(r"[+-]?[0-9]{1,18}", message["pos_id"])
            else None
        )
        ledger_by_key.setdefault(
            transaction_key(message),
            message | {"status": status, "pos_id": pos_id, "source": "stream"},
        )
    for delivery_date in pending_dates:
        apply_delivery(delivery_date)
    return select_columns(ledger_by_key.values(), *LEDGER_COLUMNS, "source", "seq")


@parametrize_job("warehouse_operation", "sample")
def test_ledger_matches_reference_after_deliveries_rebuilds_and_screening(data, job):
    assert_same_rows(data.result(job), run_reference_operations(data))


def test_operation_recovers_from_mid_delivery_crash_and_is_idempotent(
    spark, awkward, warehouse, monkeypatch
):
    def crash_after_second_delivery(inputs, warehouse, lines, label, policy):
        profiles.apply_deliveries(inputs, warehouse, lines, label, policy)
        if "2024-07-09" in label:
            raise OSError("crash made up for the test")

    expected = run_reference_operations(awkward)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash made up"
    ):
        patch.setattr(operations, "apply_deliveries", crash_after_second_delivery)
        operations.warehouse_operation(spark, awkward.folder, warehouse.location)
    operations.warehouse_operation(spark, awkward.folder, warehouse.location)
    versions = warehouse.ledger().versions
    assert_same_rows(
        operations.warehouse_operation(spark, awkward.folder, warehouse.location),
        expected,
    )
    assert (warehouse.ledger().versions, warehouse.lookup().profiles.version) == (
        versions,
        5,
    )
    assert spark.table(f"{warehouse.database}.ledger").count() == len(expected)

    inputs = Inputs(spark, awkward.folder)
    pipeline = operations.build_screening_pipeline(inputs, warehouse, inputs.data_lines)
    totals = (
        pipeline.counts.counts().selectExpr("sum(received)", "sum(processed)").first()
    )
    assert totals == (inputs.topic().count(), pipeline.numbers.trail.read().count())
    assert pipeline.quarantine().count() + pipeline.verdicts().count() == totals[0]


def test_operate_command_ingests_topic_directory_and_feed_files(
    spark, awkward, warehouse, tmp_path
):
    inputs = Inputs(spark, awkward.folder)
    (tmp_path / "topic").mkdir()
    shutil.copy(f"{awkward.folder}/pos_messages.parquet", tmp_path / "topic")
    options = [
        "--data",
        awkward.folder,
        "--warehouse",
        warehouse.location,
        "--folder",
        str(tmp_path / "topic"),
    ]
    for feed in feeds.FEEDS:
        feeds.restore_files(
            inputs.archived_lines(feed), str(tmp_path / feed.name), feed
        )
        options += [f"--{feed.name}", str(tmp_path / feed.name)]
    cli.main(["operate", *options, "--once"])
    ledger_df = spark.table(f"{warehouse.database}.ledger").select(
        *LEDGER_COLUMNS, "seq"
    )
    assert_same_rows(
        ledger_df,
        select_columns(run_reference_operations(awkward), *LEDGER_COLUMNS, "seq"),
    )


def test_incremental_archive_survives_crash_frees_storage_and_ignores_replayed_rows(
    spark, awkward, warehouse, monkeypatch
):
    def read_full_ledger() -> DataFrame:
        return (
            warehouse.ledger()
            .read_with_archive()
            .select(*LEDGER_COLUMNS, "seq", "store")
        )

    def crash_on_history_replace(table, df):
        if table.location.endswith("history"):
            raise OSError("crash made up for the test")
        original_replace(table, df)

    inputs = Inputs(spark, awkward.folder)
    original_replace = Table.replace
    all_rows = awkward.stated("stream_ledger_upsert")
    live.stream_fraud_screening(spark, awkward.folder, warehouse.location)
    verdicts_df = scratch.materialize(warehouse.ledger().screened.read())
    operations.archive(warehouse, date(2024, 4, 1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", crash_on_history_replace)
        operations.archive(warehouse, date(2024, 7, 15))
    assert_same_rows(read_full_ledger().drop("store"), all_rows)

    cli.main(["archive", "--warehouse", warehouse.location, "--before", "2024-07-15"])
    expected = awkward.query(
        statements.text("ledger_archive").replace("2024-01-01", "2024-07-15")
    )
    stored_df = spark.read.parquet(
        *map(str, Path(urlparse(warehouse.location).path).glob("ledger/[hs]*/0*"))
    )
    assert (
        stored_df.count()
        == sum(row["store"] == "live" for row in expected)
        < len(expected) / 2
    )
    ledger.load_history(warehouse, inputs.history()).record(verdicts_df)
    assert_same_rows(read_full_ledger(), expected)
    rebuilt_df = profiles.publish_lookup(inputs, warehouse)
    assert_same_rows(
        rebuilt_df,
        select_columns(awkward.stated("profile_refresh"), *rebuilt_df.columns),
    )


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> Warehouse:
    """Build a warehouse of 200,000 synthetic cards with one transaction each, spread across many buckets."""
    session = spark.newSession()
    session.conf.set(buckets.BUCKET_BYTES_SETTING, "100000")
    warehouse = Warehouse(session, str(tmp_path_factory.mktemp("large")))
    cards_df = session.range(200_000).selectExpr(
        "string(id) AS card_id",
        "md5(card_id) AS member_id",
        "'1' AS postcode",
        "'01-06-2024 00:00:00' AS transaction_date",
        "TIMESTAMP '2024-06-01' AS ts",
        "50 AS amount",
        "100 AS limit",
        "500 AS score",
    )
    cards_df = scratch.materialize(cards_df)
    warehouse.lookup().profiles.replace(
        cards_df.to(warehouse.lookup().profiles.read().schema)
    )
    warehouse.ledger().load(cards_df.to(warehouse.ledger().history.read().schema))
    return warehouse


def test_small_batch_prunes_lookup_buckets_and_runs_few_spark_jobs(
    large, tmp_path, monkeypatch
):
    def scan_and_record_files(table, *args):
        df = original_scan(table, *args)
        scanned_files.update(
            file for file in df.inputFiles() if "/lookup/profiles/" in file
        )
        return df

    spark = large.spark
    original_scan = Table.scan
    scanned_files = set()
    job_counts = [0]
    monkeypatch.setattr(Table, "scan", scan_and_record_files)
    screener = Screening(
        large,
        scratch.materialize(
            create_literal_df(spark, schemas.POSTCODE, [("1", 0.0, 0.0)])
        ),
    )
    (tmp_path / "topic").mkdir()
    with screener.running(topic.read_folder(spark, str(tmp_path / "topic"))) as query:
        for batch_id in range(2):
            payloads = (
                payload(n % 5, 20, "1", f"0{batch_id + 1}-07-2024 10:{n // 5:02d}:00")
                for n in range(100)
            )
            records = [
                (seq, 0, JULY_START, text)
                for seq, text in enumerate(payloads, 100 * batch_id)
            ]
            create_literal_df(spark, schemas.RECORD, records).coalesce(1).write.parquet(
                str(tmp_path / "new")
            )
            (tmp_path / "new").rename(tmp_path / "topic" / str(batch_id))
            query.processAllAvailable()
            job_counts.append(
                len(
                    spark.sparkContext.statusTracker().getJobIdsForGroup(
                        str(query.runId)
                    )
                )
            )
    assert screener.verdicts().where("status = 'GENUINE'").count() == 200
    assert 0 < len(scanned_files) <= 5 < large.lookup().profiles.parts[0].buckets / 4
    assert 0 < job_counts[2] - job_counts[1] <= 14


def test_inquiry_reads_one_lookup_bucket_and_one_ledger_bucket(large, tmp_path):
    assert (
        sum(
            "_bucket" in file
            for file in operations.inquire(large, ["777"]).inputFiles()
        )
        == 2
    )
    cli.main(
        [
            "inquire",
            "777",
            "0777",
            "777",
            "--warehouse",
            large.location,
            "--result",
            str(tmp_path / "answer"),
        ]
    )
    result_df = large.spark.read.parquet(str(tmp_path / "answer")).select(
        "card_id", "in_lookup", "limit", "amount"
    )
    assert sorted(result_df.collect()) == [
        ("0777", False, None, None),
        ("777", True, 100, 50.0),
    ]
