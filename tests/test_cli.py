import shutil

import pytest

from cardsieve import cli
from cardsieve.plans import statements
from cardsieve.plans.registry import get_all_jobs
from cardsieve.sources.inputs import Inputs
from cardsieve.streaming.monitors import RecordNumbers
from tests.comparing import assert_same_rows


def test_list_prints_every_job_with_summary(capsys):
    cli.main(["list"])
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(summaries) == list(get_all_jobs())


def test_describe_prints_details_for_every_job(capsys):
    for name in get_all_jobs():
        cli.main(["describe", name])
        assert "\n\n" in capsys.readouterr().out, name


def test_rerunning_job_in_same_warehouse_is_idempotent(
    spark, awkward, warehouse, tmp_path
):
    for result_path in (str(tmp_path / "first"), str(tmp_path / "second")):
        path_args = [
            "--data",
            awkward.folder,
            "--warehouse",
            warehouse.location,
            "--result",
            result_path,
        ]
        cli.main(["run", "profile_publish", *path_args])
        assert_same_rows(
            spark.read.parquet(result_path), awkward.stated("profile_publish")
        )
    assert_same_rows(warehouse.lookup().read(), awkward.stated("profile_publish"))
    quarantined_df = warehouse.table(
        "quarantine/ambiguous_cards", "card_id string"
    ).read()
    gaps = awkward.stated("profile_coverage_gaps")
    assert_same_rows(
        quarantined_df,
        [{"card_id": gap["card_id"]} for gap in gaps if gap["reason"] == "ambiguous"],
    )


def test_rebuilds_and_ad_hoc_queries_read_stored_ledger(
    spark, awkward, warehouse, tmp_path
):
    path_args = ["--data", awkward.folder, "--warehouse", warehouse.location]
    cli.main(["run", "ledger_merge_dumps", *path_args])
    cli.main(
        ["run", "card_control_limits", *path_args, "--result", str(tmp_path / "limits")]
    )
    expected_ledger = awkward.stated("ledger_merge_dumps")
    expected_limits = awkward.query(
        f"WITH ledger AS (FROM ledger_merge_dumps) {statements.text('card_control_limits')}"
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "limits")), expected_limits)

    cli.main(
        [
            "sql",
            "SELECT count(*) AS n FROM ledger",
            *path_args[2:],
            "--result",
            str(tmp_path / "count"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "count")), [{"n": len(expected_ledger)}]
    )


def test_repeated_watch_runs_process_each_message_exactly_once(
    spark, awkward, warehouse, tmp_path
):
    (tmp_path / "topic").mkdir()
    shutil.copy(f"{awkward.folder}/pos_messages.parquet", tmp_path / "topic")
    path_args = ["--data", awkward.folder, "--warehouse", warehouse.location]
    cli.main(
        ["run", "profile_publish", *path_args, "--result", str(tmp_path / "lookup")]
    )
    for _ in range(2):
        cli.main(
            [
                "watch",
                "record_numbers",
                *path_args,
                "--folder",
                str(tmp_path / "topic"),
                "--once",
            ]
        )
    output_table = RecordNumbers(
        warehouse, Inputs(spark, awkward.folder).postcodes()
    ).trail
    assert_same_rows(output_table.read(), awkward.stated("stream_record_numbers"))


def test_screen_requires_source():
    with pytest.raises(SystemExit):
        cli.main(["screen", "--data", "tables", "--warehouse", "warehouse"])
