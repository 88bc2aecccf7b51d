"""Tests for message decoding and CSV reading. The malformed payloads and lines are synthetic."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from cardsieve import schemas
from cardsieve.plans.backlog import message_decode
from cardsieve.plans.deliveries import create_csv_view, load_history_folder
from cardsieve.plans.profiles import profile_publish
from cardsieve.plans.registry import get_all_jobs
from cardsieve.sources import feeds, topic
from cardsieve.sources.inputs import Inputs
from cardsieve.sources.messages import decode
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import HEADER, JULY_START, payload, write_tables

TIME = "01-07-2024 12:30:00"
VALID_PAYLOAD = payload(9999999999999999, 10.5, "01234", TIME)


def decode_payloads(spark, payloads):
    records_df = spark.createDataFrame(
        list(enumerate(payloads)), "seq int, payload string"
    ).coalesce(1)
    return collect_rows(decode(records_df).drop("seq", "payload"))


def test_payload_must_be_single_strict_json_object(spark):
    malformed_payloads = [
        None,
        "",
        "null",
        "12",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("10.5", "NaN"),
        VALID_PAYLOAD.replace("10.5", "010"),
        VALID_PAYLOAD[:-1] + ",}",
        VALID_PAYLOAD.replace("10.5", '[1+,"a"]'),
        VALID_PAYLOAD.replace('01234"', "01234\x00"),
        f"[{VALID_PAYLOAD}]",
        f"{VALID_PAYLOAD} trailing",
        f"{VALID_PAYLOAD}]",
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        f'{VALID_PAYLOAD},{{"card_id":1}}]',
    ]
    for row in decode_payloads(spark, malformed_payloads):
        assert row.pop("error") == "bad_json"
        assert set(row.values()) == {None}


def test_decode_rejects_json_injection(spark, tmp_path):
    injected_object = '{"card_id":"x"}'
    payloads = [
        f'],"items":[{VALID_PAYLOAD}',
        f'{{}}],"items":[{VALID_PAYLOAD}',
        f'{{}}],"items":[{injected_object},{VALID_PAYLOAD}',
        f'{{}}],"items":[{injected_object},{VALID_PAYLOAD},{injected_object}]}}',
        f'{VALID_PAYLOAD},{injected_object}],"other":[1',
    ]
    folder = write_tables(
        tmp_path,
        pos_messages=[(seq, 0, JULY_START, text) for seq, text in enumerate(payloads)],
    )
    assert [row.error for row in message_decode(spark, str(folder)).collect()] == [
        "bad_json"
    ] * len(payloads)


def test_json_validation_matches_strict_parser_on_fuzzed_payloads(spark):
    def mutate(text):
        index = rng.randrange(len(text) + 1)
        token = rng.choice([*'{}[],:"\\ \t\x000-+.e', "", "null", "//"])
        return text[:index] + token + text[index + rng.randrange(2) :]

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(3)
    nested_payload = payload(
        1, 2.5, "01", TIME, pos_id={"x": [1, "a"]}, tip=[{"y": None}]
    )
    payloads = [mutate(mutate(nested_payload)) for _ in range(20_000)]
    assert [
        row["error"] != "bad_json" for row in decode_payloads(spark, payloads)
    ] == list(map(is_json_object, payloads))


def test_arbitrary_length_numbers_are_parsed_and_validated(spark):
    digits = "12" * 600
    valid_values = [
        digits,
        f"-{digits}.5e+3",
        f"0.{digits}",
        f'[1, "\\"{digits}", {digits} , {{"a": {digits}}}]',
    ]
    valid_values += ["9" * length for length in (999, 1000, 1001)] + [
        "[" + '"a",1,' * 50_000 + f"{digits}]"
    ]
    invalid_values = [
        f"0{digits}",
        f"{digits}.",
        f"+{digits}",
        f"{digits}-1",
        f"{{{digits}: 1}}",
        f"{digits} {digits}",
    ]
    rows = decode_payloads(
        spark,
        [
            f'{VALID_PAYLOAD[:-1]}, "tip": {value}}}'
            for value in valid_values + invalid_values
        ],
    )
    assert rows[: len(valid_values)] == decode_payloads(spark, [VALID_PAYLOAD]) * len(
        valid_values
    )
    assert [row["error"] for row in rows[len(valid_values) :]] == ["bad_json"] * len(
        invalid_values
    )

    (row,) = decode_payloads(
        spark, [f'{VALID_PAYLOAD[:-1]}, "pos_id": ":{digits},", "card_id": {digits}}}']
    )
    assert (row["card_id"], row["pos_id"], row["error"]) == (
        digits,
        f":{digits},",
        "bad_number",
    )


def test_excessive_nesting_is_rejected_without_failing_job(spark):
    nested_payloads = [
        f'{VALID_PAYLOAD[:-1]}, "tip": {"[" * depth}{"]" * depth}}}'
        for depth in (990, 1200, 100_000)
    ]
    assert [row["error"] for row in decode_payloads(spark, nested_payloads)] == [
        None,
        "bad_json",
        "bad_json",
    ]


def test_decode_preserves_digits_and_uses_last_duplicate_key(spark):
    noisy_payload = f' {VALID_PAYLOAD[:-1]}, "tip": {{"amount": 1}}, "Amount": 2, "pos_id": " 8", "memo": "{"x" * 200_000}"}}\n'
    assert decode_payloads(spark, [noisy_payload]) == [
        {
            "card_id": "9999999999999999",
            "member_id": "1",
            "amount": 10.5,
            "postcode": "01234",
            "pos_id": " 8",
            "transaction_dt": TIME,
            "ts": datetime(2024, 7, 1, 12, 30),
            "error": None,
        }
    ]


def test_bad_number_takes_precedence_over_bad_time_and_valid_fields_are_preserved(
    spark,
):
    rows = decode_payloads(
        spark,
        [
            "{}",
            payload(1.0, 5, "1", TIME),
            payload(1, "five", "1", "yesterday"),
            payload(1, 5, "1", "yesterday"),
        ],
    )
    assert [(row["error"], row["amount"], row["postcode"]) for row in rows] == [
        ("bad_number", None, None),
        ("bad_number", 5.0, "1"),
        ("bad_number", None, "1"),
        ("bad_time", 5.0, "1"),
    ]


def test_kafka_seq_is_unique_and_preserves_order_within_partition(spark):
    partition_offsets = [(0, 0), (1, 0), (0, 1), (11, 1)]
    records = [
        (partition, offset, datetime(2024, 7, 1), VALID_PAYLOAD.encode())
        for partition, offset in partition_offsets
    ]
    kafka_schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records_df = topic.from_kafka(spark.createDataFrame(records, kafka_schema))
    assert dict(records_df.dtypes) == schemas.fields(schemas.RECORD)
    seqs = [row["seq"] for row in collect_rows(records_df)]
    assert seqs == sorted(set(seqs))


def _write_landing_file(folder, file_name, lines, line_ending="\n"):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / file_name).write_bytes(line_ending.join([*lines, ""]).encode())


def test_dump_load_follows_csv_quoting_rules_and_reload_overwrites(warehouse, tmp_path):
    long_note = 'a ""b"", ' * 20_000
    badly_quoted = ['3,"open', '4,mid"dle']
    lines = [
        HEADER,
        f'"1",\\m, 2.5 ,007,+3,{TIME},"{long_note}",extra',
        "  ",
        '#2,"",x',
        *badly_quoted,
        HEADER,
    ]
    _write_landing_file(
        tmp_path / "in" / "delivered_on=2024-07-02", "dump.csv", lines, "\r\n"
    )
    load_history_folder(warehouse, str(tmp_path / "in"))
    load_history_folder(warehouse, str(tmp_path / "in"))

    assert sorted(
        map(
            tuple,
            warehouse.spark.table(f"{warehouse.database}.card_transactions").collect(),
        )
    ) == [
        ("#2", None, None, None, None, None, None),
        ("1", "\\m", 2.5, "007", 3, TIME, long_note.replace('""', '"')),
        ("card_id", "member_id", None, "postcode", None, "transaction_dt", "status"),
    ]
    quarantine = warehouse.table(
        "quarantine/history_dump",
        "file_name string, delivered_on date, line_text string",
    )
    quarantined_rows = sorted(map(tuple, quarantine.read().collect()))
    assert quarantined_rows == [
        ("dump.csv", date(2024, 7, 2), line) for line in badly_quoted
    ]


@pytest.mark.parametrize(
    ("job", "feed"),
    list(
        zip(
            ["history_dump_load", "card_members_load", "member_scores_load"],
            feeds.FEEDS,
        )
    ),
)
def test_control_characters_do_not_drop_or_split_lines(spark, tmp_path, job, feed):
    lines = [
        "\t",
        "\x01",
        '1,2,,,,,"no\rte"',
        "2,3,,,,,no\rte",
        "a\rb,4",
        "ends\r",
        "\r",
        "\N{BYTE ORDER MARK}5",
    ]
    archive_rows = [
        ("a.csv", date(2024, 7, 2), line_no, line)
        for line_no, line in enumerate(["", *lines], 1)
    ]
    archive_rows += [
        ("b.csv", date(2024, 7, 2), line_no, line)
        for line_no, line in enumerate(lines[::-1], 1)
    ]
    folder = str(write_tables(tmp_path, **{feed.archive: archive_rows}))
    expected = collect_rows(Inputs(spark, folder).delivered(feed).select(feed.columns))
    assert len(expected) == 2 * len(lines) - feed.has_header
    assert_same_rows(get_all_jobs()[job](spark, folder), expected)


def test_only_first_line_of_file_is_header_regardless_of_input_splits(spark, tmp_path):
    session = spark.newSession()
    lines = [str(i) for i in range(300)]
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    for file_name, line_count in (("a", 300), ("b", 200), ("c", 0), ("d", 6), ("e", 1)):
        _write_landing_file(tmp_path, file_name, [HEADER, *lines[:line_count]])
    lines_df = feeds.read_lines(session.read, str(tmp_path), feeds.TRANSACTIONS)
    assert dict(lines_df.groupBy("file_name").count().collect()) == {
        "a": 300,
        "b": 200,
        "d": 6,
        "e": 1,
    }


def test_csv_view_includes_newly_landed_files(warehouse, tmp_path):
    _write_landing_file(tmp_path / "in", "a.csv", ['"m1","512.5"'])
    create_csv_view(warehouse, "scores", str(tmp_path / "in"), feeds.SCORES)
    _write_landing_file(tmp_path / "in", "b.csv", ['"m2"," 300"'])
    scores_df = create_csv_view(warehouse, "scores", str(tmp_path / "in"), feeds.SCORES)
    assert sorted(map(tuple, scores_df.collect())) == [("m1", None), ("m2", 300)]


def test_archived_lines_round_trip_through_files(spark, tmp_path):
    file_name = "odd name/100%+:é.csv"
    delivered_on = date(2024, 7, 9)
    archive_rows = [
        (file_name, delivered_on, 1, "a header"),
        (file_name, delivered_on, 2, "first"),
        (file_name, delivered_on, 9_000_000, "in another piece"),
    ]
    feeds.restore_files(
        spark.createDataFrame(archive_rows, schemas.DUMP_LINE),
        str(tmp_path / "out"),
        feeds.TRANSACTIONS,
    )
    lines_df = feeds.read_lines(spark.read, str(tmp_path / "out"), feeds.TRANSACTIONS)
    assert sorted(map(tuple, lines_df.collect())) == [
        (file_name, delivered_on, "first"),
        (file_name, delivered_on, "in another piece"),
    ]


def test_batch_job_reads_directly_from_csv_files(spark, tmp_path):
    _write_landing_file(
        tmp_path, "card_transactions.csv", [HEADER, f"1,m,12.9,01234,7,{TIME},GENUINE"]
    )
    _write_landing_file(
        tmp_path / "card_members.csv", "part-0", ['"1","m","","","Aland","West, Up"']
    )
    _write_landing_file(tmp_path / "member_scores.csv", "part-0", ['"m","500"'])
    published_rows = profile_publish(spark, str(tmp_path)).collect()
    assert published_rows == [
        ("1", "m", None, None, "Aland", "West, Up", 12, "01234", TIME, 12, 500)
    ]

    _write_landing_file(tmp_path / "member_scores.csv", "part-1", ['"n","500'])
    with pytest.raises(PySparkException, match="badly quoted line in part-1"):
        Inputs(spark, str(tmp_path)).scores().collect()


def test_text_table_round_trips_special_values_and_rebuild_overwrites(spark, warehouse):
    texts = [
        "\N{BYTE ORDER MARK}",
        None,
        "",
        r"\N",
        "\\",
        "\\\n",
        r"\\n",
        " a\x01b\r\n ",
        "\\\x01",
        "é\u2028'",
    ]
    rows = [(text, i / 7e-300) for i, text in enumerate(texts)]
    for rows_to_save in ([("old", None)], rows):
        warehouse.save_as_text(
            "t",
            spark.createDataFrame(rows_to_save, "text string, limit double").coalesce(
                1
            ),
        )
    assert spark.table(f"{warehouse.database}.t").sort("limit").collect() == rows
