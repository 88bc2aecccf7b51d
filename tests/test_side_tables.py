"""Tests for the quarantine tables, reports and models that jobs write as side outputs. All input is synthetic."""

import math
from datetime import date
from pathlib import Path

import pytest

from cardsieve.analytics import summaries
from cardsieve.plans import investigations, learning, profiles, reports
from cardsieve.plans.registry import get_all_jobs
from cardsieve.storage.warehouse import Warehouse
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import HEADER, JULY_START, payload, write_tables

TIME = "01-06-2024 10:00:00"
MESSAGE = payload(1, 5, "1", "01-07-2024 10:00:00")
REJECTED_LINE_SCHEMA = "file_name string, line_text string, reason string"


def make_line_rows(*lines: str) -> list[tuple]:
    return [
        ("f.csv", date(2024, 7, 2), line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]


def write_sample_tables(folder: Path) -> str:
    tables = {
        "card_transactions": [
            (card_id, "m", 50.0, "1", 7, TIME, "GENUINE")
            for card_id in ("1", "2", "x", None)
        ],
        "card_members": [(card_id, "m", None, None, None, None) for card_id in "12"],
        "member_scores": [("m", 500)],
        "postcodes": [("1", 0.0, 0.0)],
        "pos_messages": [
            (seq, 0, JULY_START, text)
            for seq, text in enumerate([MESSAGE, MESSAGE, "{"])
        ],
        "transaction_dump_lines": make_line_rows(
            HEADER, '"open', "1,m,x", f"2,m,50,1,7,{TIME},FRAUD"
        ),
        "member_dump_lines": make_line_rows('"open', '"","m"'),
        "score_dump_lines": make_line_rows('"open', ",1", "m,x"),
    }
    return str(write_tables(folder, **tables))


BADLY_QUOTED_REJECTS = [("f.csv", '"open', "badly_quoted")]
BAD_AMOUNT_REJECTS = [*BADLY_QUOTED_REJECTS, ("f.csv", "1,m,x", "bad_amount")]
SCORE_REJECTS = [
    *BADLY_QUOTED_REJECTS,
    ("f.csv", ",1", "no_member_id"),
    ("f.csv", "m,x", "no_score"),
]
REJECTED_MESSAGES = (
    "seq bigint, reason string, payload string",
    [(1, "duplicate", MESSAGE), (2, "bad_json", "{")],
)


@pytest.mark.parametrize(
    ("job", "quarantine", "schema", "expected"),
    [
        ("message_outcomes", "backlog_messages", *REJECTED_MESSAGES),
        ("backlog_replay", "backlog_messages", *REJECTED_MESSAGES),
        (
            "ledger_load",
            "history",
            "card_id string, reason string",
            [(None, "no_card")],
        ),
        ("ledger_load_sum_key", "sum_key_history", "card_id string", [(None,), ("x",)]),
        (
            "ledger_merge_dumps",
            "delivered_transactions",
            REJECTED_LINE_SCHEMA,
            BAD_AMOUNT_REJECTS,
        ),
        (
            "stream_dump_ingest",
            "ingested_transactions",
            REJECTED_LINE_SCHEMA,
            BAD_AMOUNT_REJECTS,
        ),
        (
            "history_dump_load",
            "history_dump",
            REJECTED_LINE_SCHEMA,
            BADLY_QUOTED_REJECTS,
        ),
        (
            "card_members_load",
            "member_extracts",
            REJECTED_LINE_SCHEMA,
            BADLY_QUOTED_REJECTS,
        ),
        (
            "member_scores_load",
            "score_extracts",
            REJECTED_LINE_SCHEMA,
            BADLY_QUOTED_REJECTS,
        ),
        (
            "card_members_merge",
            "delivered_members",
            REJECTED_LINE_SCHEMA,
            [("f.csv", '"","m"', "no_card_id"), *BADLY_QUOTED_REJECTS],
        ),
        (
            "member_scores_merge",
            "delivered_scores",
            REJECTED_LINE_SCHEMA,
            SCORE_REJECTS,
        ),
        (
            "stream_score_updates",
            "score_feed",
            REJECTED_LINE_SCHEMA,
            BADLY_QUOTED_REJECTS,
        ),
    ],
    ids=lambda value: value if value in list(get_all_jobs()) else "",
)
def test_rejects_are_quarantined_with_reason_and_rerun_is_idempotent(
    warehouse, tmp_path, job, quarantine, schema, expected
):
    folder = write_sample_tables(tmp_path)
    for _ in range(2):
        get_all_jobs()[job](warehouse.spark, folder, warehouse.location)
    quarantined_df = warehouse.table(f"quarantine/{quarantine}", schema).read()
    assert quarantined_df.sort(quarantined_df.columns).collect() == expected


def test_incremental_refresh_deletes_and_reports_removed_profile(warehouse, tmp_path):
    refreshed_df = profiles.profile_incremental_refresh(
        warehouse.spark, write_sample_tables(tmp_path), warehouse.location
    )
    assert refreshed_df.collect() == [
        ("1", "m", None, None, None, None, 50, "1", TIME, 50, 500, "unchanged")
    ]
    assert warehouse.table(
        "lookup_changes", "card_id string, change string"
    ).read().collect() == [("2", "removed")]


def test_stored_sketches_merge_across_periods(spark, tmp_path_factory):
    sketches = []
    for month, card_ids in (("05", range(30)), ("06", range(20, 45))):
        history = [
            (str(card_id), "m", 1.0, "1", 7, f"01-{month}-2024 10:00:00", "GENUINE")
            for card_id in card_ids
        ]
        folder = write_tables(
            tmp_path_factory.mktemp("period"), card_transactions=history
        )
        reports.approx_active_cards(spark, str(folder), str(folder / "warehouse"))
        schema = "postcode string, month date, transactions bigint, card_sketch binary"
        sketches.append(
            Warehouse(spark, str(folder / "warehouse"))
            .table("activity_sketches", schema)
            .read()
        )
    merged_df = summaries.estimate_active_cards(sketches[0].union(sketches[1]))
    assert merged_df.where("postcode IS NULL AND month IS NULL").select(
        "transactions", "cards"
    ).collect() == [(55, 45)]


def test_saved_centroids_and_scaling_reproduce_segment_assignments(awkward, warehouse):
    cards = collect_rows(
        learning.card_segments(warehouse.spark, awkward.folder, warehouse.location)
    )
    schema = "segment int, axis string, mean double, stddev double, centre double"
    centroids = warehouse.table("models/segment_centres", schema).read().collect()
    for card in cards:
        features = card | {"activity": math.log(card["transactions"])}
        distances = [0.0] * 5
        for segment, axis, mean, stddev, centroid in centroids:
            distances[segment] += ((features[axis] - mean) / stddev - centroid) ** 2
        assert distances[card["segment"]] == pytest.approx(min(distances))


def test_extreme_amount_does_not_affect_trailing_sums_outside_its_window(
    spark, tmp_path
):
    amounts = {
        "01-06-2024 10:00:00": 1e30,
        "01-06-2024 10:59:59": 0.25,
        "01-06-2024 11:00:00": 2e13,
    }
    amounts["03-06-2024 10:00:00"] = 2e13
    history = [
        ("1", "m", amount, "1", 7, timestamp, None)
        for timestamp, amount in amounts.items()
    ]
    velocity_df = investigations.card_velocity(
        spark, str(write_tables(tmp_path, card_transactions=history))
    ).sort("ts")
    expected = [(1e30, 1e30), (1e30, 1e30), (2e13 + 0.25, 1e30), (2e13, 2e13)]
    assert velocity_df.select("spend_1h", "spend_24h").collect() == expected


def test_victim_cards_with_identical_pos_sets_pair_with_each_other_and_similar_cards(
    spark, tmp_path
):
    pos_ids_by_card = {
        "a": (1, 2, 3),
        "b": (1, 2, 3, 4),
        "c": (1, 2, 3),
        "d": (1, 2, 3, 4),
        "e": (4, 5, 6),
    }
    history = [
        (card_id, "m", float(pos_id), "1", pos_id, TIME, "FRAUD")
        for card_id in pos_ids_by_card
        for pos_id in pos_ids_by_card[card_id]
    ]
    pairs_df = investigations.similar_victim_cards(
        spark, str(write_tables(tmp_path, card_transactions=history))
    )
    expected = [(*pair, 3, 0.75) for pair in ("ab", "ad", "bc", "cd")] + [
        ("a", "c", 3, 1.0),
        ("b", "d", 4, 1.0),
    ]
    assert_same_rows(pairs_df, [dict(zip(pairs_df.columns, row)) for row in expected])
