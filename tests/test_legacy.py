"""Tests that the parity replay reproduces each defect of the legacy system."""

import re
from datetime import datetime, timedelta
from operator import itemgetter

from cardsieve import schemas
from cardsieve.plans.migration import legacy_parity_replay
from tests import by_hand
from tests.comparing import assert_same_rows, group_rows, select_columns, collect_rows
from tests.made_up import JULY_START, payload, write_tables


def parse_lenient_timestamp(text: str | None) -> datetime | None:
    if not (
        match := re.match(
            r" *(\d{1,4})-(\d{1,4})-(\d{1,4}) +(\d{1,4}):(\d{1,4}):(\d{1,4})(?!\d)",
            text or "",
        )
    ):
        return None
    day, month, year, hour, minute, second = map(int, match.groups())
    month_start = datetime(year + (month - 1) // 12, (month - 1) % 12 + 1, 1)
    return month_start + timedelta(
        days=day - 1, hours=0 if hour == 12 else hour, minutes=minute, seconds=second
    )


def nulls_first_key(*columns: str):
    return lambda row: [(row[column] is not None, row[column]) for column in columns]


@by_hand.parametrize_job("legacy_parity_replay", "sample")
def test_legacy_ledger_matches_sequential_replay_with_logged_restarts(data, job):
    postings = filter(by_hand.has_sum_key, data.stated("timed_history"))
    postings_by_key = group_rows(
        (
            {**row, "legacy_id": by_hand.sum_key(row), "legacy_run": 0}
            for row in postings
        ),
        "legacy_id",
    )
    ledger = {
        key: min(rows, key=nulls_first_key(*schemas.names(schemas.TRANSACTION)))
        for key, rows in postings_by_key.items()
    }
    min_scores_sql = (
        "SELECT member_id, min(score) AS score FROM member_scores GROUP BY ALL"
    )
    holders = data.query(
        f"FROM card_members JOIN ({min_scores_sql}) USING (member_id) ORDER BY ALL DESC NULLS LAST"
    )
    scores = {row["card_id"]: row["score"] for row in holders}
    points = by_hand.get_points_by_postcode(data)
    cards = {}
    for card, rows in group_rows(
        filter(by_hand.is_accepted, ledger.values()), "card_id"
    ).items():
        rows = [row | {"ts": row["ts"] or datetime.min} for row in rows]
        latest = max(
            rows, key=nulls_first_key("ts", "amount", "postcode", "transaction_dt")
        )
        limit = by_hand.compute_control_limit(rows)
        if (
            (score := scores.get(card)) is not None
            and abs(limit) < 2**31
            and latest["postcode"] in points
        ):
            cards[card] = {
                "last": latest
                | {"ts": parse_lenient_timestamp(latest["transaction_dt"])},
                "limit": limit,
                "score": score,
            }

    restart_seqs = [
        row["last_seq"] for row in data.query("FROM legacy_restarts ORDER BY run_no")
    ]
    for run_no, last_seq in enumerate([*restart_seqs, float("inf")], 1):
        for row in sorted(data.stated("message_decode"), key=itemgetter("seq")):
            card = cards.get(row["card_id"])
            ts = parse_lenient_timestamp(row["transaction_dt"])
            is_valid = row["error"] in (None, "bad_time") and None not in (
                ts,
                row["member_id"],
                row["pos_id"],
            )
            if (
                row["seq"] <= last_seq
                and is_valid
                and card
                and row["postcode"] in points
            ):
                row |= {
                    "ts": ts,
                    "score": card["score"],
                    "legacy_id": by_hand.checksum(by_hand.content_text(row, ts)),
                }
                row |= {
                    "status": by_hand.expected_verdict(
                        row, card["last"], card["limit"], points
                    ),
                    "legacy_run": run_no,
                }
                ledger[row["legacy_id"]] = row
                card["last"] = row if row["status"] == "GENUINE" else card["last"]

    columns = (
        "legacy_id",
        "card_id",
        "amount",
        "transaction_dt",
        "legacy_run",
        "legacy_status",
    )
    expected = select_columns(
        (row | {"legacy_status": row["status"]} for row in ledger.values()), *columns
    )
    assert_same_rows(
        select_columns(
            (row for row in data.result(job) if row["legacy_id"] is not None), *columns
        ),
        expected,
    )


def test_reconciliation_reports_each_legacy_defect(warehouse, tmp_path):
    history = [
        ("1", "m", 50.0, "1", 7, "01-06-2024 10:00:00", "GENUINE"),
        ("1", "m", 50.0, "1", 7, "02-06-2024 10:00:00", "GENUINE"),
        ("2", "m", 3e9, "1", 7, "01-06-2024 10:00:00", "GENUINE"),
    ]
    payloads = [
        payload(1, 1, "1", "01-07-2024 08:00:00"),
        payload(1, 2, "1", "01-07-2024 09:00:00"),
        payload(1, 3, "1", "01-07-2024 10:00:00"),
        payload(1, 3, "1", "01-07-2024 10:00:00"),
        payload(1, 4, "1", "01-07-2024 12:30:00"),
        payload(1, 5, "1", "2-7-2024 9:00:00"),
        payload(2, 6, "1", "01-07-2024 08:00:00"),
    ]
    data_dir = write_tables(
        tmp_path,
        card_transactions=history,
        card_members=[(card, "m", None, None, None, None) for card in "12"],
        member_scores=[("m", 500)],
        postcodes=[("1", 0.0, 0.0)],
        pos_messages=[(seq, 0, JULY_START, text) for seq, text in enumerate(payloads)],
    )
    rows = collect_rows(
        legacy_parity_replay(
            warehouse.spark, str(data_dir), warehouse.location, restarts_after=[0]
        )
    )

    assert sorted((row["amount"], row["finding"]) for row in rows) == [
        (
            1,
            "status_differs",
        ),  # Reprocessed after the restart, with itself as the card's last position
        (2, "agree"),
        (3, "status_differs"),  # Overwritten as FRAUD by its duplicate
        (4, "status_differs"),  # 12:30 was parsed as 00:30
        (5, "only_in_legacy"),  # A timestamp without zero padding was accepted
        (6, "lost_by_legacy"),  # The card's limit overflows a 32-bit integer
        (50, "agree"),
        (50, "lost_by_legacy"),  # Key collision: same card and amount
        (3e9, "agree"),
    ]
    lookup_df = warehouse.table(
        "legacy_lookup", "card_id string, transaction_date string"
    ).read()
    assert dict(lookup_df.collect()) == {
        "1": "2-7-2024 9:00:00",
        "2": "01-06-2024 10:00:00",
    }


def test_drops_messages_for_card_with_unparseable_last_timestamp(warehouse, tmp_path):
    last_ts_by_card = {"1": "01-06-2024 10:00:00", "2": "2024/06/01 10:00", "3": None}
    data_dir = write_tables(
        tmp_path,
        card_transactions=[
            (card, "m", 50.0, "1", 7, timestamp, "GENUINE")
            for card, timestamp in last_ts_by_card.items()
        ],
        card_members=[(card, "m", None, None, None, None) for card in last_ts_by_card],
        member_scores=[("m", 500)],
        postcodes=[("1", 0.0, 0.0)],
        pos_messages=[
            (card, 0, JULY_START, payload(card, 5, "1", "01-07-2024 08:00:00"))
            for card in (1, 2, 3)
        ],
    )
    rows = collect_rows(
        legacy_parity_replay(
            warehouse.spark, str(data_dir), warehouse.location, restarts_after=[]
        )
    )
    assert sorted((row["card_id"], row["legacy_run"]) for row in rows) == [
        ("1", 0),
        ("1", 1),
        ("2", 0),
        ("3", 0),
    ]
