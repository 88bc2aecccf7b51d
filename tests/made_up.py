"""Small input tables for the tests. All cards, members, locations and malformed lines are synthetic."""

import json
import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardsieve import schemas

SCHEMAS = {
    "card_transactions": schemas.TRANSACTION,
    "card_members": schemas.MEMBER,
    "member_scores": schemas.SCORE,
    "pos_messages": schemas.RECORD,
    "postcodes": schemas.POSTCODE,
    "transaction_dump_lines": schemas.DUMP_LINE,
    "member_dump_lines": schemas.DUMP_LINE,
    "score_dump_lines": schemas.DUMP_LINE,
    "legacy_restarts": schemas.RESTART,
    "lookup_rebuilds": schemas.REBUILD,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
HEADER = ",".join(schemas.names(schemas.TRANSACTION))
JULY_START = datetime(2024, 7, 1, tzinfo=UTC)
HOT_CARD_ID = "9000000000000000"
_CITIES = ["Ëast", 'We"st, Up', " North\\ ", "", None]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "31-02-2024 10:00:00",
    "1-7-2024 10:00:00",
    "01-07-2024 24:00:00",
    "01-01-0000 10:00:00",
]


def write_tables(folder: Path, **tables: Sequence[tuple]) -> Path:
    """Write each input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = pa.schema(
            [
                (column, _ARROW_TYPES[sql_type])
                for column, sql_type in schemas.fields(schema).items()
            ]
        )
        rows = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), folder / f"{name}.parquet"
        )
    return folder


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%d-%m-%Y %H:%M:%S")


def payload(
    card_id: object,
    amount: object,
    postcode: object,
    timestamp: str | None,
    **overrides: object,
) -> str:
    fields = {
        "card_id": card_id,
        "member_id": 1,
        "amount": amount,
        "postcode": postcode,
        "pos_id": 7,
    }
    return json.dumps({**fields, "transaction_dt": timestamp, **overrides})


def _make_malformed_lines(line: str) -> list[str]:
    return ["", "  ", f'"{line}', f"{line},x", line[:20], f" {line}"]


class EdgeCaseTables:
    """Generate skewed tables with frequent ties, gaps, duplicates and invalid values. One card has a third of the rows."""

    def __init__(self, seed: int = 1):
        self.random = random.Random(seed)
        self.cards = [str(int(HOT_CARD_ID) + i) for i in range(40)]
        self.postcodes = [
            *((f"0{i}000", 40 + i / 9, -75 + i / 9) for i in range(6)),
            ("10000", 40.0, -75.0),
            ("20000", 60.0, 179.95),
            ("20001", 60.0, -179.95),
            ("30000", 89.95, 0.0),
            ("30001", 89.95, 180.0),
            ("40000", None, 5.0),
            ("40001", float("nan"), 5.0),
        ]
        self.history = self._history()

    def tables(self) -> dict[str, list[tuple]]:
        members = [self._member(card) for card in self.cards[:37]]
        scores = [
            (f"m{i}", self.random.choice([201, 300, 301, 650, 650, 9999]))
            for i in range(15)
        ]
        return {
            "postcodes": self.postcodes,
            "card_transactions": self.history,
            "card_members": [
                *members,
                *members[:3],
                *map(self._member, [None, "", *self.cards[4:7]]),
            ],
            "member_scores": [
                *scores,
                *scores[:2],
                ("m5", -1),
                ("m15", 200),
                ("m16", None),
                (None, 500),
            ],
            "pos_messages": self._records(),
            "transaction_dump_lines": self._lines(
                "dump", self._posting_line, 60, HEADER
            ),
            "member_dump_lines": self._lines("members 100%+", self._member_line, 8),
            "score_dump_lines": self._lines("scores", self._score_line, 8),
            "legacy_restarts": [(2, 90_500), (1, 300_000)],
            "lookup_rebuilds": [
                (1, 100_500, 500_000),
                (2, 200_000, None),
                (3, 300_000, 350_001),
                (4, 0, 10**9),
            ],
        }

    def _mostly(
        self, default: object, alternatives: Sequence, probability: float = 0.04
    ) -> object:
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def _card(self) -> str:
        return self._mostly(self.random.choice(self.cards), [HOT_CARD_ID], 1 / 3)

    def _postcode(self) -> str | None:
        location = self._mostly(
            self.random.choice(self.postcodes[:7]), self.postcodes, 0.15
        )
        return self._mostly(location[0], [None, "", "1000", "99999"], 0.02)

    def _amount(self) -> float:
        boundary_amounts = [0.0, 1.5, 2.0, 20.0, 20.0, 100.0, -30.0]
        return self._mostly(
            round(self.random.lognormvariate(3.5, 1), 2), boundary_amounts, 0.4
        )

    def _pause(self, long_gap: int) -> timedelta:
        boundary_gaps = [0, 0, 1, 3, 4, 120, 121, 300, 600, 601, 1800, 1801, 3599, 3600]
        return timedelta(
            seconds=self._mostly(
                self.random.choice(boundary_gaps),
                [long_gap, long_gap + 1, long_gap // 3],
                0.2,
            )
        )

    def _history(self) -> list[tuple]:
        last_ts_by_card = dict.fromkeys(self.cards, datetime(2024, 4, 27)) | {
            HOT_CARD_ID: datetime(2024, 3, 1)
        }
        rows = []
        for _ in range(1200):
            card = self._card()
            last_ts_by_card[card] += self._pause(86400)
            status = self._mostly(
                self._mostly("GENUINE", ["FRAUD"], 0.2), [None, "", "fraud", "FRAUD "]
            )
            rows.append(
                (
                    self._mostly(card, [None, "", f" {card}", f"0{card}"], 0.02),
                    self._mostly(f"m{int(card) % 100 // 2}", [None, "é", "m1"]),
                    self._mostly(
                        self._amount(), [None, float("nan"), float("inf"), 2.5e7], 0.02
                    ),
                    self._postcode(),
                    self._mostly(int(card) % 4 * 10 + self.random.randrange(5), [None]),
                    self._mostly(
                        format_timestamp(last_ts_by_card[card]),
                        [
                            *_INVALID_TIMESTAMPS,
                            "31-12-1969 12:59:59",
                            "10-10-1582 00:00:00",
                        ],
                    ),
                    "FRAUD" if card == self.cards[8] else status,
                )
            )
        tied_rows = [
            (
                self.cards[2],
                "m1",
                10.0 + n,
                "10000",
                1,
                "01-06-2024 12:30:00",
                "GENUINE",
            )
            for n in range(14)
        ]
        midnight_timestamps = (
            "01-02-2024 23:58:00",
            "02-02-2024 00:00:00",
            "02-02-2024 00:00:01",
            "02-02-2024 00:02:02",
        )
        double_charges = [
            (self.cards[2], "m1", 9.5, "10000", 1, timestamp, "GENUINE")
            for timestamp in midnight_timestamps
        ]
        outliers = [
            (self.cards[3], "m1", 1e19, "10000", 1, "27-04-2024 00:00:00", "GENUINE")
        ]
        outliers += [
            (self.cards[9], "m4", 1e19, "10000", 1, "20-06-2024 00:00:00", "GENUINE")
        ]
        latest_rows = [
            (HOT_CARD_ID, "m0", 150.0, "10000", 1, "30-06-2024 12:00:00", "GENUINE")
        ]
        redelivered_rows = [
            (*row[:4], 99, row[5], self.random.choice(["FRAUD", "GENUINE", None]))
            for row in rows[:25]
        ]
        return [
            *rows,
            *tied_rows,
            *double_charges,
            *outliers,
            *latest_rows,
            *rows[100:130],
            *redelivered_rows,
        ]

    def _member(self, card: str | None) -> tuple:
        updated_at = (
            f"0{self.random.randint(1, 3)}-0{self.random.randint(1, 2)}-2024 00:00:00"
        )
        updated_at = self._mostly(updated_at, _INVALID_TIMESTAMPS, 0.2)
        country = self.random.choice(["Aland", "Bland", None])
        city = self.random.choice(_CITIES)
        return (
            card,
            f"m{int(card or 0) % 100 // 2}",
            "01-01-2020 00:00:00",
            updated_at,
            country,
            city,
        )

    def _records(self) -> list[tuple]:
        last_ts_by_card = {
            card: JULY_START + timedelta(days=self.random.randrange(24))
            for card in self.cards
        } | {HOT_CARD_ID: JULY_START}
        messages = []
        for _ in range(700):
            card = self._card()
            last_ts_by_card[card] += self._pause(60000)
            timestamp = last_ts_by_card[card] + timedelta(
                seconds=self._mostly(0, [-5, -900, -200000, 50000], 0.08)
            )
            overrides = self._mostly(
                {
                    "member_id": f"m{int(card) % 100 // 2}",
                    "pos_id": self.random.randrange(4),
                },
                [
                    {"member_id": None},
                    {"pos_id": None},
                    {"pos_id": "T-1"},
                    {"member_id": "m3"},
                    {},
                ],
                0.1,
            )
            text = payload(
                self._mostly(int(card), [card, card, card, f"+{card}", "x", None], 0.1),
                self._mostly(self._amount(), [" 20.00 ", "2e1", "1,5", "NaN", None]),
                self._postcode(),
                self._mostly(format_timestamp(timestamp), _INVALID_TIMESTAMPS),
                **overrides,
            )
            delay = timedelta(seconds=self._mostly(0, [61, 1000, 600000], 0.2))
            messages.append(
                (
                    last_ts_by_card[card] + delay,
                    self._mostly(
                        text, [None, "", text[:40], f"[{text}]", "null"], 0.03
                    ),
                )
            )
            if self.random.random() < 0.15:
                messages.append(
                    (
                        last_ts_by_card[card]
                        + timedelta(days=self.random.choice([0, 1, 25])),
                        text,
                    )
                )
        for card, _, amount, postcode, _, timestamp, _ in self.history[:80]:
            if amount == 20:
                messages.append(
                    (JULY_START, payload(card, amount, postcode, timestamp))
                )
        messages.sort(key=lambda record: record[0])
        outage_backlog = [(messages[420][0], text) for _, text in messages[300:420]]
        subsecond_offset = timedelta(seconds=0.25)
        clock_skew = timedelta(hours=25)
        return [
            (
                i * 1000 - 5000,
                self._mostly(0, [1, 2], 0.5),
                arrival_ts - self._mostly(subsecond_offset, [clock_skew]),
                text,
            )
            for i, (arrival_ts, text) in enumerate(
                [*messages[:300], *outage_backlog, *messages[420:]]
            )
        ]

    def _lines(
        self, prefix: str, make_line, lines_per_file: int, header: str | None = None
    ) -> list[tuple]:
        rows = []
        for day in (2, 9, 23):
            for part in "ab":
                lines = [make_line() for _ in range(lines_per_file)]
                lines = [
                    self._mostly(line, _make_malformed_lines(line), 0.15)
                    for line in lines
                ]
                lines = [header, *lines, header] if header else lines
                rows += [
                    (f"{prefix}_{day}{part}.csv", date(2024, 7, day), line_no, line)
                    for line_no, line in enumerate(lines, 1)
                ]
        return [*rows, (f"{prefix}_last.csv", date(2024, 7, 30), 1, header or "")]

    def _csv(self, values: Sequence, quote_probability: float) -> str:
        fields = ["" if value is None else str(value) for value in values]
        return ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if '"' in field or self.random.random() < quote_probability
                else field
            )
            for field in fields
        )

    def _posting_line(self) -> str:
        card, member, amount, postcode, pos_id, timestamp, status = self.random.choice(
            self.history[1050:1217]
        )
        amount = self._mostly(amount, [7.25, " 7.250 ", "n/a"], 0.2)
        status = self._mostly(
            status, ["FRAUD", "GENUINE", 'HELD, see "file\\"', None], 0.5
        )
        return self._csv(
            [
                card,
                member,
                amount,
                postcode,
                self._mostly(pos_id, ["T1", " +3 "]),
                timestamp,
                status,
            ],
            0.1,
        )

    def _member_line(self) -> str:
        return self._csv(
            self._member(self._mostly(self.random.choice(self.cards), [None])), 1
        )

    def _score_line(self) -> str:
        score = self._mostly(
            self.random.choice([200, 201, 700, 700]),
            ["512.5", " 300", "", "99999999999"],
            0.2,
        )
        return self._csv(
            [self._mostly(f"m{self.random.randrange(20)}", [None]), score], 0.8
        )
