"""Row-by-row Python reference implementation of the rules, for testing jobs that cannot be expressed in SQL."""

import math
import statistics
import zlib
from datetime import UTC, datetime
from decimal import Decimal
from operator import itemgetter

import pytest

from tests.comparing import DataSet, group_rows, select_columns

transaction_key = itemgetter("card_id", "amount", "ts")


def parametrize_job(job: str, *datasets: str):
    """Parametrize a test with a job and datasets, defaulting to the ``sample`` and ``awkward`` fixtures."""
    parametrize_data = pytest.mark.parametrize(
        "data", datasets or ("sample", "awkward"), indirect=True
    )
    return lambda test: parametrize_data(pytest.mark.parametrize("job", [job])(test))


def is_accepted(row: dict) -> bool:
    return row["status"] not in (None, "FRAUD")


def compute_control_limit(accepted: list[dict]) -> int | None:
    cutoff_ts = sorted((row["ts"] for row in accepted), reverse=True)[:10][-1]
    amounts = [row["amount"] for row in accepted if row["ts"] >= cutoff_ts]
    limit = math.trunc(
        round(statistics.fmean(amounts) + 3 * statistics.pstdev(amounts), 6)
    )
    return limit if abs(limit) < 2**63 else None


def great_circle_km(a: dict, b: dict) -> float:
    def to_unit_vector(point: dict) -> tuple[float, float, float]:
        lat = math.radians(point["lat"])
        lon = math.radians(point["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2 * 6371.0088 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)
    )


def expected_verdict(
    message: dict, previous: dict, limit: int | None, points: dict[str, dict]
) -> str:
    max_distance_km = math.trunc((message["ts"] - previous["ts"]).total_seconds() / 4)
    within_distance = (
        great_circle_km(points[previous["postcode"]], points[message["postcode"]])
        < max_distance_km
    )
    within_limit = limit is not None and message["amount"] < limit
    return (
        "GENUINE"
        if within_limit and message["score"] > 200 and within_distance
        else "FRAUD"
    )


def get_points_by_postcode(data: DataSet) -> dict[str, dict]:
    return {point["postcode"]: point for point in data.stated("points")}


def screen_with_rebuilds(data: DataSet, rebuilds: list[dict]) -> list[dict]:
    """Return the scored messages with the active lookup's version and limit, recomputing each lookup in Python."""
    ledger = {transaction_key(row): row for row in data.stated("ledger")}
    points = get_points_by_postcode(data)
    pending = sorted(
        (row["takeover_seq"], row["read_seq"])
        for row in rebuilds
        if row["takeover_seq"] is not None
    )
    accepted = group_rows(filter(is_accepted, ledger.values()), "card_id")
    version = 1
    last_genuine = {}
    scored = []
    for message in sorted(data.stated("scored_messages"), key=itemgetter("seq")):
        while pending and pending[0][0] <= message["seq"]:
            _, read_seq = pending.pop(0)
            snapshot = (
                row
                for row in ledger.values()
                if is_accepted(row) and row.get("seq", read_seq) <= read_seq
            )
            accepted = group_rows(snapshot, "card_id")
            version = version + 1
        card = message["card_id"]
        limit = compute_control_limit(accepted[card])
        published = max(accepted[card], key=itemgetter("ts", "amount"))
        previous = max(
            last_genuine.get(card, published), published, key=itemgetter("ts")
        )
        message |= {
            "lookup_version": version,
            "limit": limit,
            "status": expected_verdict(message, previous, limit, points),
        }
        if message["status"] == "GENUINE":
            last_genuine[card] = message
        ledger.setdefault(transaction_key(message), message)
        scored.append(message)
    return select_columns(
        scored,
        "seq",
        "card_id",
        "amount",
        "ts",
        "lookup_version",
        "limit",
        "score",
        "status",
    )


def java_text(number: float) -> str:
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    normalized = Decimal(repr(number)).normalize()
    first, *rest = normalized.as_tuple().digits
    return f"{'-' * (number < 0)}{first}.{''.join(map(str, rest)) or 0}E{normalized.adjusted()}"


def checksum(text: str) -> int:
    return zlib.crc32(text.encode())


def has_sum_key(row: dict) -> bool:
    card, amount = row["card_id"] or "", row["amount"]
    return (
        card.isascii()
        and card.isdigit()
        and len(card) <= 18
        and amount is not None
        and math.isfinite(amount)
    )


def sum_key(row: dict) -> int:
    return checksum(java_text(float(row["card_id"]) + row["amount"]))


def content_text(row: dict, ts: datetime) -> str:
    return f"{int(row['card_id'])}{java_text(row['amount'])}{int(ts.replace(tzinfo=UTC).timestamp()) * 1000}"


def area_under_roc(rows: list[dict], score_column: str) -> float:
    """Return the fraction of (FRAUD, GENUINE) pairs in which the fraud row scores higher. Ties count as half."""
    counts_by_score = {}
    for row in rows:
        if row["status"] in ("GENUINE", "FRAUD"):
            counts_by_score.setdefault(row[score_column], {"GENUINE": 0, "FRAUD": 0})[
                row["status"]
            ] += 1
    genuine_count = fraud_count = concordant_pairs = 0
    for _, counts in sorted(counts_by_score.items()):
        concordant_pairs += counts["FRAUD"] * (genuine_count + counts["GENUINE"] / 2)
        genuine_count = genuine_count + counts["GENUINE"]
        fraud_count = fraud_count + counts["FRAUD"]
    return concordant_pairs / (genuine_count * fraud_count)
