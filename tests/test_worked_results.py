"""Test jobs that have no reference SQL against brute-force implementations or their guaranteed error bounds."""

import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter

from tests import by_hand
from tests.by_hand import (
    parametrize_job,
    transaction_key,
    is_accepted,
    get_points_by_postcode,
)
from tests.comparing import assert_same_rows, group_rows, select_columns


def _drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def _get_scored_messages(data):
    return sorted(data.stated("scored_messages"), key=itemgetter("seq"))


@parametrize_job("ledger_load")
def test_ledger_has_one_distinct_key_per_transaction(data, job):
    rows = data.result(job)
    assert_same_rows(_drop_columns(rows, "unique_id"), data.stated("ledger"))
    assert len({row["unique_id"] for row in rows}) == len(rows)


@parametrize_job("ledger_load_random_key")
def test_random_keys_preserve_all_postings(data, job):
    rows = data.result(job)
    assert_same_rows(
        _drop_columns(rows, "unique_id"), data.query("SELECT * FROM card_transactions")
    )
    assert len(
        {
            row["unique_id"]
            for row in rows
            if re.fullmatch("[0-9a-f]{32}", row["unique_id"])
        }
    ) == len(rows)


@parametrize_job("ledger_load_sum_key")
def test_deduplicates_postings_by_sum_key(data, job):
    postings_by_key = defaultdict(list)
    for row in filter(
        by_hand.has_sum_key, data.query("SELECT * FROM card_transactions")
    ):
        postings_by_key[by_hand.sum_key(row)].append(row)
    rows = data.result(job)
    expected = [
        {"unique_id": key, "source_rows": len(group)}
        for key, group in postings_by_key.items()
    ]
    assert_same_rows(select_columns(rows, "unique_id", "source_rows"), expected)
    assert all(
        _drop_columns([row], "unique_id", "source_rows")[0]
        in postings_by_key[row["unique_id"]]
        for row in rows
    )


@parametrize_job("message_checksum_keys")
def test_message_checksums(data, job):
    expected = []
    for row in data.stated("message_decode"):
        if row["error"] is None:
            key_text = by_hand.content_text(row, row["ts"])
            legacy_text = by_hand.content_text(
                row, row["ts"].replace(hour=0) if row["ts"].hour == 12 else row["ts"]
            )
            keys = {
                "unique_id": str(by_hand.checksum(key_text)),
                "legacy_id": str(by_hand.checksum(legacy_text)),
            }
            expected.append({"seq": row["seq"], "key_text": key_text, **keys})
    assert_same_rows(data.result(job), expected)


@parametrize_job("key_collision_audit", "sample", "awkward", "empty")
def test_key_collisions(data, job):
    key_funcs = {
        "sum": by_hand.sum_key,
        "content": lambda row: by_hand.checksum(by_hand.content_text(row, row["ts"])),
    }
    rows = list(filter(by_hand.has_sum_key, data.stated("ledger")))
    expected = []
    for strategy, key_func in key_funcs.items():
        groups = group_rows(
            ({**row, "key": key_func(row)} for row in rows), "key"
        ).values()
        expected.append(
            {
                "strategy": strategy,
                "transactions": len(rows),
                "distinct_keys": len(groups),
                "lost": len(rows) - len(groups),
                "shared_keys": sum(len(group) > 1 for group in groups),
                "cross_card_keys": sum(
                    len(group_rows(group, "card_id")) > 1 for group in groups
                ),
                "largest_group": max(map(len, groups), default=0),
            }
        )
    assert_same_rows(data.result(job), expected)


@parametrize_job("stream_adaptive_limits")
def test_adaptive_limits_update_after_each_genuine_transaction(data, job):
    accepted_by_card = group_rows(filter(is_accepted, data.stated("ledger")), "card_id")
    points = get_points_by_postcode(data)
    expected = []
    for message in _get_scored_messages(data):
        accepted = accepted_by_card[message["card_id"]]
        limit = by_hand.compute_control_limit(accepted)
        status = by_hand.expected_verdict(
            message, max(accepted, key=itemgetter("ts", "amount")), limit, points
        )
        accepted += [message] * (status == "GENUINE")
        expected.append(
            {
                "seq": message["seq"],
                "card_id": message["card_id"],
                "limit": limit,
                "status": status,
            }
        )
    assert_same_rows(data.result(job), expected)


@parametrize_job("weekly_screening_cycle")
def test_weekly_screening_uses_ledger_from_previous_weeks(data, job):
    arrival_dates = {
        row["seq"]: row["arrived"].date() for row in data.stated("arrivals")
    }
    week_starts = {
        seq: day - timedelta(day.weekday()) for seq, day in arrival_dates.items()
    }
    messages_by_week = group_rows(
        (
            {**row, "week_start": week_starts[row["seq"]]}
            for row in _get_scored_messages(data)
        ),
        "week_start",
    )
    ledger = {transaction_key(row): row for row in data.stated("ledger")}
    points = get_points_by_postcode(data)
    expected = []
    for _, messages in sorted(messages_by_week.items()):
        accepted_by_card = group_rows(filter(is_accepted, ledger.values()), "card_id")
        limits = {
            card: by_hand.compute_control_limit(rows)
            for card, rows in accepted_by_card.items()
        }
        last_accepted = {
            card: max(rows, key=itemgetter("ts", "amount"))
            for card, rows in accepted_by_card.items()
        }
        for message in messages:
            card = message["card_id"]
            status = by_hand.expected_verdict(
                message, last_accepted[card], limits[card], points
            )
            last_accepted[card] = (
                message if status == "GENUINE" else last_accepted[card]
            )
            ledger.setdefault(transaction_key(message), {**message, "status": status})
            expected.append({**message, "limit": limits[card], "status": status})
    assert_same_rows(
        data.result(job),
        select_columns(expected, "seq", "card_id", "week_start", "limit", "status"),
    )


@parametrize_job("concurrent_refresh_screening")
def test_lookup_rebuilds_snapshot_and_cut_over_on_schedule(data, job):
    assert_same_rows(
        data.result(job),
        by_hand.screen_with_rebuilds(data, data.query("FROM lookup_rebuilds")),
    )


@parametrize_job("clipped_control_limits")
def test_sigma_clipping_runs_until_convergence(data, job):
    expected = []
    for card, rows in group_rows(
        filter(is_accepted, data.stated("ledger")), "card_id"
    ).items():
        amounts, iterations = [row["amount"] for row in rows], 0
        while (
            max(amounts)
            > (ucl := statistics.fmean(amounts) + 3 * statistics.pstdev(amounts)) + 1e-6
        ):
            amounts, iterations = [
                amount for amount in amounts if amount <= ucl + 1e-6
            ], iterations + 1
        counts = {
            "rounds": iterations,
            "kept": len(amounts),
            "dropped": len(rows) - len(amounts),
        }
        expected.append({"card_id": card, **counts, "ucl": ucl})
    assert_same_rows(data.result(job), expected)


@parametrize_job("fraud_rings")
def test_fraud_rings_match_connected_components(data, job):
    rings = []
    for links in group_rows(data.stated("fraud_links"), "card_id").values():
        terminals = {link["pos_id"] for link in links}
        connected_rings = [
            ring for ring in rings if any(link["pos_id"] in terminals for link in ring)
        ]
        rings = [
            *(ring for ring in rings if ring not in connected_rings),
            sum(connected_rings, links),
        ]
    expected = [
        {
            "card_id": card,
            "ring_id": min(group_rows(ring, "card_id")),
            "ring_cards": len(group_rows(ring, "card_id")),
            "ring_terminals": len(group_rows(ring, "pos_id")),
            "ring_amount": sum(link["amount"] for link in ring),
        }
        for ring in rings
        for card in group_rows(ring, "card_id")
    ]
    assert_same_rows(data.result(job), expected)


@parametrize_job("fraud_risk_propagation")
def test_risk_scores_after_twenty_synchronous_iterations(data, job):
    ledger = data.stated("ledger")
    neighbours = defaultdict(set)
    for row in ledger:
        if row["pos_id"] is not None:
            neighbours[row["card_id"]].add(row["pos_id"])
            neighbours[row["pos_id"]].add(row["card_id"])
    source_cards = {row["card_id"] for row in ledger if row["status"] == "FRAUD"}
    scores = {node: float(node in source_cards) for node in neighbours}
    for _ in range(20):
        scores = {
            node: 0.85
            * sum(
                scores[neighbour] / len(neighbours[neighbour]) for neighbour in adjacent
            )
            + 0.15 * (node in source_cards)
            for node, adjacent in neighbours.items()
        }
    cards = [node for node in scores if isinstance(node, str)]
    expected = [
        {"card_id": card, "is_source": card in source_cards, "risk": scores[card]}
        for card in cards
    ]
    assert_same_rows(data.result(job), expected)


@parametrize_job("approx_active_cards", "sample", "awkward", "empty")
def test_active_card_estimates_are_within_three_percent(data, job):
    cards_by_group = defaultdict(list, {(None, None): []})
    for row in data.stated("ledger"):
        for postcode in (row["postcode"], None) if row["postcode"] is not None else ():
            for month in (row["ts"].date().replace(day=1), None):
                cards_by_group[postcode, month].append(row["card_id"])
    rows = data.result(job)
    assert len(rows) == len(cards_by_group)
    for row in rows:
        cards = cards_by_group[row["postcode"], row["month"]]
        assert row["transactions"] == len(cards)
        assert abs(row["cards"] - len(set(cards))) <= 0.03 * len(set(cards))


@parametrize_job("approx_card_percentiles")
def test_percentile_rank_error_is_within_half_a_percent(data, job):
    accepted_by_card = group_rows(filter(is_accepted, data.stated("ledger")), "card_id")
    assert len(data.result(job)) == len(accepted_by_card)
    for row in data.result(job):
        amounts = [
            transaction["amount"] for transaction in accepted_by_card[row["card_id"]]
        ]
        assert row["transactions"] == len(amounts)
        for quantile, value in (
            (0.5, row["p50"]),
            (0.95, row["p95"]),
            (0.99, row["p99"]),
        ):
            assert value in amounts
            assert sum(amount <= value for amount in amounts) >= (
                quantile - 0.005
            ) * len(amounts)
            assert sum(amount < value for amount in amounts) <= (
                quantile + 0.005
            ) * len(amounts)


@parametrize_job("stream_heavy_hitters")
def test_heavy_hitters_are_within_error_bounds(data, job):
    messages = [row for row in data.stated("message_decode") if row["error"] is None]
    exact_counts = Counter(("card", row["card_id"]) for row in messages)
    exact_counts += Counter(
        ("terminal", row["pos_id"]) for row in messages if row["pos_id"] is not None
    )
    reported = group_rows(data.result(job), "kind", "entity_id")
    total = len(messages)
    assert {
        entity for entity, count in exact_counts.items() if count >= 0.005 * total
    } <= reported.keys()
    for entity, (row,) in reported.items():
        assert row["total_messages"] == total and exact_counts[entity] >= 0.004 * total
        assert abs(row["messages"] - exact_counts[entity]) <= 0.001 * total


@parametrize_job("review_sample")
def test_review_sample_is_stratified_and_weighted(data, job):
    flags = ("amount_ok", "score_ok", "travel_ok")
    columns = ("seq", "card_id", *flags, "status")
    strata = group_rows(select_columns(data.stated("verdicts"), *columns), *flags)
    samples = group_rows(data.result(job), *flags)
    assert samples.keys() == strata.keys()
    for stratum, rows in strata.items():
        sampled_rows = samples[stratum]
        assert (
            len(sampled_rows)
            == len(group_rows(sampled_rows, "seq"))
            == min(100, len(rows))
        )
        assert all(row in rows for row in select_columns(sampled_rows, *columns))
        assert all(row["stratum_rows"] == len(rows) for row in sampled_rows)
        assert math.isclose(sum(row["weight"] for row in sampled_rows), len(rows))
        if len(rows) > 100:
            median_seq = statistics.median(row["seq"] for row in rows)
            assert 25 <= sum(row["seq"] < median_seq for row in sampled_rows) <= 75
