"""Tests for the amount, score and travel rules, and for the per-card state carried between verdicts."""

import random
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardsieve import Policy, schemas
from cardsieve.operators import profiles, recurrence, screening, transactions
from cardsieve.operators.relational import create_literal_df
from cardsieve.operators.timeline import Timeline
from cardsieve.sources.messages import decode
from tests import by_hand
from tests.comparing import collect_rows
from tests.made_up import format_timestamp, payload

START = datetime(2018, 1, 1, 10)
# The two locations are 277.988 km apart.
POINTS = {"home": {"lat": 25.0, "lon": -120.0}, "away": {"lat": 27.5, "lon": -120.0}}


def screen(spark, messages, scores=None, policy=Policy()):
    """Return verdicts for (card_id, amount, postcode, seconds after START) tuples. Cards start at "home" with limit 100."""
    scores = scores or dict.fromkeys((card_id for card_id, *_ in messages), 500)
    lookup_rows = [
        (str(card_id), "m", *[None] * 5, "home", format_timestamp(START), 100, score)
        for card_id, score in scores.items()
    ]
    records = [
        (
            seq,
            payload(
                card_id,
                amount,
                postcode,
                format_timestamp(START + timedelta(seconds=offset_seconds)),
            ),
        )
        for seq, (card_id, amount, postcode, offset_seconds) in enumerate(messages)
    ]
    validated_df = screening.validate_against_lookup(
        decode(create_literal_df(spark, "seq bigint, payload string", records)),
        create_literal_df(spark, schemas.PROFILE, lookup_rows),
        create_literal_df(
            spark,
            schemas.POSTCODE,
            [(postcode, *point.values()) for postcode, point in POINTS.items()],
        ),
    )
    verdicts_df = screening.judge(
        Timeline.store(
            screening.select_messages_to_score(validated_df), ["card_id"], "seq"
        ),
        policy,
    )
    return [
        row["status"]
        for row in sorted(collect_rows(verdicts_df), key=lambda row: row["seq"])
    ]


def compute_expected_verdicts(messages):
    last_genuine_by_card, verdicts = {}, []
    for card_id, amount, postcode, offset_seconds in messages:
        message = {
            "amount": amount,
            "postcode": postcode,
            "ts": START + timedelta(seconds=offset_seconds),
            "score": 500,
        }
        verdicts.append(
            by_hand.expected_verdict(
                message,
                last_genuine_by_card.get(card_id, {"postcode": "home", "ts": START}),
                100,
                POINTS,
            )
        )
        if verdicts[-1] == "GENUINE":
            last_genuine_by_card[card_id] = message
    return verdicts


def test_every_threshold_is_strict(spark):
    cases = [
        (99.99, 500, "home", 60, "GENUINE"),
        (100, 500, "home", 60, "FRAUD"),
        (50, 200, "home", 60, "FRAUD"),
        (50, 201, "home", 60, "GENUINE"),
        (50, 500, "home", 3, "FRAUD"),
        (50, 500, "home", 4, "GENUINE"),
        (50, 500, "away", 1111, "FRAUD"),
        (50, 500, "away", 1112, "GENUINE"),
        (50, 500, "home", -60, "FRAUD"),
        (50, 500, "home", 9000, "GENUINE"),
    ]
    messages = [
        (card_id, amount, postcode, offset_seconds)
        for card_id, (amount, _, postcode, offset_seconds, _) in enumerate(cases)
    ]
    scores = {card_id: case[1] for card_id, case in enumerate(cases)}
    assert screen(spark, messages, scores) == [case[-1] for case in cases]


def test_only_genuine_transactions_update_card_position(spark):
    messages = [(1, 500, "away", 3600), (1, 50, "home", 3610), (1, 50, "away", 3620)]
    assert screen(spark, messages) == ["FRAUD", "GENUINE", "FRAUD"]


def test_policy_overrides_default_thresholds(spark):
    messages = [(1, 50, "away", 600), (2, 50, "home", 600)]
    assert screen(
        spark, messages, {1: 600, 2: 500}, Policy(score_floor=500, seconds_per_km=2)
    ) == ["GENUINE", "FRAUD"]
    with pytest.raises(ValueError):
        Policy(seconds_per_km=0)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    steps=st.lists(
        st.tuples(
            st.sampled_from([1, 1, 2]),
            st.booleans(),
            st.sampled_from(list(POINTS)),
            st.integers(-900, 1500),
        ),
        min_size=30,
        max_size=80,
    ),
    slice_rows=st.integers(1, 12),
)
def test_verdicts_are_independent_of_slice_and_arrow_batch_boundaries(
    slicing, steps, slice_rows
):
    messages = [
        (card_id, n + 200 * is_over_limit, postcode, 200 * n + jitter)
        for n, (card_id, is_over_limit, postcode, jitter) in enumerate(steps)
    ]
    session = slicing(slice_rows)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    assert screen(session, messages) == compute_expected_verdicts(messages)


@pytest.mark.parametrize(
    ("time_of", "most_passes"),
    [
        pytest.param(lambda n, rng: 300 * n + rng.randrange(900), 4, id="ordinary"),
        pytest.param(
            lambda n, rng: 10**8 if n == 100 else 300 * n,
            4,
            id="blocked by a future date",
        ),
        pytest.param(
            lambda n, rng: n, 10, id="a message every second, so that walks never meet"
        ),
    ],
)
def test_sixty_slices_of_one_card_converge_in_few_passes(
    slicing, monkeypatch, time_of, most_passes
):
    slices_per_pass = []
    original_link = recurrence._link
    rng = random.Random(2)
    monkeypatch.setattr(
        recurrence,
        "_link",
        lambda slices: slices_per_pass.append(len(slices)) or original_link(slices),
    )
    messages = [(1, n / 100, "home", time_of(n, rng)) for n in range(60 * 25)]
    assert screen(slicing(25), messages) == compute_expected_verdicts(messages)
    assert slices_per_pass[0] == 60 and len(slices_per_pass) <= most_passes


def test_limits_use_ten_latest_accepted_amounts_including_ties(spark):
    def make_postings(card_id, amounts, day_offsets, status="GENUINE"):
        timestamps = (
            format_timestamp(datetime(2018, 1, 25) + timedelta(day_offset))
            for day_offset in day_offsets
        )
        return [
            (card_id, "m", float(amount), "home", 1, timestamp, status)
            for amount, timestamp in zip(amounts, timestamps)
        ]

    history = [
        *make_postings("spread", [2, 4, 4, 4, 5, 5, 7, 9], range(8)),
        *make_postings("single", [12.9], [0], "fraud"),
        *make_postings("single", [500], [1], "FRAUD"),
        *make_postings("single", [600], [2], None),
        *make_postings("eleven", [1000, *[20] * 10], range(11)),
        *make_postings("tied", [9, 31, *[20] * 9], [0, *range(10)]),
        *make_postings("defrauded", [5], [0], "FRAUD"),
    ]
    activity_df = profiles.compute_card_activity(
        transactions.deduplicate_postings(
            spark.createDataFrame(history, schemas.TRANSACTION)
        )
    )
    limit_by_card = {row["card_id"]: row["limit"] for row in collect_rows(activity_df)}
    assert limit_by_card == {"spread": 11, "single": 12, "eleven": 20, "tied": 34}


def test_card_starts_from_stored_position_unless_profile_is_newer(spark):
    lookup_rows = [
        (card_id, "m", *[None] * 5, "home", format_timestamp(START), 100, 500)
        for card_id in "123"
    ]
    position_rows = [
        (card_id, "away", 27.5, -120.0, format_timestamp(START + timedelta(day_offset)))
        for card_id, day_offset in (("1", 1), ("2", -1))
    ]
    card_state_df = screening.card_terms(
        create_literal_df(spark, schemas.PROFILE, lookup_rows),
        create_literal_df(spark, schemas.POSTCODE, [("home", 25.0, -120.0)]),
        create_literal_df(spark, schemas.POSITION, position_rows),
    )
    assert sorted(card_state_df.select("card_id", "from_lat").collect()) == [
        ("1", 27.5),
        ("2", 25.0),
        ("3", 25.0),
    ]
