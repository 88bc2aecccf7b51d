"""Validation and scoring of decoded messages against the lookup, shared by the batch and streaming jobs."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions import rules
from cardsieve.functions.geo import distance_between, distance_km
from cardsieve.functions.numbers import parse_integer
from cardsieve.functions.times import parse_time
from cardsieve.operators.places import geocode
from cardsieve.operators.profiles import update_profile_positions
from cardsieve.operators.recurrence import Recurrence, fold
from cardsieve.operators.relational import attach, first_row_per_key
from cardsieve.operators.timeline import Timeline
from cardsieve.policy import DEFAULT_POLICY, Policy
from cardsieve.schemas import TRANSACTION_KEY

IS_SCORED = "outcome = 'scored'"

_HAS_ALL_FIELDS = (
    "member_id IS NOT NULL AND postcode IS NOT NULL AND pos_id IS NOT NULL"
)
# Whether a geocoded message passes every check that does not depend on the lookup.
IS_COMPLETE = f"error IS NULL AND {_HAS_ALL_FIELDS} AND lat IS NOT NULL"
# Whether a card's profile passes every check that does not depend on the message.
IS_SCREENABLE = "score IS NOT NULL AND `limit` IS NOT NULL AND published_postcode IS NOT NULL AND published_lat IS NOT NULL"

_REJECTION_REASON = f"""
    CASE WHEN error IS NOT NULL THEN error
         WHEN score IS NULL THEN 'unknown_card'
         WHEN `limit` IS NULL OR published_postcode IS NULL THEN 'bad_profile'
         WHEN NOT ({_HAS_ALL_FIELDS}) THEN 'missing_field'
         WHEN lat IS NULL OR published_lat IS NULL THEN 'unknown_postcode' END"""


def card_terms(
    profiles: DataFrame, postcodes: DataFrame, positions: DataFrame | None = None
) -> DataFrame:
    """Return each card's screening inputs: its limit, score, and initial location and time.

    Args:
        positions: card positions from earlier screening, which override the published ones. They include the
            coordinates that were used when they were screened.
    """
    cards = geocode(profiles, postcodes).selectExpr(
        "*", "postcode AS published_postcode", "lat AS published_lat"
    )
    if positions is not None:
        cards = update_profile_positions(cards, positions)
    return cards.selectExpr(
        "card_id",
        "member_id AS holder_id",
        "country",
        "`limit`",
        "score",
        "published_postcode",
        "published_lat",
        f"{parse_time('transaction_date')} AS from_ts",
        "lat AS from_lat",
        "lon AS from_lon",
    )


def validate_messages(geocoded_messages: DataFrame, cards: DataFrame) -> DataFrame:
    """Join each message to its ``card_terms`` and add the first applicable ``rejection`` reason, or null."""
    return attach(geocoded_messages, cards, "card_id").selectExpr(
        "*", f"{_REJECTION_REASON} AS rejection"
    )


def validate_against_lookup(
    decoded: DataFrame, profiles: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Geocode the messages and run ``validate_messages`` against the published lookup."""
    return validate_messages(
        geocode(decoded, postcodes), card_terms(profiles, postcodes)
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    return first_row_per_key(messages, TRANSACTION_KEY, "seq")


def select_messages_to_score(validated: DataFrame) -> DataFrame:
    """Return the first valid message for each transaction."""
    return deduplicate_messages(validated.where("rejection IS NULL"))


def with_outcome(validated: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Add the ``outcome`` column: the rejection reason, ``duplicate`` or ``scored``.

    Args:
        first_occurrences: the ``seq`` of each message that does not duplicate a scored one. Any other columns are
            also added to the result.
    """
    flagged = validated.join(
        first_occurrences.selectExpr("*", "'scored' AS _first"), "seq", "left"
    )
    return flagged.selectExpr(
        "*", "coalesce(rejection, _first, 'duplicate') AS outcome"
    ).drop("_first")


def travel_step(
    seconds_per_km: int, state: Sequence, event: tuple
) -> tuple[Sequence, tuple]:
    """Compute time and distance from the card's last genuine transaction. Update the state if this one is genuine."""
    from_seconds, from_lat, from_lon, origin_seq = state
    event_seconds, lat, lon, _, passes_other_rules = event
    elapsed = event_seconds - from_seconds
    distance = distance_between(from_lat, from_lon, lat, lon)
    is_genuine = passes_other_rules and distance < elapsed // seconds_per_km
    return event[:4] if is_genuine else state, (
        elapsed,
        distance,
        origin_seq,
        is_genuine,
    )


TRAVEL_SCHEMA = (
    "elapsed_seconds bigint, distance_km double, origin_seq bigint, is_genuine boolean"
)


def build_travel_recurrence(
    name: str,
    policy: Policy,
    limit: str = "`limit`",
    ts: str = "ts",
    from_ts: str = "from_ts",
) -> Recurrence:
    """Build the recurrence that tracks card positions under a policy, with optional limit and timestamp overrides."""
    passes_other_rules = (
        f"coalesce(amount < {limit} AND {rules.score_ok('score', policy)}, false)"
    )
    return Recurrence(
        name=name,
        start=(f"unix_seconds({from_ts})", "from_lat", "from_lon", "bigint(NULL)"),
        event=(f"unix_seconds({ts})", "lat", "lon", "seq", passes_other_rules),
        step=partial(travel_step, policy.seconds_per_km),
        result=TRAVEL_SCHEMA,
    )


def _multi_policy_travel_step(
    paces: Sequence[tuple[int, int]], state: Sequence, event: tuple
) -> tuple[Sequence, tuple]:
    """Apply the ``travel_step`` logic to a bitmask of policies, computing one distance per shared card position.

    The state is the latest genuine time under any policy, followed by the time, coordinates and mask of each position.
    """
    event_seconds, lat, lon, passing_mask = event
    genuine_mask, positions = 0, []
    for offset in range(1, len(state), 4):
        from_seconds, from_lat, from_lon, policy_mask = state[offset : offset + 4]
        if policy_mask & passing_mask and event_seconds > from_seconds:
            distance = distance_between(from_lat, from_lon, lat, lon)
            for seconds_per_km, pace_mask in paces:
                if distance < (event_seconds - from_seconds) // seconds_per_km:
                    genuine_mask |= policy_mask & passing_mask & pace_mask
        if policy_mask & ~genuine_mask:
            positions += from_seconds, from_lat, from_lon, policy_mask & ~genuine_mask
    if genuine_mask:
        return (
            max(state[0], event_seconds),
            *positions,
            event_seconds,
            lat,
            lon,
            genuine_mask,
        ), (genuine_mask,)
    return state, (0,)


def build_multi_policy_recurrence(
    name: str, limit_columns: Mapping[Policy, str]
) -> Recurrence:
    """Build a recurrence that tracks card positions under up to 63 policies, each with its own limit column.

    Bit i of the result's ``genuine`` is the verdict under the i-th policy.
    """
    pace_masks, passing_exprs = Counter(), []
    for bit, (policy, limit) in enumerate(limit_columns.items()):
        pace_masks[policy.seconds_per_km] += 1 << bit
        passing_exprs.append(
            f"if(amount < {limit} AND {rules.score_ok('score', policy)}, {1 << bit}L, 0)"
        )
    return Recurrence(
        name=name,
        start=(
            "unix_seconds(from_ts)",
            "unix_seconds(from_ts)",
            "from_lat",
            "from_lon",
            f"{pace_masks.total()}L",
        ),
        event=("unix_seconds(ts)", "lat", "lon", " + ".join(passing_exprs)),
        step=partial(_multi_policy_travel_step, tuple(pace_masks.items())),
        result="genuine bigint",
    )


def with_verdict(messages: DataFrame, policy: Policy) -> DataFrame:
    """Apply the amount, score and travel rules to messages that have ``elapsed_seconds`` and ``distance_km``."""
    allowance = rules.allowance_km("elapsed_seconds", policy)
    return messages.selectExpr(
        "*",
        f"{allowance} AS allowance_km",
        "coalesce(amount < `limit`, false) AS amount_ok",
        f"{rules.score_ok('score', policy)} AS score_ok",
        f"distance_km < {allowance} AS travel_ok",
    ).selectExpr(
        "*", f"{rules.verdict('amount_ok AND score_ok AND travel_ok')} AS status"
    )


def judge(messages: Timeline, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Score each card's messages in order. Only genuine messages update the card's position.

    Adds the columns of ``schemas.VERDICT`` and ``origin_seq``, the message that the trip was measured from.
    """
    with_trips = fold(messages, [build_travel_recurrence("trip", policy)])
    return with_verdict(
        with_trips.select("*", "trip.*").drop("trip", "is_genuine"), policy
    )


def score_independently(
    messages: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Score each message statelessly against its card's initial location and time."""
    with_trips = messages.selectExpr(
        "*",
        "unix_seconds(ts) - unix_seconds(from_ts) AS elapsed_seconds",
        f"{distance_km('from_lat', 'from_lon', 'lat', 'lon')} AS distance_km",
    )
    return with_verdict(with_trips, policy)


def get_last_positions(verdicts: DataFrame) -> DataFrame:
    """Return the location and time of each card's last genuine message."""
    last_genuine = first_row_per_key(
        verdicts.where(rules.IS_GENUINE), ["card_id"], "seq DESC"
    )
    return last_genuine.selectExpr(
        "card_id", "postcode", "lat", "lon", "transaction_dt AS transaction_date"
    )


def to_ledger_rows(verdicts: DataFrame) -> DataFrame:
    parsed = verdicts.withColumn("pos_id", F.expr(parse_integer("pos_id")))
    return parsed.select(*schemas.names(schemas.LEDGER), "seq")


def set_aside(outcomes: DataFrame) -> DataFrame:
    """Return quarantine rows for the messages that were not scored."""
    return outcomes.where(f"NOT {IS_SCORED}").selectExpr(
        "seq", "card_id", "outcome AS reason", "payload"
    )
