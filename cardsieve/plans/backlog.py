"""Batch jobs that screen the archived topic, plus the reports and what-if replays built on them."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.analytics import verdicts as reports
from cardsieve.functions import exprs
from cardsieve.operators import profiles, screening, transactions
from cardsieve.operators.relational import attach
from cardsieve.operators.screening import IS_SCORED
from cardsieve.operators.timeline import Timeline
from cardsieve.plans.profiles import (
    get_corrected_holders,
    get_current_lookup,
    get_initial_holders,
)
from cardsieve.plans.registry import job
from cardsieve.policy import Policy
from cardsieve.session import run_concurrently
from cardsieve.sources import feeds
from cardsieve.sources.inputs import Inputs
from cardsieve.sources.messages import decode
from cardsieve.storage import scratch
from cardsieve.storage.warehouse import Warehouse

# The columns of a validated message that scoring requires.
_SCORING_COLUMNS = (
    "seq",
    "card_id",
    "amount",
    "ts",
    "lat",
    "lon",
    "limit",
    "score",
    "from_ts",
    "from_lat",
    "from_lon",
)


def _validate_records(inputs: Inputs, lookup: DataFrame) -> DataFrame:
    return screening.validate_against_lookup(
        decode(inputs.records()), lookup, inputs.postcodes()
    )


def _load_validated_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return _validate_records(inputs, get_current_lookup(inputs, output_dir))


def _build_scoring_timeline(validated: DataFrame, *kept: str) -> Timeline:
    return Timeline.store(
        screening.select_messages_to_score(validated).select(*_SCORING_COLUMNS, *kept),
        ["card_id"],
        "seq",
    )


def _compute_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    return screening.judge(
        _build_scoring_timeline(_load_validated_messages(spark, data_dir, output_dir))
    )


def _build_outcome_timeline(validated: DataFrame, *kept: str) -> Timeline:
    """Build a timeline of all messages and their outcomes, for jobs that also need the unscored ones."""
    timeline = Timeline.store(
        validated.select(*_SCORING_COLUMNS, *kept, "rejection"), ["card_id"], "seq"
    )
    return timeline.transform(_with_outcome)


def _with_outcome(stored: DataFrame) -> DataFrame:
    """Add the ``outcome`` column. The few duplicate keys are materialized so that consumers do not recompute them."""
    by_transaction = stored.where("rejection IS NULL").groupBy(*schemas.TRANSACTION_KEY)
    duplicate_keys = by_transaction.agg(
        *exprs("min(seq) AS first_seq", "count(*) AS copies")
    ).where("copies > 1")
    outcome = (
        "coalesce(rejection, if(seq > first_seq, 'duplicate', 'scored')) AS outcome"
    )
    return attach(
        stored, scratch.materialize(duplicate_keys), *schemas.TRANSACTION_KEY
    ).select(*stored.columns, *exprs(outcome))


def _quarantine_messages(
    inputs: Inputs, warehouse: Warehouse, outcomes: DataFrame
) -> None:
    """Quarantine the unscored messages. Only these need their payload, so it is joined from the topic here."""
    rejected = outcomes.where(f"NOT {IS_SCORED}").select("seq", "card_id", "outcome")
    warehouse.quarantine(
        "backlog_messages", screening.set_aside(rejected.join(inputs.topic(), "seq"))
    )


@job
def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON records into typed transactions, flagging malformed ones.

    One row per record. ``error`` is ``bad_json`` unless the payload is exactly one strict JSON object, then
    ``bad_number`` for an unparseable card or amount, then ``bad_time``, and otherwise null.
    """
    return decode(Inputs(spark, data_dir).records()).select(
        *schemas.names(schemas.MESSAGE), "error"
    )


@job
def message_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each message against the lookup and postcode tables, and route it to scoring or quarantine.

    One row per record. ``outcome`` is the first that applies of the decoding errors, ``unknown_card``,
    ``bad_profile``, ``missing_field``, ``unknown_postcode``, ``duplicate`` and ``scored``.
    """
    validated = _load_validated_messages(spark, data_dir, output_dir).select(
        "seq", *schemas.TRANSACTION_KEY, "rejection"
    )
    outcomes = _with_outcome(scratch.materialize(validated))
    _quarantine_messages(
        Inputs(spark, data_dir), Warehouse(spark, output_dir), outcomes
    )
    return outcomes.select("seq", "card_id", "outcome")


@job
def backlog_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the whole backlog as one backfill, reproducing the streaming job's verdicts with the evidence for each.

    One row per scored message, with the limit, score, time and distance behind each rule's result. Card state is
    initialized from the published profiles, not from a streaming run. The history is read only if the warehouse has no
    lookup.
    """
    warehouse = Warehouse(spark, output_dir)
    outcomes = _build_outcome_timeline(
        _load_validated_messages(spark, data_dir, output_dir), "postcode"
    )
    columns = (
        "seq",
        "card_id",
        "amount",
        "postcode",
        "ts",
        *schemas.names(schemas.VERDICT),
    )
    verdicts, _ = run_concurrently(
        spark,
        lambda: warehouse.save(
            "backlog_verdicts",
            screening.judge(outcomes.where(IS_SCORED)).select(*columns),
        ),
        lambda: _quarantine_messages(
            Inputs(spark, data_dir), warehouse, outcomes.result()
        ),
    )
    return verdicts


@job
def snapshot_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each transaction independently against the lookup snapshot, without updating card positions.

    One row per scored message. Every trip is measured from the published location and time, so only a card's first
    verdict is guaranteed to match the streaming job's.
    """
    verdicts = screening.score_independently(
        screening.select_messages_to_score(
            _load_validated_messages(spark, data_dir, output_dir)
        )
    )
    evidence_columns = (
        "elapsed_seconds",
        "distance_km",
        "amount_ok",
        "score_ok",
        "travel_ok",
    )
    return verdicts.select("seq", "card_id", *evidence_columns, "status")


@job
def late_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List late-arriving transactions, declined for being older than their card's last genuine one.

    ``overtaken_by`` is the ``seq`` of that genuine message, or null if the card still had its published timestamp.
    ``otherwise_ok`` flags those that passed the amount and score rules.
    """
    return reports.find_late_transactions(
        _compute_verdicts(spark, data_dir, output_dir)
    )


@job
def rule_failure_breakdown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize daily declines and affected cards by combination of failed rules.

    One row per day of purchase and combination of the three rule results, the all-passed one included, with its
    share of the day.
    """
    return reports.summarize_rule_failures(
        _compute_verdicts(spark, data_dir, output_dir)
    )


@job
def blocked_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find cards whose last three or more transactions were all declined, so that support can unblock them.

    One row per card, summarizing the declines since its last genuine message: their count and sum, how many failed each
    rule, and how many were late. One future-dated purchase is enough to block a card indefinitely.
    """
    return reports.find_blocked_cards(_compute_verdicts(spark, data_dir, output_dir))


@job
def review_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Draw a deterministic stratified sample of 100 verdicts from each combination of failed rules.

    One row per sampled message. Smaller strata are included in full. ``weight`` is the number of verdicts that the
    row represents.
    """
    return reports.review_sample(_compute_verdicts(spark, data_dir, output_dir))


@job
def member_exposure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each member's limits, accepted spending and declines across all their cards.

    One row per member in the lookup, with zeros if there were no messages. Each message is attributed to the
    cardholder, regardless of its own ``member_id``.
    """
    inputs = Inputs(spark, data_dir)
    lookup = scratch.materialize(get_current_lookup(inputs, output_dir))
    return reports.compute_member_exposure(
        lookup,
        screening.judge(_build_scoring_timeline(_validate_records(inputs, lookup))),
    )


@job
def message_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the ledger by day, counting every message and its amount exactly once.

    One row per day of arrival and ``disposition``: ``stored_genuine``, ``stored_fraud``, ``already_in_ledger``, or
    the message's quarantine reason.
    """
    inputs = Inputs(spark, data_dir)
    outcomes = _build_outcome_timeline(
        _validate_records(inputs, get_current_lookup(inputs)), "arrival_ts"
    )
    ledger_keys = transactions.get_distinct_transaction_keys(inputs.history())
    return reports.build_reconciliation_report(
        outcomes.result(), screening.judge(outcomes.where(IS_SCORED)), ledger_keys
    )


@job
def legacy_clock_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the backlog on the correct and legacy 12-hour clocks, to find verdicts changed by the legacy noon bug.

    One row per scored message, with its time and verdict on both clocks. Each replay updates card positions from its
    own verdicts.
    """
    return reports.compare_clocks(
        _build_scoring_timeline(_load_validated_messages(spark, data_dir, output_dir))
    )


@job
def event_time_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore the backlog in event-time order, to find the verdicts caused only by arrival order.

    One row per message whose ``arrival_status`` and ``event_status`` differ.
    """
    return reports.compare_orders(
        _build_scoring_timeline(_load_validated_messages(spark, data_dir, output_dir))
    )


@job
def future_date_guard_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerated_seconds: int = 300,
) -> DataFrame:
    """List the verdicts that would change if future-dated purchases, which block their card, were always declined.

    One row per message whose verdict differs under the guard: the future-dated ones that it declines, and the later
    ones that they had blocked.
    """
    messages = _build_scoring_timeline(
        _load_validated_messages(spark, data_dir, output_dir), "arrival_ts"
    )
    return reports.compare_future_guard(messages, tolerated_seconds)


@job
def policy_what_if_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the backlog under twelve sets of thresholds, to measure their impact on verdict counts and amounts.

    One row per combination of sigma multiple, score floor and seconds per kilometre. ``newly_declined`` and
    ``newly_accepted`` compare it with the current policy.
    """
    inputs = Inputs(spark, data_dir)
    activity = profiles.compute_card_activity(
        transactions.deduplicate_postings(inputs.history())
    )
    lookup = scratch.materialize(
        profiles.filter_unambiguous_profiles(
            profiles.build_candidate_profiles(activity, get_initial_holders(inputs))
        )
    )
    policies = [
        Policy(sigmas=sigmas, score_floor=score_floor, seconds_per_km=seconds_per_km)
        for sigmas, score_floor, seconds_per_km in product(
            (3, 4), (200, 300), (2, 4, 8)
        )
    ]
    return reports.compare_policies(
        _build_scoring_timeline(_validate_records(inputs, lookup)), lookup, policies
    )


@job
def rescore_after_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescreen all messages, including quarantined ones, against the corrected lookup, and list the changed results.

    One row per message whose result (its verdict or quarantine reason) differs. The rows are written to the
    ``rescored_messages`` table; the original verdicts are not modified.
    """
    inputs = Inputs(spark, data_dir)
    ledger, deliveries, decoded = run_concurrently(
        spark,
        lambda: scratch.materialize(
            transactions.deduplicate_postings(inputs.history())
        ),
        lambda: scratch.materialize(
            transactions.filter_valid_postings(
                inputs.delivered(feeds.TRANSACTIONS)
            ).drop("line_text")
        ),
        lambda: scratch.materialize(decode(inputs.records()).drop("payload")),
    )
    corrected_ledger = transactions.apply_deliveries(ledger, deliveries)
    old_lookup, new_lookup = run_concurrently(
        spark,
        lambda: scratch.materialize(
            profiles.build_lookup(ledger, get_initial_holders(inputs))
        ),
        lambda: scratch.materialize(
            profiles.build_lookup(corrected_ledger, get_corrected_holders(inputs))
        ),
    )
    # Cards are screened independently, so only the messages of cards whose profile differs can change.
    affected = attach(
        decoded,
        profiles.compare_lookups(old_lookup, new_lookup),
        "card_id",
        how="left_semi",
    )

    def screen_affected(lookup: DataFrame, result_column: str) -> DataFrame:
        outcomes = _build_outcome_timeline(
            screening.validate_against_lookup(affected, lookup, inputs.postcodes())
        )
        rejected = (
            outcomes.result()
            .where(f"NOT {IS_SCORED}")
            .selectExpr("seq", "card_id", f"outcome AS {result_column}")
        )
        return rejected.union(
            screening.judge(outcomes.where(IS_SCORED)).select(
                "seq", "card_id", "status"
            )
        )

    before, after = run_concurrently(
        spark,
        lambda: screen_affected(old_lookup, "old_result"),
        lambda: screen_affected(new_lookup, "new_result"),
    )
    changed = before.join(after, ["seq", "card_id"]).where("old_result <> new_result")
    return Warehouse(spark, output_dir).save("rescored_messages", changed)
