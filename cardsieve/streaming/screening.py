"""The streaming fraud screening job."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve import schemas, session
from cardsieve.functions import exprs
from cardsieve.functions.rules import IS_FRAUD, IS_GENUINE
from cardsieve.operators import screening, sieve
from cardsieve.operators.places import geocode_stream
from cardsieve.operators.recurrence import join_dimension_for_fold
from cardsieve.operators.relational import fits_broadcast
from cardsieve.operators.screening import IS_COMPLETE, IS_SCORED, IS_SCREENABLE
from cardsieve.operators.timeline import Timeline
from cardsieve.policy import DEFAULT_POLICY, Policy
from cardsieve.schemas import TRANSACTION_KEY
from cardsieve.sources.messages import decode
from cardsieve.storage import scratch
from cardsieve.storage.buckets import KeyFilter, estimate_input_bytes
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming.deduplication import (
    IS_MESSAGE,
    deduplicate_batch,
    with_copy_counts,
)
from cardsieve.streaming.job import StreamJob

log = logging.getLogger(__name__)

_DECISION_SCHEMA = (
    f"{schemas.MESSAGE}, topic_partition int, arrival_ts timestamp, batch string, outcome string, payload string, "
    f"is_first boolean, lookup_version int, country string, lat double, lon double, {schemas.VERDICT}"
)
_REJECTION_SCHEMA = "ts timestamp, card_id string, amount double, identity_hash bigint, is_settled boolean"
_TRANSACTION_KEY_HASH = "xxhash64(ts, card_id, amount + 0D) AS identity_hash"
_VALIDATION_ONLY_COLUMNS = (
    "payload",
    "error",
    "copies",
    "rejection",
    "published_postcode",
    "published_lat",
)
_COUNTS = (
    "count(*) AS messages",
    f"count_if({IS_GENUINE}) AS genuine",
    f"count_if({IS_FRAUD}) AS fraud",
)

# Takes a batch's stored decisions and its label.
Sink = Callable[[DataFrame, str], None]
# The messages to score and the messages to quarantine, each with its card attributes and outcome.
_RoutedBatch = tuple[Timeline, DataFrame]


class Screening(StreamJob):
    """Screens every message against the current lookup and records the outcome.

    Deduplication state is kept in Spark's state store. Each card's last position is kept in the lookup, so a
    batch is scored by the same sliced recurrence as a backfill and a hot card is not limited to one task.
    The lookup is reloaded for every batch, so a newly published version takes effect without a restart, and
    reads are pruned to the buckets containing the batch's cards.

    Each batch first writes its ``decisions``, which also back the quarantine and batch log. The ledger and the lookup
    are then updated from that stored copy, so they stay consistent with it even on a retry under a newer lookup.
    """

    name = "screening"
    # Columns that a subclass's ``judge`` adds to the decisions.
    extra_fields: tuple[str, ...] = ()

    def __init__(
        self,
        warehouse: Warehouse,
        postcodes: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(warehouse)
        self.postcodes = postcodes
        self.policy = policy
        self.decisions = warehouse.table(
            "decisions", ", ".join([_DECISION_SCHEMA, *self.extra_fields])
        )
        self._ledger = warehouse.ledger()
        self._positions = warehouse.lookup().positions
        self._refusals = warehouse.table(
            "refused_transactions", _REJECTION_SCHEMA, cluster_by="identity_hash"
        )
        self.sinks: list[Sink] = [
            self._record,
            self._move_cards,
            self._note_refusals,
            self._report,
        ]

    def verdicts(self) -> DataFrame:
        return self.decisions.read().where(IS_SCORED)

    def quarantine(self) -> DataFrame:
        """Return the unscored messages, each with its payload and rejection reason."""
        return screening.set_aside(self.decisions.read())

    def batch_log(self) -> DataFrame:
        return self.decisions.read().groupBy("batch").agg(*exprs(*_COUNTS))

    def card_terms(self, profiles: DataFrame, positions: DataFrame | None) -> DataFrame:
        """Return one row of attributes per card, to be joined to the card's messages for ``judge``."""
        return screening.card_terms(profiles, self.postcodes, positions)

    def judge(self, messages: Timeline) -> DataFrame:
        return screening.judge(messages, self.policy)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_copy_counts(
            geocode_stream(decode(stream), self.postcodes), counted=IS_COMPLETE
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.screen(batch_df, label)

    def screen(self, batch_df: DataFrame, label: str, predicate: str = "true") -> None:
        """Screen the messages in a batch that match ``predicate``."""
        if not self.decisions.has(label):
            self.decisions.append(
                self._decide(batch_df, f"{IS_MESSAGE} AND {predicate}", label), label
            )
        decisions = session.moved(
            self.decisions.written_by(label), batch_df.sparkSession
        )
        session.run_concurrently(
            self.spark, *(partial(sink, decisions, label) for sink in self.sinks)
        )

    def _decide(self, batch_df: DataFrame, predicate: str, label: str) -> DataFrame:
        profiles = self.warehouse.lookup().profiles
        if not profiles.version:
            raise ValueError(
                f"no lookup has been published in {self.warehouse.location}"
            )
        card_ids = batch_df.where(predicate).selectExpr(
            "card_id", "error IS NULL AS is_readable"
        )
        route = self._route
        if sieve.should_use_bloom_filter(self.spark, estimate_input_bytes(batch_df)):
            # A read filtered by many keys scans the keys several times, so deduplicate the card IDs first.
            card_ids = scratch.materialize(
                card_ids.groupBy("card_id").agg(
                    *exprs("bool_or(is_readable) AS is_readable")
                )
            )
            route = partial(self._route_large, card_ids.select("card_id"))
        card_filter = KeyFilter(
            card_ids.where("is_readable"), "card_id", is_exact=False
        )
        positions = (
            self._positions.read(card_filter) if self._positions.version else None
        )
        card_attrs = self.card_terms(profiles.read(card_filter), positions)
        to_score, quarantined = route(
            batch_df, predicate, card_attrs, profiles.version > 1
        )
        decisions = self.judge(to_score).unionByName(
            quarantined, allowMissingColumns=True
        )
        return decisions.selectExpr(
            "*", f"'{label}' AS batch", f"{profiles.version} AS lookup_version"
        )

    def _route(
        self,
        batch_df: DataFrame,
        predicate: str,
        card_attrs: DataFrame,
        is_republished: bool,
    ) -> _RoutedBatch:
        validated = screening.validate_messages(batch_df.where(predicate), card_attrs)
        outcomes = screening.with_outcome(
            validated, self._unjudged(batch_df, predicate, is_republished)
        )
        to_score, quarantined = _split_by_outcome(outcomes)
        return (
            Timeline.of(to_score.drop(*_VALIDATION_ONLY_COLUMNS), ["card_id"], "seq"),
            quarantined,
        )

    def _route_large(
        self,
        card_ids: DataFrame,
        batch_df: DataFrame,
        predicate: str,
        card_attrs: DataFrame,
        is_republished: bool,
    ) -> _RoutedBatch:
        """Like ``_route``, but join card attributes only to quarantine candidates. The rest are joined when scored."""
        messages = batch_df.where(predicate)
        duplicates = self._repeats(batch_df, predicate, is_republished)
        cards = scratch.materialize(card_ids.join(card_attrs, "card_id", "left"))
        rejected_cards = cards.where(f"NOT ({IS_SCREENABLE})")
        duplicate_count = duplicates.count()
        complete = Timeline.of(messages.where(IS_COMPLETE), ["card_id"], "seq")
        flagged = sieve.mark(
            messages, rejected_cards, ["card_id"], rejected_cards.count(), "_of_refused"
        )
        flagged = sieve.mark(
            flagged, duplicates, ["seq"], duplicate_count, "_repeating"
        )
        is_valid = f"{IS_COMPLETE} AND NOT _of_refused AND NOT _repeating"
        valid = flagged.where(is_valid).select(messages.columns)
        quarantine_candidates = flagged.where(f"NOT ({is_valid})").select(
            messages.columns
        )

        if fits_broadcast(self.spark, duplicate_count):
            duplicates = F.broadcast(duplicates)
        validated = screening.validate_messages(quarantine_candidates, cards).join(
            duplicates, "seq", "left"
        )
        is_first = f"CASE WHEN repeat IS NOT NULL THEN repeat.is_first WHEN {IS_COMPLETE} THEN true END AS is_first"
        outcome = "coalesce(rejection, repeat.outcome, 'scored') AS outcome"
        passed, quarantined = _split_by_outcome(
            validated.selectExpr("* EXCEPT (repeat)", is_first, outcome)
        )

        valid = valid.selectExpr("*", "true AS is_first", "'scored' AS outcome").drop(
            *_VALIDATION_ONLY_COLUMNS
        )
        to_score = complete.with_rows(valid.union(passed.select(valid.columns)))
        return (
            join_dimension_for_fold(
                to_score, cards.where(IS_SCREENABLE).drop(*_VALIDATION_ONLY_COLUMNS)
            ),
            quarantined,
        )

    def _repeats(
        self, batch_df: DataFrame, predicate: str, is_republished: bool
    ) -> DataFrame:
        """Return the ``seq`` of each complete duplicate message, with its outcome if it passes validation."""
        candidates = self._possible_repeats(batch_df, is_republished)
        messages = candidates.where(predicate).selectExpr(
            "seq", "string(NULL) AS rejection"
        )
        duplicates = screening.with_outcome(
            messages, self._unjudged(candidates, predicate, is_republished)
        )
        duplicates = duplicates.where("is_first IS NOT TRUE").selectExpr(
            "seq", "struct(is_first, outcome) AS repeat"
        )
        return scratch.materialize(duplicates)

    def _possible_repeats(self, batch_df: DataFrame, is_republished: bool) -> DataFrame:
        """Return the batch's rows for duplicated or previously rejected transactions. May include false positives."""
        counted = batch_df.where("copies <> 0").drop("payload")
        keys = counted.where("copies > 1").select(*TRANSACTION_KEY)
        if is_republished:
            hash_filter = KeyFilter(
                counted.where(IS_MESSAGE).selectExpr(_TRANSACTION_KEY_HASH),
                "identity_hash",
                is_exact=False,
            )
            keys = keys.union(self._refusals.read(hash_filter).select(*TRANSACTION_KEY))
        keys = scratch.materialize(keys)
        return scratch.materialize(
            sieve.apply_bloom_filter(counted, keys, TRANSACTION_KEY, keys.count())
        )

    def _unjudged(
        self, batch_df: DataFrame, predicate: str, is_republished: bool
    ) -> DataFrame:
        """Return ``seq`` and ``is_first`` for the messages that are eligible for scoring if they pass validation."""
        eligible = deduplicate_batch(batch_df).selectExpr("seq", "true AS is_first")
        if not is_republished:
            return eligible
        eligible = eligible.union(
            self._second_chances(batch_df.where(predicate)).selectExpr("seq", "false")
        )
        return eligible.groupBy("seq").agg(*exprs("bool_and(is_first) AS is_first"))

    def _second_chances(self, messages: DataFrame) -> DataFrame:
        """Return duplicates to score if they pass validation, because earlier lookups rejected every previous copy."""
        candidates = messages.where(IS_COMPLETE).selectExpr(
            *TRANSACTION_KEY, "seq", _TRANSACTION_KEY_HASH
        )
        rejections = self._refusals.read(KeyFilter(candidates, "identity_hash"))
        grouped = candidates.unionByName(rejections, allowMissingColumns=True).groupBy(
            *TRANSACTION_KEY
        )
        return grouped.agg(
            *exprs("min(seq) AS seq", "bool_or(is_settled) AS is_settled")
        ).where("NOT is_settled")

    def _record(self, decisions: DataFrame, label: str) -> None:
        self._ledger.record(screening.to_ledger_rows(decisions.where(IS_SCORED)), label)

    def _move_cards(self, decisions: DataFrame, label: str) -> None:
        self._positions.upsert(screening.get_last_positions(decisions), label)

    def _note_refusals(self, decisions: DataFrame, label: str) -> None:
        """Record first occurrences that were rejected, and duplicates that were later scored."""
        updates = decisions.where(f"is_first <> ({IS_SCORED})")
        self._refusals.append(
            updates.selectExpr(
                *TRANSACTION_KEY, _TRANSACTION_KEY_HASH, "NOT is_first AS is_settled"
            ),
            label,
        )

    def _report(self, decisions: DataFrame, label: str) -> None:
        if log.isEnabledFor(logging.INFO):
            log.info(
                "batch %s: %d messages, %d genuine, %d fraud",
                label,
                *decisions.selectExpr(*_COUNTS).first(),
            )


def _split_by_outcome(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into those to score, with their payloads set to null, and those to quarantine."""
    outcomes = scratch.materialize(
        outcomes.withColumn("payload", F.expr(f"if({IS_SCORED}, NULL, payload)"))
    )
    return outcomes.where(IS_SCORED), outcomes.where(f"NOT {IS_SCORED}")
