"""Variants of the base screening job with different scoring logic or additional outputs."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions import exprs
from cardsieve.functions.rules import IS_FRAUD, IS_GENUINE
from cardsieve.functions.times import HOUR, floor_seconds, utc_date
from cardsieve.models import rule_weights
from cardsieve.operators import adaptive
from cardsieve.operators.relational import attach, without
from cardsieve.operators.screening import IS_SCORED
from cardsieve.operators.timeline import Timeline
from cardsieve.policy import DEFAULT_POLICY, Policy
from cardsieve.sources import feeds
from cardsieve.sources.replay import Replay
from cardsieve.storage.buckets import KeyFilter
from cardsieve.storage.tables import Table
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming.job import StreamJob
from cardsieve.streaming.screening import Screening

log = logging.getLogger(__name__)


class AdaptiveScreening(Screening):
    """Updates a card's limit after each genuine transaction, without waiting for the next lookup rebuild."""

    def __init__(
        self,
        warehouse: Warehouse,
        postcodes: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(warehouse, postcodes, policy)
        self._basis = warehouse.keyed_table(
            "limit_basis", adaptive.BASIS_SCHEMA, "card_id", cluster_by="card_id"
        )
        self.sinks.append(self._extend_basis)

    def judge(self, messages: Timeline) -> DataFrame:
        # A new lookup version can include new cards and corrections, so rebuild the limit basis from the ledger.
        metadata = {"lookup": self.warehouse.lookup().profiles.version}
        if self._basis.notes != metadata:
            self._basis.replace(
                adaptive.build_initial_basis(
                    self.warehouse.ledger().read(), self.policy
                ),
                notes=metadata,
            )
        return adaptive.judge(
            messages,
            self._basis.read(KeyFilter(messages.rows, "card_id", is_exact=False)),
            self.policy,
        )

    def _extend_basis(self, decisions: DataFrame, label: str) -> None:
        basis = self._basis.read(
            KeyFilter(decisions.where(IS_GENUINE), "card_id", is_exact=False)
        )
        self._basis.upsert(adaptive.update_basis(basis, decisions, self.policy), label)


def _get_score_updates_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "score_updates", f"{schemas.SCORE}, delivered_on date", cluster_by="member_id"
    )


class ScoreFeed(StreamJob):
    """Ingests credit score files as they arrive."""

    name = "score_feed"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._updates = _get_score_updates_table(warehouse)

    def process(self, batch_df: DataFrame, label: str) -> None:
        self._updates.append(
            feeds.parse(batch_df, feeds.SCORES).where("score IS NOT NULL"), label
        )
        self.warehouse.quarantine_batch(
            "score_feed", feeds.build_quarantine_rows(batch_df), label
        )


class ScoreFeedScreening(Screening):
    """Screens each message using the latest ``ScoreFeed`` credit score delivered before the message's arrival date."""

    extra_fields = ("score_date date",)

    def card_terms(self, profiles: DataFrame, positions: DataFrame | None) -> DataFrame:
        """Add an array of the cardholder's scores, the lowest per delivery date, to avoid a join on the messages."""
        holder_filter = KeyFilter(profiles, "member_id", is_exact=False)
        updates = (
            _get_score_updates_table(self.warehouse)
            .read(holder_filter)
            .withColumnRenamed("member_id", "holder_id")
        )
        daily_min = updates.groupBy("holder_id", "delivered_on").agg(
            *exprs("min(score) AS score")
        )
        history = daily_min.groupBy("holder_id").agg(
            *exprs("collect_list(struct(delivered_on, score)) AS updates")
        )
        return attach(super().card_terms(profiles, positions), history, "holder_id")

    def judge(self, messages: Timeline) -> DataFrame:
        return super().judge(messages.transform(self._with_current_scores))

    def _with_current_scores(self, messages: DataFrame) -> DataFrame:
        latest_score = f"array_max(filter(updates, known -> known.delivered_on < {utc_date('arrival_ts')})) AS in_force"
        return messages.selectExpr("*", latest_score).selectExpr(
            "* EXCEPT (score, updates, in_force)",
            "coalesce(in_force.score, score) AS score",
            "in_force.delivered_on AS score_date",
        )


class ModelScreening(Screening):
    """Adds a fraud probability computed from the rule weights saved in the warehouse. Verdicts are unchanged."""

    extra_fields = ("probability double",)

    def __init__(
        self,
        warehouse: Warehouse,
        postcodes: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(warehouse, postcodes, policy)
        self._weights = rule_weights.load(warehouse)

    def judge(self, messages: Timeline) -> DataFrame:
        probability_expr = rule_weights.probability(self._weights, self.policy)
        return (
            super()
            .judge(messages)
            .selectExpr("*", f"{probability_expr} AS probability")
        )


class DashboardScreening(Screening):
    """Also aggregates verdicts by event-time hour and cardholder country. Late messages are always included."""

    _CELL = ("hour", "country")
    _MEASURES = ("genuine", "fraud", "fraud_amount", "fraud_cards")

    def __init__(
        self,
        warehouse: Warehouse,
        postcodes: DataFrame,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(warehouse, postcodes, policy)
        keys = "hour bigint, country string"
        measures = (
            "genuine bigint, fraud bigint, fraud_amount double, fraud_cards bigint"
        )
        self._hours = warehouse.keyed_table(
            "hourly_verdicts", f"{keys}, {measures}", *self._CELL, cluster_by="hour"
        )
        self._declined = warehouse.table(
            "hourly_declined_cards", f"{keys}, card_id string, entry bigint", "entry"
        )
        self.sinks.append(self._update_hours)

    def hours(self) -> DataFrame:
        return self._hours.read().selectExpr(
            "timestamp_seconds(hour) AS hour_start", "* EXCEPT (hour)"
        )

    def _update_hours(self, decisions: DataFrame, label: str) -> None:
        verdicts = decisions.where(IS_SCORED).selectExpr(
            "*", f"{floor_seconds('ts', HOUR)} AS hour"
        )
        declined = verdicts.where(IS_FRAUD).selectExpr(
            *self._CELL, "card_id", "xxhash64(hour, card_id) AS entry"
        )
        already_counted = self._declined.read(
            KeyFilter(declined, "entry", is_exact=False)
        )
        self._declined.append(
            without(declined.distinct(), already_counted, declined.columns), label
        )

        increments = verdicts.selectExpr(
            *self._CELL,
            f"bigint({IS_GENUINE}) AS genuine",
            f"bigint({IS_FRAUD}) AS fraud",
            f"if({IS_FRAUD}, amount, 0) AS fraud_amount",
            "0L AS fraud_cards",
            "true AS is_new",
        )
        newly_declined = self._declined.written_by(label).selectExpr(
            *self._CELL, "1L AS fraud_cards"
        )
        totals = (
            increments.unionByName(newly_declined, allowMissingColumns=True)
            .unionByName(
                self._hours.read(KeyFilter(verdicts, "hour", is_exact=False)),
                allowMissingColumns=True,
            )
            .groupBy(*self._CELL)
            .agg(
                *exprs(
                    "bool_or(is_new) AS is_new",
                    *(f"sum({name}) AS {name}" for name in self._MEASURES),
                )
            )
        )
        self._hours.upsert(totals.where("is_new"), label)


class _CrashingScreening(Screening):
    """Injects a failure at the worst point: after a batch's writes, but before Spark commits it to the checkpoint."""

    has_crashed = False

    def process(self, batch_df: DataFrame, label: str) -> None:
        super().process(batch_df, label)
        self.has_crashed = True
        raise RuntimeError("planned failure of the recovery drill")


def run_recovery_drill(
    warehouse: Warehouse, replay: Replay, postcodes: DataFrame
) -> Screening:
    """Screen a replay in three runs: the first stops cleanly, the second crashes, and the third runs to completion."""
    with Screening(warehouse, postcodes).running(replay.stream) as query:
        replay.step(query)
    crashing_job = _CrashingScreening(warehouse, postcodes)
    try:
        with crashing_job.running(replay.stream) as query:
            replay.step(query)
    except StreamingQueryException:
        if not crashing_job.has_crashed:
            raise
        log.info("the second run failed as planned")
    return Screening(warehouse, postcodes).run(replay)
