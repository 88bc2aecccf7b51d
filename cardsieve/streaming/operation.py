"""Screening pipeline that interleaves the issuer's deliveries with the message stream in date order."""

import time
from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.functions.times import utc_date
from cardsieve.operators.relational import create_literal_df
from cardsieve.policy import DEFAULT_POLICY, Policy
from cardsieve.sources import feeds
from cardsieve.sources.feeds import FeedLines
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming import monitors
from cardsieve.streaming.deduplication import IS_MESSAGE
from cardsieve.streaming.screening import Screening

_APPLIED_DELIVERY_SCHEMA = "delivered_on date, digest string, before_seq bigint"
_POLL_SECONDS = 600


class ScreeningPipeline(Screening):
    """Applies each delivery just before the first message with a later arrival date, and maintains the audit trail.

    Micro-batches are split at those messages, so results do not depend on batch boundaries. A delivery is identified
    by its date and a digest of its lines: it is reapplied if a file is added, and otherwise applied only once.

    Args:
        read_lines: returns all delivered lines of a feed. Polled on each new arrival date and every ten minutes.
        apply_delivery: stores one delivery's lines and publishes the next lookup version, once per label.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        postcodes: DataFrame,
        read_lines: FeedLines,
        apply_delivery: Callable[[FeedLines, str], None],
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(warehouse, postcodes, policy)
        self._lines = read_lines
        self._apply = apply_delivery
        self._taken = warehouse.table("taken_deliveries", _APPLIED_DELIVERY_SCHEMA)
        self._waiting: list[tuple[date, str]] = []
        self._polled_for, self._polled_at = date.min, 0.0
        self._repeated: dict[bool, DataFrame] = {}
        self.counts = monitors.BatchCounts(warehouse, postcodes)
        self.numbers = monitors.RecordNumbers(warehouse, postcodes)
        self.sinks += [self.counts.take, self.numbers.take]

    def process(self, batch_df: DataFrame, label: str) -> None:
        self._repeated.clear()
        remaining_filter = "true"
        for index, (day, digest, before_seq) in enumerate(self._due(batch_df, label)):
            self.screen(
                batch_df,
                f"{label}-before{index}",
                f"{remaining_filter} AND seq < {before_seq}L",
            )
            self._apply_delivery(day, digest)
            remaining_filter = f"seq >= {before_seq}L"
        self.screen(batch_df, label, remaining_filter)

    def finish(self) -> None:
        """Apply the pending deliveries that no later message has triggered."""
        for day, digest in self._untaken():
            self._apply_delivery(day, digest)
            self._taken.append(
                create_literal_df(
                    self.spark, _APPLIED_DELIVERY_SCHEMA, [(day, digest, None)]
                )
            )

    def _possible_repeats(self, batch_df: DataFrame, is_republished: bool) -> DataFrame:
        """Return duplicate candidates, cached across the segments of a micro-batch.

        A transaction rejected in one segment and repeated in a later one has already been counted twice.
        """
        if is_republished not in self._repeated:
            self._repeated[is_republished] = super()._possible_repeats(
                batch_df, is_republished
            )
        return self._repeated[is_republished]

    def _due(self, batch_df: DataFrame, label: str) -> list[tuple[date, str, int]]:
        """Return the deliveries due within a batch, persisting them first so that a retry uses the same splits."""
        if self._taken.has(label):
            return sorted(self._taken.written_by(label).collect())
        min_seq_by_date = dict(
            batch_df.where(IS_MESSAGE)
            .groupBy(*exprs(utc_date("arrival_ts")))
            .min("seq")
            .collect()
        )
        latest_date = max(min_seq_by_date, default=date.min)
        if (
            latest_date > self._polled_for
            or time.monotonic() > self._polled_at + _POLL_SECONDS
        ):
            self._waiting, self._polled_for, self._polled_at = (
                self._untaken(),
                latest_date,
                time.monotonic(),
            )
        due_deliveries = [
            (
                day,
                digest,
                min(
                    seq
                    for arrival_date, seq in min_seq_by_date.items()
                    if arrival_date > day
                ),
            )
            for day, digest in self._waiting
            if day < latest_date
        ]
        if due_deliveries:
            self._taken.append(
                create_literal_df(self.spark, _APPLIED_DELIVERY_SCHEMA, due_deliveries),
                label,
            )
            self._waiting = self._waiting[len(due_deliveries) :]
        return due_deliveries

    def _untaken(self) -> list[tuple[date, str]]:
        lines = reduce(DataFrame.unionByName, map(self._lines, feeds.FEEDS))
        deliveries = lines.groupBy("delivered_on").agg(
            *exprs(f"{feeds.DIGEST} AS digest")
        )
        return sorted(
            deliveries.join(
                self._taken.read(), deliveries.columns, "left_anti"
            ).collect()
        )

    def _apply_delivery(self, day: date, digest: str) -> None:
        self._apply(
            lambda feed: self._lines(feed).where(f"delivered_on = DATE '{day}'"),
            f"delivery-{day}-{digest}",
        )
