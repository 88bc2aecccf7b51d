"""Topic monitoring jobs: message counts, sequence numbers, arrival lag and heavy hitters.

In their output, a "batch" is a one-second tumbling window on ``arrival_ts``. A window can span micro-batches, so each
job updates its stored results incrementally, and they do not depend on micro-batch boundaries.
"""

import logging
from abc import abstractmethod
from functools import reduce

from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.functions.times import HOUR, floor_time
from cardsieve.operators import screening
from cardsieve.operators.relational import attach, top_n_per_key
from cardsieve.operators.timeline import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    Timeline,
)
from cardsieve.session import moved, run_concurrently
from cardsieve.sources.messages import decode, decode_valid_messages
from cardsieve.storage import scratch
from cardsieve.storage.buckets import KeyFilter
from cardsieve.storage.tables import KeyedTable
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming.job import StreamJob

log = logging.getLogger(__name__)

_BATCH_START = f"{floor_time('arrival_ts', 1)} AS batch_start"
_SECOND = "unix_seconds(batch_start) AS second"
_IS_PROCESSED = "outcome IN ('scored', 'duplicate', 'unknown_card')"
# A catch-up batch after an outage spans too many seconds to log; the table still records all of them.
_LOGGED_SECONDS = 60


class _ValidatingMonitor(StreamJob):
    """A monitor that distinguishes *processed* messages, which get a screening decision, from invalid ones."""

    def __init__(self, warehouse: Warehouse, postcodes: DataFrame):
        super().__init__(warehouse)
        self._postcodes = postcodes

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode(stream).drop("payload")

    def process(self, batch_df: DataFrame, label: str) -> None:
        profiles = self.warehouse.lookup().profiles.read(
            KeyFilter(batch_df.where("error IS NULL"), "card_id")
        )
        validated_df = screening.validate_against_lookup(
            batch_df, profiles, self._postcodes
        )
        self.take(
            validated_df.selectExpr("*", "coalesce(rejection, 'scored') AS outcome"),
            label,
        )

    @abstractmethod
    def take(self, outcomes: DataFrame, label: str) -> None:
        """Record a batch of messages with an ``outcome`` column. Screening can call this with its decisions."""


class BatchCounts(_ValidatingMonitor):
    """Counts the messages received and processed in each second."""

    name = "batch_counts"

    def __init__(self, warehouse: Warehouse, postcodes: DataFrame):
        super().__init__(warehouse, postcodes)
        self._tallies = warehouse.table(
            "batch_counts", "batch_start timestamp, received bigint, processed bigint"
        )

    def take(self, outcomes: DataFrame, label: str) -> None:
        agg_exprs = exprs(
            "count(*) AS received", f"count_if({_IS_PROCESSED}) AS processed"
        )
        self._tallies.append(
            outcomes.groupBy(*exprs(_BATCH_START)).agg(*agg_exprs), label
        )
        if log.isEnabledFor(logging.INFO):
            latest_counts = (
                self._tallies.written_by(label)
                .sort("batch_start", ascending=False)
                .take(_LOGGED_SECONDS)
            )
            for row in reversed(latest_counts):
                log.info("%s: %d messages received, %d processed", *row)

    def counts(self) -> DataFrame:
        agg_exprs = exprs("sum(received) AS received", "sum(processed) AS processed")
        return self._tallies.read().groupBy("batch_start").agg(*agg_exprs)


class RecordNumbers(_ValidatingMonitor):
    """Assigns gapless sequence numbers to processed messages, per topic partition and per second within it."""

    name = "record_numbers"

    def __init__(self, warehouse: Warehouse, postcodes: DataFrame):
        super().__init__(warehouse, postcodes)
        self.trail = warehouse.table(
            "record_numbers",
            "seq bigint, topic_partition int, batch_start timestamp, running_number bigint, number_in_batch bigint",
        )
        counter_schema = "topic_partition int, numbered bigint"
        self._by_partition = warehouse.keyed_table(
            "partition_counters", counter_schema, "topic_partition"
        )
        self._by_second = warehouse.keyed_table(
            "second_counters",
            f"{counter_schema}, second bigint",
            "topic_partition",
            "second",
            cluster_by="second",
        )

    def take(self, outcomes: DataFrame, label: str) -> None:
        processed = outcomes.where(_IS_PROCESSED).selectExpr(
            "seq", "topic_partition", _BATCH_START, _SECOND
        )
        processed = scratch.materialize(processed)

        def assign_numbers(
            column: str, offsets: DataFrame, keys: list[str]
        ) -> DataFrame:
            ranked_df = (
                Timeline.of(processed, keys, "seq")
                .running(ROWS_THROUGH_CURRENT, place=("sum", "1"))
                .result()
            )
            return attach(ranked_df, offsets, *keys).selectExpr(
                "*", f"coalesce(numbered, 0) + place AS {column}"
            )

        def update_counters(counters: KeyedTable, column: str) -> None:
            numbered_df = moved(
                self.trail.written_by(label), outcomes.sparkSession
            ).selectExpr("*", _SECOND)
            counters.upsert(
                numbered_df.groupBy(counters.key).agg(
                    *exprs(f"max({column}) AS numbered")
                ),
                label,
            )

        by_partition = assign_numbers(
            "running_number", self._by_partition.read(), self._by_partition.key
        )
        by_second = assign_numbers(
            "number_in_batch",
            self._by_second.read(KeyFilter(processed, "second")),
            self._by_second.key,
        )
        self.trail.append(
            by_second.join(by_partition.select("seq", "running_number"), "seq"), label
        )
        run_concurrently(
            self.spark,
            lambda: update_counters(self._by_partition, "running_number"),
            lambda: update_counters(self._by_second, "number_in_batch"),
        )


class Preview(StreamJob):
    """Stores the first ``size`` raw messages of each second."""

    name = "preview"

    def __init__(self, warehouse: Warehouse, size: int = 10):
        super().__init__(warehouse)
        self._size = size
        self._shown = warehouse.table(
            "preview",
            "batch_start timestamp, position int, seq bigint, payload string, second bigint",
            "second",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(_BATCH_START, _SECOND, "seq", "payload")

    def process(self, batch_df: DataFrame, label: str) -> None:
        offsets = self._shown.read(KeyFilter(batch_df, "second"))
        offsets = offsets.groupBy("batch_start").agg(*exprs("max(position) AS taken"))
        top_df = top_n_per_key(
            batch_df, ["batch_start"], "seq", self._size, "place"
        ).join(offsets, "batch_start", "left")
        ranked_df = top_df.selectExpr("*", "coalesce(taken, 0) + place AS position")
        self._shown.append(ranked_df.where(f"position <= {self._size}"), label)

    def shown(self) -> DataFrame:
        return self._shown.read().drop("second")


class ArrivalLag(StreamJob):
    """Tracks lag and out-of-order events per partition and hour, since the travel rule declines out-of-order events."""

    name = "arrival_lag"
    _COUNTS = ("messages", "delayed", "future_dated", "out_of_order")

    def __init__(self, warehouse: Warehouse, lag_threshold_seconds: int = 60):
        super().__init__(warehouse)
        self._tolerated = lag_threshold_seconds
        metrics_ddl = ", ".join(
            f"{name} bigint" for name in (*self._COUNTS, "max_lag_seconds")
        )
        self._tallies = warehouse.table(
            "arrival_lag", f"topic_partition int, arrival_hour timestamp, {metrics_ddl}"
        )
        self._clocks = warehouse.keyed_table(
            "card_clocks",
            "card_id string, clock timestamp",
            "card_id",
            cluster_by="card_id",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_valid_messages(stream).selectExpr(
            "seq",
            "card_id",
            "ts",
            "topic_partition",
            f"{floor_time('arrival_ts', HOUR)} AS arrival_hour",
            "unix_seconds(arrival_ts) - unix_seconds(ts) AS lag_seconds",
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        prev_max_ts = self._clocks.read(KeyFilter(batch_df, "card_id"), before=label)
        events = (
            Timeline.of(batch_df, ["card_id"], "seq")
            .running(ROWS_BEFORE_CURRENT, latest_so_far=("max", "ts"))
            .result()
        )
        metrics = (
            attach(events, prev_max_ts, "card_id")
            .groupBy("topic_partition", "arrival_hour")
            .agg(
                *exprs(
                    "count(*) AS messages",
                    f"count_if(lag_seconds > {self._tolerated}) AS delayed",
                    "count_if(lag_seconds < 0) AS future_dated",
                    "count_if(ts < greatest(latest_so_far, clock)) AS out_of_order",
                    "max(lag_seconds) AS max_lag_seconds",
                )
            )
        )
        batch_max_ts = (
            batch_df.groupBy("card_id")
            .agg(*exprs("max(ts) AS latest"))
            .join(prev_max_ts, "card_id", "left")
        )
        new_max_ts = batch_max_ts.selectExpr(
            "card_id", "greatest(latest, clock) AS clock"
        )
        run_concurrently(
            self.spark,
            lambda: self._tallies.append(metrics, label),
            lambda: self._clocks.upsert(new_max_ts, label),
        )

    def report(self) -> DataFrame:
        agg_exprs = [
            *(f"sum({name}) AS {name}" for name in self._COUNTS),
            "max(max_lag_seconds) AS max_lag_seconds",
        ]
        return (
            self._tallies.read()
            .groupBy("topic_partition", "arrival_hour")
            .agg(*exprs(*agg_exprs))
        )


class HeavyHitters(StreamJob):
    """Tracks the cards and terminals that send at least ``share`` of the messages, using a fixed-size summary.

    This is the mergeable form of the Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012): a
    batch's exact counts are added to the counters, and the largest evicted count is subtracted from every
    counter. Counts are underestimated by at most ``error / 2`` times the number of messages.
    """

    name = "heavy_hitters"

    def __init__(
        self, warehouse: Warehouse, share: float = 0.005, error: float = 0.001
    ):
        super().__init__(warehouse)
        self._counters = round(2 / error)
        self._reported_share = share - error / 2
        self._summary = warehouse.table(
            "heavy_hitters", "kind string, entity_id string, messages bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_valid_messages(stream).select("card_id", "pos_id")

    def process(self, batch_df: DataFrame, label: str) -> None:
        entities = batch_df.selectExpr(
            "stack(3, 'card', card_id, 'terminal', pos_id, 'total', '') AS (kind, entity_id)",
            "1L AS messages",
        )
        merged_df = entities.where("entity_id IS NOT NULL").union(self._summary.read())
        merged_df = merged_df.groupBy("kind", "entity_id").agg(
            *exprs("sum(messages) AS messages")
        )
        # A sort with a limit runs as a per-task top-N, which bounds the input to the window functions below.
        dfs_by_kind = (
            merged_df.where(f"kind = '{kind}'")
            for kind in ("card", "terminal", "total")
        )
        top_dfs = (
            df.sort("messages", ascending=False).limit(self._counters + 1)
            for df in dfs_by_kind
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY kind ORDER BY messages DESC) AS place"
        )
        ranked_df = reduce(DataFrame.union, top_dfs).selectExpr("*", rank_expr)
        decrement_expr = (
            f"max(if(place > {self._counters}, messages, 0)) OVER (PARTITION BY kind)"
        )
        decremented_df = ranked_df.selectExpr(
            "kind", "entity_id", f"messages - {decrement_expr} AS messages"
        )
        self._summary.replace(decremented_df.where("messages > 0"), label)

    def report(self) -> DataFrame:
        summary = self._summary.read()
        (total,) = (
            summary.where("kind = 'total'")
            .selectExpr("coalesce(sum(messages), 0)")
            .first()
        )
        heavy_hitters = summary.where(
            f"kind <> 'total' AND messages >= {self._reported_share * total}D"
        )
        return heavy_hitters.selectExpr("*", f"{total}L AS total_messages")
