"""Streaming jobs that detect suspicious patterns in each card's transactions, by event time.

A message can be days late or dated a year ahead, so any watermark would drop data. These jobs instead store their
results in tables, and each micro-batch updates the results that its transactions can affect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.functions.numbers import double
from cardsieve.functions.times import floor_seconds
from cardsieve.operators.relational import attach
from cardsieve.operators.timeline import (
    RANGE_BEFORE_CURRENT,
    RANGE_THROUGH_CURRENT,
    Timeline,
)
from cardsieve.storage import scratch
from cardsieve.storage.buckets import KeyFilter
from cardsieve.storage.warehouse import Warehouse
from cardsieve.streaming.deduplication import TransactionJob


class _TransactionIndex:
    """Transaction history indexed by card and time bucket, for looking up transactions near those in a batch.

    The table is clustered by ``cell``, a hash of the card ID and time bucket, so hot cards do not cause skew.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: str, bucket_seconds: int
    ):
        self._table = warehouse.table(name, f"{schema}, cell bigint", cluster_by="cell")
        self._width = bucket_seconds

    def add(self, df: DataFrame, label: str) -> None:
        self._table.append(df.selectExpr("*", f"{self._cell(0)} AS cell"), label)

    def around(self, df: DataFrame, offsets: Sequence[int]) -> DataFrame:
        """Return the same cards' stored transactions in the time buckets at ``offsets`` from those in ``df``."""
        cells = df.selectExpr(
            f"explode(array({', '.join(map(self._cell, offsets))})) AS cell"
        )
        return self._table.read(KeyFilter(cells, "cell"))

    def _cell(self, offset: int) -> str:
        return f"xxhash64(card_id, {floor_seconds('ts', self._width)} + {offset * self._width})"


class VelocityAlerts(TransactionJob):
    """Alerts on cards whose transaction count in a sliding window reaches a threshold. Windows overlap by half."""

    name = "velocity_alerts"
    details = ("pos_id",)

    def __init__(
        self, warehouse: Warehouse, threshold: int = 4, window_seconds: int = 600
    ):
        super().__init__(warehouse)
        self._threshold = threshold
        self._slide = window_seconds // 2
        self._recall = _TransactionIndex(
            warehouse,
            "velocity_recall",
            "card_id string, ts timestamp, amount double, pos_id string",
            self._slide,
        )
        self.alerts = warehouse.keyed_table(
            "velocity_alerts",
            "card_id string, period_start timestamp, transactions bigint, total_amount double, terminals bigint",
            "card_id",
            "period_start",
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        self._recall.add(batch_df, label)
        affected_windows = self._in_periods(batch_df).select(self.alerts.key).distinct()
        nearby_transactions = self._in_periods(
            self._recall.around(batch_df, (-1, 0, 1))
        )
        measures = (
            "count(*) AS transactions",
            "sum(amount) AS total_amount",
            "count(DISTINCT pos_id) AS terminals",
        )
        window_totals = (
            attach(
                nearby_transactions, affected_windows, *self.alerts.key, how="left_semi"
            )
            .groupBy(self.alerts.key)
            .agg(*exprs(*measures))
        )
        self.alerts.upsert(
            window_totals.where(f"transactions >= {self._threshold}"), label
        )

    def _in_periods(self, df: DataFrame) -> DataFrame:
        start = floor_seconds("ts", self._slide)
        window_starts = f"array(timestamp_seconds({start}), timestamp_seconds({start} - {self._slide}))"
        return df.selectExpr("*", f"explode({window_starts}) AS period_start")


class ProbeThenSpend(TransactionJob):
    """Detects card testing: a large charge shortly after a small probe charge, regardless of arrival order."""

    name = "probe_then_spend"
    _CHARGE = "seq bigint, card_id string, ts timestamp, amount double"

    def __init__(
        self,
        warehouse: Warehouse,
        max_probe: float = 2,
        min_spend: float = 100,
        seconds: int = 600,
    ):
        super().__init__(warehouse)
        self._is_probe = f"(amount > 0 AND amount <= {double(max_probe)})"
        self._is_spend = f"amount >= {double(min_spend)}"
        self.relevant = f"{self._is_probe} OR {self._is_spend}"
        self._seconds = seconds
        self._recall = _TransactionIndex(
            warehouse, "probe_recall", self._CHARGE, seconds
        )
        self._sightings = warehouse.table(
            "probed_spends", f"{self._CHARGE}, probes bigint, probe_seq bigint"
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        self._recall.add(batch_df, label)
        nearby_transactions = self._recall.around(batch_df, (-1, 0, 1)).selectExpr(
            "*", "unix_seconds(ts) AS second"
        )
        probe_flag = f"int({self._is_probe})"
        probe_counts = (
            Timeline.store(nearby_transactions, ["card_id"], "second")
            .trailing_sums(
                within_reach=(probe_flag, self._seconds + 1),
                same_second=(probe_flag, 1),
            )
            .running(
                RANGE_BEFORE_CURRENT,
                last_probe=("max", f"if({self._is_probe}, struct(second, seq), NULL)"),
            )
            .result()
            .selectExpr(
                "*",
                "within_reach - same_second AS probes",
                "last_probe.seq AS probe_seq",
            )
        )
        self._sightings.append(
            probe_counts.where(f"{self._is_spend} AND probes > 0"), label
        )

    def findings(self) -> DataFrame:
        """Return the detection with the most probes per charge, as counts at a lookup range's edge can be partial."""
        detections = self._sightings.read().groupBy("seq", "card_id", "ts", "amount")
        return detections.agg(
            *exprs("max(probes) AS probes", "max_by(probe_seq, probes) AS probe_seq")
        )


class CardSessions(TransactionJob):
    """Sessionizes each card's transactions. A late transaction can extend a session or merge two sessions.

    A session is stored as one row per postcode, so that distinct postcodes can still be counted after a merge.
    """

    name = "card_sessions"
    details = ("postcode",)
    _TOTALS = ("sum(transactions) AS transactions", "sum(total_amount) AS total_amount")

    def __init__(self, warehouse: Warehouse, gap_seconds: int = 1800):
        super().__init__(warehouse)
        self._gap = gap_seconds
        self._visits = warehouse.keyed_table(
            "session_places",
            "card_id string, opened bigint, postcode string, closed bigint, transactions bigint, total_amount double",
            "card_id",
            "opened",
            "postcode",
            cluster_by="card_id",
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        new_intervals = batch_df.groupBy(
            "card_id", *exprs("unix_seconds(ts) AS opened"), "postcode"
        ).agg(
            *exprs(
                "max(unix_seconds(ts)) AS closed",
                "count(*) AS transactions",
                "sum(amount) AS total_amount",
            )
        )
        time_bounds = batch_df.groupBy("card_id").agg(
            *exprs(
                f"unix_seconds(min(ts)) - {self._gap} AS since",
                f"unix_seconds(max(ts)) + {self._gap} AS until",
            )
        )
        stored_sessions = attach(
            self._visits.read(KeyFilter(batch_df, "card_id")),
            time_bounds,
            "card_id",
            how="inner",
        )
        affected_sessions = stored_sessions.where("closed >= since AND opened <= until")
        affected_sessions = affected_sessions.selectExpr(
            *new_intervals.columns, "true AS is_stored"
        )
        intervals = affected_sessions.unionByName(
            new_intervals, allowMissingColumns=True
        )
        # An interval starts a new session unless it begins within the session gap of an earlier interval's end.
        sessionized = scratch.materialize(
            Timeline.store(intervals, ["card_id"], "opened")
            .running(RANGE_BEFORE_CURRENT, busy_until=("max", "closed"))
            .running(
                RANGE_THROUGH_CURRENT,
                session=(
                    "max",
                    f"if(opened - busy_until <= {self._gap}, NULL, opened)",
                ),
            )
            .result()
        )
        merged = sessionized.groupBy("card_id", "session", "postcode").agg(
            *exprs("max(closed) AS closed", *self._TOTALS)
        )
        merged = merged.selectExpr(
            "card_id",
            "session AS opened",
            "postcode",
            "max(closed) OVER (PARTITION BY card_id, session) AS closed",
            "transactions",
            "total_amount",
        )
        self._visits.upsert(
            merged, label, delete=sessionized.where("is_stored AND opened <> session")
        )

    def sessions(self) -> DataFrame:
        bounds = exprs(
            "timestamp_seconds(opened) AS first_ts",
            "timestamp_seconds(closed) AS last_ts",
        )
        return (
            self._visits.read()
            .groupBy("card_id", *bounds)
            .agg(*exprs(*self._TOTALS, "count(postcode) AS places"))
        )
