"""Ordered window functions over skewed keys.

A window partitioned by card sends all of a card's rows to one task, and one card can hold a third of a table.
A ``Timeline`` salts by range instead: it splits each hot key into consecutive *slices* of about a task's worth
of rows, and leaves the other keys unsplit. Windows run per slice, and context from preceding slices comes from small
per-slice summaries: running totals, or *overlap rows* (flagged by ``ECHO``), which are copies of the last few rows.
Results are exact regardless of the slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions import exprs
from cardsieve.functions.numbers import bucket_index
from cardsieve.operators.relational import attach, create_literal_df
from cardsieve.storage import scratch

SLICE = "_slice"
IS_HOT_KEY = f"{SLICE} >= 0"
ECHO = "_echo"

# Window frames. Rows that tie in the sort order always share a slice, so both ROWS and RANGE frames work.
ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
RANGE_THROUGH_CURRENT = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
RANGE_BEFORE_CURRENT = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

SLICE_ROWS_SETTING = "spark.cardsieve.sliceRows"
_MIN_SLICE_ROWS = 30_000
# A task buffers its rows once per window sort order, which adaptive query execution does not account for.
_ROWS_PER_TASK = 125_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 64

_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


def slice_rows(spark: SparkSession, total: int) -> int:
    """Return the rows per slice. Defaults to four slices per shuffle partition, or more if one would overload a task."""
    if configured := spark.conf.get(SLICE_ROWS_SETTING, None):
        return int(configured)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(_MIN_SLICE_ROWS, ceil(total / (_SLICES_PER_PARTITION * partitions))),
        _ROWS_PER_TASK,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows that are ordered within each key. Key and order columns must not be null.

    Attributes:
        order: numeric sort columns. ``RANGE_BEFORE_CURRENT`` and ``trailing_sums`` require a single integer column.
        total: the row count when the slice boundaries were chosen.
        cuts: the lower bounds of the slices, as sorted tuples of a key's hash and the order columns; about one for
            every ``slice_rows`` rows of the hot keys.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    total: int
    cuts: tuple[tuple, ...] = ()

    @classmethod
    def of(
        cls, materialized: DataFrame, keys: Sequence[str], *order: str
    ) -> "Timeline":
        """Detect hot keys by sampling and slice them. The input is scanned repeatedly, so materialize it first."""
        timeline = cls(materialized, tuple(keys), order, materialized.count())
        timeline = replace(timeline, cuts=timeline._sample_cuts())
        return timeline.select("*", f"{timeline._slice_at(*order)} AS {SLICE}")

    @classmethod
    def store(cls, rows: DataFrame, keys: Sequence[str], *order: str) -> "Timeline":
        """Materialize rows that are expensive to recompute, then build a timeline with ``of``."""
        return cls.of(scratch.materialize(rows), keys, *order)

    @property
    def group(self) -> list[str]:
        return [*self.keys, SLICE]

    @property
    def partition_columns(self) -> list[str]:
        """``group``, omitting a constant slice number, which would stop Spark recognizing equivalent partitionings."""
        return self.group if self.cuts else list(self.keys)

    def window(self, *order: str, frame: str = "") -> str:
        """Return a per-slice ``OVER`` clause, using the timeline's sort order by default."""
        return f"OVER (PARTITION BY {', '.join(self.group)} ORDER BY {', '.join(order or self.order)} {frame})"

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a function that filters rows or adds columns, preserving the slice boundaries."""
        return replace(self, rows=func(self.rows))

    def with_rows(self, rows: DataFrame) -> "Timeline":
        """Return a timeline over ``rows`` with the same slice boundaries."""
        return replace(self, rows=rows).select(
            "*", f"{self._slice_at(*self.order)} AS {SLICE}"
        )

    def attach(self, dimension: DataFrame, *keys: str) -> "Timeline":
        return replace(self, rows=attach(self.rows, dimension, *keys))

    def attach_by_slice(self, dimension: DataFrame, num_partitions: int) -> "Timeline":
        """Join a dimension table with at most one row per key, leaving the result partitioned by slice.

        Each key's dimension row is replicated to the start of its slices, so repartitioning is the only shuffle.
        """
        dimension_columns = ", ".join(
            f"`{name}`" for name in dimension.columns if name not in self.keys
        )
        adjacent_slices = {
            (boundary[0], index + offset)
            for index, boundary in enumerate(self.cuts)
            for offset in (0, 1)
        }
        hot_key_slices = create_literal_df(
            self.rows.sparkSession,
            f"_owner bigint, {SLICE} int",
            sorted(adjacent_slices),
        )
        replicated_dimension = (
            dimension.selectExpr(
                *self.keys,
                f"struct({dimension_columns}) AS _added",
                f"{self._owner} AS _owner",
            )
            .join(F.broadcast(hot_key_slices), "_owner", "left")
            .selectExpr(*self.keys, f"coalesce({SLICE}, -1) AS {SLICE}", "_added")
        )
        slice_window = f"PARTITION BY {', '.join(self.partition_columns)} ORDER BY {', '.join(self.order)} {ROWS_THROUGH_CURRENT}"
        enriched = (
            self.rows.unionByName(replicated_dimension, allowMissingColumns=True)
            .repartition(num_partitions, *self.partition_columns)
            .withColumn("_added", F.expr(f"first(_added) OVER ({slice_window})"))
        )
        return replace(
            self,
            rows=enriched.where(f"{self.order[0]} IS NOT NULL").select(
                *self.rows.columns, "_added.*"
            ),
        )

    def select(self, *expressions: str) -> "Timeline":
        return replace(self, rows=self.rows.selectExpr(*expressions))

    def where(self, condition: str) -> "Timeline":
        return replace(self, rows=self.rows.where(condition))

    def result(self) -> DataFrame:
        """Return the DataFrame without overlap rows or slice numbers."""
        rows = (
            self.rows.where(f"NOT {ECHO}") if ECHO in self.rows.columns else self.rows
        )
        return rows.drop(SLICE, ECHO)

    def running(self, frame: str, **measures: tuple[str, str]) -> "Timeline":
        """Add running aggregates across all slices of each key, such as ``spent=("sum", "amount")``.

        Args:
            frame: one of the four window frames defined in this module.
            measures: maps each output column to an aggregate (``sum``, ``max`` or ``min``) and its input expression.
        """
        window = self.window(frame=frame)
        per_slice = self.select(
            "*",
            *(
                f"{agg}({expr}) {window} AS {name}"
                for name, (agg, expr) in measures.items()
            ),
        )
        if not self.cuts:
            return per_slice
        slice_totals = (
            self.rows.where(IS_HOT_KEY)
            .groupBy(*self.group)
            .agg(
                *exprs(
                    *(
                        f"{agg}({expr}) AS {name}"
                        for name, (agg, expr) in measures.items()
                    )
                )
            )
        )
        preceding_window = f"OVER (PARTITION BY {self._key_list} ORDER BY {SLICE} {ROWS_BEFORE_CURRENT})"
        preceding_totals = slice_totals.selectExpr(
            *self.group,
            *(
                f"{agg}({name}) {preceding_window} AS _carried_{name}"
                for name, (agg, _) in measures.items()
            ),
        )
        combined = {
            name: F.expr(_COMBINE_TEMPLATES[agg].format(name, f"_carried_{name}"))
            for name, (agg, _) in measures.items()
        }
        # Small enough to broadcast: one row per hot-key slice, at most twice the number of boundaries.
        joined = per_slice.rows.join(F.broadcast(preceding_totals), self.group, "left")
        return replace(
            self, rows=joined.withColumns(combined).select(per_slice.rows.columns)
        )

    def with_lookback(self, count: int, condition: str) -> "Timeline":
        """Add overlap rows to each slice: at least the last ``count`` preceding rows matching ``condition``, with ties.

        A per-slice window that looks back no further than that gives the same result as one over the whole key.
        """
        timeline = self.select("*", f"false AS {ECHO}")
        if not self.cuts:
            return timeline._spread()
        key_window = f"PARTITION BY {self._key_list}"
        ordered_window = f"{key_window} ORDER BY {', '.join(self.order)}"
        descending_order = ", ".join(f"{column} DESC" for column in self.order)
        tail_window = (
            f"PARTITION BY {', '.join(self.group)}, _counts ORDER BY {descending_order}"
        )
        # Keep non-matching rows for now, so that every slice is represented when finding the key's last slice.
        slice_tails = (
            self.rows.where(IS_HOT_KEY)
            .selectExpr("*", f"coalesce({condition}, false) AS _counts")
            .selectExpr("*", f"rank() OVER ({tail_window}) AS _rank")
            .where(f"_rank <= {count}")
        )
        overlap_rows = (
            slice_tails.selectExpr("*", f"max({SLICE}) OVER ({key_window}) AS _last")
            .where("_counts")
            .selectExpr(
                "*",
                f"coalesce(lead({SLICE}, {count}) OVER ({ordered_window}), _last) AS _displaced_in",
            )
            .selectExpr(
                "*",
                f"max(_displaced_in) OVER ({ordered_window} {RANGE_THROUGH_CURRENT}) AS _needed_until",
            )
        )
        return timeline._with_echoes(overlap_rows)._spread()

    def trailing_sums(self, **sums: tuple[str, int]) -> "Timeline":
        """Add sliding-window sums over ``(position - span, position]``, such as ``count_1h=("1", 3600)``.

        Positions are bucketed into blocks one span wide, and each sum is a prefix sum of the row's block plus a suffix
        sum of the previous block. The cost per row is thus independent of the number of rows in the window, and since
        nothing is subtracted, a very large value causes no precision loss after it leaves the window. Rows needed from
        preceding slices are pre-aggregated to one overlap row per position, which bounds the overlap by the span.
        """
        (position,) = self.order
        term_columns = {
            term: f"_term_{index}" for index, term in enumerate(dict(sums.values()))
        }
        timeline = self.select(
            "*",
            f"false AS {ECHO}",
            *(f"{term} AS {name}" for term, name in term_columns.items()),
        )
        if self.cuts:
            max_span = max(span for _, span in sums.values())
            timeline = timeline._with_echoes(
                timeline.rows.where(IS_HOT_KEY)
                .selectExpr(
                    "*",
                    f"{self._slice_at(f'{position} + {max_span}')} AS _needed_until",
                )
                .where(f"_needed_until > {SLICE}")
                .groupBy(*self.group, position, "_needed_until")
                .agg(
                    *exprs(
                        *(f"sum({name}) AS {name}" for name in term_columns.values())
                    )
                )
            )

        timeline = timeline._spread()
        for span in sorted({span for _, span in sums.values()}):
            timeline = timeline._with_sums(
                span,
                {
                    name: term_columns[term]
                    for name, (term, term_span) in sums.items()
                    if term_span == span
                },
            )
        return timeline.transform(lambda rows: rows.drop(*term_columns.values()))

    def _spread(self) -> "Timeline":
        """Repartition by slice, scaling the partition count with the row count to limit task size."""
        if self.total <= _ROWS_PER_TASK:
            return replace(self, rows=self.rows.repartition(*self.group))
        num_partitions = max(
            ceil(self.total / _ROWS_PER_TASK),
            self.rows.sparkSession.sparkContext.defaultParallelism,
        )
        return replace(self, rows=self.rows.repartition(num_partitions, *self.group))

    def _with_sums(self, span: int, terms: dict[str, str]) -> "Timeline":
        (position,) = self.order

        def block_sum_expr(term: str, direction: str) -> str:
            block_window = f"PARTITION BY {', '.join(self.group)}, _block ORDER BY {position} {direction}"
            return f"sum(coalesce({term}, 0)) OVER ({block_window})"

        suffix_sums = ", ".join(
            f"{block_sum_expr(term, 'DESC')} AS {name}" for name, term in terms.items()
        )
        blocks = self.select(
            "*", f"{position} - pmod({position}, {span}) AS _block"
        ).select(
            "*",
            *(
                f"{block_sum_expr(term, 'ASC')} AS {name}"
                for name, term in terms.items()
            ),
            f"struct({position}, _block, {suffix_sums}) AS _rest",
        )
        # The sliding window starts after the last expired row, or at the first row if none has expired.
        expired_window = self.window(
            frame=f"RANGE BETWEEN UNBOUNDED PRECEDING AND {span} PRECEDING"
        )
        with_window_start = blocks.select(
            "*", f"lead(_rest) {self.window()} AS _next"
        ).select(
            "*",
            f"coalesce(max(_next) {expired_window}, min(_rest) {self.window()}) AS _oldest",
        )
        totals = (
            f"{name} + if(_oldest._block < _block, _oldest.{name}, 0) AS {name}"
            for name in terms
        )
        return with_window_start.select(*self.rows.columns, *totals)

    @property
    def _key_list(self) -> str:
        return ", ".join(self.keys) or "'all'"

    @property
    def _owner(self) -> str:
        return f"xxhash64({self._key_list})"

    def _sample_cuts(self) -> tuple[tuple, ...]:
        slice_size = slice_rows(self.rows.sparkSession, self.total)
        if self.total <= slice_size:
            return ()
        samples_per_slice = min(slice_size, _SAMPLES_PER_SLICE)
        row_index_expr = f"row_number() OVER (PARTITION BY _owner ORDER BY {', '.join(self.order)}) - 1 AS _earlier"
        boundaries = (
            self.rows.selectExpr(f"{self._owner} AS _owner", *self.order)
            .sample(fraction=samples_per_slice / slice_size, seed=1)
            .selectExpr("*", row_index_expr)
            .where(f"_earlier > 0 AND _earlier % {samples_per_slice} = 0")
            .drop("_earlier")
        )
        return tuple(sorted(set(map(tuple, boundaries.collect()))))

    def _slice_at(self, *place: str) -> str:
        """Return SQL for the slice number at sort position ``place`` within the row's key; -1 for an unsplit key."""
        if not self.cuts:
            return "-1"
        types = ["bigint", *map(dict(self.rows.dtypes).get, self.order)]

        def sort_key_expr(*values: str) -> str:
            return f"struct({', '.join(f'CAST({value} AS {dtype})' for value, dtype in zip(values, types))})"

        bounds = [
            sort_key_expr(*(f"'{value!r}'" for value in boundary))
            for boundary in self.cuts
        ]
        hot_key_hashes = ", ".join(
            f"{key_hash}L"
            for key_hash in sorted({boundary[0] for boundary in self.cuts})
        )
        return f"if({self._owner} IN ({hot_key_hashes}), {bucket_index(bounds, sort_key_expr(self._owner, *place))}, -1)"

    def _with_echoes(self, source_rows: DataFrame) -> "Timeline":
        """Replicate each source row into subsequent slices, up to and including its ``_needed_until`` slice."""
        overlap_rows = (
            source_rows.where(f"_needed_until > {SLICE}")
            .withColumn(SLICE, F.expr(f"explode(sequence({SLICE} + 1, _needed_until))"))
            .withColumn(ECHO, F.lit(True))
        )
        common_columns = [
            column for column in self.rows.columns if column in overlap_rows.columns
        ]
        return replace(
            self,
            rows=self.rows.unionByName(
                overlap_rows.select(common_columns), allowMissingColumns=True
            ),
        )
