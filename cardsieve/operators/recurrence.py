"""Per-key recurrences, in which each row's result depends on the previous results.

Screening is a recurrence: only a genuine transaction updates a card's position, so a window function cannot
compute it. Spark shuffles and sorts the rows, and a small Python step function folds over them in Arrow batches,
without ever having to hold all of a key's rows in memory.

The slices of a hot key are also folded in parallel. A slice's entry state is the previous slice's exit state,
which is initially unknown. Each slice is therefore folded *speculatively* from a guessed state, then again from
the exit states those trials produce, until known (entry, exit) pairs link the key's initial state to its last
slice. Only those pairs are collected to the driver. The result is identical to a sequential fold. Each pass
resolves at least one more slice, and because folds from different entry states converge quickly, two or three
passes normally resolve all of them.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from cardsieve.operators.timeline import IS_HOT_KEY, SLICE, Timeline
from cardsieve.session import min_sort_tasks, estimate_task_count

# Identifies one recurrence over one slice of a key: (recurrence name, key, slice number).
_SliceKey = tuple[str, str, int]
_SPECULATION_SCHEMA = "name string, key string, slice bigint, entry string, exit string"
_STEPS_PER_TASK = 10_000
_CANDIDATES_PER_PASS = 2


@dataclass(frozen=True)
class Recurrence:
    """A stateful computation over the ordered rows of each key.

    Attributes:
        name: the output struct column for each row's result.
        start: SQL expressions for the fields of the initial state; must be constant across a key's rows.
        event: SQL expressions for the values passed to ``step`` from each row.
        step: ``(state, event) -> (state, result)``. States must be JSON-serializable. Their first field is a
            non-decreasing number, such as a timestamp; the fold uses it only to choose speculative entry states.
        result: the result schema, as DDL.
    """

    name: str
    start: Sequence[str]
    event: Sequence[str]
    step: Callable[[Sequence, tuple], tuple[Sequence, tuple]]
    result: str


def join_dimension_for_fold(timeline: Timeline, dimension: DataFrame) -> Timeline:
    """Join a dimension with one row per key, reusing the shuffle that a single-recurrence ``fold`` requires."""
    return timeline.attach_by_slice(dimension, _estimate_task_count(timeline, 1))


def fold(
    timeline: Timeline, recurrences: Sequence[Recurrence], drop: Sequence[str] = ()
) -> DataFrame:
    """Add a result column per recurrence, using a single sort. The timeline must have one string key and no ties.

    Args:
        drop: columns to omit from the output, so they are not serialized back from Python.
    """
    (key,) = timeline.keys
    input_exprs = list(
        dict.fromkeys(sql for spec in recurrences for sql in (*spec.start, *spec.event))
    )
    aliases = {sql: f"_input_{index}" for index, sql in enumerate(input_exprs)}
    aliased_specs = [
        Recurrence(
            spec.name,
            [aliases[sql] for sql in spec.start],
            [aliases[sql] for sql in spec.event],
            spec.step,
            "",
        )
        for spec in recurrences
    ]
    num_tasks = _estimate_task_count(timeline, len(recurrences))
    partition_cols = timeline.partition_columns

    def prepare_input(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        ordered = df.repartition(num_tasks, *partition_cols).sortWithinPartitions(
            *partition_cols, *timeline.order
        )
        return ordered.selectExpr(
            *passthrough_cols,
            SLICE,
            *(f"{sql} AS {name}" for sql, name in aliases.items()),
        )

    entry_states = (
        _resolve_entry_states(
            prepare_input(timeline.rows.where(IS_HOT_KEY), [key]), key, aliased_specs
        )
        if timeline.cuts
        else {}
    )
    base_schema = timeline.result().drop(*drop).schema
    result_fields = [
        StructField(spec.name, StructType.fromDDL(spec.result)) for spec in recurrences
    ]
    types = {field.name: to_arrow_type(field.dataType) for field in result_fields}
    fold_fn = partial(
        _fold_slices,
        key=key,
        walks=aliased_specs,
        entries=entry_states,
        kept=base_schema.names,
        types=types,
    )
    return prepare_input(timeline.rows, base_schema.names).mapInArrow(
        fold_fn, StructType([*base_schema, *result_fields])
    )


def _estimate_task_count(timeline: Timeline, num_recurrences: int) -> int:
    """Return enough tasks to distribute the steps, exceeding the session's shuffle partitions if those would spill."""
    spark = timeline.rows.sparkSession
    return max(
        estimate_task_count(spark, timeline.total * num_recurrences, _STEPS_PER_TASK),
        min_sort_tasks(spark, timeline.total),
    )


def _resolve_entry_states(
    hot_rows: DataFrame, key: str, walks: Sequence[Recurrence]
) -> dict[_SliceKey, str]:
    """Return the actual entry state, as JSON, for every slice of the hot keys."""
    exit_states: dict[tuple[str, str], dict[int, dict[str, str]]] = defaultdict(
        lambda: defaultdict(dict)
    )
    trials = None
    hot_rows.persist()
    try:
        while trials is None or trials:
            fold_fn = partial(_fold_speculatively, key=key, walks=walks, trials=trials)
            pending = (
                hot_rows.where(
                    hot_rows[SLICE].isin(sorted({slice_id for *_, slice_id in trials}))
                )
                if trials
                else hot_rows
            )
            for trial in pending.mapInArrow(fold_fn, _SPECULATION_SCHEMA).collect():
                exit_states[trial.name, trial.key][trial.slice][
                    trial.entry
                ] = trial.exit
            entry_states, trials = {}, {}
            for recurrence_key, slices in exit_states.items():
                for slice_id, entry_state, untried_states in _link(slices):
                    entry_states[*recurrence_key, slice_id] = entry_state
                    if untried_states:
                        trials[*recurrence_key, slice_id] = untried_states
        return entry_states
    finally:
        hot_rows.unpersist()


def _link(slices: dict[int, dict[str, str]]) -> Iterator[tuple[int, str, list[str]]]:
    """Chain one key's known state transitions, yielding (slice number, likeliest entry state, states to try next)."""
    *leading_ids, last_id = sorted(slices)
    (state,) = slices[min(slices)]
    is_resolved, prev_transitions = True, {}
    for slice_id in leading_ids:
        transitions = slices[slice_id]
        # After a missing transition, any exit state of the previous slice may be the correct one. Try only the newest,
        # otherwise a recurrence whose states never converge would need more trials on every pass.
        candidates = (
            {state}
            if is_resolved
            else {state, *list(prev_transitions.values())[-_CANDIDATES_PER_PASS:]}
        )
        yield slice_id, state, sorted(candidates - transitions.keys())
        is_resolved = is_resolved and state in transitions
        state = transitions.get(state) or max(
            state, *transitions.values(), key=lambda text: json.loads(text)[0]
        )
        prev_transitions = transitions
    yield last_id, state, []


def _column_to_list(column: pa.Array) -> list:
    if pa.types.is_list(column.type) and not column.null_count:
        items = _column_to_list(column.flatten())
        offsets = accumulate(_column_to_list(column.value_lengths()), initial=0)
        return [items[start:end] for start, end in pairwise(offsets)]
    if column.null_count or not pa.types.is_primitive(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _iter_slices(
    batch: pa.RecordBatch, key: str, spec: Recurrence
) -> Iterator[tuple[_SliceKey, tuple, list]]:
    """Group a sorted batch by key and slice, yielding (slice key, the key's initial state, events) per group."""
    if not batch.num_rows:
        return
    keys, slice_ids = batch[key], batch[SLICE]
    is_boundary = pc.or_(
        pc.not_equal(keys[1:], keys[:-1]), pc.not_equal(slice_ids[1:], slice_ids[:-1])
    )
    offsets = [
        0,
        *(np.flatnonzero(is_boundary.to_numpy(zero_copy_only=False)) + 1).tolist(),
    ]
    first_rows = zip(
        *(
            _column_to_list(batch[name].take(offsets))
            for name in (key, SLICE, *spec.start)
        )
    )
    events = list(zip(*(_column_to_list(batch[name]) for name in spec.event)))
    for first_row, start, stop in zip(first_rows, offsets, [*offsets[1:], None]):
        yield (spec.name, *first_row[:2]), first_row[2:], events[start:stop]


def _fold_speculatively(
    batches: Iterator[pa.RecordBatch],
    key: str,
    walks: Sequence[Recurrence],
    trials: dict[_SliceKey, list[str]] | None,
) -> Iterator[pa.RecordBatch]:
    """Fold each slice from its candidate entry states and yield the resulting exit states.

    On the first pass, ``trials`` is None and every slice starts from the key's initial state.
    """
    exit_states: dict[tuple, Sequence] = {}
    for batch in batches:
        for spec in walks:
            for slice_key, initial_state, events in _iter_slices(batch, key, spec):
                for entry_state in (
                    [json.dumps(initial_state)]
                    if trials is None
                    else trials.get(slice_key, ())
                ):
                    state = exit_states.get((*slice_key, entry_state)) or json.loads(
                        entry_state
                    )
                    for event in events:
                        state, _ = spec.step(state, event)
                    exit_states[*slice_key, entry_state] = state
    if exit_states:
        columns = zip(
            *((*trial, json.dumps(state)) for trial, state in exit_states.items())
        )
        yield pa.record_batch(
            list(map(list, columns)), names=["name", "key", "slice", "entry", "exit"]
        )


def _fold_slices(
    batches: Iterator[pa.RecordBatch],
    key: str,
    walks: Sequence[Recurrence],
    entries: dict[_SliceKey, str],
    kept: list[str],
    types: dict[str, pa.DataType],
) -> Iterator[pa.RecordBatch]:
    """Fold each slice from its resolved entry state and append the results to the passthrough columns in ``kept``."""
    carryover = {spec.name: (None, None) for spec in walks}
    for batch in batches:
        output = batch.select(kept)
        for spec in walks:
            current, state = carryover[spec.name]
            results = []
            for slice_key, initial_state, events in _iter_slices(batch, key, spec):
                if slice_key != current:
                    current = slice_key
                    state = (
                        json.loads(entries[slice_key])
                        if slice_key in entries
                        else initial_state
                    )
                for event in events:
                    state, result = spec.step(state, event)
                    results.append(result)
            carryover[spec.name] = current, state
            output = output.append_column(
                spec.name, pa.array(results, types[spec.name])
            )
        yield output
