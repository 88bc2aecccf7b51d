"""Detect benchmark contamination in a corpus, including items whose numbers, names or units have been changed.

Items and documents are converted to templates (``canonical``) and split into n-gram windows, which Spark joins. A
matched window is *consistent* if its slot values repeat in exactly the same positions as the item's. Plain-word windows
are also joined, so copies are detected even when case changes prevent names from being recognized.

A fixed-size Bloom filter prunes windows during the scan. The benchmark index has one row per distinct window, so the
join never fans out, and the benchmark can be of any size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.llm import canonical, corpus
from cardsieve.llm.canonical import Tokens
from cardsieve.llm.words import slice_batches
from cardsieve.operators.relational import attach
from cardsieve.storage import scratch

_WINDOW_SCHEMA = "id bigint, key bigint, verbatim boolean, spelled string, pattern bigint, width bigint"
# The Bloom filter has at most 2^22 64-bit cells (32 MB). Each key sets three bits in a single cell.
_MAX_FILTER_CELLS = 1 << 22
_BLOOM_SHIFTS = (40, 46, 52)
_WINDOWS_PER_BATCH = 50_000

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching documents to benchmark items.

    Attributes:
        window: number of consecutive tokens a document must share with an item. Shorter items must match in full.
        min_words: minimum number of non-slot tokens per window. Windows with fewer are too generic to identify an item.
        min_consistency: minimum fraction of the template windows shared with an item that must be consistent.
    """

    window: int = 13
    min_words: int = 6
    min_consistency: float = 0.8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item that match verbatim or with consistent slot substitutions.

    A window shared by several items is attributed to the one with the smallest ID. Null texts never match. Rows with
    the same ``doc_id`` are treated as one document with their windows combined; rows with a null ID are dropped.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text``. Items without an ID are reported with a null ``item_id``.

    Returns:
        ``doc_id``, ``item_id``, and the counts ``verbatim_windows``, ``template_windows`` (windows with slots) and
        ``consistent_windows`` (the consistent subset of the template windows).
    """
    items_df = benchmark.selectExpr("bigint(item_id) AS id", "string(text) AS text")
    item_windows_df, metrics = scratch.materialize_with_metrics(
        items_df.mapInArrow(partial(_extract_item_windows, matching), _WINDOW_SCHEMA),
        "count(*) AS rows",
        "collect_set(width) AS widths",
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows_df, metrics["rows"])
    )
    texts_df = corpus.select_texts_with_id(docs).withColumnRenamed("doc_id", "id")
    candidates_df = texts_df.mapInArrow(
        partial(_extract_candidate_windows, bloom, sorted(metrics["widths"])),
        _WINDOW_SCHEMA,
    )

    join_keys = ("key", "verbatim", "spelled")
    patterns_df = item_windows_df.groupBy(*join_keys, "pattern").agg(
        *exprs("min(id) AS item_id")
    )
    index_df = patterns_df.groupBy(*join_keys).agg(
        *exprs(
            "min(item_id) AS first_item",
            "map_from_entries(collect_list(struct(pattern, item_id))) AS items",
        )
    )
    matches_df = attach(candidates_df, index_df, *join_keys, how="inner")
    match_counts_df = matches_df.groupBy(
        *exprs("id AS doc_id", "coalesce(items[pattern], first_item) AS item_id")
    ).agg(
        *exprs(
            "count_if(verbatim) AS verbatim_windows",
            "count_if(NOT verbatim) AS template_windows",
            "count_if(NOT verbatim AND map_contains_key(items, pattern)) AS consistent_windows",
        )
    )
    return match_counts_df.where(
        f"verbatim_windows > 0 OR consistent_windows >= {matching.min_consistency} * template_windows"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Aggregate the ``find_leaks`` results for every row of ``docs``. Rows with a null ID are never flagged.

    Returns:
        ``doc_id``, ``contaminated``, ``n_items`` (number of matched items), ``first_item`` (smallest matched item ID,
        or null), ``verbatim_windows`` and ``template_windows``.
    """
    sum_cols = ("n_items", "verbatim_windows", "template_windows")
    leaks_df = find_leaks(docs, benchmark, matching).selectExpr("*", "1 AS n_items")
    totals_df = leaks_df.groupBy("doc_id").agg(
        *exprs(
            "min(item_id) AS first_item", *(f"sum({col}) AS {col}" for col in sum_cols)
        )
    )
    return attach(
        corpus.select_texts(docs).select("doc_id"), totals_df, "doc_id"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "first_item",
        *(f"coalesce({col}, 0) AS {col}" for col in sum_cols),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is reported by ``find_leaks``, preserving all columns."""
    return corpus.filter_by_ids(
        docs, find_leaks(docs, benchmark, matching), "left_anti"
    )


def _build_bloom_filter(windows: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter of window keys. Hitting the size cap adds false positives but never false negatives."""
    cells = np.zeros(min(1 << (8 * count).bit_length(), _MAX_FILTER_CELLS), np.int64)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(key, {shift}) & 63))"
        for shift in _BLOOM_SHIFTS
    )
    cell_masks = (
        windows.groupBy(*exprs(f"key & {len(cells) - 1} AS cell"))
        .agg(*exprs(f"bit_or({bitmask_expr}) AS bits"))
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells.view(np.uint64)


def _might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    cell_bits = cells[(keys & len(cells) - 1).view(np.int64)]
    return (
        np.bitwise_and.reduce(
            [cell_bits >> (keys >> shift & 63) for shift in _BLOOM_SHIFTS]
        )
        & 1
        == 1
    )


def _build_window_batch(
    ids: pa.Array,
    tokens: Tokens,
    verbatim: bool,
    keys: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "id": ids.take(tokens.owners(starts)),
            "key": keys[starts].view(np.int64),
            "verbatim": np.full(len(starts), verbatim),
            "spelled": tokens.spelled(starts, width),
            "pattern": tokens.slot_patterns(starts, width).view(np.int64),
            "width": np.full(len(starts), width),
        }
    )


def _extract_item_windows(matching: MatchConfig, batches: _Batches) -> _Batches:
    for batch in slice_batches(batches):
        for tokens, verbatim in zip(canonical.tokenize(batch["text"]), (True, False)):
            widths = np.minimum(np.diff(tokens.first), matching.window)
            for width in np.unique(widths[widths > 0]).tolist():
                starts = tokens.windows(width)
                fixed_word_counts = tokens.fixed_words(starts, width)
                is_informative = (fixed_word_counts >= matching.min_words) & (
                    verbatim | (fixed_word_counts < width)
                )
                starts = starts[
                    is_informative & (widths[tokens.owners(starts)] == width)
                ]
                yield _build_window_batch(
                    batch["id"], tokens, verbatim, tokens.keys(width), starts, width
                )


def _extract_candidate_windows(
    bloom: Broadcast, widths: Sequence[int], batches: _Batches
) -> _Batches:
    for batch in slice_batches(batches):
        for tokens, verbatim in zip(canonical.tokenize(batch["text"]), (True, False)):
            for width in widths:
                keys = tokens.keys(width)
                starts = tokens.windows(width)
                starts = starts[_might_contain(bloom.value, keys[starts])]
                for batch_starts in np.array_split(
                    starts, 1 + len(starts) // _WINDOWS_PER_BATCH
                ):
                    yield _build_window_batch(
                        batch["id"], tokens, verbatim, keys, batch_starts, width
                    )
