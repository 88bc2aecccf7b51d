"""Substring deduplication across a corpus, using recompression.

Each text is parsed into symbols with globally consistent ids (see ``recompression``). Four Spark passes then determine
which word windows are first occurrences (called *fresh* in the column names):

1. Represent each window by an anchor symbol inside it. If a symbol is selected at only one position, its windows are
   first occurrences. This resolves most of a corpus with far fewer rows than words. Windows with a shared anchor are
   candidate duplicates.
2. Split the remaining text at high-level symbols, so that copies of a long passage produce identical pieces. Pieces
   are compared by the 128-bit BLAKE2 digest of their text. All windows in later copies of a piece are duplicates.
3. Repeat pass 1 on the first occurrence of each piece. This resolves windows that shared an anchor only with their
   own copies.
4. Compare the remaining windows individually by digest. This finds short duplicates and the edges of long ones.

Each pass keeps one position per key, so Spark aggregates duplicates map-side and never joins on a symbol. Even a
passage that makes up a third of the corpus costs one row per task. The texts are shuffled once, by document, and every
pass reuses that shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.llm import corpus, recompression
from cardsieve.llm.words import NON_SPACE, Words, build_list_array, slice_batches

# A mark encodes up to 32 nearby windows of a document: a word offset in the high 32 bits, and a bitmask of the windows
# from that offset in the low 32 bits.
_MARK_BITS = 32
# After this many recompression rounds, a symbol spans about fifty words.
_PIECE_ROUNDS = 19
_FIRST_PIECES = "first_pieces"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, "
    "removed array<struct<first_word: bigint, n_words: bigint>>"
)

_Batches = Iterator[pa.RecordBatch]
# Takes windows in ascending order and returns the indices at which a new run starts.
_SplitFn = Callable[[Words, np.ndarray], np.ndarray]


def remove_duplicate_passages(
    docs: DataFrame, window: int = 20, anchor_words: int = 4
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Words are split on ASCII whitespace and
    compared without normalization. Duplicates are detected in the original input, not in the text left after removal.

    Nothing is removed from texts that are null or shorter than a window. Rows that share a ``doc_id`` are treated as
    one document, using ``max(text)``. Rows with a null id cannot be ordered and are dropped.

    Args:
        window: the number of consecutive words that must match to count as a duplicate.
        anchor_words: the length at which a symbol is rare enough to anchor a window. Affects performance only.

    Returns:
        For each document, ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, joined by single
        spaces) and ``removed`` (the removed spans, each with a zero-based ``first_word`` and ``n_words``).
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    unique_docs = (
        corpus.select_texts_with_id(docs)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(*exprs("max(text) AS text"))
    )

    def find_unique_anchors(df: DataFrame) -> DataFrame:
        anchors = df.mapInArrow(
            partial(_extract_anchors, window, anchor_words),
            "symbol bigint, doc_id bigint, mark bigint",
        )
        counts = anchors.groupBy("symbol").agg(
            *exprs("min(doc_id) AS doc_id", "min(mark) AS mark", "count(*) AS places")
        )
        return counts.where("places = 1")

    marked = _with_marks(unique_docs, "fresh_symbols", find_unique_anchors(unique_docs))
    marked = _with_marks(
        marked, _FIRST_PIECES, _mark_first_occurrences(marked, window, _pieces)
    )
    marked = _with_marks(marked, "fresh_in_pieces", find_unique_anchors(marked))
    marked = _with_marks(
        marked,
        "fresh_windows",
        _mark_first_occurrences(marked, window, _split_into_single_windows),
    )
    return marked.mapInArrow(partial(_remove_duplicate_spans, window), _RESULT_SCHEMA)


def _with_marks(docs: DataFrame, column_name: str, marks: DataFrame) -> DataFrame:
    """Add an array column holding each document's marks.

    A document has fewer marks than words, and they are spread across partitions, so map-side aggregation would not help.
    """
    repartitioned = marks.select("doc_id", "mark").repartition("doc_id")
    return docs.join(
        repartitioned.groupBy("doc_id").agg(
            *exprs(f"collect_list(mark) AS {column_name}")
        ),
        "doc_id",
        "left",
    )


def _mark_first_occurrences(
    marked: DataFrame, window: int, split: _SplitFn
) -> DataFrame:
    """Split the unresolved windows into runs and return marks for the first occurrence of each run's text."""
    runs = marked.mapInArrow(
        partial(_compute_run_digests, window, split),
        "high bigint, low bigint, doc_id bigint, start bigint, windows bigint",
    )
    first_runs = (
        runs.groupBy("high", "low")
        .agg(*exprs("min(struct(doc_id, start, windows)) AS run"))
        .select("run.*")
    )
    bitmask = f"shiftleft(1L, int(least(windows - done, {_MARK_BITS}))) - 1"
    return first_runs.selectExpr(
        "*", f"explode(sequence(0, windows - 1, {_MARK_BITS})) AS done"
    ).selectExpr("doc_id", f"shiftleft(start + done, {_MARK_BITS}) + {bitmask} AS mark")


def _extract_anchors(window: int, anchor_words: int, batches: _Batches) -> _Batches:
    """Yield one row per anchor occurrence, with a mark for the windows that selected it."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"], NON_SPACE)
        windows = _unresolved_windows(words, window, batch)
        if not len(windows):
            continue
        symbols, starts = recompression.select_anchors(
            words, windows, min(window, _MARK_BITS), anchor_words
        )
        order = np.argsort(
            starts.astype(np.uint64) << 24 | symbols >> 40, kind="stable"
        )
        windows = windows[order]
        symbols = symbols[order]
        starts = starts[order]
        is_group_start = np.append(
            True, (starts[1:] != starts[:-1]) | (symbols[1:] != symbols[:-1])
        )
        group_starts = np.flatnonzero(is_group_start)
        bitmasks = np.bitwise_or.reduceat(
            1 << windows - windows[group_starts][np.cumsum(is_group_start) - 1],
            group_starts,
        )
        doc_indices = words.owners(windows[group_starts])
        marks = (
            windows[group_starts] - words.first[doc_indices] << _MARK_BITS | bitmasks
        )
        yield pa.record_batch(
            {
                "symbol": symbols[group_starts].view(np.int64),
                "doc_id": batch["doc_id"].take(doc_indices),
                "mark": marks,
            }
        )


def _is_marked(words: Words, mark_lists: Iterable[pa.ListArray]) -> np.ndarray:
    is_marked = np.zeros(len(words), bool)
    for marks in mark_lists:
        flat = marks.flatten().to_numpy()
        offsets = np.repeat(
            words.first[:-1], marks.value_lengths().fill_null(0).to_numpy()
        ) + (flat >> _MARK_BITS)
        bits = np.flatnonzero(
            np.unpackbits(flat.astype("<u4").view(np.uint8), bitorder="little").view(
                bool
            )
        )
        is_marked[offsets[bits // _MARK_BITS] + bits % _MARK_BITS] = True
    return is_marked


def _candidate_duplicate_windows(
    words: Words, window: int, batch: pa.RecordBatch
) -> np.ndarray:
    """Return the windows not yet marked as first occurrences. After the final pass, these are the duplicates."""
    windows = words.windows(window)
    return windows[
        ~_is_marked(
            words, (batch[name] for name in batch.column_names if "fresh" in name)
        )[windows]
    ]


def _unresolved_windows(words: Words, window: int, batch: pa.RecordBatch) -> np.ndarray:
    windows = _candidate_duplicate_windows(words, window, batch)
    if _FIRST_PIECES in batch.column_names:
        return windows[_is_marked(words, [batch[_FIRST_PIECES]])[windows]]
    return windows


def _pieces(words: Words, windows: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive windows that begin in the same high-level symbol."""
    is_symbol_start = np.isin(
        windows, recompression.find_symbol_starts(words, _PIECE_ROUNDS), kind="table"
    )
    return np.flatnonzero(is_symbol_start | (np.diff(windows, prepend=-2) > 1))


def _split_into_single_windows(words: Words, windows: np.ndarray) -> np.ndarray:
    return np.arange(len(windows))


def _compute_run_digests(window: int, split: _SplitFn, batches: _Batches) -> _Batches:
    for batch in slice_batches(batches):
        words = Words.of(Words.of(batch["text"], NON_SPACE).joined(), NON_SPACE)
        windows = _unresolved_windows(words, window, batch)
        run_offsets = split(words, windows)
        starts = windows[run_offsets]
        counts = np.diff(run_offsets, append=len(windows))
        run_texts = words.stretches(starts, starts + counts + window - 2)
        digest_halves = np.frombuffer(
            b"".join([blake2b(text, digest_size=16).digest() for text in run_texts]),
            np.int64,
        )
        doc_indices = words.owners(starts)
        yield pa.record_batch(
            {
                "high": digest_halves[::2],
                "low": digest_halves[1::2],
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts - words.first[doc_indices],
                "windows": counts,
            }
        )


def _remove_duplicate_spans(window: int, batches: _Batches) -> _Batches:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"], NON_SPACE)
        dups = _candidate_duplicate_windows(words, window, batch)
        coverage_deltas = np.zeros(len(words) + 1, np.int32)
        coverage_deltas[dups] += 1
        coverage_deltas[dups + window] -= 1
        kept_words = words.only(np.cumsum(coverage_deltas[:-1]) == 0)

        doc_indices = words.owners(dups)
        is_start = (np.diff(dups, prepend=0) > window) | (
            np.diff(doc_indices, prepend=-1) > 0
        )
        spans = [
            dups[is_start] - words.first[doc_indices[is_start]],
            dups[np.roll(is_start, -1)] + window - dups[is_start],
        ]
        spans = pa.StructArray.from_arrays(spans, ["first_word", "n_words"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts(),
                "n_removed": words.counts() - kept_words.counts(),
                "kept_text": kept_words.joined(),
                "removed": build_list_array(spans, doc_indices[is_start], len(batch)),
            }
        )
