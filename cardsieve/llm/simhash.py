"""Near-duplicate detection by SimHash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002)."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.llm import corpus, popcount_join
from cardsieve.llm.words import NON_SPACE, Words, concat_ranges, slice_batches
from cardsieve.operators.relational import attach
from cardsieve.storage import scratch

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each row.

    Text is ASCII-lowercased and split on ASCII whitespace. Each sequence of ``shingle`` words (or the whole text, if
    shorter) is joined with spaces and hashed with XXH64. A fingerprint bit is set if it is set in more than half of
    the hashes, counting duplicates. Null texts and texts with no words have a fingerprint of zero.
    """
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")
    return corpus.select_texts(docs).mapInArrow(
        partial(_fingerprint_batches, shingle), "doc_id bigint, fingerprint bigint"
    )


def group_near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking all fingerprints within Hamming distance ``distance``.

    Fingerprints are deduplicated first, so any number of exact copies becomes a single node. Duplicate rows each get
    a result. Rows that share a ``doc_id`` end up in the same component if it is the minimum id for both of their
    fingerprints. Rows with a null id cannot be referenced and are dropped.

    Returns:
        For each row, ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ``doc_id`` in its component).
    """
    fingerprints = scratch.materialize(
        compute_fingerprints(corpus.select_texts_with_id(docs), shingle)
    )
    nodes = fingerprints.groupBy("fingerprint").agg(*exprs("min(doc_id) AS id"))
    roots = popcount_join.find_hamming_components(nodes, distance).selectExpr(
        "node AS id", "root"
    )
    components = attach(nodes, roots, "id").selectExpr(
        "fingerprint", "coalesce(root, id) AS component_id"
    )
    return attach(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each ``group_near_duplicates`` component, preserving all columns.

    If several rows share that id, only one is kept. Rows with a null id are always kept.
    """
    components = group_near_duplicates(docs, shingle, distance)
    duplicate_ids = scratch.materialize(
        components.groupBy("doc_id")
        .agg(*exprs("bool_or(doc_id = component_id) AS leads", "count(*) AS rows"))
        .where("NOT leads OR rows > 1")
    )
    unique_docs = corpus.filter_by_ids(docs, duplicate_ids, "left_anti")
    if duplicate_ids.where("leads").isEmpty():
        return unique_docs
    return unique_docs.union(
        corpus.deduplicate_by_id(
            corpus.filter_by_ids(docs, duplicate_ids.where("leads"), "left_semi")
        )
    )


def _fingerprint_batches(
    shingle: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.of(
            Words.of(pc.ascii_lower(batch["text"]), NON_SPACE).joined(), NON_SPACE
        )
        counts = np.maximum(words.counts() - shingle + 1, words.counts() > 0)
        doc_indices, starts = np.repeat(np.arange(len(batch)), counts), concat_ranges(
            words.first[:-1], counts
        )
        shingles = words.stretches(
            starts, np.minimum(starts + shingle, words.first[doc_indices + 1]) - 1
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
        )
        # A per-text histogram of each byte's 256 values takes an eighth of the work of counting each bit.
        bit_counts = [
            np.bincount(doc_indices * 256 + byte, minlength=256 * len(batch)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": majority.view("<i8").ravel()}
        )
