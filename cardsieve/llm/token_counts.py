"""Exact token counts, with large documents split into overlapping chunks and encoded in parallel.

Each chunk is encoded with offsets and reports the units (see ``encoders``) in its two overlaps. Adjacent chunks are
spliced after the first unit that both report at the same position, which shows that the boundary is stable. A
document's count is the sum of the tokens between its splice points. If any seam (the boundary between two chunks) fails
to align, for example within a long run of one letter, the document is retried with a larger overlap. In the worst case
it is encoded as a single chunk, so the count always matches that of the whole text.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.llm import corpus
from cardsieve.llm.encoders import ENCODERS, Units
from cardsieve.llm.words import slice_batches
from cardsieve.storage import scratch

_OVERLAP_GROWTH_FACTOR = 8
# The key includes a hash of the text to distinguish rows with null or duplicate ids.
_DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_CHUNK_SCHEMA = f"document {_DOCUMENT_KEY_TYPE}, n_bytes bigint, number bigint, is_last boolean, text string"
_COUNTS = "doc_id bigint, n_bytes bigint, n_tokens bigint"
_OVERLAP_TYPE = "map<bigint, bigint>"

_Batches = Iterator[pa.RecordBatch]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunk_chars: int = 16_384, overlap: int = 128
) -> DataFrame:
    """Count each text's tokens as if it were encoded in one piece, without adding special tokens.

    Every row gets a result, including duplicate rows and rows with a null id. Null and empty texts have zero tokens.

    Args:
        tokenizer_file: the path to a SentencePiece BPE ``.model`` or a ``tokenizers`` ``.json`` file on the driver.
        chunk_chars: the stride between chunks, in characters. Texts that fit in one chunk are never shuffled.
        overlap: the initial overlap between adjacent chunks, in characters.

    Returns:
        For each row, ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_chunks`` (the number of chunks merged).
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    encoder_cls = ENCODERS[PurePosixPath(tokenizer_file).suffix]
    with open(tokenizer_file, "rb") as file:
        load = partial(
            _load_encoder,
            encoder_cls,
            docs.sparkSession.sparkContext.broadcast(file.read()),
        )

    texts = corpus.select_texts(docs).selectExpr(
        "*", "bigint(octet_length(text)) AS n_bytes"
    )
    is_short = f"n_bytes <= {chunk_chars + overlap}"
    results = [
        texts.where(is_short)
        .mapInArrow(partial(_count_unchunked, load), _COUNTS)
        .selectExpr("*", "1L AS n_chunks")
    ]

    long_docs = texts.where(f"NOT {is_short}").selectExpr(
        "struct(doc_id, xxhash64(text) AS text_hash) AS document", "*"
    )
    pending = long_docs
    while True:
        merged = scratch.materialize(
            _merge_chunk_counts(_encode_chunks(pending, load, chunk_chars, overlap))
        )
        aligned = merged.where("aligned").selectExpr(
            "*", "explode(sequence(1, copies))"
        )
        results.append(
            aligned.select("document.doc_id", "n_bytes", "n_tokens", "n_chunks")
        )
        unaligned = merged.where("NOT aligned")
        if unaligned.isEmpty():
            return reduce(DataFrame.union, results)
        pending = long_docs.join(unaligned, "document", "left_semi")
        overlap *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, overlap)


def _load_encoder(kind: type, model: Broadcast):
    return kind(model.value)


def _count_unchunked(load: Callable, batches: _Batches) -> _Batches:
    encoder = load()
    for batch in slice_batches(batches):
        yield batch.select(["doc_id", "n_bytes"]).append_column(
            "n_tokens", pa.array(encoder.count(batch["text"]))
        )


def _encode_chunks(
    docs: DataFrame, load: Callable, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's ``n_tokens`` and the cumulative token count per unit in its ``head`` and ``tail`` overlaps."""
    chunks = docs.select("document", "n_bytes", "text").mapInArrow(
        partial(_split_into_chunks, stride, overlap), _CHUNK_SCHEMA
    )
    repartitioned = chunks.repartition(
        corpus.get_shuffle_partitions(docs), "document", "number"
    )
    distinct_chunks = repartitioned.groupBy(repartitioned.columns).agg(
        *exprs("count(*) AS copies")
    )
    schema = _CHUNK_SCHEMA.replace(
        "text string",
        f"copies bigint, n_tokens bigint, head {_OVERLAP_TYPE}, tail {_OVERLAP_TYPE}",
    )
    return distinct_chunks.mapInArrow(partial(_encode, load, stride, overlap), schema)


def _split_into_chunks(stride: int, overlap: int, batches: _Batches) -> _Batches:
    for batch in slice_batches(batches):
        texts = batch["text"].to_pylist()
        chunks = [
            (
                doc_index,
                chunk_index,
                start + stride + overlap >= len(text),
                text[start : start + stride + overlap],
            )
            for doc_index, text in enumerate(texts)
            for chunk_index, start in enumerate(
                range(0, max(len(text) - overlap, 1), stride)
            )
        ]
        doc_indices, *columns = map(pa.array, zip(*chunks))
        yield pa.record_batch(
            [
                batch["document"].take(doc_indices),
                batch["n_bytes"].take(doc_indices),
                *columns,
            ],
            ["document", "n_bytes", "number", "is_last", "text"],
        )


def _encode(load: Callable, stride: int, overlap: int, batches: _Batches) -> _Batches:
    encoder, map_type = None, pa.map_(pa.int64(), pa.int64())
    for batch in slice_batches(batches):
        encoder = encoder or load()
        encoded = [encoder.units(text) for text in batch["text"].to_pylist()]
        counts = pa.array(
            [units.tokens.max(initial=0) for units in encoded], pa.int64()
        )
        result = batch.drop_columns("text").append_column("n_tokens", counts)
        for name, start in (("head", 0), ("tail", stride)):
            overlap_units = [
                _units_within(units, start, overlap, encoder.margin)
                for units in encoded
            ]
            result = result.append_column(name, pa.array(overlap_units, map_type))
        yield result


def _units_within(
    units: Units, start: int, length: int, margin: int
) -> list[tuple[int, int]]:
    """Return (packed offsets, cumulative token count) for each unit at least ``margin`` from the overlap's edges.

    A unit's start and end offsets are relative to the start of the overlap.
    """
    starts = units.ends[:-1] - start
    ends = units.ends[1:] - start
    indices = np.flatnonzero(
        (starts >= margin) & (ends <= length - margin) & (starts < ends)
    )
    return list(
        zip(
            (starts[indices] << 32 | ends[indices]).tolist(),
            units.tokens[indices + 1].tolist(),
        )
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return each document's token count and whether all of its seams are ``aligned``.

    Each chunk is assigned to the seams on both sides of it. A seam contributes the left chunk's token count at the
    splice point minus the right chunk's. The end of the document is a seam that contributes the last chunk's full count.
    """
    seam_sides = chunks.selectExpr(
        "*", "explode(if(number = 0, array(1L), array(number, number + 1))) AS seam"
    )
    seams = seam_sides.groupBy("document", "n_bytes", "copies", "seam").agg(
        *exprs(
            "any_value(if(seam > number, tail, NULL), true) AS before",
            "any_value(if(seam = number, head, NULL), true) AS after",
            "max(if(seam > number AND is_last, n_tokens, NULL)) AS closing",
        )
    )
    seams = seams.selectExpr(
        "*", "array_min(array_intersect(map_keys(before), map_keys(after))) AS unit"
    )
    seams = seams.selectExpr(
        "*", "coalesce(closing, before[unit] - after[unit]) AS added"
    )
    return seams.groupBy("document", "n_bytes", "copies").agg(
        *exprs(
            "sum(added) AS n_tokens",
            "count(*) AS n_chunks",
            "count(added) = count(*) AS aligned",
        )
    )
