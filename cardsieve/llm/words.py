"""Vectorized word tokenization using NumPy arrays of offsets into UTF-8 text."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Regex classes matching the bytes of a word. NON_SPACE behaves the same as a character class in Spark.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[0-9A-Za-z\x80-\xFF]"

_SLICE_BYTES = 1 << 20
_ROW_BYTES = 512
_VECTOR_HASH_BYTES = 32
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield row ranges of about 1 MiB each, so that intermediate arrays stay small and fit in the CPU cache."""
    if len(texts):
        cumulative_bytes = np.cumsum(
            pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        yield from pairwise(
            [
                0,
                *(
                    np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES)) + 1
                ).tolist(),
                len(texts),
            ]
        )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            yield batch.slice(start, end - start)


def replace_unicode_punctuation(texts: pa.Array) -> pa.Array:
    """Replace non-ASCII punctuation and symbols with spaces, since ``ALPHANUMERIC`` would match them as letters."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def build_list_array(
    values: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as word offsets into a shared buffer.

    Attributes:
        data: The concatenated texts, each preceded by a space, with eight trailing spaces of padding.
        starts, ends: Byte offsets of each word in ``data``. Words are indexed across all texts.
        first: Index of each text's first word, followed by the total word count.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_class: str) -> "Words":
        """Tokenize texts into maximal runs of bytes matching ``word_class``. Null texts produce no words."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded, b" " * 7])
        word_bytes = set(b"".join(re.findall(word_class.encode(), bytes(range(256)))))
        word_mask = np.frombuffer(
            data.translate(bytes(byte in word_bytes for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
            ),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def windows(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of every n-gram that lies within a single text."""
        return concat_ranges(
            self.first[:-1], np.maximum(self.counts() - ngram_size + 1, 0)
        )

    def only(self, mask: np.ndarray) -> "Words":
        indices = np.flatnonzero(mask)
        return Words(
            self.data,
            self.starts[indices],
            self.ends[indices],
            np.searchsorted(indices, self.first),
        )

    def strings(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            2 * len(self), pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2)).cast(pa.string())

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        return pc.binary_join(
            pa.ListArray.from_arrays(self.first.astype(np.int32), self.strings()), " "
        )

    def stretches(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> Iterator[bytes]:
        """Return the text span between each pair of first and last word indices, inclusive."""
        slices = map(
            slice, self.starts[first_words].tolist(), self.ends[last_words].tolist()
        )
        return map(self.data.__getitem__, slices)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes, stable across processes."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        seeds = lengths.astype(np.uint64) * 0x9E3779B97F4A7C15
        hashes = mix64(
            seeds + (uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTOR_HASH_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            chunks = (
                uint64_view[self.starts[pending_indices] + offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] + chunks)
            pending_indices = pending_indices[remaining_bytes > 8]
        for word_index, start, length in zip(
            pending_indices, self.starts[pending_indices], lengths[pending_indices]
        ):
            hashes[word_index] = xxhash.xxh64_intdigest(
                self.data[start : start + length]
            )
        return hashes
