"""Parse texts by recompression so that identical passages get identical symbols, regardless of position.

See Jeż, "Recompression: A Simple and Powerful Technique for Word Equations" (2016). The initial symbols are words. A
run compression round replaces each run of a repeated symbol with a new symbol. A pair compression round partitions the
symbols into left and right sets and merges each adjacent left-right pair. A new symbol's ID is a hash of the symbols
it replaces, and one bit of that ID determines its set. IDs are therefore consistent across tasks without a shared
dictionary.

Only a passage's boundary symbols can merge with the surrounding text. The remaining symbols, its *interior*, are the
same in every occurrence of the passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np

from cardsieve.llm.words import Words, mix64

# A run round removes both boundary symbols from a passage's interior, so each is followed by three pair rounds.
_RUN_ROUND_INTERVAL = 4


@dataclass(frozen=True)
class Level:
    """The symbols of all texts before a compression round, and how that round merges them.

    Attributes:
        names, starts, lengths: Each symbol's hash ID, starting word offset and length in words.
        parents: Index of each symbol's parent in the next level.
        open_left, open_right: Whether the symbol could merge with a neighbor on that side.
    """

    names: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    parents: np.ndarray
    open_left: np.ndarray
    open_right: np.ndarray


def levels(words: Words) -> Iterator[Level]:
    """Yield recompression levels indefinitely, starting at the word level. Symbols never cross text boundaries."""
    hashes = words.hashes()
    starts = np.arange(len(words))
    is_text_start = np.zeros(len(words) + 1, bool)
    is_text_start[words.first] = True
    for round_index in count():
        is_head = is_text_start[starts]
        if round_index % _RUN_ROUND_INTERVAL:
            open_left = (hashes >> round_index % 64 & 1).astype(bool)
            open_right = ~open_left
            is_head[1:] |= ~(open_right[:-1] & open_left[1:])
        else:
            open_left = open_right = np.ones(len(hashes), bool)
            is_head[1:] |= hashes[1:] != hashes[:-1]
        yield Level(
            hashes,
            starts,
            np.diff(starts, append=len(words)),
            np.cumsum(is_head) - 1,
            open_left,
            open_right,
        )

        heads = np.flatnonzero(is_head)
        group_sizes = np.diff(heads, append=len(hashes))
        merged = np.flatnonzero(group_sizes > 1)
        tail_hashes = hashes[heads[merged] + 1]
        hashes, starts = hashes[heads], starts[heads]
        hashes[merged] = mix64(
            mix64(hashes[merged] + group_sizes[merged].astype(np.uint64)) + tail_hashes
        )


def find_symbol_starts(words: Words, rounds: int) -> np.ndarray:
    """Return the starting word offset of each symbol after the given number of rounds."""
    return next(islice(levels(words), rounds, None)).starts


def select_anchors(
    words: Words, windows: np.ndarray, width: int, target_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select one interior symbol per window as its anchor, and return the anchor hashes and starting word offsets.

    The anchor is the first symbol of at least ``target_length`` words to form in the window, falling back to the
    longest symbol at the interior's boundaries. Selection depends only on the window's words, so identical windows
    always get the same anchor. Adjacent windows usually do too.
    """
    hashes, starts, lengths = (
        np.zeros(len(windows), dtype) for dtype in (np.uint64, np.int64, np.int64)
    )
    active = np.arange(len(windows))
    low = windows
    high = windows + width - 1
    for level in levels(words):
        if not len(active):
            return hashes, starts
        is_long = level.lengths >= target_length
        next_long = np.append(np.flatnonzero(is_long), len(is_long))[
            np.cumsum(is_long) - is_long
        ][low]
        found = next_long <= high
        candidates = np.where(
            found,
            next_long,
            np.where(level.lengths[low] >= level.lengths[high], low, high),
        )
        longer = np.flatnonzero(level.lengths[candidates] > lengths[active])
        to_update = active[longer]
        candidates = candidates[longer]
        hashes[to_update], starts[to_update] = (
            level.names[candidates],
            level.starts[candidates],
        )
        lengths[to_update] = level.lengths[candidates]

        low = level.parents[low] + level.open_left[low]
        high = level.parents[high] - level.open_right[high]
        remaining = np.flatnonzero(~found & (low <= high))
        active = active[remaining]
        low = low[remaining]
        high = high[remaining]
