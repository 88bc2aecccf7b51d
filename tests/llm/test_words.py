import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import recompression
from cardsieve.llm.words import ALPHANUMERIC, NON_SPACE, Words, slice_bounds
from tests.llm.corpora import generate_text, split

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x1c.aB9é日😀 ", max_size=80), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_regex(texts):
    column = pa.array(["left out", *texts], pa.string())[1:]
    assert Words.of(column, NON_SPACE).joined().to_pylist() == [
        " ".join(split(text)) for text in texts
    ]
    alphanumeric = [
        re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or "") for text in texts
    ]
    assert Words.of(column, ALPHANUMERIC).joined().to_pylist() == list(
        map(" ".join, alphanumeric)
    )


def test_word_hashes_are_distinct_at_any_length_and_context_independent():
    distinct_words = [
        f"{'a' * length}{suffix}"
        for length in range(70)
        for suffix in ("b", "c", "\x00")
    ]
    hashes = Words.of(pa.array([" ".join(distinct_words)]), NON_SPACE).hashes()
    assert len(set(hashes)) == len(distinct_words)
    assert list(Words.of(pa.array(distinct_words[::-1]), NON_SPACE).hashes()) == list(
        hashes[::-1]
    )


def test_slices_cover_all_rows_once():
    bounds = list(slice_bounds(pa.array(["a" * 3_000_000, None, *[""] * 5000])))
    assert [start for start, _ in bounds] + [5002] == [0] + [end for _, end in bounds]
    assert all(0 < end - start <= 2049 for start, end in bounds)


@given(
    st.integers(0, 1000),
    st.sampled_from([1, 2, 3, 50]),
    st.sampled_from([1, 2, 5, 20, 32]),
)
@settings(deadline=None, max_examples=60)
def test_identical_windows_select_same_anchor_within_window(seed, vocab_size, width):
    passage = generate_text(seed, 60, vocab_size)
    texts = [
        f"{generate_text(seed + n, n, vocab_size)} {passage} {generate_text(seed - n, n, vocab_size)}"
        for n in range(5)
    ]
    words = Words.of(pa.array(texts), NON_SPACE)
    windows = words.windows(width)
    anchor_ids, anchor_starts = recompression.select_anchors(words, windows, width, 4)
    assert np.all((windows <= anchor_starts) & (anchor_starts < windows + width))
    anchors_by_text = {}
    for text, anchor in zip(
        words.stretches(windows, windows + width - 1),
        zip(anchor_ids, anchor_starts - windows),
    ):
        assert anchors_by_text.setdefault(text, anchor) == anchor


def test_anchor_selection_is_sparse():
    words = Words.of(pa.array([generate_text(1, 20_000)]), NON_SPACE)
    assert (
        len(set(zip(*recompression.select_anchors(words, words.windows(20), 20, 4))))
        < len(words) / 5
    )
