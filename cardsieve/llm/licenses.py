"""Detect license names and notices using a positional index of their rarest words.

The first pass over the corpus computes the document frequency of each template word. Each template is then indexed by
its key-phrase words with the highest inverse document frequency (IDF), along with their offsets. The second pass looks
up only those words in each document and intersects their postings to find candidate start positions. Candidates are
then verified: all key phrases must match exactly, and enough other words must occur near their expected positions.

Only word counts are shuffled, and the index size depends only on the templates.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardsieve.llm import corpus
from cardsieve.llm.license_templates import NAMES, NOTICES, Template
from cardsieve.llm.words import ALPHANUMERIC, Words, build_list_array, slice_batches

_POSTINGS_PER_TEMPLATE = 3
_EVERY_DOCUMENT = -1
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, "
    "matches array<struct<first_word: bigint, template: bigint, label: string, score: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*NAMES, *NOTICES),
    min_score: float = 0.6,
    slack: int = 4,
) -> DataFrame:
    """Find all license template matches in each document.

    Words are runs of digits, letters and non-ASCII characters; only ASCII letters are lowercased. Rows are scanned
    independently, so duplicate rows and rows with a null ID each get a result. Null text has no words and no matches.

    Args:
        min_score: Minimum IDF-weighted fraction of a template's words that must match. Key phrases are always required.
        slack: Maximum number of words by which insertions or deletions may shift a word or key phrase.

    Returns:
        One row per input row with ``doc_id``, ``n_words`` and ``matches``, sorted by position. Each match has its
        zero-based ``first_word``, its index in ``templates``, its ``label`` and a ``score`` from ``min_score`` to 1.
    """
    if not templates:
        raise ValueError("there is no template to look for")
    texts_df = corpus.select_texts(docs)
    vocabulary = pa.array(
        sorted({word for template in templates for word in _tokenize(template.text)}),
        pa.string(),
    )
    idf = _inverse_document_frequencies(texts_df, vocabulary)
    index = [_Entry.of(template, vocabulary, idf) for template in templates]
    return texts_df.mapInArrow(
        partial(_scan_batches, vocabulary, index, min_score, slack), _RESULT_SCHEMA
    )


def _tokenize(text: str) -> list[str]:
    return (
        Words.of(pc.ascii_lower(pa.array([text])), ALPHANUMERIC).strings().to_pylist()
    )


@dataclass(frozen=True)
class _Places:
    """Positional index of the vocabulary words in a batch.

    Positions are encoded as row index * 2^32 + word offset, so proximity checks never match across rows.
    """

    by_word: list[np.ndarray]
    word_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> "_Places":
        words = Words.of(pc.ascii_lower(texts), ALPHANUMERIC)
        word_ids = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(word_ids >= 0)
        row_ids = words.owners(in_vocab)
        positions = ((row_ids << 32) + in_vocab - words.first[row_ids])[
            np.argsort(word_ids[in_vocab], kind="stable")
        ]
        ends = np.cumsum(np.bincount(word_ids[in_vocab], minlength=len(vocabulary)))
        return cls(np.split(positions, ends[:-1]), words.counts())

    def has(self, word_id: int, positions: np.ndarray, slack: int = 0) -> np.ndarray:
        """Return a mask indicating whether the word occurs within ``slack`` words of each position."""
        hits = self.by_word[word_id]
        return np.searchsorted(hits, positions - slack) < np.searchsorted(
            hits, positions + slack, "right"
        )


@dataclass(frozen=True)
class _Entry:
    """Index entry for one template.

    Attributes:
        words, weights: Vocabulary ID and IDF of each template word.
        phrases: Range of word offsets covered by each key phrase.
        postings: Offsets of the rarest key-phrase words, rarest first. Every match contains all of them, so filtering
            on them causes no false negatives.
    """

    label: str
    words: np.ndarray
    weights: np.ndarray
    phrases: list[range]
    postings: list[int]

    @classmethod
    def of(cls, template: Template, vocabulary: pa.Array, idf: np.ndarray) -> "_Entry":
        tokens, phrases = [], []
        for part_index, part in enumerate(
            map(_tokenize, re.split(r"\{\{|\}\}", template.text))
        ):
            if part_index % 2 and part:
                phrases.append(range(len(tokens), len(tokens) + len(part)))
            tokens += part
        if not phrases:
            raise ValueError(f"a template for {template.label} has no key phrase")
        word_ids = pc.index_in(pa.array(tokens), vocabulary).to_numpy()
        by_rarity = sorted(
            (pos for phrase in phrases for pos in phrase),
            key=lambda pos: -idf[word_ids[pos]],
        )
        return cls(
            template.label,
            word_ids,
            idf[word_ids],
            phrases,
            by_rarity[:_POSTINGS_PER_TEMPLATE],
        )

    def candidates(self, positions: _Places, slack: int) -> np.ndarray:
        """Intersect the postings to find candidate start positions."""
        rarest, *others = self.postings
        starts = positions.by_word[self.words[rarest]] - rarest
        for offset in others:
            starts = starts[positions.has(self.words[offset], starts + offset, slack)]
        return starts

    def verified(
        self, positions: _Places, starts: np.ndarray, slack: int
    ) -> np.ndarray:
        """Return the start positions at which every key phrase matches.

        The phrase containing the rarest word anchors the match; the others may shift by up to ``slack`` words.
        """
        for phrase in self.phrases:
            shifted = starts[:, None] + (
                [0] if self.postings[0] in phrase else np.arange(-slack, slack + 1)
            )
            is_match = np.all(
                [
                    positions.has(self.words[offset], shifted + offset)
                    for offset in phrase
                ],
                axis=0,
            )
            starts = starts[is_match.any(axis=1)]
        return starts

    def scores(self, positions: _Places, starts: np.ndarray, slack: int) -> np.ndarray:
        missing = sum(
            ~positions.has(word, starts + i, slack) * self.weights[i]
            for i, word in enumerate(self.words)
        )
        return 1 - missing / self.weights.sum()


def _inverse_document_frequencies(df: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    counts = df.select("text").mapInArrow(
        partial(_count_document_frequencies, vocabulary),
        "word bigint, documents bigint",
    )
    totals = dict(counts.groupBy("word").sum("documents").collect())
    frequencies = np.array(
        [totals.get(word_id, 0) for word_id in range(len(vocabulary))]
    )
    return np.log((totals.get(_EVERY_DOCUMENT, 0) + 1) / (frequencies + 1)) + 1


def _count_document_frequencies(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_counts = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in slice_batches(batches):
        by_word = _Places.of(batch["text"], vocabulary).by_word
        doc_counts += [
            len(batch),
            *(
                np.count_nonzero(np.diff(positions >> 32, prepend=-1))
                for positions in by_word
            ),
        ]
    yield pa.record_batch(
        {"word": np.arange(_EVERY_DOCUMENT, len(vocabulary)), "documents": doc_counts}
    )


def _scan_batches(
    vocabulary: pa.Array,
    index: Sequence[_Entry],
    min_score: float,
    slack: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([entry.label for entry in index])
    for batch in slice_batches(batches):
        positions = _Places.of(batch["text"], vocabulary)
        hits = []
        for entry_id, entry in enumerate(index):
            starts = entry.verified(
                positions, entry.candidates(positions, slack), slack
            )
            row_ids = starts + entry.postings[0] >> 32
            first_words = np.maximum(starts - (row_ids << 32), 0)
            hits.append(
                (
                    row_ids,
                    first_words,
                    np.full(len(starts), entry_id),
                    entry.scores(positions, starts, slack),
                )
            )
        row_ids, first_words, entry_ids, scores = map(np.concatenate, zip(*hits))
        order = np.lexsort((entry_ids, first_words, row_ids))
        order = order[scores[order] >= min_score]
        matches = pa.StructArray.from_arrays(
            [
                first_words[order],
                entry_ids[order],
                labels.take(entry_ids[order]),
                scores[order],
            ],
            ["first_word", "template", "label", "score"],
        )
        matches_by_row = build_list_array(matches, row_ids[order], len(batch))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": positions.word_counts,
                "matches": matches_by_row,
            }
        )
