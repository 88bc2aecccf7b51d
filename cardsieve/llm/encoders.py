"""A common interface to BPE tokenizers for counting tokens in full texts and splitting chunks into *units*.

A unit is a character span and its token count. Units are defined so that two overlapping chunks can be spliced at any
unit they share; each encoder documents why this is safe.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_SPACE_MARK = "\u2581"
_WORD_CACHE_SIZE = 400_000


@dataclass(frozen=True)
class Units:
    """Strictly increasing character offsets at which a text's units end, and the cumulative token count at each."""

    ends: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, token_ends: np.ndarray, is_unit_end: np.ndarray) -> "Units":
        return cls(token_ends[is_unit_end], np.flatnonzero(is_unit_end) + 1)


class PieceEncoder:
    """SentencePiece BPE encoder. Each token is a unit, except that a character's byte-fallback tokens form one unit.

    Greedy merging produces a token sequence if and only if every adjacent pair is unchanged when encoded on its own.
    When two encodings are spliced at a shared token, every adjacent pair comes from one of them, so the spliced
    sequence is the encoding of the full text.
    """

    # The dummy prefix space changes a chunk's first token, and normalization looks a few characters ahead.
    margin = 4

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(self._processor.get_piece_size())
        pieces = self._processor.id_to_piece(list(piece_ids))
        probe = " \ufb01  \uff21\t"
        preserves_text = self._processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        spans_words = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        is_byte = np.array(self._processor.is_byte(list(piece_ids)))
        # A plain model preserves every character and never merges a word with its trailing spaces.
        self._is_plain = preserves_text and is_byte.any() and not spans_words
        self._characters = np.array([len(piece) for piece in pieces])
        self._characters[is_byte] = [
            int(pieces[idx][1:-1], 16) & 0xC0 != 0x80 for idx in np.flatnonzero(is_byte)
        ]
        self._word_tokens: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. Plain models encode words independently, so counts are cached per word."""
        if not self._is_plain:
            return self._count_each(texts.to_pylist())
        needs_full_encode = pc.match_substring_regex(
            texts, f"^$|^ | $|  |{_SPACE_MARK}"
        ).to_numpy(zero_copy_only=False)
        counts = np.zeros(len(texts), np.int64)
        counts[needs_full_encode] = self._count_each(
            texts.filter(needs_full_encode).to_pylist()
        )
        words = pc.split_pattern(texts.filter(~needs_full_encode), " ")
        encoded = words.flatten().dictionary_encode()
        tokens_per_word = self._count_words(encoded.dictionary.to_pylist())[
            encoded.indices.to_numpy()
        ]
        counts[~needs_full_encode] = np.diff(
            np.append(0, np.cumsum(tokens_per_word))[words.offsets.to_numpy()]
        )
        return counts

    def units(self, text: str) -> Units:
        if self._is_plain:
            char_counts = self._characters[self._processor.encode(text)]
            return Units.of(
                np.cumsum(char_counts) - 1, np.append(char_counts[1:] > 0, True)
            )
        starts, ends = (
            np.array(
                self._processor.encode_as_offset_mapping(text)["offsets"], np.int64
            )
            .reshape(-1, 2)
            .T
        )
        return Units.of(ends, (starts < ends) | (np.arange(len(ends)) == len(ends) - 1))

    def _count_each(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(
            map(len, self._processor.encode(texts, num_threads=1) if texts else ()),
            np.int64,
        )

    def _count_words(self, words: list[str]) -> np.ndarray:
        if len(self._word_tokens) > _WORD_CACHE_SIZE:
            self._word_tokens.clear()
        counts = np.array([self._word_tokens.get(word, 0) for word in words], np.int64)
        miss_indices = np.flatnonzero(counts == 0)
        uncached_words = [words[idx] for idx in miss_indices.tolist()]
        counts[miss_indices] = self._count_each(uncached_words)
        self._word_tokens.update(
            entry
            for entry in zip(uncached_words, counts[miss_indices].tolist())
            if len(entry[0]) < 64
        )
        return counts


class WordEncoder:
    """Encoder backed by Hugging Face ``tokenizers``. Each word produced by the pre-tokenizer is a unit.

    Words are encoded independently and split from left to right with no lookbehind. Once two chunks share a word, the
    second chunk's encoding therefore matches that of the full text from there on.
    """

    def __init__(self, model: bytes):
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        # A chunk boundary may split a special token or truncate a split pattern's lookahead.
        self.margin = max((len(token.content) for token in added_tokens), default=0) + 4

    def count(self, texts: pa.Array) -> np.ndarray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return np.fromiter(map(len, encodings), np.int64)

    def units(self, text: str) -> Units:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        ends = np.array(encoding.offsets, np.int64).reshape(-1, 2)[:, 1]
        is_word_end = np.diff(np.array(encoding.word_ids, np.int64), append=-1) != 0
        return Units.of(ends, is_word_end & (np.diff(ends, append=len(text) + 1) > 0))


ENCODERS = {".model": PieceEncoder, ".json": WordEncoder}
