"""Canonicalize texts into templates by replacing numbers, names and units with typed slots."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsieve.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    Words,
    mix64,
    concat_ranges,
    replace_unicode_punctuation,
)

_WORD, _NUMBER, _NAME, _UNIT = range(4)
_PLACEHOLDERS = ("<number>", "<name>", "<unit>")

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed and money, in the singular.
_UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot feet ft yard mile
    mg g kg gram kilogram ounce oz pound lb ton tonne
    ml l liter litre cup pint quart gallon
    second minute hour day week month year
    mph kph
    cent dollar euro yen rupee usd eur gbp percent degree
""".split()
# Common English sentence starters, which are not treated as names even when capitalized.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute did do does each every find for from given he her
    his how i if in is it its let of on she so solve suppose that the their then there these they this to was we what
    when where which while who why with you
""".split()


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts, flattened into one sequence.

    Attributes:
        spellings: vocabulary of lowercased words and placeholders.
        codes: index of each token in ``spellings``.
        values: hash of each slot's value; zero for non-slot tokens.
        first: offset of each text's first token, followed by the total token count.
    """

    spellings: pa.Array
    spelling_hashes: np.ndarray
    codes: np.ndarray
    values: np.ndarray
    first: np.ndarray

    def windows(self, width: int) -> np.ndarray:
        return concat_ranges(
            self.first[:-1], np.maximum(np.diff(self.first) - width + 1, 0)
        )

    def owners(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, starts, "right") - 1

    def keys(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` tokens starting at each position."""
        hashes = np.append(self.spelling_hashes[self.codes], np.zeros(width, np.uint64))
        keys = np.zeros(len(self.codes), np.uint64)
        for offset in range(width):
            keys *= 0x9E3779B97F4A7C15
            keys += hashes[offset : offset + len(keys)]
        return mix64(keys)

    def spelled(self, starts: np.ndarray, width: int) -> pa.Array:
        tokens = self.spellings.take(
            self.codes[starts[:, None] + np.arange(width)].ravel()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.arange(len(starts) + 1, dtype=np.int32) * width, tokens
            ),
            " ",
        )

    def fixed_words(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Count the non-slot tokens in each window."""
        prefix_counts = np.append(0, np.cumsum(self.values == 0))
        return prefix_counts[starts + width] - prefix_counts[starts]

    def slot_patterns(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Hash the pattern of repeated slot values in each window.

        Two windows with the same template have the same pattern if and only if there is a one-to-one mapping between
        their slot values (Baker, "Parameterized Pattern Matching", 1996).
        """
        values = self.values[starts[:, None] + np.arange(width)]
        patterns = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            first_occurrence = (values == values[:, [offset]]).argmax(axis=1)
            patterns = mix64(patterns + first_occurrence.astype(np.uint64) + 1)
        return patterns


def tokenize(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return plain tokens and template tokens for the texts. Both ignore case, punctuation and whitespace.

    A number starts with a digit or is a number word, a unit is a known unit after a number, and a name is any other
    capitalized word that is not a common sentence starter. "1,250.50" and "Mary Ann" each form a single slot.
    """
    words = Words.of(replace_unicode_punctuation(texts), ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    codes = encoded.indices.to_numpy()
    lowercase_words = pc.utf8_lower(encoded.dictionary)
    vocab = pa.concat_arrays([lowercase_words, pa.array(_PLACEHOLDERS)])
    hashes = Words.of(
        pc.binary_join(pa.ListArray.from_arrays([0, len(vocab)], vocab), " "), NON_SPACE
    ).hashes()
    plain_tokens = Tokens(
        vocab, hashes, codes, np.zeros(len(codes), np.uint64), words.first
    )

    token_types = _classify_tokens(encoded.dictionary, lowercase_words)[codes]
    prev_types = np.append(np.int8(_WORD), token_types)
    prev_types[words.first] = _WORD
    token_types[(token_types == _UNIT) & (prev_types[:-1] != _NUMBER)] = _WORD
    is_adjacent = words.starts - np.roll(words.ends, 1) == 1
    token_starts = np.flatnonzero(
        ~((token_types != _WORD) & (token_types == prev_types[:-1]) & is_adjacent)
    )

    slot_indices = np.flatnonzero(token_types[token_starts])
    slot_lengths = np.diff(token_starts, append=len(token_types))[slot_indices]
    word_indices = concat_ranges(token_starts[slot_indices], slot_lengths)
    offsets_in_slot = (
        word_indices - np.repeat(token_starts[slot_indices], slot_lengths)
    ).astype(np.uint64)
    template_codes = codes[token_starts]
    slot_hashes = np.zeros(len(token_starts), np.uint64)
    template_codes[slot_indices] = (
        token_types[token_starts[slot_indices]].astype(np.int32)
        + len(lowercase_words)
        - 1
    )
    np.add.at(
        slot_hashes,
        np.repeat(slot_indices, slot_lengths),
        mix64(hashes[codes[word_indices]] + offsets_in_slot),
    )
    return plain_tokens, Tokens(
        vocab,
        hashes,
        template_codes,
        slot_hashes,
        np.searchsorted(token_starts, words.first),
    )


def _classify_tokens(words: pa.Array, lowercase_words: pa.Array) -> np.ndarray:
    units = [
        unit + suffix
        for unit in _UNITS
        for suffix in ("", "es" if unit.endswith("ch") else "s")
    ]
    first_chars = pc.utf8_slice_codeunits(words, 0, 1)
    conditions = [
        pc.or_(
            pc.utf8_is_numeric(first_chars),
            pc.is_in(lowercase_words, pa.array(_NUMBER_WORDS)),
        ),
        pc.is_in(lowercase_words, pa.array(units)),
        pc.and_not(
            pc.utf8_is_upper(first_chars),
            pc.is_in(lowercase_words, pa.array(_SENTENCE_STARTERS)),
        ),
    ]
    masks = [condition.to_numpy(zero_copy_only=False) for condition in conditions]
    return np.select(masks, [_NUMBER, _UNIT, _NAME], _WORD).astype(np.int8)
