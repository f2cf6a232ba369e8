"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

from __future__ import annotations

import string
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loamlab.llm.ragged import Ragged, concat_ranges

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_NON_ASCII_SYMBOL = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


def _make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps `separators` to spaces."""
    replacements = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(), replacements.encode()
    )


_WHITESPACE_TRANSLATION = _make_translation_table(string.whitespace)
_PUNCTUATION_TRANSLATION = _make_translation_table(
    string.whitespace + string.punctuation
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values ^ values >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


class WordSpans(NamedTuple):
    """Byte offsets and lengths of the words in a batch of texts. `octets[i]` holds the eight bytes at offset `i`."""

    octets: np.ndarray
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def spaced(cls, texts: pa.Array) -> WordSpans:
        """Split texts on ASCII whitespace and lowercase A-Z."""
        return cls._split(texts, _WHITESPACE_TRANSLATION)

    @classmethod
    def bare(cls, texts: pa.Array) -> WordSpans:
        """Split texts into lowercase runs of letters and digits in any script, discarding punctuation."""
        return cls._split(
            pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SYMBOL, " "),
            _PUNCTUATION_TRANSLATION,
        )

    @classmethod
    def _split(cls, texts: pa.Array, translation_table: bytes) -> WordSpans:
        delimited = Ragged.from_binary(
            pc.binary_join_element_wise(texts, "", " "), "u1"
        )
        content = (
            b" " + delimited.values.tobytes().translate(translation_table) + b" " * 8
        )
        in_word = np.frombuffer(content, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2]
        octets = np.ndarray(len(content) - 8, "<u8", content, offset=1, strides=(1,))
        return cls(
            octets,
            Ragged(starts, np.searchsorted(starts, delimited.bounds)),
            ends - starts,
        )

    def hashes(self) -> Ragged:
        """Return the hash of each word, grouped by text."""
        starts, lengths = self.starts.values, self.lengths
        hashes = self._hash_octets(starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_indices] - 1) // 8
        tail_offsets = Ragged.of_sizes(
            8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks), n_tail_chunks
        )
        word_indices = np.repeat(long_indices, n_tail_chunks)
        tail_hashes = self._hash_octets(
            starts[word_indices] + tail_offsets.values,
            lengths[word_indices] - tail_offsets.values,
        )
        hashes[long_indices] = mix64(
            hashes[long_indices] + tail_offsets.reduce(np.add, tail_hashes)
        )
        return Ragged(hashes, self.starts.bounds)

    def stem_hashes(self, word_indices: np.ndarray, stem_bytes: int) -> np.ndarray:
        """Hash the first `stem_bytes` bytes (at most eight) of the selected words.

        The words must be longer than the prefix. Prefix hashes are distinct from whole-word hashes.
        """
        return mix64(
            ~(self.octets[self.starts.values[word_indices]] & _BYTE_MASKS[stem_bytes])
        )

    def _hash_octets(self, starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        octets = self.octets[starts] & _BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(octets + bytes_left.view(np.uint64) * GOLDEN_GAMMA)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash every run of `width` consecutive words per text. A shorter text with at least one word gives one shingle."""
    sizes = words.sizes
    padded = np.zeros(len(words.values) + width * (words.n_rows + 1), np.uint64)
    starts = words.bounds[:-1] + width * np.arange(words.n_rows)
    padded[concat_ranges(starts, sizes)] = words.values
    combined = padded[:-width].copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += padded[shift : shift - width]
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return Ragged.of_sizes(mix64(combined[concat_ranges(starts, counts)]), counts)


def set_digests(sets: Ragged) -> dict[str, np.ndarray]:
    """Return a 128-bit digest of each set of hashes as the columns `digest_high` and `digest_low`."""
    return {
        "digest_high": sets.reduce(np.add, mix64(sets.values)).view(np.int64),
        "digest_low": sets.reduce(np.add, mix64(~sets.values)).view(np.int64),
    }


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap required for each set size: `ceil(size * threshold)`."""
    return -(-sizes * threshold.numerator // threshold.denominator)


class HashFilter:
    """A single-hash Bloom filter. It rejects most non-members with one table lookup, much cheaper than a search."""

    def __init__(self, hashes: np.ndarray):
        self._table = np.zeros(32 << len(hashes).bit_length(), bool)
        self._table[self._cells(hashes)] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership, with no false negatives and a false positive rate of at most 1/32."""
        return self._table[self._cells(hashes)]

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & len(self._table) - 1).view(np.int64)
