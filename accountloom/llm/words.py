"""Vectorised 64-bit hashing of words and word shingles over batches of texts."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from accountloom.llm.batches import sizes_to_offsets, expand_run_lengths


def _build_translation_table(separators: str) -> bytes:
    """Build a ``bytes.translate`` table that lower-cases A-Z and maps separators to spaces."""
    replacements = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(), replacements.encode()
    )


WHITESPACE_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Word hashes and offsets for a batch of texts, stored in flat arrays."""

    hashes: np.ndarray
    starts: np.ndarray
    """Byte offset of each word within its text."""
    ends: np.ndarray
    bounds: np.ndarray
    """The words of text ``i`` are in the slice ``bounds[i]:bounds[i + 1]``."""

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_words(
    texts: Sequence[bytes], translation_table: bytes = WHITESPACE_TABLE
) -> TokenizedTexts:
    """Split texts into words, lower-casing A-Z, and hash each word in full."""
    joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_boundaries[::2]
    lengths = word_boundaries[1::2] - word_boundaries[::2]

    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = mix64(uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    word_indices, block_indices = expand_run_lengths((lengths[long_words] - 1) // 8)
    word_indices = long_words[word_indices]
    offsets = 8 * (block_indices + 1)
    tail_blocks = uint64_view[starts[word_indices] + offsets]
    tail_blocks &= _BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    np.add.at(
        hashes,
        word_indices,
        mix64(mix64(tail_blocks) + offsets.astype(np.uint64) * _GOLDEN_GAMMA),
    )

    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    bounds = np.searchsorted(starts, text_starts)
    starts = starts - np.repeat(text_starts[:-1], np.diff(bounds))
    return TokenizedTexts(
        hashes + lengths.astype(np.uint64), starts, starts + lengths, bounds
    )


def shingle_hashes(words: TokenizedTexts, size: int) -> np.ndarray:
    """Hash the ``size``-word shingle starting at each word, truncated at the end of its text."""
    counts = words.counts
    padded_indices = np.arange(len(words.hashes)) + np.repeat(
        np.arange(len(counts)) * size, counts
    )
    length = len(words.hashes) + len(counts) * size
    padded = np.zeros(length + size, np.uint64)
    padded[padded_indices] = words.hashes
    hashes = np.zeros(length, np.uint64)
    for offset in range(size):
        hashes *= _GOLDEN_GAMMA
        hashes += padded[offset : offset + length]
    return mix64(hashes[padded_indices])


class SpanHasher:
    """Computes a polynomial hash of any span of a word sequence in constant time."""

    def __init__(self, hashes: np.ndarray) -> None:
        inverse = np.uint64(pow(int(_GOLDEN_GAMMA), -1, 1 << 64))
        powers = np.full(len(hashes), _GOLDEN_GAMMA).cumprod()
        self.inverse_powers = np.full(len(hashes), inverse).cumprod()
        self.sums = np.append(np.uint64(0), (hashes * powers).cumsum())

    def hashes(
        self, starts: np.ndarray, stops: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Hash each span. The same words at the same offsets from the anchor give the same hash."""
        return mix64(
            (self.sums[stops] - self.sums[starts]) * self.inverse_powers[anchors]
        )
