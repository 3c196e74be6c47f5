"""Vectorized tokenization of text batches, with 64-bit hashes of words, stems and n-grams."""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

from barcast.llm.arrays import sizes_to_offsets, parent_indices

# SplitMix64 constants: the odd increment and the two multipliers.
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values that maps zero to zero."""
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)


def character_table(
    points: np.ndarray, rule: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Build a code point lookup table by applying `rule` to each distinct character in `points`."""
    counts = np.bincount(points)
    table = np.zeros(len(counts), dtype)
    distinct_points = np.flatnonzero(counts)
    table[distinct_points] = [rule(chr(point)) for point in distinct_points.tolist()]
    return table


def letters_and_digits(character: str) -> int:
    """Tokenization rule: words are lowercased runs of Unicode letters, marks and digits."""
    return (
        ord(character.lower()[0]) + 1
        if unicodedata.category(character)[0] in "LMN"
        else 0
    )


def between_blanks(character: str) -> int:
    """Tokenization rule: split on ASCII whitespace and lowercase only A-Z."""
    if character in " \t\n\v\f\r":
        return 0
    return ord(character.lower() if character.isascii() else character) + 1


class RangeHashes:
    """Polynomial hashes of arbitrary array ranges, computed from prefix sums."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values) + 1, _BASE, np.uint64))
        self._sums = np.zeros(len(powers), np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        # Modular inverses cancel the power at a range's start, making hashes position-independent.
        powers *= np.uint64(pow(_BASE, -len(powers), 1 << 64))
        self._shifts = powers[::-1]

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the rolling hash of each window of `window_size` consecutive values."""
        return (self._sums[window_size:] - self._sums[:-window_size]) * self._shifts[
            :-window_size
        ]


class WordBatch:
    """Tokenized texts in flat arrays: text `i` has words `bounds[i]` to `bounds[i + 1]`.

    `rule` maps each character to a positive code, or to zero if it is a word separator.
    """

    def __init__(
        self, texts: Sequence[str], rule: Callable[[str], int] = letters_and_digits
    ):
        points = code_points("\n".join(["", *texts, ""]))
        self.codes = mix64(character_table(points, rule, np.uint64))[points]
        is_word_char = self.codes != 0
        word_boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self._starts = word_boundaries[0::2].copy()
        self._ends = word_boundaries[1::2].copy()
        self._text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self._characters = RangeHashes(self.codes)
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = parent_indices(self.counts)
        self.lengths = self._ends - self._starts
        self.hashes = self._characters.between(self._starts, self._ends)
        # Polynomial hashes collide on certain regular strings of a thousand characters or more.
        for word_index in np.flatnonzero(self.lengths > 256):
            digest = hashlib.blake2b(
                self.codes[self._starts[word_index] : self._ends[word_index]]
            ).digest()
            self.hashes[word_index] = int.from_bytes(digest[:8], "little")

    def stems(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words longer than `prefix_length`."""
        word_indices = np.flatnonzero(self.lengths > prefix_length)
        starts = self._starts[word_indices]
        return word_indices, ~self._characters.between(starts, starts + prefix_length)

    def ngrams(self, n: int, keep_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the hash of every n-gram.

        With `keep_short`, a text of fewer than `n` words is treated as a single n-gram.
        """
        starts = np.arange(len(self.hashes))
        text_ends = self.bounds[1:][self.owners]
        is_valid = starts + n <= text_ends
        if keep_short:
            is_valid[self.bounds[:-1][self.counts > 0]] = True
        starts = starts[is_valid]
        ends = np.minimum(starts + n, text_ends[is_valid])
        return starts, RangeHashes(self.hashes).between(starts, ends)

    def of_text(self, index: int) -> np.ndarray:
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def span(self, index: int, start: int, end: int) -> tuple[int, int]:
        """Return the code point offsets of words `start` to `end` (exclusive) in text `index`."""
        word_offset = self.bounds[index]
        char_offset = self._text_starts[index]
        return int(self._starts[word_offset + start] - char_offset), int(
            self._ends[word_offset + end - 1] - char_offset
        )
