"""Vectorized tokenization and word hashing for a batch of texts, without creating a Python object per word."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np

from shelfcast.tasks import take_unchecked

# An odd multiplier for polynomial hashes, and the two multipliers of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_CONSTANTS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_POWER_CACHE_SIZE = 5 << 18


class TokenizedTexts:
    """A batch of texts tokenized into case-insensitive alphanumeric words.

    Words are indexed across the whole batch: text t covers the range `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, texts: Sequence[str]):
        code_points, self._origins = casefold_code_points(texts, digits=True)
        is_word_char = code_points != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._origins)
        self.counts = np.diff(self.bounds)
        self._sums = _powers(_HASH_BASE, len(code_points)) * code_points
        np.cumsum(self._sums, out=self._sums)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self._hash_between(self._starts, self._ends)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - self.bounds[self.text]

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash the first `length` characters of each word. Words that are not truncated keep their full-word hash."""
        ends = np.minimum(self._ends, self._starts + length)
        return self._hash_between(self._starts, ends) + (ends < self._ends)

    def neighbours(self, offset: int) -> np.ndarray:
        """Return the hash of the previous (offset -1) or next (offset 1) word, or 0 at a text boundary."""
        hashes = np.roll(self.hashes, -offset)
        has_words = self.counts > 0
        hashes[
            (
                self.bounds[:-1][has_words]
                if offset < 0
                else self.bounds[1:][has_words] - 1
            )
        ] = 0
        return hashes

    def span(self, first: int | np.ndarray, last: int | np.ndarray) -> tuple:
        """Return the start of word `first` and the end of word `last` as code-point offsets within their text."""
        text_offset = self._origins[self.text[first]]
        return self._starts[first] - text_offset, self._ends[last] - text_offset

    def _hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(self._sums))
        return mix(
            (self._sums[ends - 1] - self._sums[starts - 1]) * inverse_powers[starts]
        )


def casefold_code_points(
    texts: Sequence[str], digits: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points, and each text's start offset followed by the end offset.

    Non-letters map to 0, except that digits are kept if `digits` is true. Each text is delimited by 0 on both sides.
    """
    code_points = np.frombuffer(
        "\0".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    return take_unchecked(_build_casefold_table(digits), code_points), np.cumsum(
        [1, *(len(text) + 1 for text in texts)]
    )


def hash_ngrams(values: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every n-gram in `values`, indexed by start position."""
    count = max(len(values) - n + 1, 0)
    hashes = np.full(count, n, np.uint64)
    offset = 0
    width = 1
    # Each element of `values` hashes `width` consecutive inputs. Doubling the width takes only O(log n) steps.
    while count and offset < n:
        multiplier = np.uint64(pow(_HASH_BASE, width, 1 << 64))
        if n & width:
            hashes *= multiplier
            hashes += values[offset : offset + count]
            offset += width
        if offset < n:
            values = values[:-width] * multiplier + values[width:]
            width = 2 * width
    return mix(hashes)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place, so that every input bit affects all output bits."""
    for shift, multiplier in zip((30, 27), _HASH_MIX_CONSTANTS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


@cache
def _build_casefold_table(digits: bool) -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    table = np.where(
        np.char.isalnum(characters) if digits else np.char.isalpha(characters),
        code_points,
        np.uint32(0),
    )
    for code_point in np.flatnonzero(np.char.istitle(characters) & (table != 0)):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table


def _powers(base: int, count: int) -> np.ndarray:
    return (
        _cached_powers(base)[:count]
        if count <= _POWER_CACHE_SIZE
        else np.full(count, base, np.uint64).cumprod()
    )


@cache
def _cached_powers(base: int) -> np.ndarray:
    return np.full(_POWER_CACHE_SIZE, base, np.uint64).cumprod()
