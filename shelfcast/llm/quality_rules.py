"""Text metrics and the quality rules built on them."""

from __future__ import annotations

import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_SPACES_AND_CONTINUATIONS = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_ELLIPSES = tuple(mark.encode() for mark in ("...", "…"))
_BULLETS = tuple(mark.encode() for mark in ("- ", "* ", "•"))
_WINDOW_WORDS = 5


class TextMetrics:
    """Lazily computed, cached metrics for a UTF-8 text.

    Words are split on ASCII whitespace and lines on line feeds. Blank lines are ignored.
    """

    def __init__(self, content: bytes):
        self.content = content

    @cached_property
    def words(self) -> list[bytes]:
        return self.content.split()

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.content.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.content) - self.count(_SPACES_AND_CONTINUATIONS)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated 5-gram, including its first occurrence."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(_WINDOW_WORDS))))
        ngram_counts = Counter(ngrams)
        if len(ngram_counts) == len(ngrams):
            return 0
        starts = [
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        ]
        return _WINDOW_WORDS + sum(
            min(curr - prev, _WINDOW_WORDS) for prev, curr in zip(starts, starts[1:])
        )

    @cached_property
    def n_echoed_words(self) -> int:
        """Number of words that repeat the preceding word."""
        return sum(map(operator.eq, self.words, self.words[1:]))

    def count(self, byte_values: bytes) -> int:
        """Count the bytes of the text that appear in `byte_values`."""
        return len(self.content) - len(self.content.translate(None, byte_values))

    def share_of_lines(self, predicate: Callable[[bytes], object]) -> float:
        return sum(1 for line in self.lines if predicate(line.strip())) / max(
            len(self.lines), 1
        )


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that is true for texts to reject. It must handle any text, since rules are reordered."""

    name: str
    rejects: Callable[[TextMetrics], bool]


TOO_SHORT = QualityRule("too_short", lambda text: text.n_words < 10)
REPETITIVE = QualityRule(
    "repetitive", lambda text: 100 * text.n_repeat_words > 20 * text.n_words
)

RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("stuttering", lambda text: text.n_echoed_words > 0.3 * text.n_words),
    QualityRule("symbols", lambda text: text.n_symbols > 0.1 * text.n_words),
    QualityRule(
        "duplicate_lines", lambda text: text.n_dup_lines > max(0.3 * len(text.lines), 2)
    ),
    QualityRule(
        "odd_word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 15 * text.n_words,
    ),
    QualityRule("shouting", lambda text: text.count(_CAPITALS) > 0.4 * text.word_chars),
    QualityRule(
        "mostly_digits", lambda text: text.count(_DIGITS) > 0.5 * text.word_chars
    ),
    QualityRule(
        "bullet_list",
        lambda text: text.share_of_lines(lambda line: line.startswith(_BULLETS)) > 0.9,
    ),
    QualityRule(
        "trailing_off",
        lambda text: text.share_of_lines(lambda line: line.endswith(_ELLIPSES)) > 0.3,
    ),
)
