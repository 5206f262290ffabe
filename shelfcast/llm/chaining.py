"""Collinear chaining of seed matches and seed-and-extend alignment between two texts."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise, product
from typing import NamedTuple

Anchor = tuple[int, int]

# Three matching words resync an alignment after an edit of up to 8 words in either text. Try smaller edits first.
_MIN_RESYNC_WORDS = 3
_EDIT_OFFSETS = sorted(
    product(range(9), repeat=2), key=lambda edit: (max(edit), abs(edit[0] - edit[1]))
)[1:]
# Maximum window for word-by-word alignment, used where edits are too close together to resync.
_FINE_ALIGNMENT_WORDS = 32
# Stop extending an alignment once edits outnumber matching words by more than this.
_X_DROP = 4
# Number of words compared at a time in long runs.
_STRIDE = 16


class MatchRun(NamedTuple):
    """A run of `length` matching words, starting at `x` in one text and `y` in the other."""

    x: int
    y: int
    length: int


class PrefixMaxTree:
    """A Fenwick tree with O(log n) increase-only point updates and exclusive prefix-maximum queries."""

    def __init__(self, size: int, min_value: tuple):
        self._least = min_value
        self._nodes = [min_value] * (size + 1)

    def raise_to(self, index: int, value: tuple) -> None:
        nodes, node = self._nodes, index + 1
        while node < len(nodes) and nodes[node] < value:
            nodes[node] = value
            node += node & -node

    def before(self, index: int) -> tuple:
        nodes, best = self._nodes, self._least
        while index:
            if nodes[index] > best:
                best = nodes[index]
            index &= index - 1
        return best


def collinear_chains(
    anchors: Sequence[Anchor], anchor_score: int
) -> list[list[Anchor]]:
    """Partition anchors (x, y) into chains that increase in both coordinates, highest score first.

    Each anchor adds `anchor_score`, and each word between two anchors, in either text, costs 1. The gap cost
    decomposes into one term per anchor, so the best predecessor is a prefix maximum over y. If every anchor
    already follows the previous one with a net score gain, the input is returned as a single chain.
    """
    if anchors and all(
        a < x and b < y and x - a + y - b < anchor_score
        for (a, b), (x, y) in pairwise(anchors)
    ):
        return [list(anchors)]
    anchors = sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1]))
    y_values = sorted({y for _, y in anchors})
    tree = PrefixMaxTree(len(y_values), (0, -1))
    scores = []
    parents = []
    for index, (x, y) in enumerate(anchors):
        y_rank = bisect_left(y_values, y)
        prefix_max, parent = tree.before(y_rank)
        scores.append(anchor_score + max(prefix_max - x - y, 0))
        parents.append(parent if prefix_max > x + y else -1)
        tree.raise_to(y_rank, (scores[-1] + x + y, index))

    chains, visited = [], {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = parents[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align(a: list[int], b: list[int], anchors: Sequence[Anchor]) -> list[MatchRun]:
    """Extend anchors (sorted by x) in both directions, allowing small edits, and return the matching runs."""
    runs = []
    aligned_end = 0
    a_reversed = a[::-1]
    b_reversed = b[::-1]
    for x, y in anchors:
        if x >= aligned_end:
            backward = _extend_alignment(
                a_reversed, b_reversed, len(a) - x, len(b) - y, len(a) - aligned_end
            )
            runs += _unreverse_runs(backward, len(a), len(b))
            runs += _extend_alignment(a, b, x, y, len(a))
            aligned_end = runs[-1].x + runs[-1].length if runs else 0

    alignment = []
    for left, right in pairwise([None, *runs, None]):
        x, y = (left.x + left.length, left.y + left.length) if left else (0, 0)
        if left and right and _gap_cost(left, right) <= _FINE_ALIGNMENT_WORDS:
            alignment += _wavefront_align(a, b, x, y, right.x, right.y, to_the_end=True)
        else:
            if left:
                alignment += _wavefront_align(
                    a, b, x, y, right.x if right else len(a), len(b)
                )
            if right:
                x_limit = len(a) - (
                    alignment[-1].x + alignment[-1].length if alignment else 0
                )
                backward = _wavefront_align(
                    a_reversed,
                    b_reversed,
                    len(a) - right.x,
                    len(b) - right.y,
                    x_limit,
                    len(b),
                )
                alignment += _unreverse_runs(backward, len(a), len(b))
        if right:
            alignment.append(right)
    return alignment


def find_similar_spans(
    runs: list[MatchRun], min_words: int, min_identity: float, max_gap: int
) -> Iterator[tuple[MatchRun, MatchRun, float]]:
    """Yield the first run, last run and sequence identity of each span that meets `min_words` and `min_identity`.

    Spans never contain a gap of more than `max_gap` words. Runs of one or two words at either end may be
    chance matches, so they are trimmed unless the span would be too short without them.
    """
    if not runs or runs[-1].x + runs[-1].length - runs[0].x < min_words:
        return
    gaps = [0, *(_gap_cost(left, right) for left, right in pairwise(runs))]
    cum_matches = [0, *accumulate(run.length for run in runs)]
    cum_edits = list(accumulate(gap if gap <= max_gap else 0 for gap in gaps))

    def compute_identity(first: int, last: int) -> float:
        n_matches = cum_matches[last + 1] - cum_matches[first]
        return n_matches / (n_matches + cum_edits[last] - cum_edits[first])

    def is_valid_span(first: int, last: int) -> bool:
        is_long_enough = (
            first <= last
            and runs[last].x + runs[last].length - runs[first].x >= min_words
        )
        return is_long_enough and compute_identity(first, last) >= min_identity

    def score(n_matches: int, n_edits: int) -> float:
        return n_matches * (1 - min_identity) - n_edits * min_identity

    for start, end in pairwise(
        [0, *(index for index, gap in enumerate(gaps) if gap > max_gap), len(runs)]
    ):
        # A span meets `min_identity` if the cumulative score at its end is at least the score at its start.
        suffix_max = list(
            accumulate(
                (
                    score(cum_matches[i + 1], cum_edits[i])
                    for i in reversed(range(start, end))
                ),
                max,
            )
        )
        spans = []
        for first in range(start, end):
            last = (
                end
                - 1
                - bisect_left(
                    suffix_max, score(cum_matches[first], cum_edits[first]) - 1e-7
                )
            )
            if is_valid_span(first, last) and (not spans or last > spans[-1][1]):
                if len(spans) > 1 and first <= spans[-2][1]:
                    spans.pop()
                spans.append((first, last))
        for first, last in spans:
            while runs[first].length < _MIN_RESYNC_WORDS and is_valid_span(
                first + 1, last
            ):
                first += 1
            while runs[last].length < _MIN_RESYNC_WORDS and is_valid_span(
                first, last - 1
            ):
                last -= 1
            yield runs[first], runs[last], compute_identity(first, last)


def _unreverse_runs(runs: list[MatchRun], x_end: int, y_end: int) -> list[MatchRun]:
    """Map runs found in the reversed texts back to the original coordinates."""
    return [
        MatchRun(x_end - run.x - run.length, y_end - run.y - run.length, run.length)
        for run in runs[::-1]
    ]


def _wavefront_align(
    a: list[int],
    b: list[int],
    x: int,
    y: int,
    x_end: int,
    y_end: int,
    to_the_end: bool = False,
) -> list[MatchRun]:
    """Return all matching runs of a minimum-edit alignment from (x, y), using wavefronts (Ukkonen, 1985).

    With `to_the_end`, align up to the given end position. Otherwise, extend until the X-drop cutoff.
    """
    x_end = min(x_end, x + _FINE_ALIGNMENT_WORDS)
    y_end = min(y_end, y + _FINE_ALIGNMENT_WORDS)
    lookahead = _FINE_ALIGNMENT_WORDS if to_the_end else _X_DROP + 1
    if set(a[x : min(x + lookahead, x_end)]).isdisjoint(
        b[y : min(y + lookahead, y_end)]
    ):
        return []
    wavefront = {y - x: (x, 0, ())}
    n_edits = 0
    best = (0, ())
    while wavefront:
        next_wavefront = {}
        for diag, (start, n_matches, runs) in wavefront.items():
            end = start
            while end < x_end and end + diag < y_end and a[end] == b[end + diag]:
                end += 1
            if end > start:
                n_matches = n_matches + end - start
                runs = (*runs, MatchRun(start, start + diag, end - start))
            if to_the_end and (end, end + diag) == (x_end, y_end):
                return list(runs)
            if n_matches > best[0]:
                best = n_matches, runs
            if to_the_end or n_edits - n_matches < _X_DROP:
                for next_x, next_diag in (
                    (end + 1, diag),
                    (end + 1, diag - 1),
                    (end, diag + 1),
                ):
                    if next_x <= x_end and next_x + next_diag <= y_end:
                        next_wavefront[next_diag] = max(
                            (next_x, n_matches, runs), next_wavefront.get(next_diag, ())
                        )
        wavefront, n_edits = next_wavefront, n_edits + 1
    return list(best[1])


def _gap_cost(left: MatchRun, right: MatchRun) -> float:
    """Return the number of edits between two runs, or infinity if `right` starts before `left` ends in y."""
    dx = right.x - left.x - left.length
    dy = right.y - left.y - left.length
    return max(dx, dy) if dy >= 0 else float("inf")


def _extend_alignment(
    a: list[int], b: list[int], x: int, y: int, x_end: int
) -> list[MatchRun]:
    runs = []
    while True:
        length, max_length = 0, min(x_end - x, len(b) - y)
        while (stop := length + _STRIDE) <= max_length and a[
            x + length : x + stop
        ] == b[y + length : y + stop]:
            length = stop
        while length < max_length and a[x + length] == b[y + length]:
            length += 1
        if length:
            runs.append(MatchRun(x, y, length))
        x, y = x + length, y + length
        max_dx = x_end - x - _MIN_RESYNC_WORDS
        max_dy = len(b) - y - _MIN_RESYNC_WORDS
        for dx, dy in _EDIT_OFFSETS if min(max_dx, max_dy) >= 0 else ():
            if dx <= max_dx and dy <= max_dy and a[x + dx] == b[y + dy]:
                if (
                    a[x + dx : x + dx + _MIN_RESYNC_WORDS]
                    == b[y + dy : y + dy + _MIN_RESYNC_WORDS]
                ):
                    x, y = x + dx, y + dy
                    break
        else:
            return runs
