"""Detect exact and near-duplicate passages across documents with seed-chain-align.

Each seed is joined only to its first occurrence, so a passage shared by a million documents produces a
million matches instead of one per document pair. Matches are chained per document, and only the excerpts
around candidate chains are joined and aligned.

Exact duplicate detection does not depend on chaining. If the first document containing a window also has
the first occurrence of any of its seeds, it is the latest of those seeds' sources, so each fully matched
window is compared with that single location. Otherwise the comparison also fails for that first document,
and the windows are joined on a hash of the whole window (a long seed).

A near-duplicate may share with its source only phrases that appear in even earlier documents, in which case
no seed links the two. To handle this, seeds from different phrases are paired wherever matches are dense
enough to form a passage, and each pair is then joined to its own first occurrence.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import alias_columns
from shelfcast.llm.chaining import (
    Anchor,
    MatchRun,
    align,
    collinear_chains,
    find_similar_spans,
)
from shelfcast.llm.documents import (
    DOC_KEY_COLUMNS,
    left_join_on_doc_key,
    select_doc_keys,
    with_spans_replaced,
)
from shelfcast.llm.seed_join import (
    LOCATION_WIDTH,
    match_first_occurrences,
    matches_by_document,
    estimate_num_partitions,
)
from shelfcast.llm.sorting import stable_argsort
from shelfcast.llm.sparse_lookup import SparseLookup
from shelfcast.llm.words import TokenizedTexts, hash_ngrams, mix
from shelfcast.llm.workers import (
    CHUNK_BYTES,
    Columns,
    as_strings,
    iter_chunks,
    map_batches,
    map_chunks,
)
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import checkpoint
from shelfcast.tasks import take_unchecked

_EXCERPT_KEY_COLUMNS = (*DOC_KEY_COLUMNS, "first", "last")
_SOURCE_EXCERPT_KEY_COLUMNS = (
    "source_id",
    "source_hash",
    "source_first",
    "source_last",
)
_CHAINS_SCHEMA = (
    "doc_id bigint, text_hash bigint, first int, last int, "
    "source_id bigint, source_hash bigint, source_first int, source_last int, "
    "xs array<int>, ys array<int>, windows array<array<int>>"
)
# Excerpt text is zlib-compressed because shuffle compression does little for natural language.
_EXCERPTS_SCHEMA = (
    "doc_id bigint, text_hash bigint, first int, last int, offset int, text binary"
)
# Each row is either a passage with its source, or an unresolved window with its `long_seed` and word position.
_ALIGNED_SCHEMA = (
    "doc_id bigint, text_hash bigint, start bigint, end bigint, n_words bigint, identity double, "
    "source_doc_id bigint, source_start bigint, source_end bigint, long_seed bigint, x int"
)
# Excerpt bounds are rounded to multiples of this many words, so copies of a passage share one excerpt.
_GRID_WORDS = 32
# Anchor spacing within a run of matching words. One anchor per interval keeps a chain connected.
_ANCHOR_WORDS = 16


class _Matches(NamedTuple):
    """A chunk's matches from word `x` of document `row` to word `y` of `source`, both indexed in document order."""

    row: np.ndarray
    source: np.ndarray
    x: np.ndarray
    y: np.ndarray

    def take(self, selector: np.ndarray) -> _Matches:
        indices = np.flatnonzero(selector) if selector.dtype == bool else selector
        return _Matches(*(take_unchecked(values, indices) for values in self))


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Finds passages of at least `min_words` words that match an earlier document with at least `min_identity`.

    Words are runs of letters and digits, compared case-insensitively. Documents are ordered by id (nulls
    first, ties broken by text hash), and the first occurrence of a passage is kept. Repeats within a document
    are ignored, and rows with the same id and text are treated as one document.

    Every n-gram of `seed_words` words is a seed. Ten edits in 50 words may leave no matching run longer than
    four, so longer or fewer seeds would miss passages with 80% identity. Gaps of up to `max_gap` words are
    allowed. Exact duplicates are always found. A near-duplicate is aligned with the documents that have the
    first occurrence of two of its non-overlapping seeds, or the first co-occurrence of two of its phrases.
    It can be missed if none of those documents is similar enough.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    max_gap: int = 20

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per duplicate passage, excluding passages contained in a longer one.

        Each row has the document key, the code-point `start` and exclusive `end`, `n_words`, `identity`, and
        the source location: `source_doc_id`, `source_start` and `source_end`. Documents without duplicate
        passages produce no rows.
        """
        ids = _summarize_doc_ids(docs)
        texts = _with_short_keys(select_doc_keys(docs, "text"), ids)
        text_bytes = ids.agg(F.sum("n_bytes")).first()[0] or 0
        chains = checkpoint(
            self._chains(texts, estimate_num_partitions(docs.sparkSession, text_bytes))
        )
        aligned = checkpoint(
            map_chunks(
                _with_excerpts(chains, texts),
                self._align_chunk,
                _ALIGNED_SCHEMA,
                CHUNK_BYTES // 2,
            )
        )
        chain_passages = aligned.filter("long_seed IS NULL").drop("long_seed", "x")
        passages = chain_passages.unionByName(
            _find_long_seed_passages(aligned.filter("long_seed IS NOT NULL"))
        )
        order = [
            "start",
            F.desc("end"),
            F.desc("identity"),
            "source_doc_id",
            "source_start",
        ]
        prev_max_end = F.max("end").over(
            Window.partitionBy(*DOC_KEY_COLUMNS)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        maximal_passages = (
            passages.withColumn("reached", prev_max_end)
            .filter("reached IS NULL OR end > reached")
            .drop("reached")
        )
        return _restore_full_keys(maximal_passages, ids)

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate passages from `text`, keeping all rows and columns. Other texts and nulls are unchanged."""
        span = F.struct(
            *(F.col(name).cast("int").alias(name) for name in ("start", "end"))
        )
        spans = (
            self.find(docs)
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(F.sort_array(F.collect_list(span)).alias("spans"))
        )
        return with_spans_replaced(
            left_join_on_doc_key(docs, spans), F.col("spans"), ""
        )

    def _chains(self, texts: DataFrame, num_partitions: int) -> DataFrame:
        matches = match_first_occurrences(
            texts,
            lambda batches: map(self._seed_chunk, iter_chunks(batches)),
            num_partitions,
        )
        pair_matches = match_first_occurrences(
            matches, _make_document_mapper(self._pair_chunk), num_partitions
        )
        chains = map_batches(
            matches, _make_document_mapper(self._chain_chunk), _CHAINS_SCHEMA
        )
        return chains.union(
            map_batches(
                pair_matches,
                _make_document_mapper(partial(self._chain_chunk, paired=True)),
                _CHAINS_SCHEMA,
            )
        )

    def _seed_chunk(self, chunk: pa.RecordBatch) -> np.ndarray:
        """Extract seeds. Repeats in a text also get a seed keyed by occurrence number, so repetitive passages align."""
        words = TokenizedTexts(as_strings(chunk["text"]))
        hashes = hash_ngrams(words.hashes, self.seed_words)
        word_indices = np.flatnonzero(
            words.text[: len(hashes)] == words.text[self.seed_words - 1 :]
        )
        seeds = take_unchecked(hashes, word_indices).view(np.int64)
        text_seed_keys = seeds + take_unchecked(words.text, word_indices)
        order = stable_argsort(text_seed_keys)
        occurrence = np.empty(len(word_indices), np.int64)
        occurrence[order] = _offsets_within_runs(take_unchecked(text_seed_keys, order))
        repeats = np.flatnonzero(occurrence)
        seeds = np.insert(seeds, repeats, seeds[repeats] + occurrence[repeats])
        word_indices = np.insert(word_indices, repeats, word_indices[repeats])
        ids = chunk["doc_id"]
        key_parts = ids.is_valid(), ids.fill_null(0), chunk["text_hash"]
        keys = np.array(
            [part.to_numpy(zero_copy_only=False) for part in key_parts], np.int64
        )
        counts = np.diff(np.searchsorted(word_indices, words.bounds))
        return np.vstack(
            [
                keys.repeat(counts, axis=1),
                take_unchecked(words.position, word_indices),
                seeds,
            ]
        )

    def _pair_chunk(self, locations: np.ndarray) -> np.ndarray:
        """Build a seed for each pair of matches that could share a passage, skipping pairs from one source phrase."""
        locations = locations.compress(
            (locations[: LOCATION_WIDTH - 1] != locations[LOCATION_WIDTH:-1]).any(
                axis=0
            ),
            axis=1,
        )
        locations = locations.compress(
            _run_start_mask(*locations[:LOCATION_WIDTH]), axis=1
        )
        matches = _index_matches(locations)[0]
        is_unresolved = ~self._settled(matches)
        locations, (row, source, x, y) = locations.compress(
            is_unresolved, axis=1
        ), matches.take(is_unresolved)
        phrase_ids = np.cumsum(
            _run_start_mask(row, source, y - x, x - np.arange(len(x)))
        )
        next_phrase_start = np.searchsorted(phrase_ids, phrase_ids, side="right")
        n_pairs = np.maximum(self._passage_ends((row << 32) + x) - next_phrase_start, 0)
        left = np.repeat(np.arange(len(x)), n_pairs)
        right = (
            np.arange(len(left))
            + (next_phrase_start + n_pairs - np.cumsum(n_pairs))[left]
        )
        # The location of a seed's first occurrence identifies it just as well as its words do.
        seed_ids = hash_ngrams(
            mix(locations[LOCATION_WIDTH:].T.flatten().view(np.uint64)), LOCATION_WIDTH
        )[::LOCATION_WIDTH]
        seeds = mix(
            take_unchecked(mix(seed_ids.copy()), left) + take_unchecked(seed_ids, right)
        )
        return np.vstack(
            [
                take_unchecked(locations[:LOCATION_WIDTH], left, axis=1),
                seeds.view(np.int64),
            ]
        )

    def _settled(self, matches: _Matches) -> np.ndarray:
        """Return a mask of matches inside a span that one source's seeds already confirm as a duplicate passage."""
        order = stable_argsort(matches.row, matches.source)
        row, source, x, y = matches.take(order)
        dx = np.diff(x, prepend=0)
        dy = np.diff(y, prepend=0)
        matched_words = np.minimum(np.minimum(dx, dy), self.seed_words)
        edits = np.maximum(dx, dy) - matched_words
        is_start = (
            _run_start_mask(row, source) | (matched_words <= 0) | (edits > self.max_gap)
        )
        first = np.flatnonzero(is_start)
        last = np.flatnonzero(np.roll(is_start, -1))
        n_matched, n_edits = (
            sums[last] - sums[first]
            for sums in (np.cumsum(matched_words), np.cumsum(edits))
        )
        n_matched = n_matched + self.seed_words
        n_words = x[last] - x[first] + self.seed_words
        is_confirmed = (n_words >= self.min_words) & (
            n_matched >= self.min_identity * (n_matched + n_edits)
        )
        ends = np.zeros(len(x), np.int64)
        ends[order[first[is_confirmed]]] = order[last[is_confirmed]] + 1
        return np.arange(len(x)) < np.maximum.accumulate(ends)

    def _passage_ends(self, positions: np.ndarray) -> np.ndarray:
        """For each match, return the exclusive end index of the matches sharing a window within the edit budget.

        Every unmatched seed implies an edit, and one edit accounts for at most `seed_words` unmatched seeds.
        """
        limits = positions + self.min_words - self.seed_words
        last = np.searchsorted(positions, limits, side="right") - 1
        cumulative_edits = np.cumsum(
            -((1 - np.diff(positions, prepend=0)) // self.seed_words)
        )
        n_edits = (
            cumulative_edits[last]
            - cumulative_edits
            - (positions[last] - limits) // self.seed_words
        )
        is_feasible = (self.min_words - n_edits) / self.min_words >= self.min_identity
        return np.maximum.accumulate(np.where(is_feasible, last + 1, 0))

    def _chain_chunk(self, locations: np.ndarray, paired: bool = False) -> Columns:
        """Return the anchors to align and the windows to compare, grouped by excerpt pair."""
        matches, get_doc_key, get_source_key = _index_matches(locations)
        candidates = defaultdict(lambda: defaultdict(lambda: ([], [])))
        is_cross_doc = (
            locations[: LOCATION_WIDTH - 1] != locations[LOCATION_WIDTH:-1]
        ).any(axis=0)
        for row, source, segment in self._promising(
            matches, is_cross_doc, 0 if paired else self.seed_words
        ):
            (first_x, first_y), (last_x, last_y) = segment[0], segment[-1]
            candidates[row, source][
                *self._around(first_x, last_x), *self._around(first_y, last_y)
            ][0].extend(segment)
        for row, source, x, y, first, last in (
            () if paired else self._fully_seeded(matches)
        ):
            excerpts, shift, end = candidates[row, source], y - x, last + self.min_words
            enclosing_bounds = (
                bounds
                for bounds in reversed(excerpts)
                if bounds[0] <= first
                and end <= bounds[1]
                and bounds[2] <= first + shift
                and end + shift <= bounds[3]
            )
            bounds = next(
                enclosing_bounds,
                (
                    *self._around(first, last),
                    *self._around(first + shift, last + shift),
                ),
            )
            anchors, windows = excerpts[bounds]
            windows.append((first, last, shift))
            if not anchors and get_doc_key(row) != get_source_key(source):
                anchors.append((x, y))
        rows = []
        for (row, source), excerpts in candidates.items():
            for bounds, (anchors, windows) in excerpts.items():
                xs, ys = zip(*sorted(anchors)) if anchors else ((), ())
                rows.append(
                    (
                        *get_doc_key(row),
                        *bounds[:2],
                        *get_source_key(source),
                        *bounds[2:],
                        xs,
                        ys,
                        windows,
                    )
                )
        return list(zip(*rows))

    def _fully_seeded(self, matches: _Matches) -> Iterator[tuple[int, ...]]:
        """For each run of windows whose seeds all match, return its latest-source match and first and last start."""
        row, source, x, y = matches = matches.take(
            _run_start_mask(matches.row, matches.x)
        )
        n_seeds = self.min_words - self.seed_words + 1
        positions = (row << 32) + x
        ends = positions[n_seeds - 1 :]
        starts = np.flatnonzero(ends - positions[: len(ends)] == n_seeds - 1)
        source_order = stable_argsort(source, y - x)
        latest = matches.take(
            source_order[
                _sliding_maximum(stable_argsort(source_order), n_seeds)[starts]
            ]
        )
        is_run_start = _run_start_mask(
            positions[starts] - np.arange(len(starts)),
            latest.source,
            latest.y - latest.x,
        )
        return zip(
            *(
                values.tolist()
                for values in (
                    *latest.take(is_run_start),
                    x[starts[is_run_start]],
                    x[starts[np.roll(is_run_start, -1)]],
                )
            )
        )

    def _promising(
        self, matches: _Matches, is_cross_doc: np.ndarray, min_span: int
    ) -> Iterator[tuple[int, int, list[Anchor]]]:
        """Yield the row, source and anchors of each chain spanning at least `min_span` words.

        Shorter chains are treated as common phrases. Only cross-document matches are chained. Runs of matches
        are downsampled to a few anchors, except where a word has several matches with competing chains.
        """
        max_distance = self.min_words
        is_first_match = _run_start_mask(matches.row, matches.x)
        order = stable_argsort(matches.row, matches.source, matches.y - matches.x)
        order = order.compress(take_unchecked(is_cross_doc, order))
        row, source, x, y = matches = matches.take(order)
        is_start = _run_start_mask(row, source, y - x) | (
            np.diff(x, prepend=0) > self.seed_words
        )
        is_sampled = _run_start_mask(x // min(_ANCHOR_WORDS, max_distance // 3 + 1))
        is_ambiguous = ~(is_first_match & np.roll(is_first_match, -1))[order]
        matches = matches.take(
            is_start | np.roll(is_start, -1) | is_sampled | is_ambiguous
        )
        starts = np.flatnonzero(_run_start_mask(matches.row, matches.source))
        # Segments have no gap over `max_distance`, so skip sources that cannot cover `min_span` without one.
        x = take_unchecked(
            matches.x, stable_argsort(matches.row, matches.source, matches.x)
        )
        is_start = _run_start_mask(matches.row, matches.source) | (
            np.diff(x, prepend=0) > max_distance
        )
        long_run_starts = np.flatnonzero(is_start)[
            x[np.roll(is_start, -1)] - x[is_start] >= min_span
        ]
        candidate_groups = np.unique(
            np.searchsorted(starts, long_run_starts, side="right") - 1
        )
        starts, ends = (
            starts[candidate_groups],
            np.r_[starts[1:], len(x)][candidate_groups],
        )
        for row, source, start, end in np.c_[
            matches.row[starts], matches.source[starts], starts, ends
        ].tolist():
            anchors = list(
                zip(matches.x[start:end].tolist(), matches.y[start:end].tolist())
            )
            for chain in collinear_chains(anchors, 2 * max_distance):
                for segment in (
                    _split_anchors(chain, max_distance)
                    if _anchor_span_length(chain) >= min_span
                    else ()
                ):
                    if _anchor_span_length(segment) >= min_span:
                        yield row, source, segment

    def _around(self, first: int, last: int) -> tuple[int, int]:
        """Return word bounds that cover any minimum-length passage through the given seeds."""
        start = max(first - self.min_words, 0)
        end = last + self.min_words
        return start - start % _GRID_WORDS, end + -end % _GRID_WORDS

    def _align_chunk(self, chunk: pa.RecordBatch) -> Columns:
        doc_words = _decode_excerpt_words(chunk["text"])
        source_words = _decode_excerpt_words(chunk["source_text"])
        long_seeds, source_long_seeds = (
            hash_ngrams(words.hashes, self.min_words).view(np.int64)
            for words in (doc_words, source_words)
        )
        doc_bounds = doc_words.bounds.tolist()
        source_bounds = source_words.bounds.tolist()
        passages, identities, windows = [], [], []
        columns = (
            _as_lists(chunk[name])
            for name in ("first", "source_first", "xs", "ys", "windows")
        )
        for index, (origin, source_origin, xs, ys, chain_windows) in enumerate(
            zip(*columns)
        ):
            (doc_start, doc_end), (source_start, source_end) = (
                doc_bounds[index : index + 2],
                source_bounds[index : index + 2],
            )
            anchors = [(x - origin, y - source_origin) for x, y in zip(xs, ys)]
            runs = []
            if anchors:
                runs = align(
                    doc_words.hashes[doc_start:doc_end].tolist(),
                    source_words.hashes[source_start:source_end].tolist(),
                    anchors,
                )
            for first, last, identity in find_similar_spans(
                runs, self.min_words, self.min_identity, self.max_gap
            ):
                end_offset = last.length - 1
                passages.append(
                    (
                        doc_start + first.x,
                        doc_start + last.x + end_offset,
                        source_start + first.y,
                        source_start + last.y + end_offset,
                    )
                )
                identities.append(identity)
            if chain_windows:
                xs, ys = self._unexplained(chain_windows, origin, source_origin, runs)
                windows.append((doc_start + xs, source_start + ys))
        tables = [
            _build_passage_table(
                chunk,
                doc_words,
                source_words,
                np.array(passages, np.int64).reshape(-1, 4).T,
                identities,
            )
        ]
        if windows:
            xs, ys = map(np.concatenate, zip(*windows))
            chain_indices = doc_words.text[xs]
            is_match = (ys >= source_words.bounds[chain_indices]) & (
                ys + self.min_words <= source_words.bounds[chain_indices + 1]
            )
            is_match[is_match] = (
                long_seeds[xs[is_match]] == source_long_seeds[ys[is_match]]
            )
            keys, source_keys = (
                zip(*chunk.select(names[:2]).to_pydict().values())
                for names in (DOC_KEY_COLUMNS, _SOURCE_EXCERPT_KEY_COLUMNS)
            )
            is_cross_doc = np.array(
                [key != source_key for key, source_key in zip(keys, source_keys)]
            )[chain_indices]
            excerpts = chunk.select([*_EXCERPT_KEY_COLUMNS, "offset"])
            source_excerpts = chunk.select(
                [*_SOURCE_EXCERPT_KEY_COLUMNS, "source_offset"]
            )
            tables.append(
                self._windows(
                    excerpts, doc_words, long_seeds, xs[is_cross_doc | ~is_match]
                )
            )
            tables.append(
                self._windows(
                    source_excerpts,
                    source_words,
                    source_long_seeds,
                    ys[is_cross_doc & is_match],
                )
            )
        return [
            values.combine_chunks()
            for values in pa.concat_tables(tables, promote_options="permissive").columns
        ]

    def _unexplained(
        self,
        windows: list[list[int]],
        origin: int,
        source_origin: int,
        runs: list[MatchRun],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions, in both excerpts, of a chain's windows that no exact-match run contains."""
        n_words = max(last for _, last, _ in windows) - origin + 1
        is_unresolved = np.zeros(n_words, bool)
        shifts = np.zeros(n_words, np.int64)
        for first, last, shift in windows:
            starts = slice(first - origin, last - origin + 1)
            is_unresolved[starts], shifts[starts] = True, shift + origin - source_origin
        for run in runs:
            if run.length >= self.min_words:
                is_unresolved[run.x : run.x + run.length - self.min_words + 1] = False
        [xs] = is_unresolved.nonzero()
        return xs, xs + shifts[xs]

    def _windows(
        self,
        excerpts: pa.RecordBatch,
        words: TokenizedTexts,
        seeds: np.ndarray,
        word_indices: np.ndarray,
    ) -> pa.Table:
        """Build a long-seed row for the window at each word index. `excerpts` supplies the keys and offsets."""
        *key, first, _, offset = excerpts.take(words.text[word_indices]).columns
        span = np.add(
            words.span(word_indices, word_indices + self.min_words - 1),
            offset.to_numpy(),
        )
        metrics = np.full(len(word_indices), self.min_words), np.ones(len(word_indices))
        x = words.position[word_indices] + first.to_numpy()
        return _build_aligned_table(
            *key, *span, *metrics, None, None, None, seeds[word_indices], x
        )


def _build_passage_table(
    chains: pa.RecordBatch,
    doc_words: TokenizedTexts,
    source_words: TokenizedTexts,
    word_indices: np.ndarray,
    identities: list,
) -> pa.Table:
    """Build one row per passage from its first and last word indices in the document and source excerpts."""
    first, last, *source_indices = word_indices
    chains = chains.select(
        [*DOC_KEY_COLUMNS, "offset", "source_id", "source_offset"]
    ).take(doc_words.text[first])
    *key, offset, source_id, source_offset = chains.columns
    span = np.add(doc_words.span(first, last), offset.to_numpy())
    source_span = np.add(source_words.span(*source_indices), source_offset.to_numpy())
    return _build_aligned_table(
        *key,
        *span,
        last - first + 1,
        np.array(identities),
        source_id,
        *source_span,
        None,
        None,
    )


def _build_aligned_table(*columns: pa.Array | np.ndarray | None) -> pa.Table:
    """Build a table from columns in `_ALIGNED_SCHEMA` order. None becomes an all-null column."""
    nulls = pa.nulls(len(columns[0]))
    return pa.table(
        {
            str(index): nulls if values is None else values
            for index, values in enumerate(columns)
        }
    )


def _make_document_mapper(func: Callable) -> Callable:
    return lambda batches: map(func, matches_by_document(batches))


def _summarize_doc_ids(docs: DataFrame) -> DataFrame:
    """Return each id's total text size and its text hash as `only_hash`, which is null if its texts differ."""
    by_id = select_doc_keys(docs, F.octet_length("text").alias("n_bytes")).groupBy(
        "doc_id"
    )
    only_hash = F.when(F.min("text_hash") == F.max("text_hash"), F.min("text_hash"))
    return checkpoint(
        by_id.agg(only_hash.alias("only_hash"), F.sum("n_bytes").alias("n_bytes"))
    )


def _with_short_keys(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Set `text_hash` to 0 where the id alone identifies the text, since the hash would double each seed's size."""
    reused_ids = ids.filter("only_hash IS NULL").select(
        "doc_id", F.lit(True).alias("reused")
    )
    flagged = SparseLookup(reused_ids, ["doc_id"]).attach(texts)
    return flagged.withColumn("text_hash", F.expr("IF(reused, text_hash, 0)")).drop(
        "reused"
    )


def _restore_full_keys(passages: DataFrame, ids: DataFrame) -> DataFrame:
    joined = join_lookup(passages, ids.drop("n_bytes"), ["doc_id"])
    return joined.withColumn("text_hash", F.coalesce("only_hash", "text_hash")).drop(
        "only_hash"
    )


def _find_long_seed_passages(windows: DataFrame) -> DataFrame:
    """Join each window to its first occurrence and merge consecutive windows. The source span covers all of them."""
    windows = windows.drop("source_doc_id", "source_start", "source_end")
    source_fields = "doc_id AS source_doc_id, text_hash AS source_hash, x AS y, start AS source_start, end AS source_end"
    first_occurrences = windows.groupBy("long_seed").agg(
        F.expr(f"min(struct({source_fields})) AS origin"), F.count("*").alias("uses")
    )
    matched = windows.join(
        checkpoint(
            first_occurrences.filter("uses > 1").select("long_seed", "origin.*")
        ),
        "long_seed",
    )
    cross_doc_matches = matched.filter(
        "NOT (doc_id <=> source_doc_id AND text_hash = source_hash)"
    )
    pair_columns = [*DOC_KEY_COLUMNS, "source_doc_id", "source_hash"]
    run_id = F.col("x") - F.dense_rank().over(
        Window.partitionBy(*pair_columns).orderBy("x")
    )
    grouped = cross_doc_matches.withColumn("stretch", run_id).groupBy(
        *pair_columns, "stretch", "identity"
    )
    aggregations = {
        **{name: F.min(name) for name in ("start", "source_start")},
        **{name: F.max(name) for name in ("end", "source_end")},
        "n_words": F.max("x") - F.min("x") + F.max("n_words"),
    }
    return grouped.agg(*alias_columns(aggregations)).select(
        *DOC_KEY_COLUMNS, "source_doc_id", "identity", *aggregations
    )


def _with_excerpts(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each chain to the `text` and `offset` of its document and source excerpts.

    A frequently copied source is a hot key in the second join. Adaptive query execution handles the skew.
    """
    doc_excerpts = _fetch_excerpts(chains.select(*_EXCERPT_KEY_COLUMNS), texts)
    source_excerpts = _fetch_excerpts(
        chains.select(*_SOURCE_EXCERPT_KEY_COLUMNS), texts
    ).toDF("source_excerpt", "source_offset", "source_text")
    keyed_chains = chains.withColumns(
        {
            "excerpt": _excerpt_join_key(_EXCERPT_KEY_COLUMNS),
            "source_excerpt": _excerpt_join_key(_SOURCE_EXCERPT_KEY_COLUMNS),
        }
    )
    return keyed_chains.join(doc_excerpts.hint("merge"), "excerpt").join(
        checkpoint(source_excerpts).hint("merge"), "source_excerpt"
    )


def _fetch_excerpts(excerpt_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the join key, offset and text of each requested excerpt, extracted during the document scan."""
    bounds = (
        excerpt_keys.toDF(*_EXCERPT_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set(F.array("first", "last")).alias("bounds"))
    )
    matched_docs = (
        SparseLookup(bounds, DOC_KEY_COLUMNS)
        .attach(texts)
        .filter(F.col("bounds").isNotNull())
    )
    excerpts = map_chunks(matched_docs, _extract_excerpts, _EXCERPTS_SCHEMA)
    return excerpts.select(
        _excerpt_join_key(_EXCERPT_KEY_COLUMNS).alias("excerpt"), "offset", "text"
    ).dropDuplicates(["excerpt"])


def _excerpt_join_key(columns: tuple[str, ...]) -> Column:
    """Combine an excerpt's key columns into a single null-safe join key."""
    return F.array(*columns)


def _extract_excerpts(chunk: pa.RecordBatch) -> Columns:
    texts = as_strings(chunk["text"])
    words = TokenizedTexts(texts)
    doc_indices = np.repeat(np.arange(len(texts)), chunk["bounds"].value_lengths())
    first, last = chunk["bounds"].flatten().flatten().to_numpy().reshape(-1, 2).T
    doc_starts = words.bounds[doc_indices]
    doc_ends = words.bounds[doc_indices + 1]
    starts, stops = words.span(
        doc_starts + first, np.minimum(doc_starts + last, doc_ends) - 1
    )
    spans = np.c_[doc_indices, starts, stops].tolist()
    excerpts = [
        zlib.compress(texts[doc_index][start:stop].encode(), zlib.Z_BEST_SPEED)
        for doc_index, start, stop in spans
    ]
    return [
        *chunk.select(DOC_KEY_COLUMNS).take(doc_indices).columns,
        first,
        last,
        starts,
        excerpts,
    ]


def _as_lists(values: pa.Array) -> list:
    """Convert to nested lists of integers, avoiding the per-element Arrow scalar that `to_pylist` creates."""
    if pa.types.is_integer(values.type):
        return values.to_numpy().tolist()
    inner = _as_lists(values.flatten())
    return [
        inner[start:end]
        for start, end in pairwise(
            [0, *values.value_lengths().to_numpy().cumsum().tolist()]
        )
    ]


def _decode_excerpt_words(excerpts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        [zlib.decompress(excerpt).decode() for excerpt in excerpts.to_pylist()]
    )


def _index_matches(
    locations: np.ndarray,
) -> tuple[_Matches, Callable[[int], tuple], Callable[[int], tuple]]:
    """Convert locations sorted by row, x, source and y into matches, plus key lookups for row and source indices."""
    (row, get_doc_key), (source, get_source_key) = _factorize_doc_keys(
        locations[: LOCATION_WIDTH - 1]
    ), _factorize_doc_keys(locations[LOCATION_WIDTH:-1])
    return (
        _Matches(row, source, locations[LOCATION_WIDTH - 1], locations[-1]),
        get_doc_key,
        get_source_key,
    )


def _factorize_doc_keys(
    key_parts: np.ndarray,
) -> tuple[np.ndarray, Callable[[int], tuple]]:
    """Encode document keys as integers in document order, and return the codes and a code-to-key lookup."""
    order = stable_argsort(*key_parts)
    is_new_key = _run_start_mask(*take_unchecked(key_parts, order, axis=1))
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(is_new_key) - 1
    keys = take_unchecked(key_parts, order.compress(is_new_key), axis=1).T

    def get_key(code: int) -> tuple:
        has_id, doc_id, text_hash = keys[code].tolist()
        return doc_id if has_id else None, text_hash

    return codes, get_key


def _run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return is_start


def _sliding_maximum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the maximum of each sliding window of `width` values, indexed by window start."""
    covered = 1
    while step := min(covered, width - covered):
        values = np.maximum(values[:-step], values[step:])
        covered = covered + step
    return values


def _offsets_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based offset within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(
        np.where(values != np.roll(values, 1), indices, 0)
    )


def _split_anchors(anchors: list[Anchor], max_distance: int) -> list[list[Anchor]]:
    """Split anchors, sorted by x, at every gap of more than `max_distance` words."""
    split_points = [
        index
        for index in range(1, len(anchors))
        if anchors[index][0] - anchors[index - 1][0] > max_distance
    ]
    return [
        anchors[start:end] for start, end in pairwise([0, *split_points, len(anchors)])
    ]


def _anchor_span_length(anchors: list[Anchor]) -> int:
    return anchors[-1][0] - anchors[0][0]
