"""Benchmark decontamination using latent semantic retrieval.

Each corpus passage is compared with the benchmark passages by cosine similarity in a latent space. The few
candidates are then verified lexically: by longest common subsequence (LCS), which tolerates insertions and
substitutions, and by the item's answer, which distinguishes a loose paraphrase from text on the same topic.
A verbatim quote can be too small a part of its passage to score highly, so quotes are also looked up by hash.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import (
    DOC_KEY_COLUMNS,
    left_join_on_doc_key,
    select_doc_keys,
    unpack_row,
)
from shelfcast.llm.latent import (
    LatentSpace,
    Passages,
    LatentSpaceSettings,
    fit_latent_space,
)
from shelfcast.llm.words import TokenizedTexts, hash_ngrams
from shelfcast.llm.workers import Columns, as_strings, map_chunks
from shelfcast.sources.scratch import checkpoint

_LEAKS_SCHEMA = (
    "doc_id bigint, text_hash bigint, item_id bigint, "
    "lcs_share double, answer_found boolean, cosine double, start bigint, end bigint"
)
_COSINE_BATCH_SIZE = 1 << 18
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for candidate retrieval and leak verification.

    A passage is a candidate if its cosine similarity (scaled so an exact copy scores 1) is at least `min_cosine`
    and its IDF-weighted term overlap with the item's passage is at least `min_overlap`. It is a leak if it contains
    `copy_share` of the item's words in order, or `paraphrase_share` of them plus the answer. A document that
    quotes `quote_words` consecutive words of an item is a leak regardless of LCS share or cosine similarity.

    Items longer than `excerpt_words` are verified on an excerpt around the matched passage. If an item has no
    answer, its last `closing_words` words are used instead. Items shorter than `min_item_words` are too
    generic to attribute and never match.
    """

    min_cosine: float = 0.3
    min_overlap: float = 0.25
    copy_share: float = 0.7
    paraphrase_share: float = 0.5
    excerpt_words: int = 64
    closing_words: int = 4
    min_item_words: int = 6
    block_bytes: int = 4 << 20
    space: LatentSpaceSettings = LatentSpaceSettings()
    quote_words: int = 13


class Leak(NamedTuple):
    lcs_share: float
    answer_found: bool
    cosine: float
    start: int
    end: int


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document and leaked benchmark item. Clean documents produce no rows.

    The benchmark has `item_id`, `text` and optionally `answer`. Each output row has the document key, `item_id`,
    the evidence (`lcs_share`, `answer_found`, `cosine`), and the `start` and `end` code-point offsets of the best
    match. Duplicate rows in either table count once. The benchmark is sent to tasks in blocks of about
    `block_bytes`, and the corpus is scanned once per block.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = checkpoint(
        benchmark.select(
            "item_id", "text", answer.cast("string").alias("answer")
        ).distinct()
    )
    space = fit_latent_space(docs, items, settings.space)
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")))).first()[0]
        or 0
    )
    n_blocks = 1 + n_bytes // settings.block_bytes
    block_results = []
    for block_id in range(n_blocks):
        block = items.filter(F.pmod(F.xxhash64(*items.columns), n_blocks) == block_id)
        search = BenchmarkSearch(block.toArrow(), space, settings)
        block_results.append(
            checkpoint(
                map_chunks(select_doc_keys(docs, "text"), search.leaks, _LEAKS_SCHEMA)
            )
        )
    return reduce(DataFrame.union, block_results).distinct()


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop documents that leak any benchmark item."""
    leak_counts = (
        find_leaks(docs, benchmark, settings).groupBy(*DOC_KEY_COLUMNS).count()
    )
    return unpack_row(
        left_join_on_doc_key(docs, leak_counts).filter(F.col("count").isNull())
    )


class BenchmarkSearch:
    """A search index over one block of embedded benchmark items, used to find leaks in chunks of documents."""

    def __init__(self, items: pa.Table, space: LatentSpace, settings: LeakSettings):
        self._space = space
        self._settings = settings
        self._item_ids = items["item_id"].to_pylist()
        words = TokenizedTexts(as_strings(items["text"]))
        answers = TokenizedTexts(as_strings(items["answer"]))
        self._items = np.split(words.hashes, words.bounds[1:-1])
        answer_hashes = np.split(answers.hashes, answers.bounds[1:-1])
        self._answers = [
            ans if len(ans) else item[-settings.closing_words :]
            for ans, item in zip(answer_hashes, self._items)
        ]

        passages = Passages(words, space.settings)
        is_eligible = words.counts[passages.text] >= settings.min_item_words
        vectors = space.embed(passages)[is_eligible]
        self._queries = np.ascontiguousarray(
            (vectors / (vectors**2).sum(axis=1, keepdims=True).clip(1e-12)).T
        )
        self._query_item = passages.text[is_eligible].tolist()
        self._query_word = passages.first_word[is_eligible].tolist()
        self._query_terms = passages.terms(is_eligible)
        self._quotes = QuoteIndex(words, settings)

    def candidates(
        self, passages: Passages, vectors: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage index, query index, cosine similarity) for each candidate pair.

        Similarity is measured against the query's latent-space reconstruction and normalised by the query's own
        similarity to it. The passage vector keeps its full norm, so a single shared word remains a weak match.
        """
        batch_size = _COSINE_BATCH_SIZE // max(self._queries.shape[1], 1) + 1
        for start in range(0, len(vectors), batch_size):
            cosines = vectors[start : start + batch_size] @ self._queries
            rows, queries = np.divmod(
                np.flatnonzero(cosines >= self._settings.min_cosine), cosines.shape[1]
            )
            has_overlap = (
                self._overlaps(passages.terms(start + rows), queries)
                >= self._settings.min_overlap
            )
            for row, query in zip(
                rows[has_overlap].tolist(), queries[has_overlap].tolist()
            ):
                yield start + row, query, round(float(cosines[row, query]), 3)

    def leaks(self, chunk: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(as_strings(chunk["text"]))
        passages = Passages(words, self._space.settings)
        best_leaks = {}
        vectors = self._space.embed(passages)
        for passage, query, cosine in self.candidates(passages, vectors):
            doc, item = int(passages.text[passage]), self._query_item[query]
            if leak := self._verify(
                words, doc, int(passages.first_word[passage]), query, cosine
            ):
                best_leaks[doc, item] = max(leak, best_leaks.get((doc, item), leak))
        for (doc, item), (first, last, item_offset) in self._quotes.longest(
            words
        ).items():
            if (doc, item) not in best_leaks:
                passage = self._passage_at(
                    passages.text, doc, first - int(words.bounds[doc])
                )
                query = self._passage_at(self._query_item, item, item_offset)
                cosine = round(float(vectors[passage] @ self._queries[:, query]), 3)
                leak = self._verify(
                    words,
                    doc,
                    int(passages.first_word[passage]),
                    query,
                    cosine,
                    (first, last),
                )
                best_leaks[doc, item] = leak
        keys = [
            [chunk[name][doc].as_py() for name in DOC_KEY_COLUMNS]
            for doc, _ in best_leaks
        ]
        return list(
            zip(
                *(
                    (*key, self._item_ids[item], *leak)
                    for key, ((_, item), leak) in zip(keys, best_leaks.items())
                )
            )
        )

    def _passage_at(self, text_ids: Sequence[int], text_id: int, offset: int) -> int:
        """Return the last passage containing the word at `offset` in a text. `text_ids` maps passages to texts."""
        return min(
            bisect_left(text_ids, text_id) + offset // self._space.settings.stride,
            bisect_right(text_ids, text_id) - 1,
        )

    def _overlaps(self, passage_terms: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return the IDF-weighted fraction of each query's terms in its paired passage. Much cheaper than LCS."""
        query_terms = self._query_terms[queries]
        is_present = np.zeros(query_terms.shape, bool)
        weights = self._space.idf[query_terms]
        for column in passage_terms.T:
            is_present |= query_terms == column[:, None]
        return (weights * is_present).sum(axis=1) / weights.sum(axis=1)

    def _verify(
        self,
        words: TokenizedTexts,
        doc: int,
        first_word: int,
        query: int,
        cosine: float,
        quote: tuple[int, int] | None = None,
    ) -> Leak | None:
        """Verify a candidate by comparing the item's excerpt with the document window around the matched passage.

        If `quote` (first and last word indices) is given, report a leak regardless of the comparison.
        """
        settings = self._settings
        stride = self._space.settings.stride
        item = self._items[self._query_item[query]]
        answer = self._answers[self._query_item[query]]
        midpoint = self._query_word[query] + stride
        excerpt_start = max(
            min(
                midpoint - settings.excerpt_words // 2,
                len(item) - settings.excerpt_words,
            ),
            0,
        )
        excerpt = item[excerpt_start : excerpt_start + settings.excerpt_words].tolist()

        doc_start, doc_end = words.bounds[doc : doc + 2].tolist()
        item_start = doc_start + first_word - self._query_word[query]
        margin = 2 * stride + len(excerpt) // 2
        start = max(item_start + excerpt_start - margin, doc_start)
        window = words.hashes[
            start : min(item_start + excerpt_start + len(excerpt) + margin, doc_end)
        ].tolist()
        lcs_length, match_end = longest_common_subsequence(excerpt, window)
        lcs_share = lcs_length / len(excerpt)
        if lcs_share < settings.paraphrase_share and not quote:
            return None
        answer_found = _contains_phrase(
            words.hashes[
                start : min(item_start + len(item) + len(answer) + margin, doc_end)
            ],
            answer,
        )
        if quote:
            return Leak(lcs_share, answer_found, cosine, *map(int, words.span(*quote)))
        if lcs_share < settings.copy_share and not answer_found:
            return None
        _, length = longest_common_subsequence(excerpt[::-1], window[:match_end][::-1])
        return Leak(
            lcs_share,
            answer_found,
            cosine,
            *map(int, words.span(start + match_end - length, start + match_end - 1)),
        )


class QuoteIndex:
    """A hash-sorted index of the items' n-grams (n = `quote_words`), each with its item and first offset in it."""

    def __init__(self, items: TokenizedTexts, settings: LeakSettings):
        self._length = settings.quote_words
        hashes = hash_ngrams(items.hashes, self._length)
        item_indices = items.text[: len(hashes)]
        is_within_item = item_indices == items.text[self._length - 1 :]
        positions = np.flatnonzero(
            is_within_item & (items.counts[item_indices] >= settings.min_item_words)
        )
        pairs = np.c_[hashes[positions], item_indices[positions].astype(np.uint64)]
        positions = positions[np.unique(pairs, return_index=True, axis=0)[1]]
        self._hashes = hashes[positions]
        self._item = item_indices[positions]
        self._word = items.position[positions]
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._hashes >> (64 - _PREFILTER_BITS)] = True

    def longest(
        self, words: TokenizedTexts
    ) -> dict[tuple[int, int], tuple[int, int, int]]:
        """Return the longest quote per (text, item) as (first word index, last word index, offset in the item)."""
        hashes = hash_ngrams(words.hashes, self._length)
        positions = np.flatnonzero(self._sieve[hashes >> (64 - _PREFILTER_BITS)])
        starts, ends = (
            np.searchsorted(self._hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        is_match = (starts < ends) & (
            words.text[positions] == words.text[positions + self._length - 1]
        )
        latest, longest = {}, {}
        for pos, start, end in zip(
            positions[is_match].tolist(),
            starts[is_match].tolist(),
            ends[is_match].tolist(),
        ):
            for item, item_offset in zip(
                self._item[start:end].tolist(), self._word[start:end].tolist()
            ):
                pair = (int(words.text[pos]), item)
                first = pos
                last = pos + self._length - 1
                if pair in latest and latest[pair][1] == last - 1:
                    first, _, item_offset = latest[pair]
                latest[pair] = first, last, item_offset
                if (
                    pair not in longest
                    or last - first > longest[pair][1] - longest[pair][0]
                ):
                    longest[pair] = latest[pair]
        return longest


def longest_common_subsequence(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the LCS length and the length of the shortest prefix of `text` that achieves it.

    Uses the bit-parallel algorithm of Crochemore et al. (2001).
    """
    match_masks: dict[int, int] = {}
    for index, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << index
    full_mask = unmatched = (1 << len(pattern)) - 1
    lcs_length = prefix_length = 0
    for index, word in enumerate(text):
        if matched := unmatched & match_masks.get(word, 0):
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
            if len(pattern) - unmatched.bit_count() > lcs_length:
                lcs_length = lcs_length + 1
                prefix_length = index + 1
    return lcs_length, prefix_length


def _contains_phrase(words: np.ndarray, phrase: np.ndarray) -> bool:
    return phrase.tobytes() in words.tobytes()
