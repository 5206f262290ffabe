"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its distinctive n-grams, and all filters share the same hash functions.
Each slot stores a bitmask with one bit per language, so ANDing an n-gram's slots tests it against every
filter at once. The predicted language is the one with the most hits after correcting for false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import array_literal
from shelfcast.llm.documents import with_struct_fields
from shelfcast.llm.words import casefold_code_points, hash_ngrams
from shelfcast.llm.workers import (
    CHUNK_BYTES,
    Columns,
    as_strings,
    map_chunks,
    make_text_udf,
)
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import checkpoint

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_SLOT_BITS = 21
_NUM_HASHES = 2
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float32)
_TEXT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit b of `masks[s, slot]` belongs to language 8s + b. `false_positives` holds each filter's false positive rate.
    """

    languages: tuple[str, ...]
    gram_sizes: tuple[int, ...]
    masks: np.ndarray
    false_positives: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score`, the estimated fraction of a document's n-grams that match that language.

        Texts without letters get `und` with score 0, as do all texts if no language was fitted.
        Ties are broken by training document count (highest first), then by language name.
        """
        predict_udf = make_text_udf(
            docs.sparkSession, self._predict, "lang_pred string, score double"
        )
        return with_struct_fields(docs, predict_udf("text"))

    def shares(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the true hit rate for each text and language. Texts without n-grams get NaN."""
        hits = np.zeros((len(texts), 8 * len(self.masks)))
        totals = np.zeros(len(texts))
        for hashes, counts in _hash_char_ngrams(texts, self.gram_sizes):
            slots, row_offsets = _bloom_bit_indices(hashes), np.repeat(
                256 * np.arange(len(texts)), counts
            )
            totals += counts
            for index, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                histogram = np.bincount(
                    row_offsets + hit_masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                hits[:, 8 * index : 8 * index + 8] += histogram @ _BYTE_TO_BITS
        hit_rates = (
            hits[:, : len(self.languages)]
            / np.where(totals > 0, totals, np.nan)[:, None]
        )
        return np.clip(
            (hit_rates - self.false_positives) / (1 - self.false_positives), 0, 1
        )

    def _predict(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        starts = range(0, len(texts), _TEXT_BATCH_SIZE)
        scores = np.vstack(
            [
                self.shares(as_strings(texts[start : start + _TEXT_BATCH_SIZE]))
                for start in starts
            ]
        )
        best_indices = np.where(
            np.isnan(scores[:, 0]), len(self.languages), scores.argmax(axis=1)
        )
        return [
            np.array([*self.languages, UNDETERMINED], object)[best_indices],
            np.nan_to_num(scores.max(axis=1)),
        ]


def fit_language_filters(
    labeled_docs: DataFrame,
    gram_sizes: Sequence[int] = (1, 3, 5),
    docs_per_language: int = 5000,
    min_freq: float = 4e-6,
    min_ratio: float = 0.2,
) -> LanguageFilters:
    """Fit the filters on `text` and non-null `lang`, sampling up to roughly `docs_per_language` rows per language.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    `min_freq`, which bounds the filter's load, and at least `min_ratio` times its highest frequency in any
    language, which excludes quotations from other languages.
    """
    labeled_docs = labeled_docs.filter(F.col("lang").isNotNull())
    gram_sizes = tuple(gram_sizes)
    doc_counts = (
        labeled_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"At most {_MAX_LANGUAGES} languages can be learned")
    languages = tuple(name for name, _ in doc_counts)
    masks = np.zeros((-(-len(languages) // 8), 1 << _SLOT_BITS), np.uint8)
    fill_ratios = np.zeros(len(languages))
    if languages:
        lang_index = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast(
            "int"
        )
        bucket = F.pmod(
            F.xxhash64("doc_id", "text"),
            array_literal((count for _, count in doc_counts), "bigint")[lang_index],
        )
        sample = (
            labeled_docs.filter(bucket < docs_per_language)
            .select(lang_index.alias("language"), "text")
            .distinct()
        )
        ngrams = _select_distinctive_ngrams(
            sample.sortWithinPartitions("language"), gram_sizes, min_freq, min_ratio
        )
        for index, packed in enumerate(_build_bloom_filters(ngrams, len(languages))):
            bits = np.unpackbits(packed.view(np.uint8), bitorder="little")
            masks[index // 8] |= bits << index % 8
            fill_ratios[index] = bits.mean()
    return LanguageFilters(languages, gram_sizes, masks, fill_ratios**_NUM_HASHES)


def _select_distinctive_ngrams(
    sample: DataFrame, gram_sizes: Sequence[int], min_freq: float, min_ratio: float
) -> DataFrame:
    def count_ngrams(chunk: pa.RecordBatch) -> Columns:
        texts = np.array(as_strings(chunk["text"]), object)
        languages = chunk["language"].to_numpy()
        parts = []
        for language in np.unique(languages):
            hashes = np.concatenate(
                [
                    hashes
                    for hashes, _ in _hash_char_ngrams(
                        texts[languages == language], gram_sizes
                    )
                ]
            )
            unique_hashes, counts = np.unique(hashes.view(np.int64), return_counts=True)
            parts.append((np.full(len(unique_hashes), language), unique_hashes, counts))
        return [np.concatenate(column) for column in zip(*parts)]

    partial_counts = map_chunks(
        sample, count_ngrams, "language int, gram bigint, n bigint", 2 * CHUNK_BYTES
    )
    counts = checkpoint(
        partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    freq = F.col("n") / F.col("total")
    frequent_ngrams = join_lookup(counts, totals, ["language"]).filter(freq >= min_freq)
    scored = frequent_ngrams.withColumn(
        "ratio", freq / F.max(freq).over(Window.partitionBy("gram"))
    )
    return scored.filter(F.col("ratio") >= min_ratio).select("language", "gram")


def _build_bloom_filters(ngrams: DataFrame, n_languages: int) -> np.ndarray:
    """Build the filters in parallel, one row of 64-bit words per language. Slots must match `_bloom_bit_indices`."""
    slots = [
        F.pmod(F.shiftright("gram", _SLOT_BITS * index), 1 << _SLOT_BITS)
        for index in range(_NUM_HASHES)
    ]
    set_bits = ngrams.select("language", F.explode(F.array(*slots)).alias("slot"))
    words = set_bits.groupBy("language", F.expr("int(slot DIV 64)")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64)))")
    )
    lang_index, word_index, bits = (
        column.to_numpy() for column in words.toArrow().columns
    )
    packed = np.zeros((n_languages, (1 << _SLOT_BITS) // 64), "<i8")
    packed[lang_index, word_index] = bits
    return packed


def _hash_char_ngrams(
    texts: Sequence[str], gram_sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the n-gram hashes in text order and the n-gram count per text.

    Consecutive non-letters collapse into one separator, which does not count as an n-gram on its own.
    """
    code_points, text_offsets = casefold_code_points(texts, digits=False)
    is_letter = code_points != 0
    char_indices = np.flatnonzero(is_letter | np.r_[True, is_letter[:-1]])
    chars = code_points[char_indices]
    boundaries = np.searchsorted(char_indices, text_offsets) - 1
    for size in gram_sizes:
        hashes = hash_ngrams(chars, size)
        is_valid_start = np.ones(len(chars), bool) if size > 1 else chars != 0
        for offset in range(1, size - 1):
            is_valid_start[boundaries[boundaries >= offset] - offset] = False
        starts = np.flatnonzero(is_valid_start[: len(hashes)])
        yield hashes[starts], np.diff(np.searchsorted(starts, boundaries))


def _bloom_bit_indices(hashes: np.ndarray) -> list[np.ndarray]:
    signed = hashes.view(np.int64)
    return [
        signed >> _SLOT_BITS * index & (1 << _SLOT_BITS) - 1
        for index in range(_NUM_HASHES)
    ]
