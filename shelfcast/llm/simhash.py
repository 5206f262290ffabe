"""Near-duplicate detection using SimHash fingerprints and a table of distances to pivots.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound
on their Hamming distance. The pivots are chosen so that the distances also provide join keys. The first has
no bits set and each of the next 32 has one pair of bits set, so the difference between the two distances is
a coordinate that depends only on that pair. Each differing bit affects one coordinate. Fingerprints within
r bits therefore differ in at most r bands of coordinates, and share the cell (bucket) that excludes those bands.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import array_literal
from shelfcast.llm.components import connected_components
from shelfcast.llm.documents import (
    DOC_KEY_COLUMNS,
    left_join_on_doc_key,
    select_doc_keys,
    unpack_row,
)
from shelfcast.llm.workers import as_bytes, make_text_udf
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import checkpoint

_SEED = 42
_NUM_COORDINATES = 32
_NUM_RANDOM_PIVOTS = 15
_GROUP_COUNTS = (4, 8, 16, 32)
_MAX_CELLS_PER_FINGERPRINT = 2000
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words`
    words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per document with its key, `fingerprint`, `group`, `group_size` and `component_id`.

    A group is a connected component of fingerprint pairs within `max_distance` bits, identified by its smallest
    fingerprint. Its leader is the document with the smallest id (nulls last, ties broken by text hash);
    `is_leader` marks it, and `component_id` is its id. Texts with no words are grouped like any others.
    """
    fingerprint_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [[fingerprint(text, shingle_words) for text in as_bytes(texts)]],
        "bits bigint",
    )
    fingerprints = checkpoint(
        select_doc_keys(docs, fingerprint_udf("text")["bits"].alias("fingerprint"))
    )
    components = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    ).toDF("fingerprint", "group")
    members = join_lookup(fingerprints, components, ["fingerprint"]).withColumn(
        "group", F.coalesce("group", "fingerprint")
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOC_KEY_COLUMNS)
    leaders = members.groupBy("group").agg(
        F.min(sort_key).alias("leader"), F.count("*").alias("group_size")
    )
    return join_lookup(members, leaders.filter("group_size > 1"), ["group"]).select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        "group",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("leader") == sort_key, F.lit(True)).alias("is_leader"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group, its leader, even if the leader row is itself duplicated."""
    grouped = group_near_duplicates(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    duplicate_keys = checkpoint(
        grouped.groupBy(*DOC_KEY_COLUMNS, "is_leader")
        .count()
        .filter("NOT is_leader OR count > 1")
    )
    joined = left_join_on_doc_key(docs, duplicate_keys)
    deduplicated = joined.filter(F.col("is_leader").isNull()).select("row")
    if not duplicate_keys.filter("is_leader").isEmpty():
        unique_leaders = (
            joined.filter("is_leader")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
        deduplicated = deduplicated.union(unique_leaders.select("row"))
    return unpack_row(deduplicated)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_cell_size: int = 128
) -> DataFrame:
    """Return every pair (`a`, `b`) of distinct `fingerprint` values within `max_distance` bits, at least once.

    Cells of up to `max_cell_size` fingerprints are compared pairwise. Members of oversized cells are rebucketed
    into finer cells that exclude fewer coordinates. This limits cell size for large corpora and dense clusters
    of near-duplicates without losing any pairs. Cells at the finest level are compared regardless of size.
    """
    band_counts = [
        n
        for n in _GROUP_COUNTS
        if n > max_distance >= 0
        and math.comb(n, max_distance) <= _MAX_CELLS_PER_FINGERPRINT
    ]
    if not band_counts or max_distance > 7:
        raise ValueError("max_distance must be between 0 and 7")
    pending = fingerprints.select("fingerprint").distinct()
    pairs = []
    for n_bands in band_counts:
        cells = _assign_cells(
            checkpoint(compute_pivot_distances(pending)), n_bands, max_distance
        )
        cell_sizes = cells.groupBy("cell").count().filter("count > 1")
        candidates = checkpoint(
            join_lookup(cells, cell_sizes, ["cell"]).filter(F.col("count").isNotNull())
        )
        is_oversized = (F.col("count") > max_cell_size) & F.lit(
            n_bands != band_counts[-1]
        )
        pairs.append(
            _find_verified_pairs(candidates.filter(~is_oversized), max_distance)
        )
        if candidates.filter(is_oversized).isEmpty():
            break
        pending = candidates.filter(is_oversized).select("fingerprint").distinct()
    return reduce(DataFrame.union, pairs)


def compute_pivot_distances(fingerprints: DataFrame) -> DataFrame:
    """Return each `fingerprint` with its Hamming `distances` to all pivots."""
    distances = [
        F.bit_count(F.col("fingerprint").bitwiseXOR(pivot)).cast("tinyint")
        for pivot in _generate_pivots()
    ]
    return fingerprints.select("fingerprint", F.array(*distances).alias("distances"))


def _generate_pivots() -> list[int]:
    bit_pairs = [0b11 << 2 * index for index in range(_NUM_COORDINATES)]
    random_pivots = [
        xxhash.xxh64_intdigest(bytes([index]), _SEED)
        for index in range(_NUM_RANDOM_PIVOTS)
    ]
    return [_to_signed_int64(pivot) for pivot in (0, *bit_pairs, *random_pivots)]


def _assign_cells(
    pivot_distances: DataFrame, n_bands: int, n_excluded: int
) -> DataFrame:
    """Emit each row once per combination of `n_excluded` bands, hashing the remaining coordinates into `cell`."""
    coordinates_expr = " | ".join(
        f"shiftleft((distances[0] - distances[{index + 1}] + 2) DIV 2, {2 * index})"
        for index in range(_NUM_COORDINATES)
    )
    band_bits = 2 * _NUM_COORDINATES // n_bands
    band_masks = [
        ((1 << band_bits) - 1) << band_bits * index for index in range(n_bands)
    ]
    masks = [
        _to_signed_int64(sum(included))
        for included in combinations(band_masks, n_bands - n_excluded)
    ]
    with_coordinates = pivot_distances.withColumn(
        "coordinates", F.expr(coordinates_expr)
    )
    exploded = with_coordinates.withColumn(
        "mask", F.explode(array_literal(masks, "bigint"))
    )
    cell = F.xxhash64("mask", F.col("coordinates").bitwiseAND(F.col("mask")))
    return exploded.select("fingerprint", "distances", cell.alias("cell"))


def _find_verified_pairs(cells: DataFrame, max_distance: int) -> DataFrame:
    left = cells.selectExpr("cell", "fingerprint AS a", "distances AS to_a")
    right = cells.selectExpr("cell", "fingerprint AS b", "distances AS to_b")
    candidates = (
        left.join(right.hint("merge"), "cell")
        .filter("a < b")
        .filter(_hamming_lower_bound() <= max_distance)
    )
    return candidates.filter(F.expr("bit_count(a ^ b)") <= max_distance).select(
        "a", "b"
    )


def _hamming_lower_bound() -> Column:
    return F.greatest(
        *(
            F.expr(f"abs(to_a[{index}] - to_b[{index}])")
            for index in range(len(_generate_pivots()))
        )
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
