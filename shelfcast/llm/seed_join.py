"""Join every seed in a corpus to its first occurrence, using two shuffles of a few bytes per seed.

There is one seed per word, so one row per seed would be many times larger than the text. Instead, the seeds
that a task sends to the same partition are packed into one row in a compressed columnar format.

Within a task, seeds and matches are integer arrays with one column per record. A location is four integers
that sort in document order: an id null indicator, the id, the text hash and the word position. A seed is a
location plus a hash. A match is a location plus the location of the first occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.sorting import stable_argsort
from shelfcast.llm.words import mix
from shelfcast.llm.workers import Columns, map_batches
from shelfcast.tasks import take_unchecked

LOCATION_WIDTH = 4

_PACKED_BLOCK_SCHEMA = (
    "partition int, later boolean, planes binary, length int, content binary"
)
_SEEDS_PER_BLOCK = 1 << 19
_MATCHES_PER_CHUNK = 1 << 14
_PARTITION_TEXT_BYTES = 6 << 20
_CODEC = pa.Codec("zstd", 1)

Batches = Iterable[pa.RecordBatch]


def estimate_num_partitions(spark: SparkSession, text_bytes: int) -> int:
    """Estimate the partition count for about a million seeds each, with the shuffle partition count as a minimum."""
    return max(
        math.ceil(text_bytes / _PARTITION_TEXT_BYTES),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def match_first_occurrences(
    df: DataFrame,
    extract_seeds: Callable[[Batches], Iterable[np.ndarray]],
    n_partitions: int,
) -> DataFrame:
    """Return packed matches for all seeds that first occur at another location, partitioned by document.

    Seeds are compared by partition and 32 further hash bits, so about one in 8,000 matches through a hash
    collision. These false positives look like common phrases, and the caller must compare the actual words.
    """

    def partition_by_seed(batches: Batches) -> Iterator[Columns]:
        for seeds in _coalesce_blocks(extract_seeds(batches)):
            seeds = _sort_columns(seeds)
            partition_ids = (seeds[LOCATION_WIDTH] >> 32) % n_partitions
            seeds[LOCATION_WIDTH] &= 0xFFFFFFFF
            yield _encode_blocks(
                seeds,
                partition_ids,
                _duplicate_mask((partition_ids << 32) + seeds[LOCATION_WIDTH]),
            )

    def partition_by_document(batches: Batches) -> Iterator[Columns]:
        for matches in _coalesce_blocks(_match_partition_seeds(batches)):
            matches = _sort_columns(matches)
            yield _encode_blocks(
                matches,
                mix((matches[1] + matches[2]).view(np.uint64)).view(np.int64)
                % n_partitions,
            )

    packed_seeds = (
        map_batches(df, partition_by_seed, _PACKED_BLOCK_SCHEMA)
        .repartitionById(n_partitions, "partition")
        .sortWithinPartitions("later")
    )
    return map_batches(
        packed_seeds, partition_by_document, _PACKED_BLOCK_SCHEMA
    ).repartitionById(n_partitions, "partition")


def matches_by_document(batches: Batches) -> Iterator[np.ndarray]:
    """Yield a partition's distinct matches sorted by location, in chunks that never split a document."""
    if blocks := [_decode_block(pack) for pack in _iter_packed_blocks(batches)]:
        matches = np.concatenate(blocks, axis=1)
        blocks.clear()
        _permute_in_place(matches, stable_argsort(*matches))
        changed = np.c_[np.ones(len(matches), bool), matches[:, 1:] != matches[:, :-1]]
        doc_starts = np.flatnonzero(changed[: LOCATION_WIDTH - 1].any(axis=0))
        chunk_starts = doc_starts[
            np.diff(doc_starts // _MATCHES_PER_CHUNK, prepend=-1) > 0
        ]
        for start, end in pairwise([*chunk_starts, None]):
            yield matches[:, start:end].compress(
                changed[:, start:end].any(axis=0), axis=1
            )


def _match_partition_seeds(batches: Batches) -> Iterator[np.ndarray]:
    """Match seeds to first occurrences, buffering only the first per block and streaming the duplicates of hot seeds."""
    for is_duplicate, packs in groupby(
        _iter_packed_blocks(batches), lambda pack: pack["later"]
    ):
        blocks = _coalesce_blocks(map(_decode_block, packs))
        if not is_duplicate:
            seeds = _sort_columns(np.concatenate(list(blocks), axis=1))
            order = stable_argsort(seeds[LOCATION_WIDTH])
            hashes = take_unchecked(seeds[LOCATION_WIDTH], order)
            duplicate_indices = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
            first_indices = np.maximum.accumulate(
                np.where(
                    np.diff(duplicate_indices, prepend=-1) > 1, duplicate_indices - 1, 0
                )
            )
            yield _drop_self_matches(
                take_unchecked(
                    seeds[:LOCATION_WIDTH], order[duplicate_indices], axis=1
                ),
                take_unchecked(seeds[:LOCATION_WIDTH], order[first_indices], axis=1),
            )
            continue
        for probe_seeds in blocks:
            probe_order = stable_argsort(probe_seeds[LOCATION_WIDTH])
            first_indices = np.empty(probe_seeds.shape[1], np.intp)
            first_indices[probe_order] = take_unchecked(
                order,
                np.searchsorted(
                    hashes, take_unchecked(probe_seeds[LOCATION_WIDTH], probe_order)
                ),
            )
            yield _drop_self_matches(
                probe_seeds[:LOCATION_WIDTH],
                take_unchecked(seeds[:LOCATION_WIDTH], first_indices, axis=1),
            )


def _drop_self_matches(
    locations: np.ndarray, first_locations: np.ndarray
) -> np.ndarray:
    matches = np.concatenate([locations, first_locations])
    keep_mask = (locations != first_locations).any(axis=0)
    return matches if keep_mask.all() else matches.compress(keep_mask, axis=1)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = stable_argsort(values)
    is_duplicate = np.zeros(len(values), bool)
    sorted_values = take_unchecked(values, order)
    is_duplicate[order[1:].compress(sorted_values[1:] == sorted_values[:-1])] = True
    return is_duplicate


def _sort_columns(values: np.ndarray) -> np.ndarray:
    out_of_order = False
    for field in values[LOCATION_WIDTH - 1 :: -1]:
        out_of_order = (field[1:] < field[:-1]) | (
            out_of_order & (field[1:] == field[:-1])
        )
    if out_of_order.any():
        _permute_in_place(values, stable_argsort(*values[:LOCATION_WIDTH]))
    return values


def _permute_in_place(values: np.ndarray, order: np.ndarray) -> None:
    """Permute the columns in place, skipping constant fields (usually half of the array's rows)."""
    for field in values:
        if (field != field[0]).any():
            field[:] = take_unchecked(field, order)


def _coalesce_blocks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate chunks into blocks of at least `_SEEDS_PER_BLOCK` columns. The last block may be smaller."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += chunk.shape[1]
        if size >= _SEEDS_PER_BLOCK:
            block = np.concatenate(buffer, axis=1)
            buffer = []
            size = 0
            yield block
    if size:
        yield np.concatenate(buffer, axis=1)


def _encode_blocks(
    values: np.ndarray,
    partition_ids: np.ndarray,
    is_duplicate: np.ndarray | bool = False,
) -> Columns:
    """Pack values into compressed blocks: delta-encode ids, split integers into byte planes and omit all-zero planes."""
    groups = 2 * partition_ids + is_duplicate
    groups = groups.astype(np.min_scalar_type(groups.max()))
    order = np.argsort(groups, kind="stable")
    groups = take_unchecked(groups, order)
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    plane_mask = np.zeros((len(values), 8), bool)
    planes = []
    rows = []
    for index, field in enumerate(values):
        if index == 1:
            ids = take_unchecked(field, order)
            field = np.diff(ids, prepend=0)
            field[starts] = ids[starts]
        elif (field != field[0]).any():
            field = take_unchecked(field, order)
        plane_mask[index] = (
            np.bitwise_or.reduce(field, keepdims=True).view(np.uint8) != 0
        )
        planes += [
            field[:, None].view(np.uint8)[:, byte].copy()
            for byte in np.flatnonzero(plane_mask[index])
        ]
    planes = np.array(planes, np.uint8).reshape(-1, len(order))
    for group, (start, end) in zip(
        groups[starts].tolist(), pairwise([*starts.tolist(), len(groups)])
    ):
        content = _CODEC.compress(planes[:, start:end].copy().tobytes(), asbytes=True)
        rows.append(
            (
                group // 2,
                group % 2 == 1,
                np.packbits(plane_mask).tobytes(),
                end - start,
                content,
            )
        )
    return list(zip(*rows))


def _decode_block(pack: dict) -> np.ndarray:
    plane_mask = (
        np.unpackbits(np.frombuffer(pack["planes"], np.uint8)).reshape(-1, 8) != 0
    )
    length = pack["length"]
    content = _CODEC.decompress(pack["content"], np.count_nonzero(plane_mask) * length)
    values = np.zeros((len(plane_mask), length), np.int64)
    _byte_planes(values)[plane_mask] = np.frombuffer(content, np.uint8).reshape(
        -1, length
    )
    np.cumsum(values[1], out=values[1])
    return values


def _byte_planes(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(len(values), -1, 8).swapaxes(1, 2)


def _iter_packed_blocks(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)
