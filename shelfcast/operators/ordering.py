"""Global ordering, row indexes and ranks without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import array_literal
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import checkpoint

# monotonically_increasing_id stores the row index in this many low bits and the partition ID above them.
_ROW_BITS = 33


def sort_descending(
    df: DataFrame, measure: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Sort by `measure` descending (nulls first), then by `tiebreakers` ascending (nulls last)."""
    return df.orderBy(
        F.desc_nulls_first(measure), *(F.asc_nulls_last(name) for name in tiebreakers)
    )


def with_global_row_index(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Add a zero-based global row index in the given order. Tied rows get consecutive indexes.

    The sort is range-partitioned, and only per-partition row counts are collected. The source
    partition ID is the last sort key, which lets a long run of ties span several partitions. Spark
    sizes the partitions by bytes unless `n_partitions` is given.
    """
    sort_keys = [*order, "_source"]
    tagged_df = df.withColumn("_source", F.spark_partition_id())
    partitioned_df = (
        tagged_df.repartitionByRange(n_partitions, *sort_keys)
        if n_partitions
        else tagged_df.repartitionByRange(*sort_keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys)
    checkpointed_df = checkpoint(
        sorted_df.withColumn("_id", F.monotonically_increasing_id()).drop("_source")
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    row_counts = dict(checkpointed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    local_index = F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return checkpointed_df.withColumn(
        output_col, array_literal(offsets, "bigint")[partition_id] + local_index
    ).drop("_id")


def with_global_rank(
    df: DataFrame, measure: str, output_col: str, descending: bool = False
) -> DataFrame:
    """Add a SQL RANK by `measure`: ties share a rank and leave a gap. Nulls sort as the largest value."""
    order = F.desc_nulls_first(measure) if descending else F.asc_nulls_last(measure)
    indexed_df = with_global_row_index(df, [order], "_position")
    ranks_df = indexed_df.groupBy(measure).agg(
        (F.min("_position") + 1).alias(output_col)
    )
    return join_lookup(indexed_df.drop("_position"), ranks_df, [measure])
