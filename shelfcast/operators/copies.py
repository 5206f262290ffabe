"""Collapse duplicate rows into counts and expand them again, for any number of duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.session import get_max_group_rows


def count_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding each row's occurrence count as `_copies`."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))


def replicate_rows(
    df: DataFrame,
    n_copies: Column,
    partition_col: str,
    n_partitions: int | None = None,
    chunk_size: int | None = None,
) -> DataFrame:
    """Replicate each row `n_copies` times, adding a zero-based `_copy` index.

    Rows are repartitioned by `partition_col` and chunk. To avoid skew, a row's copies are split into chunks
    of `chunk_size` (by default, the maximum rows per group) that can run in separate tasks.
    """
    chunk_size = chunk_size or get_max_group_rows(df.sparkSession)
    filtered_df = df.withColumn("_last", n_copies - 1).filter(F.col("_last") >= 0)
    chunks_df = filtered_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), "_last", F.lit(chunk_size)))
    )
    partitioned_df = (
        chunks_df.repartition(n_partitions, partition_col, "_first")
        if n_partitions
        else chunks_df.repartition(partition_col, "_first")
    )
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + chunk_size - 1, "_last")
    )
    return partitioned_df.withColumn("_copy", F.explode(copy_indices)).drop(
        "_first", "_last"
    )
