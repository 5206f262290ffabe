"""Time series window operations that keep partitions balanced when series lengths are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.columns import SALES, Panel
from shelfcast.operators.lookup import LookupTable, join_lookup
from shelfcast.operators.ordering import with_global_row_index
from shelfcast.session import (
    get_max_group_rows,
    get_skew_partition_count,
    get_window_partition_count,
)
from shelfcast.sources.scratch import checkpoint


def apply_series_window(
    df: DataFrame,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    lookback: int,
    panel: Panel = SALES,
    deduplicate: Callable[[DataFrame], DataFrame] | None = None,
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Apply `transform` to add columns over a per-series window, looking back at most `lookback` rows.

    A non-skewed series is one window partition. A skewed series is split into blocks of consecutive
    rows, each prefixed with a copy of the preceding `lookback` rows, which gives the same result while
    limiting each window partition to one block. Tasks are sized by row count: series compress so well
    that a task sized by shuffle bytes would have to sort many millions of rows.

    `deduplicate` merges rows with the same series key and timestamp before the window is applied. For
    non-skewed series it reuses the window's shuffle. `order` defaults to `panel.order`.
    """
    spark, keys, order = df.sparkSession, list(panel.keys), order or panel.order
    block_rows = max(get_max_group_rows(spark), lookback)
    lengths_df = checkpoint(df.groupBy(*keys).agg(F.count("*").alias("_length")))
    skewed_lookup = LookupTable(lengths_df.filter(F.col("_length") > block_rows), keys)

    def apply_per_series(series_df: DataFrame) -> DataFrame:
        n_rows = (
            lengths_df.filter(F.col("_length") <= block_rows)
            .agg(F.sum("_length"))
            .first()[0]
        )
        n_partitions = get_window_partition_count(spark, n_rows or 0)
        partitioned_df = (
            series_df.repartition(n_partitions, *keys)
            if n_partitions > 1
            else series_df.repartition(*keys)
        )
        return transform(
            deduplicate(partitioned_df) if deduplicate else partitioned_df,
            Window.partitionBy(*keys).orderBy(*order),
        )

    def apply_per_block(series_df: DataFrame) -> DataFrame:
        # Duplicate rows compress so well that sizing partitions by bytes would coalesce them all again.
        n_rows = skewed_lookup.frame.agg(F.sum("_length")).first()[0]
        n_partitions = max(
            get_skew_partition_count(spark, n_rows),
            get_window_partition_count(spark, n_rows),
        )
        indexed_df = with_global_row_index(
            deduplicate(series_df) if deduplicate else series_df,
            [*keys, *order],
            "_position",
            n_partitions,
        )
        blocks_df = _split_into_overlapping_blocks(
            indexed_df, block_rows, lookback
        ).repartition(n_partitions, *keys, "_block")
        transformed_df = transform(
            blocks_df, Window.partitionBy(*keys, "_block").orderBy("_position")
        )
        return transformed_df.filter(F.col("_block") == F.col("_own_block")).drop(
            "_position", "_own_block", "_block"
        )

    if skewed_lookup.n_rows == 0:
        return apply_per_series(df)
    tagged_df = skewed_lookup.attach(df)
    is_regular = F.col("_length").isNull()
    regular_df, skewed_df = (
        tagged_df.filter(condition).drop("_length")
        for condition in (is_regular, ~is_regular)
    )
    return apply_per_series(regular_df).unionByName(apply_per_block(skewed_df))


def with_row_index(df: DataFrame, output_col: str, panel: Panel = SALES) -> DataFrame:
    """Add a zero-based row index within each series."""
    indexed_df = with_global_row_index(df, [*panel.keys, *panel.order], output_col)
    offsets_df = indexed_df.groupBy(*panel.keys).agg(F.min(output_col).alias("_start"))
    return (
        join_lookup(indexed_df, offsets_df, panel.keys)
        .withColumn(output_col, F.col(output_col) - F.col("_start"))
        .drop("_start")
    )


def _split_into_overlapping_blocks(
    indexed_df: DataFrame, block_rows: int, lookback: int
) -> DataFrame:
    """Assign each row to a `_block` and copy the last `lookback` rows of each block into the next."""
    block_id = F.col("_own_block")
    is_overlap = F.col("_position") % block_rows >= block_rows - lookback
    assigned_df = indexed_df.withColumn(
        "_own_block", F.expr(f"_position DIV {block_rows}")
    )
    return assigned_df.withColumn(
        "_block",
        F.explode(
            F.when(is_overlap, F.array(block_id, block_id + 1)).otherwise(
                F.array(block_id)
            )
        ),
    )
