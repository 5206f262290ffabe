"""Data profiling and quality checks: summary statistics, missing values and sketch-based estimates."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfcast.columns import SALES, STOCK_STATUS_COLUMN, Panel, require_columns
from shelfcast.functions.calendar import HOURS_PER_DAY, hours_between
from shelfcast.functions.values import is_finite, alias_columns, quoted
from shelfcast.operators.cleaning import replace_nan_with_null
from shelfcast.operators.quantiles import exact_median
from shelfcast.operators.reshape import with_slot_counts
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import checkpoint

log = logging.getLogger(__name__)

MOSTLY_MISSING_THRESHOLD = 0.5

# A theta sketch with 2^15 entries is exact up to that many distinct values, with a 0.6% standard error beyond.
_HLL_PRECISION = 15


def summarize_data(
    train_df: DataFrame, eval_df: DataFrame, panel: Panel = SALES
) -> DataFrame:
    """Summarize the training split in one row: shape, date range, dimensions, target, stockouts, duplicates.

    Stock status may be an array or a single flag. `stockout_hours` counts out-of-stock slots, whereas
    `stockout_rate_percent` is the percentage of rows with at least one. Array columns are ignored when
    counting duplicates. A missing city or stock column yields zero cities or stockouts.
    """
    missing_cols = {
        name: F.lit(None).cast("int")
        for name in ("city_id", STOCK_STATUS_COLUMN)
        if name not in train_df.columns
    }
    df = replace_nan_with_null(train_df).withColumns(missing_cols)
    target = F.col(panel.target)
    dedup_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, ArrayType)
    ]
    median, distinct_count, eval_count = run_concurrently(
        train_df.sparkSession,
        [
            lambda: exact_median(df, panel.target),
            df.select(*dedup_cols).distinct().count,
            eval_df.count,
        ],
    )
    # Pre-aggregate by store, product and city so the five distinct counts run on a small table.
    preagg_df = (
        with_slot_counts(df)
        .groupBy("store_id", "product_id", "city_id")
        .agg(
            F.count("*").alias("rows"),
            F.min(panel.time).alias("first"),
            F.max(panel.time).alias("last"),
            F.count(target).alias("amounts"),
            F.sum(target).alias("sales"),
            F.max(target).alias("largest"),
            F.count_if(target == 0).alias("zeros"),
            F.sum("n_out").alias("out_slots"),
            F.count_if(F.col("n_out") > 0).alias("out_rows"),
        )
    )
    row_count = F.coalesce(F.sum("rows"), F.lit(0))
    duration_hours = hours_between(
        F.min("first").cast("timestamp_ntz"), F.max("last").cast("timestamp_ntz")
    )
    metrics = {
        "train_rows": row_count,
        "eval_rows": F.lit(eval_count).cast("bigint"),
        "n_columns": F.lit(len(train_df.columns)),
        "start_date": F.min("first"),
        "end_date": F.max("last"),
        "duration_days": F.floor(duration_hours / HOURS_PER_DAY).cast("int"),
        "unique_stores": F.count_distinct("store_id"),
        "unique_products": F.count_distinct("product_id"),
        "unique_cities": F.count_distinct("city_id"),
        "total_store_product_combinations": F.count_distinct("store_id", "product_id"),
        "mean_sales": F.try_divide(F.sum("sales"), F.sum("amounts")),
        "median_sales": F.lit(median).cast("double"),
        "zero_sales_percentage": F.try_divide(F.sum("zeros") * 100.0, row_count),
        "max_sales": F.max("largest"),
        "stockout_hours": F.coalesce(F.sum("out_slots"), F.lit(0)),
        "stockout_rate_percent": F.try_divide(F.sum("out_rows") * 100.0, row_count),
        "stores_with_stockouts": F.count_distinct(
            F.when(F.col("out_rows") > 0, F.col("store_id"))
        ),
        "duplicate_rows": row_count - distinct_count,
    }
    return preagg_df.agg(*alias_columns(metrics))


def log_data_profile(
    train_df: DataFrame, eval_df: DataFrame, panel: Panel = SALES
) -> DataFrame:
    """Log the data summary and each training column's missing value count, and return the summary."""
    summary_df, missing_counts = run_concurrently(
        train_df.sparkSession,
        [
            lambda: checkpoint(summarize_data(train_df, eval_df, panel)),
            count_missing_values(train_df).collect,
        ],
    )
    log.info("Data summary: %s", summary_df.first().asDict())
    log.info(
        "Missing values: %s",
        {row.column_name: row.missing_count for row in missing_counts},
    )
    return summary_df


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return the count and rate of null or NaN values for each column."""
    counts_sql = ", ".join(f"count(*) - count({quoted(name)})" for name in df.columns)
    totals_df = replace_nan_with_null(df).selectExpr(
        "count(*) AS n_rows", f"array({counts_sql}) AS missing"
    )
    exploded_counts = F.explode(F.map_from_arrays(F.lit(df.columns), "missing"))
    return totals_df.select(
        "n_rows", exploded_counts.alias("column_name", "missing_count")
    ).select(
        "column_name",
        "missing_count",
        F.try_divide("missing_count", "n_rows").alias("missing_rate"),
    )


def validate_training_input(df: DataFrame, panel: Panel = SALES) -> DataFrame:
    """Return `count_missing_values` with a `finding` for each column: `missing_target`, `mostly_missing` or `ok`.

    Findings other than `ok` are logged as warnings. Raises if the input is empty or lacks a panel column.
    """
    require_columns(df, panel.columns)
    is_target = F.col("column_name") == panel.target
    finding_expr = (
        F.when(is_target & (F.col("missing_count") > 0), "missing_target")
        .when(F.col("missing_rate") > MOSTLY_MISSING_THRESHOLD, "mostly_missing")
        .otherwise("ok")
    )
    findings_df = checkpoint(
        count_missing_values(df).withColumn("finding", finding_expr)
    )
    for name, count, rate, finding in findings_df.collect():
        if rate is None:
            raise ValueError("The training input is empty")
        if finding != "ok":
            log.warning(
                "%s: %s lacks %d values (%.1f%%)", finding, name, count, 100 * rate
            )
    return findings_df


def approx_dimension_counts(transactions_df: DataFrame) -> DataFrame:
    """Estimate distinct counts of stores, products, series and series-days per city and overall.

    Overall counts come from merging the per-city sketches, so the transactions are scanned once and only
    sketches are shuffled. A theta sketch keeps the smallest hashes, which makes its estimate
    independent of row order and duplicates.
    """
    dimensions = {
        "n_stores": ["store_id"],
        "n_products": ["product_id"],
        "n_series": ["store_id", "product_id"],
        "n_series_days": ["store_id", "product_id", "dt"],
    }

    def build_sketch(key_cols: Sequence[str]) -> Column:
        keys_not_null = F.expr(
            " AND ".join(f"{key_col} IS NOT NULL" for key_col in key_cols)
        )
        return F.theta_sketch_agg(
            F.when(keys_not_null, F.xxhash64(*key_cols)), _HLL_PRECISION
        )

    def merge_sketches(sketches_df: DataFrame, *grain: str) -> DataFrame:
        return sketches_df.groupBy(*grain).agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
            *(
                F.theta_union_agg(name, _HLL_PRECISION).alias(name)
                for name in dimensions
            ),
        )

    # Each task produces a sketch per city. Salting the key distributes the merge over a two-stage aggregation.
    salted_groups = _group_by_salted_key(transactions_df, "city_id")
    sketches_df = salted_groups.agg(
        F.count("*").alias("n_rows"),
        *(build_sketch(v).alias(k) for k, v in dimensions.items()),
    )
    cities_df = merge_sketches(sketches_df, "city_id")
    combined_df = cities_df.withColumn("scope", F.lit("city")).unionByName(
        merge_sketches(cities_df).withColumn("scope", F.lit("all")),
        allowMissingColumns=True,
    )
    estimates = [F.theta_sketch_estimate(name).alias(name) for name in dimensions]
    return combined_df.select("scope", "city_id", "n_rows", *estimates)


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Count the finite values in each column and estimate their quartiles to within `rank_error`."""
    value_array = F.array(*(F.col(name).cast("double") for name in columns))
    values_df = df.select(F.posexplode(value_array).alias("index", "value")).filter(
        is_finite(F.col("value"))
    )
    column_index_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS index"
    )
    # The rank error of a size-k KLL sketch exceeds 3 / k with probability below 1%. With a 4x
    # safety margin, the bound holds in practice.
    sketch_size = math.ceil(12 / rank_error)
    # Each task produces a sketch per column. Salting the key distributes the merge over a two-stage aggregation.
    sketches_df = _group_by_salted_key(values_df, "index").agg(
        F.count("*").alias("n_values"),
        F.kll_sketch_agg_double("value", sketch_size).alias("sketch"),
    )
    merged_sketch = F.kll_merge_agg_double("sketch", sketch_size)
    n_values = F.coalesce(F.sum("n_values"), F.lit(0))
    quartiles = F.when(
        n_values > 0,
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit([0.25, 0.5, 0.75])),
    )
    return (
        sketches_df.unionByName(column_index_df, allowMissingColumns=True)
        .groupBy("index")
        .agg(n_values.alias("n_values"), quartiles.alias("q"))
        .withColumn("column_name", F.lit(list(columns))[F.col("index")])
        .selectExpr(
            "column_name", "n_values", "q[0] AS q25", "q[1] AS q50", "q[2] AS q75"
        )
    )


def _group_by_salted_key(df: DataFrame, key_col: str) -> GroupedData:
    """Group by `key_col` and a salt, computed as the input partition ID modulo 256."""
    return df.withColumn("shard", F.spark_partition_id() % 256).groupBy(
        key_col, "shard"
    )
