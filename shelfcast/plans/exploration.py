"""Exploratory data analysis: distributions, temporal patterns and demand censored by stockouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.analytics import exploration, profiling, stockouts
from shelfcast.sources.tables import read_table


def _read_hourly_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_train")


def describe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of hourly sales, with exact quartiles."""
    return exploration.describe_target(_read_hourly_train(spark, data_dir))


def sales_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of hourly sales on a linear scale and, for the long tail, a log scale."""
    return exploration.target_histograms(_read_hourly_train(spark, data_dir))


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean sales by weekday and hour for a heat map."""
    return exploration.pivot_sales_by_weekday_hour(_read_hourly_train(spark, data_dir))


def peak_and_trough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours of the day and days of the week with the highest and lowest sales."""
    return exploration.peak_and_trough(_read_hourly_train(spark, data_dir))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and stockout metrics by hour, weekday, date and stock status, in long format."""
    return exploration.sales_pattern_report(_read_hourly_train(spark, data_dir))


def censoring_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of zero-sales hours by stock status to reveal censored demand."""
    return exploration.censoring_crosstab(_read_hourly_train(spark, data_dir))


def censored_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate true demand per series as observed sales plus expected sales during stockout hours."""
    return stockouts.estimate_censored_demand(_read_hourly_train(spark, data_dir))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contiguous store-product stockout with its start, duration and whether a restock ended it."""
    return stockouts.find_stockout_episodes(_read_hourly_train(spark, data_dir))


def approx_dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of stores, products, series and series-days in the transactions."""
    return profiling.approx_dimension_counts(
        read_table(spark, data_dir, "raw_sales_data")
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of every measure in the hourly training table in a single pass."""
    measures_df = _read_hourly_train(spark, data_dir).drop(
        "city_id", "store_id", "product_id", "dt"
    )
    return profiling.approx_quartiles(measures_df, measures_df.columns)
