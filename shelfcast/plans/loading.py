"""Jobs that load, validate and sample the forecasting data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.analytics import outliers, profiling
from shelfcast.columns import SALES
from shelfcast.functions.calendar import as_timestamp_ntz
from shelfcast.operators import sampling
from shelfcast.operators.cleaning import replace_nan_with_null
from shelfcast.operators.reshape import explode_slots
from shelfcast.sources.outputs import resolve_output_dir
from shelfcast.sources.splits import read_daily_splits, read_hourly_splits
from shelfcast.sources.tables import read_table

log = logging.getLogger(__name__)


def load_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the daily training Parquet and evaluation CSV into one typed DataFrame, replacing NaN with null.

    Malformed CSV lines are written to the table `<output_dir>/rejected`. With `strict`, an
    invalid date fails the job.
    """
    output_dir = resolve_output_dir(spark, "load", output_dir)
    df = replace_nan_with_null(
        read_daily_splits(spark, data_dir, f"{output_dir}/rejected", strict).stacked()
    )
    for split, count, min_date, max_date in (
        df.groupBy("split").agg(F.count("*"), F.min("dt"), F.max("dt")).collect()
    ):
        log.info("Loaded %d %s rows, dated %s to %s", count, split, min_date, max_date)
    return df.withColumn("dt", as_timestamp_ntz("dt"))


def data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the daily splits and log missing values per column."""
    return profiling.log_data_profile(*read_daily_splits(spark, data_dir))


def validate_training_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per column of the daily training table, warning where they are significant."""
    return profiling.validate_training_input(read_table(spark, data_dir, "daily_train"))


def screen_sales_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 3.0,
) -> DataFrame:
    """Label each hourly training row as kept or, if its amount is missing or an outlier, quarantined.

    The two sets of rows overwrite the tables `<output_dir>/kept` and `<output_dir>/quarantine`.
    """
    hourly_df = read_table(spark, data_dir, "hourly_train")
    screened_df = outliers.quarantine_outliers(
        hourly_df, resolve_output_dir(spark, "screening", output_dir), threshold
    )
    return screened_df.select(*SALES.columns, *outliers.SCREENING_COLUMNS)


def stock_slot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each daily stock vector into one row per hour, for analyses that expect a scalar flag."""
    slots_df = explode_slots(read_table(spark, data_dir, "daily_train"))
    return slots_df.select(
        "store_id", "product_id", "dt", "hour_of_day", "hour_flag", "sale_amount"
    )


def sample_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = sampling.SEED
) -> DataFrame:
    """Reproducibly sample a fraction of the rows in both hourly splits, for quick experiments."""
    return sampling.sample_fraction(
        read_hourly_splits(spark, data_dir).stacked(), fraction, seed
    )


def sample_fixed_size(
    spark: SparkSession, data_dir: str, size: int = 2000, seed: int = sampling.SEED
) -> DataFrame:
    """Reproducibly sample an exact number of hourly training rows."""
    return sampling.sample_exactly(
        read_table(spark, data_dir, "hourly_train"), size, seed
    )


def sample_whole_series(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = sampling.SEED
) -> DataFrame:
    """Reproducibly sample a fraction of the hourly series, keeping all their rows in both splits."""
    return sampling.sample_series(
        read_hourly_splits(spark, data_dir).stacked(), fraction, seed
    )
