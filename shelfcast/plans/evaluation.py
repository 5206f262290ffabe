"""Evaluation of the forecasts in `scored_hours`. Single-forecast reports use the candidate forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.analytics import evaluation
from shelfcast.operators.cleaning import replace_nan_with_null
from shelfcast.sources.schemas import FORECAST_COLUMNS
from shelfcast.sources.tables import read_table

ACTUAL, CANDIDATE = "y_true", "pred_candidate"


def _read_scored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_hours")


def _read_hourly_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_train")


def compare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the planner, legacy and candidate forecasts on all seven metrics, best first."""
    return evaluation.compare_predictions(
        _read_scored_hours(spark, data_dir),
        ACTUAL,
        FORECAST_COLUMNS,
        _read_hourly_train(spark, data_dir),
    )


def seasonal_scaled_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast's MASE against naive baselines lagged by one hour, day and week."""
    scored_df = _read_scored_hours(spark, data_dir)
    train_df = _read_hourly_train(spark, data_dir)
    return evaluation.mase_by_seasonal_period(
        scored_df, ACTUAL, FORECAST_COLUMNS, train_df
    )


def metrics_by_group(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[str] = ("store_id", "first_category_id"),
    actual: str = ACTUAL,
    predicted: str = CANDIDATE,
) -> DataFrame:
    """Compute all metrics per group (store and category by default) to find where a forecast underperforms."""
    return evaluation.metrics_by_group(
        _read_scored_hours(spark, data_dir),
        groups,
        actual,
        predicted,
        _read_hourly_train(spark, data_dir),
    )


def metrics_by_time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics for peak and off-peak hours."""
    return evaluation.metrics_by_time_period(
        _read_scored_hours(spark, data_dir), ACTUAL, CANDIDATE
    )


def metrics_by_stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics for in-stock and stockout hours. Actuals understate demand during stockouts."""
    return evaluation.metrics_by_stock_status(
        _read_scored_hours(spark, data_dir), ACTUAL, CANDIDATE
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error and bias for six segments: two each by volume, time of day and stock status."""
    return evaluation.error_by_segment(
        _read_scored_hours(spark, data_dir), ACTUAL, CANDIDATE
    )


def residual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored hour with its residuals and volume category, for row-level error analysis."""
    scored_df = _read_scored_hours(spark, data_dir).select(
        "store_id", "product_id", "dt", ACTUAL, F.col(CANDIDATE).alias("y_pred")
    )
    return evaluation.with_volume_category(
        evaluation.with_residuals(replace_nan_with_null(scored_df), ACTUAL, "y_pred"),
        ACTUAL,
    )
