"""Incremental jobs. Each processes the files added since its last run with the same `output_dir`,
in micro-batches of up to `files_per_batch` files, and returns the full output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import NaiveForecaster, is_saved
from shelfcast.sources.csv_lines import read_csv_lines
from shelfcast.sources.outputs import resolve_output_dir
from shelfcast.sources.schemas import TABLES
from shelfcast.sources.splits import daily_eval_path
from shelfcast.sources.tables import read_table, stream_files, table_path
from shelfcast.streaming import forecasts, monitors

FILES_PER_BATCH = 500


def stream_hourly_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the hourly business summary with new transactions, however late they arrive."""
    transactions_df = _read_table_stream(
        spark, data_dir, "raw_sales_data", files_per_batch
    )
    return monitors.keep_hourly_summary(
        transactions_df, resolve_output_dir(spark, "hourly-summary", output_dir)
    ).wait()


def stream_store_stockouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each store's daily stockout rate and risk flag with new transactions."""
    transactions_df = _read_table_stream(
        spark, data_dir, "raw_sales_data", files_per_batch
    )
    return monitors.keep_store_stockouts(
        transactions_df, resolve_output_dir(spark, "store-stockouts", output_dir)
    ).wait()


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each store's forecast errors over sliding one-day windows with newly scored hours."""
    scored_df = _read_table_stream(spark, data_dir, "scored_hours", files_per_batch)
    return monitors.keep_forecast_errors(
        scored_df, resolve_output_dir(spark, "forecast-errors", output_dir)
    ).wait()


def stream_series_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each series' naive forecasts with new hourly rows, which may be late or duplicated."""
    hourly_df = _read_table_stream(spark, data_dir, "hourly_train", files_per_batch)
    forecasts_df = forecasts.stream_naive_forecasts(
        hourly_df, resolve_output_dir(spark, "series-forecasts", output_dir)
    ).wait()
    return forecasts_df.drop(*forecasts.SUMMARY_COLUMNS)


def stream_csv_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score new daily evaluation files with `<output_dir>/model`, fitting a per-series mean model if none exists."""
    output_dir = resolve_output_dir(spark, "csv-scoring", output_dir)
    model_path = f"{output_dir}/model"
    if not is_saved(spark, model_path):
        NaiveForecaster(settings={"strategy": "mean"}).fit(
            read_table(spark, data_dir, "daily_train")
        ).save(model_path)
    lines_df = read_csv_lines(
        spark,
        daily_eval_path(spark, data_dir),
        streaming=True,
        files_per_batch=files_per_batch,
    )
    return forecasts.score_csv_lines(lines_df, model_path, output_dir).wait()


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    return stream_files(
        spark,
        table_path(data_dir, table_name),
        TABLES[table_name],
        files_per_batch=files_per_batch,
    )
