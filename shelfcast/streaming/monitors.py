"""Streaming business and forecast accuracy metrics. Each batch upserts only the affected groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.analytics.stockouts import daily_store_stockout_rates
from shelfcast.analytics.views import hourly_business_summary, merge_hourly_summaries
from shelfcast.functions.accuracy import accuracy_metrics
from shelfcast.operators.reshape import unpivot_labels
from shelfcast.sources.schemas import FORECAST_COLUMNS
from shelfcast.sources.versioned import KeyedTable, PartitionedTable
from shelfcast.streaming.runner import LiveTable, start_table_stream


def keep_hourly_summary(
    postings_df: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Incrementally update the hourly business summary from a stream of postings.

    The summary has nearly one row per posting, too many to hold as streaming state. Instead, each batch
    is aggregated separately and merged into the affected date partitions.
    """
    schema = hourly_business_summary(postings_df).schema
    table = PartitionedTable(
        postings_df.sparkSession, f"{output_dir}/table", schema, F.col("dt")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        dates = table.partitions_of(batch_df)
        table.rewrite(
            merge_hourly_summaries(
                hourly_business_summary(batch_df).union(table.read(dates))
            ),
            dates,
            batch_id,
        )

    return start_table_stream(postings_df, table, merge_batch, output_dir, every)


def keep_store_stockouts(
    postings_df: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Incrementally update each store's daily stockout rate. A late posting can set or clear `at_risk`."""
    return _start_upsert_stream(
        daily_store_stockout_rates(postings_df), ["store_id", "dt"], output_dir, every
    )


def keep_forecast_errors(
    scored_df: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Incrementally update errors per store, model and 24-hour sliding window from scored hourly rows."""
    return _start_upsert_stream(
        windowed_errors(scored_df),
        ["store_id", "model", "window_start"],
        output_dir,
        every,
    )


def windowed_errors(
    scored_df: DataFrame,
    actual_col: str = "y_true",
    models: Sequence[str] = FORECAST_COLUMNS,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Compute error and bias per store, model and sliding event-time window."""
    forecasts_df = unpivot_labels(
        scored_df, {model: F.col(model) for model in models}, "model", "forecast"
    )
    valid_df = forecasts_df.dropna(subset=[actual_col, "forecast"])
    metrics = accuracy_metrics(F.col(actual_col), F.col("forecast"))
    metric_names = ["n_observations", "mae", "rmse", "bias"]
    windowed_df = valid_df.groupBy(
        "store_id", "model", F.window("dt", window_duration, slide_duration)
    ).agg(*(metrics[name].alias(name) for name in metric_names))
    bounds = [
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return windowed_df.select("store_id", "model", *bounds, *metric_names)


def _start_upsert_stream(
    aggregated_df: DataFrame, keys: Sequence[str], output_dir: str, every: str | None
) -> LiveTable:
    table = KeyedTable(
        aggregated_df.sparkSession, f"{output_dir}/table", aggregated_df.schema, keys
    )
    return start_table_stream(aggregated_df, table, table.upsert, output_dir, every)
