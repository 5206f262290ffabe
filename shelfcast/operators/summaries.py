"""Mergeable, bounded-size series summaries and the naive forecasts derived from them.

A summary has `n_rows`, `total`, the `first` point and a `tail` of the latest points, where each point
is a struct of `time` and `value`. Each task shuffles at most one summary's worth of data per series,
regardless of series length, and partial summaries can be merged in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import SALES, Panel

STRATEGIES = ("last", "trailing_mean", "mean", "drift")
TRAILING_ROWS = 24


def summarize_series(
    history_df: DataFrame,
    tail_size: int,
    panel: Panel = SALES,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Summarize each series in `history_df`. The key and target columns must have no missing values."""
    grain = [*panel.keys, *also_by]
    totals_df = history_df.groupBy(*grain).agg(
        F.count("*").alias("n_rows"),
        F.sum(panel.target).alias("total"),
        F.min(_time_value_struct(panel)).alias("first"),
    )
    return totals_df.join(
        get_series_tails(history_df, tail_size, panel, also_by), grain, "left"
    )


def get_series_tails(
    history_df: DataFrame,
    tail_size: int,
    panel: Panel = SALES,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest `tail_size` points of each series, oldest first."""
    grain = [*panel.keys, *also_by]
    recency_window = Window.partitionBy(*grain).orderBy(*map(F.desc, panel.order))
    # Spark applies a limit on row_number before the shuffle, so each task sends only its own tail.
    recent_df = history_df.withColumn(
        "_age", F.row_number().over(recency_window)
    ).filter(F.col("_age") <= tail_size)
    return recent_df.groupBy(*grain).agg(
        F.sort_array(F.collect_list(_time_value_struct(panel))).alias("tail")
    )


def merge_summaries(
    summaries_df: DataFrame, grain: Sequence[str], tail_size: int
) -> DataFrame:
    """Merge partial summaries into one per group. Expects a few per group, covering disjoint rows."""
    points_desc = F.sort_array(F.flatten(F.collect_list("tail")), asc=False)
    return summaries_df.groupBy(*grain).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("total").alias("total"),
        F.min("first").alias("first"),
        F.reverse(F.slice(points_desc, 1, tail_size)).alias("tail"),
    )


def naive_forecasts() -> dict[str, Column]:
    """Return `pred_<strategy>` for each of `STRATEGIES`, computed from summary columns and floored at 0.

    Drift extrapolates the line through the first and last values one step ahead.
    """
    values = F.col("tail.value")
    last_value = F.element_at(values, -1)
    slope = F.coalesce(
        F.try_divide(last_value - F.col("first.value"), F.col("n_rows") - 1), F.lit(0.0)
    )
    forecasts = {
        "last": last_value,
        "trailing_mean": F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        / F.size(values),
        "mean": F.col("total") / F.col("n_rows"),
        "drift": last_value + slope,
    }
    return {
        f"pred_{strategy}": F.greatest(forecasts[strategy], F.lit(0.0))
        for strategy in STRATEGIES
    }


def _time_value_struct(panel: Panel) -> Column:
    return F.struct(
        F.col(panel.time).alias("time"),
        F.col(panel.target).cast("double").alias("value"),
    )
