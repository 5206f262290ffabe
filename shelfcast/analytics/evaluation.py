"""Forecast accuracy metrics: overall, per group and per business segment.

Metrics exclude rows whose actual or prediction is null or NaN. Functions that take a
`history` use it to scale the error by that of a naive forecast, and add `mase`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise
from statistics import fmean

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from shelfcast.columns import SALES, STOCK_STATUS_COLUMN, Panel
from shelfcast.functions.accuracy import (
    accuracy_metrics,
    percentage_error,
    mean_absolute_scaled_error,
)
from shelfcast.functions.values import alias_columns, nan_to_null
from shelfcast.operators.cleaning import observations
from shelfcast.operators.quantiles import exact_median
from shelfcast.operators.series import apply_series_window

# Morning and evening rush hours.
PEAK_HOURS = (7, 8, 9, 17, 18, 19, 20)


def naive_errors(
    history: DataFrame, periods: Sequence[int], panel: Panel = SALES
) -> dict[int, float | None]:
    """Compute the in-sample MAE of a seasonal naive forecast for each period, given as a lag in rows.

    Errors are computed within each series and pooled across all series; None if no series is long enough.
    """
    target = F.col(panel.target)

    def with_lag_errors(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {f"gap_{m}": F.abs(target - F.lag(target, m).over(window)) for m in periods}
        )

    errors_df = apply_series_window(
        observations(history, panel), with_lag_errors, max(periods), panel
    )
    return dict(
        zip(periods, errors_df.agg(*(F.avg(f"gap_{m}") for m in periods)).first())
    )


def tail_errors(
    history: DataFrame, periods: Sequence[int], panel: Panel = SALES
) -> dict[int, float | None]:
    """For each period m, compute the mean absolute first difference of the table's last m rows in series order.

    This scale is much noisier than `naive_errors` and exists to reproduce scores recorded with it. It is NaN
    for period 1, and None if the history is no longer than the period.
    """
    descending_df = observations(history, panel).orderBy(*map(F.desc, panel.columns))
    values = [row[panel.target] for row in descending_df.take(max(periods) + 1)]
    abs_diffs = [abs(later - earlier) for later, earlier in pairwise(values)]
    return {
        m: fmean(abs_diffs[: m - 1] or [math.nan]) if len(values) > m else None
        for m in periods
    }


def metrics_by_group(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    actual_col: str,
    pred_col: str,
    history: DataFrame | None = None,
    panel: Panel = SALES,
) -> DataFrame:
    """Compute all metrics per group, excluding null keys, or for the whole table if `group_cols` is empty."""
    [metrics] = _build_metric_columns(actual_col, [pred_col], history, panel)
    if not group_cols:
        return scored_df.agg(*alias_columns(metrics))
    # Filtering on the prediction first would make Spark run inference twice unless predictions are materialized.
    return (
        scored_df.dropna(subset=list(group_cols))
        .groupBy(*group_cols)
        .agg(*alias_columns(metrics))
        .filter("n_observations > 0")
    )


def metrics_by_time_period(
    scored_df: DataFrame,
    actual_col: str,
    pred_col: str,
    hour_col: str = "hour_of_day",
    peak_hours: Sequence[int] = PEAK_HOURS,
    history: DataFrame | None = None,
) -> DataFrame:
    """Compute all metrics for `peak` and `off_peak` hours. Null hours count as `off_peak`."""
    period = F.when(F.col(hour_col).isin(*peak_hours), "peak").otherwise("off_peak")
    return metrics_by_group(
        scored_df.withColumn("time_period", period),
        ["time_period"],
        actual_col,
        pred_col,
        history,
    )


def metrics_by_stock_status(
    scored_df: DataFrame,
    actual_col: str,
    pred_col: str,
    status_col: str = STOCK_STATUS_COLUMN,
    history: DataFrame | None = None,
) -> DataFrame:
    """Compute all metrics for `in_stock` and `stockout` hours. A null status counts as `stockout`."""
    status = F.when(F.col(status_col) > 0, "in_stock").otherwise("stockout")
    return metrics_by_group(
        scored_df.withColumn("stock_status", status),
        ["stock_status"],
        actual_col,
        pred_col,
        history,
    )


def compare_predictions(
    scored_df: DataFrame,
    actual_col: str,
    pred_cols: Sequence[str],
    history: DataFrame | None = None,
    panel: Panel = SALES,
) -> DataFrame:
    """Compute all metrics for each prediction column, sorted by ascending MAE."""
    metric_structs = [
        F.struct(F.lit(pred_col).alias("model"), *alias_columns(metrics))
        for pred_col, metrics in zip(
            pred_cols, _build_metric_columns(actual_col, pred_cols, history, panel)
        )
    ]
    return _aggregate_to_rows(scored_df, metric_structs).orderBy(
        F.asc_nulls_last("mae"), "model"
    )


def mase_by_seasonal_period(
    scored_df: DataFrame,
    actual_col: str,
    pred_cols: Sequence[str],
    history: DataFrame,
    periods: Sequence[int] = (1, 24, 168),
    panel: Panel = SALES,
    scale: Callable[
        [DataFrame, Sequence[int], Panel], dict[int, float | None]
    ] = naive_errors,
) -> DataFrame:
    """Compute each model's MASE against a seasonal naive baseline for each period.

    If no series is longer than a period, the baseline falls back to the overall mean of the history.
    """
    baseline_errors = scale(history, periods, panel)
    history_mean = None
    if None in baseline_errors.values():
        history_mean = observations(history, panel).agg(F.avg(panel.target)).first()[0]
    actual = nan_to_null(actual_col)
    metric_structs = []
    for pred_col in pred_cols:
        forecast = nan_to_null(pred_col)
        mae = F.avg(F.abs(forecast - actual))
        mean_baseline_mae = F.avg(
            F.when(forecast.isNotNull(), F.abs(actual - F.lit(history_mean)))
        )
        for period, error in baseline_errors.items():
            naive_mae = mean_baseline_mae if error is None else F.lit(error)
            metrics = {
                "mae": mae,
                "naive_error": naive_mae,
                "mase": mean_absolute_scaled_error(mae, naive_mae),
            }
            metric_structs.append(
                F.struct(
                    *alias_columns(
                        {
                            "model": F.lit(pred_col),
                            "seasonal_period": F.lit(period),
                            **metrics,
                        }
                    )
                )
            )
    return _aggregate_to_rows(scored_df, metric_structs)


def error_by_segment(
    scored_df: DataFrame,
    actual_col: str,
    pred_col: str,
    volume_threshold: float | None = None,
    hour_col: str = "hour_of_day",
    peak_hours: Sequence[int] = PEAK_HOURS,
    status_col: str = STOCK_STATUS_COLUMN,
) -> DataFrame:
    """Compute MAE and bias for the high/low volume, peak/off-peak and stockout/in-stock segments.

    The volume threshold defaults to the median actual. Here a null stock status counts as in stock.
    """
    valid_df = scored_df.dropna(subset=[actual_col, pred_col])
    segment_rules = [
        (
            "volume",
            _is_high_volume(valid_df, actual_col, volume_threshold),
            "high",
            "low",
        ),
        ("hour", F.col(hour_col).isin(*peak_hours), "peak", "offpeak"),
        ("stock", F.col(status_col) == 0, "stockout", "in-stock"),
    ]
    metric_structs = []
    for dimension, condition, true_label, false_label in segment_rules:
        is_match = condition.eqNullSafe(True)
        for segment, in_segment in ((true_label, is_match), (false_label, ~is_match)):
            error = F.when(in_segment, F.col(pred_col) - F.col(actual_col))
            metrics = {
                "n_observations": F.count(error),
                "mae": F.avg(F.abs(error)),
                "bias": F.avg(error),
            }
            metric_structs.append(
                F.struct(
                    *alias_columns(
                        {
                            "dimension": F.lit(dimension),
                            "segment": F.lit(segment),
                            **metrics,
                        }
                    )
                )
            )
    return _aggregate_to_rows(valid_df, metric_structs)


def with_residuals(scored_df: DataFrame, actual_col: str, pred_col: str) -> DataFrame:
    """Add `residual` (positive means over-forecast), `abs_error` and `pct_error`."""
    actual = nan_to_null(actual_col)
    forecast = nan_to_null(pred_col)
    residual = forecast - actual
    return scored_df.withColumns(
        {
            "residual": residual,
            "abs_error": F.abs(residual),
            "pct_error": percentage_error(actual, forecast),
        }
    )


def with_volume_category(
    df: DataFrame, volume_col: str, threshold: float | None = None
) -> DataFrame:
    """Add `volume_category`: `high` at or above the threshold (the median by default), otherwise `low`."""
    is_high = _is_high_volume(df, volume_col, threshold)
    return df.withColumn("volume_category", F.when(is_high, "high").otherwise("low"))


def _is_high_volume(df: DataFrame, volume_col: str, threshold: float | None) -> Column:
    return nan_to_null(volume_col) >= F.lit(
        exact_median(df, volume_col) if threshold is None else threshold
    )


def _build_metric_columns(
    actual_col: str, pred_cols: Sequence[str], history: DataFrame | None, panel: Panel
) -> list[dict[str, Column]]:
    model_metrics = [
        accuracy_metrics(nan_to_null(actual_col), nan_to_null(pred_col))
        for pred_col in pred_cols
    ]
    if history is not None:
        naive_mae = F.lit(naive_errors(history, [1], panel)[1])
        for metrics in model_metrics:
            metrics["mase"] = mean_absolute_scaled_error(metrics["mae"], naive_mae)
    return model_metrics


def _aggregate_to_rows(
    scored_df: DataFrame, metric_structs: Sequence[Column]
) -> DataFrame:
    """Aggregate in a single pass and return one row per struct, even if the input is empty."""
    return scored_df.agg(F.array(*metric_structs).alias("rows")).select(
        F.inline("rows")
    )
