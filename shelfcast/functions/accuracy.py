"""Forecast accuracy metrics as expressions for global or grouped aggregations.

Rows with a null actual or prediction are ignored. Errors are prediction minus actual, so
a positive bias means over-forecasting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Guards against division by zero.
EPSILON = 1e-8


def percentage_error(actual: Column, predicted: Column) -> Column:
    """Return the per-row absolute percentage error, which can be very large when the actual is zero."""
    return F.abs(predicted - actual) / F.greatest(F.abs(actual), F.lit(EPSILON)) * 100


def accuracy_metrics(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return aggregates for `n_observations`, `mae`, `rmse`, `mape`, `smape`, `bias` and `bias_percentage`."""
    error = predicted - actual
    abs_error = F.abs(error)
    bias = F.avg(error)
    mean_actual = F.avg(F.when(predicted.isNotNull(), actual))
    return {
        "n_observations": F.count(error),
        "mae": F.avg(abs_error),
        "rmse": F.sqrt(F.avg(error * error)),
        "mape": F.avg(percentage_error(actual, predicted)),
        "smape": F.avg(abs_error / ((F.abs(actual) + F.abs(predicted)) / 2 + EPSILON))
        * 100,
        "bias": bias,
        "bias_percentage": F.try_divide(bias, mean_actual + EPSILON) * 100,
    }


def mean_absolute_scaled_error(mae: Column, naive_error: Column) -> Column:
    """Return MASE (Hyndman and Koehler, 2006). Values below 1 mean the forecast outperforms the naive baseline."""
    return mae / (naive_error.cast("double") + EPSILON)


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return the fraction of variance in the actuals explained by the forecast, or null if they are constant."""
    error = predicted - actual
    return 1 - F.try_divide(
        F.avg(error * error), F.var_pop(F.when(predicted.isNotNull(), actual))
    )
