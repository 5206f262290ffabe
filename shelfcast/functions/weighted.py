"""Frequency-weighted aggregates, where each row represents `weight` identical rows.

Results match `sum`, `avg` and `stddev_samp` over the repeated rows. This avoids exploding stock
slots into separate rows, and avoids a second scan when computing statistics over groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_count(condition: Column, weight: Column) -> Column:
    return F.sum(F.when(condition, weight).otherwise(0))


def weighted_sum(value: Column, weight: Column) -> Column:
    return F.sum(F.when(weight > 0, value * weight))


def weighted_mean(value: Column, weight: Column) -> Column:
    return F.try_divide(
        weighted_sum(value, weight), weighted_count(value.isNotNull(), weight)
    )


def weighted_stddev(
    value: Column, weight: Column, variance_within: Column | None = None
) -> Column:
    """Return the weighted sample standard deviation, or null for fewer than two observations.

    For pre-aggregated rows, pass the group's mean as `value`, its size as `weight` and its
    population variance as `variance_within`.
    """
    included = F.when(weight > 0, value)
    # sum(w (y - m)^2) = n (cov(wy, y) - m cov(w, y)). Unlike a raw sum of squares, the covariances are numerically
    # stable when the mean is much larger than the spread, and are exactly 0 when all values are equal.
    mean = weighted_mean(value, weight)
    sum_sq_dev = F.count(included) * (
        F.covar_pop(weight * included, included) - mean * F.covar_pop(weight, included)
    )
    if variance_within is not None:
        sum_sq_dev = sum_sq_dev + weighted_sum(variance_within, weight)
    n = weighted_count(value.isNotNull(), weight)
    return F.when(n > 1, F.sqrt(F.greatest(sum_sq_dev, F.lit(0.0)) / (n - 1)))
