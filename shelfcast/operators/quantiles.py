"""Exact quantiles of many columns at once, using iterative histogram refinement instead of sorting.

Spark's `percentile` gathers every distinct value in one task. Here an initial scan counts the values
in narrow logarithmic bins. The bin containing a target rank is then split evenly and counted again,
until the rank falls on a bin's minimum or maximum. Only bin statistics are shuffled and collected,
and since each refinement resolves 12 more bits of a double, a few scans always suffice.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import array_literal, double_sql, quoted

_BINS_PER_DOUBLING = 64
_REFINEMENT_BINS = 4096
# Exceeds the absolute base-2 logarithm of any positive finite double.
_EXPONENT_RANGE = 1100
# Above this many columns, exploding to one row per value costs far more than processing batches in NumPy.
_MAX_STACKED_COLUMNS = 16
_BATCHES_PER_CHUNK = 2

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Histogram:
    """Statistics for the non-empty bins of one column, in ascending order."""

    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @property
    def count(self) -> int:
        return int(self.counts.sum())

    @property
    def is_constant(self) -> bool:
        return bool(self.lows[0] == self.highs[-1])

    @property
    def mean(self) -> float:
        return float(np.average(self.means, weights=self.counts))

    @property
    def variance(self) -> float:
        """Population variance."""
        return float(
            np.average(
                self.variances + (self.means - self.mean) ** 2, weights=self.counts
            )
        )

    def narrow(self, rank: int) -> tuple[float, float, int]:
        """Return inclusive bounds on the value at `rank`, and its rank within those bounds."""
        cumulative_counts = np.cumsum(self.counts)
        index = int(np.searchsorted(cumulative_counts, rank, side="right"))
        low = float(self.lows[index])
        high = float(self.highs[index])
        rank_in_bin = rank - int(cumulative_counts[index] - self.counts[index])
        if rank_in_bin == 0:
            return low, low, 0
        if rank == cumulative_counts[index] - 1:
            return high, high, 0
        return low, high, rank_in_bin


def compute_histograms(df: DataFrame) -> dict[str, Histogram]:
    """Compute each column's initial histogram. Columns must be doubles, with missing values as null, not NaN."""
    if len(df.columns) > _MAX_STACKED_COLUMNS:
        return dict(zip(df.columns, _count_bins_by_batch(df)))
    value = F.col("value")
    magnitude = F.least(F.log2(F.abs(value)), F.lit(_EXPONENT_RANGE)) + _EXPONENT_RANGE
    bin_expr = F.when(value == 0, 0).otherwise(
        F.floor(F.signum(value) * magnitude * _BINS_PER_DOUBLING)
    )
    return dict(
        zip(
            df.columns, _count_bins(df, [quoted(name) for name in df.columns], bin_expr)
        )
    )


def find_values_at_ranks(
    df: DataFrame,
    histograms: Mapping[str, Histogram],
    ranks: Mapping[str, Iterable[int]],
) -> dict[str, dict[int, float]]:
    """Return each column's values at the given zero-based ranks in ascending sort order."""
    bounds = {
        (name, rank): histograms[name].narrow(rank)
        for name in ranks
        for rank in ranks[name]
    }
    while ranges := sorted(
        {
            (name, low, high)
            for (name, _), (low, high, _) in bounds.items()
            if low < high
        }
    ):
        refined_histograms = dict(zip(ranges, _refine_ranges(df, ranges)))
        for (name, rank), (low, high, rank_in_bin) in bounds.items():
            if low < high:
                bounds[name, rank] = refined_histograms[name, low, high].narrow(
                    rank_in_bin
                )
    result = defaultdict(dict)
    for (name, rank), (value, _, _) in bounds.items():
        result[name][rank] = value
    return result


def get_bounding_ranks(probability: float, count: int) -> tuple[int, int]:
    """Return the lower and upper ranks that bound a quantile of `count` values."""
    position = probability * (count - 1)
    return math.floor(position), math.ceil(position)


def interpolate_quantile(
    probability: float, count: int, value_at: Callable[[int], float]
) -> float:
    """Compute a quantile of `count` sorted values by linear interpolation between its bounding ranks."""
    lower_rank, upper_rank = get_bounding_ranks(probability, count)
    low = value_at(lower_rank)
    high = value_at(upper_rank)
    if low == high:
        return low
    fraction = probability * (count - 1) - lower_rank
    return low * (1 - fraction) + high * fraction


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Return interpolated quantiles of a column, ignoring null and NaN; each is None if no values remain."""
    values_df = df.selectExpr(f"nanvl(double({quoted(column)}), NULL) AS x")
    histograms = compute_histograms(values_df)
    count = histograms["x"].count
    if count == 0:
        return [None] * len(probabilities)
    target_ranks = {
        rank
        for probability in probabilities
        for rank in get_bounding_ranks(probability, count)
    }
    values_by_rank = find_values_at_ranks(values_df, histograms, {"x": target_ranks})[
        "x"
    ]
    return [
        interpolate_quantile(probability, count, values_by_rank.__getitem__)
        for probability in probabilities
    ]


def exact_median(df: DataFrame, column: str) -> float | None:
    return exact_quantiles(df, column, [0.5])[0]


def _refine_ranges(
    df: DataFrame, ranges: Sequence[tuple[str, float, float]]
) -> list[Histogram]:
    value_exprs = [
        f"IF({quoted(name)} >= {double_sql(low)} AND {quoted(name)} <= {double_sql(high)}, {quoted(name)}, NULL)"
        for name, low, high in ranges
    ]
    start = array_literal((low for _, low, _ in ranges), "double")[F.col("index")]
    width = array_literal((high - low for _, low, high in ranges), "double")[
        F.col("index")
    ]
    return _count_bins(
        df, value_exprs, F.floor((F.col("value") - start) / width * _REFINEMENT_BINS)
    )


def _count_bins(
    df: DataFrame, value_exprs: Sequence[str], bin_expr: Column
) -> list[Histogram]:
    """Compute one histogram per SQL expression in `value_exprs`. `bin_expr` must be non-decreasing in `value`."""
    stacked_df = df.selectExpr(
        f"posexplode(array({', '.join(value_exprs)})) AS (index, value)"
    )
    statistics = {
        "counts": F.count,
        "lows": F.min,
        "highs": F.max,
        "means": F.avg,
        "variances": F.var_pop,
    }
    bins_df = (
        stacked_df.filter(F.col("value").isNotNull())
        .groupBy("index", bin_expr.alias("bin"))
        .agg(
            *(aggregate("value").alias(name) for name, aggregate in statistics.items())
        )
    )
    return _collect_bins(bins_df, len(value_exprs))


def _count_bins_by_batch(df: DataFrame) -> list[Histogram]:
    """Compute the initial histograms of a wide table by merging per-partition bin statistics."""
    schema = "index bigint, bin double, counts bigint, lows double, highs double, means double, variances double"
    partial_bins_df = df.select(
        F.array(*map(quoted, df.columns)).alias("x")
    ).mapInArrow(_count_partition_bins, schema)
    bin_window = Window.partitionBy("index", "bin")
    mean = F.sum(F.col("counts") * F.col("means")).over(bin_window) / F.sum(
        "counts"
    ).over(bin_window)
    grouped_bins = partial_bins_df.withColumn("mean", mean).groupBy("index", "bin")
    merged_df = grouped_bins.agg(
        F.sum("counts").alias("counts"),
        F.min("lows").alias("lows"),
        F.max("highs").alias("highs"),
        F.min("mean").alias("means"),
        F.expr("sum(counts * (variances + pow(means - mean, 2))) / sum(counts)").alias(
            "variances"
        ),
    )
    return _collect_bins(merged_df, len(df.columns))


def _count_partition_bins(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bins_by_column = defaultdict(lambda: np.empty((6, 0)))
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        rows = pa.concat_arrays([batch.column(0) for batch in chunk])
        for index, column in enumerate(
            rows.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(rows), -1)
            .T.copy()
        ):
            value, count = np.unique(column[~np.isnan(column)], return_counts=True)
            magnitude = (
                np.log2(np.where(value == 0, 1.0, np.abs(value))).clip(
                    max=_EXPONENT_RANGE
                )
                + _EXPONENT_RANGE
            )
            bin_ids = np.floor(np.sign(value) * magnitude * _BINS_PER_DOUBLING)
            chunk_bins = _merge_bins(
                np.array([bin_ids, count, value, value, value, np.zeros(len(value))])
            )
            combined_bins = np.concatenate([bins_by_column[index], chunk_bins], axis=1)
            bins_by_column[index] = _merge_bins(
                combined_bins.take(np.argsort(combined_bins[0], kind="stable"), axis=1)
            )
    names = ["index", "bin", "counts", "lows", "highs", "means", "variances"]
    for index, (bins, counts, *other_stats) in bins_by_column.items():
        yield pa.record_batch(
            [np.full(len(bins), index), bins, counts.astype(np.int64), *other_stats],
            names=names,
        )


def _merge_bins(partial_bins: np.ndarray) -> np.ndarray:
    """Merge partial aggregates sorted by bin. Each array column holds bin, count, low, high, mean and variance."""
    bins, counts, lows, highs, means, variances = partial_bins
    starts = np.flatnonzero(np.diff(bins, prepend=-np.inf))
    count = np.add.reduceat(counts, starts)
    low = np.minimum.reduceat(lows, starts)
    high = np.maximum.reduceat(highs, starts)
    mean = np.add.reduceat(counts * means, starts) / count
    mean_offsets = means - np.repeat(mean, np.diff(starts, append=len(bins)))
    variance = np.add.reduceat(counts * (variances + mean_offsets**2), starts) / count
    return np.array([bins[starts], count, low, high, mean, variance])


def _collect_bins(bins_df: DataFrame, n_columns: int) -> list[Histogram]:
    bins = bins_df.toArrow().sort_by([("index", "ascending"), ("bin", "ascending")])
    column_offsets = np.searchsorted(bins["index"].to_numpy(), np.arange(n_columns + 1))
    arrays = {field.name: bins[field.name].to_numpy() for field in fields(Histogram)}
    return [
        Histogram(**{name: array[start:end] for name, array in arrays.items()})
        for start, end in zip(column_offsets, column_offsets[1:])
    ]
