"""Rolling mean, standard deviation, maximum and exact median over the trailing rows of a series.

Spark recomputes a sliding frame's aggregate for every row, which for a weekly median costs far more than
the preceding shuffle. Instead, Spark partitions, sorts and numbers the rows, and NumPy computes the
statistics for each Arrow batch. A task holds only one batch and its lookback rows in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

STATISTICS = ("mean", "std", "max", "median")

# Process window frames in chunks of this many values so repeated passes stay in the CPU cache.
_VALUES_PER_CHUNK = 1 << 16

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_rolling_statistics(
    df: DataFrame,
    window: WindowSpec,
    column: str,
    widths: Sequence[int],
    statistics: Sequence[str] = STATISTICS,
    include_current: bool = True,
) -> DataFrame:
    """Add `<column>_rolling_<statistic>_<width>` over the last `width` rows of the window.

    The frame ends at the current row, or at the previous row if `include_current` is false. Missing
    values count toward the frame width but are excluded from the statistics. The sample standard
    deviation is 0 with fewer than two values; the other statistics are null with no values.
    """
    if not widths:
        return df
    if min(widths) < 1 or not set(statistics) <= set(STATISTICS):
        raise ValueError(f"Widths must be positive and statistics among {STATISTICS}")
    output_cols = [
        f"{column}_rolling_{statistic}_{width}"
        for width in widths
        for statistic in statistics
    ]
    schema = StructType(
        [*df.schema, *(StructField(name, DoubleType()) for name in output_cols)]
    )
    value = F.col(column) if include_current else F.lag(column).over(window)
    numbered_df = df.withColumns(
        {"_value": value.cast("double"), "_row": F.row_number().over(window)}
    )

    def append_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookback_values = np.full(max(widths), np.nan)
        last_row_number = 0
        for batch in batches:
            row_numbers = batch["_row"].to_numpy()
            if not np.all(
                (row_numbers == 1)
                | (np.diff(row_numbers, prepend=last_row_number) == 1)
            ):
                raise RuntimeError("Rows did not arrive in the order of their window")
            values = np.concatenate(
                [lookback_values, batch["_value"].to_numpy(zero_copy_only=False)]
            )
            stat_arrays = []
            for width in widths:
                batch_stats = _batch_statistics(
                    values[len(lookback_values) + 1 - width :],
                    row_numbers,
                    width,
                    statistics,
                )
                stat_arrays += [
                    pa.array(batch_stats[statistic], from_pandas=True)
                    for statistic in statistics
                ]
            base_batch = batch.drop_columns(["_value", "_row"])
            yield pa.RecordBatch.from_arrays(
                base_batch.columns + stat_arrays, base_batch.column_names + output_cols
            )
            lookback_values = values[-len(lookback_values) :]
            last_row_number = row_numbers[-1]

    return numbered_df.mapInArrow(append_statistics, schema)


def _batch_statistics(
    values: np.ndarray, row_numbers: np.ndarray, width: int, statistics: Sequence[str]
) -> dict[str, np.ndarray]:
    """Compute rolling statistics for one batch, in chunks.

    `values` starts `width - 1` rows before the batch; `row_numbers` restarts at 1 for each series.
    """
    chunk_size = max(_VALUES_PER_CHUNK // width, 1)
    chunk_stats = [
        _frame_statistics(
            values[start : start + chunk_size + width - 1],
            row_numbers[start : start + chunk_size],
            width,
            statistics,
        )
        for start in range(0, len(row_numbers), chunk_size)
    ]
    return {
        name: np.concatenate([chunk[name] for chunk in chunk_stats])
        for name in statistics
    }


def _frame_statistics(
    values: np.ndarray, row_numbers: np.ndarray, width: int, statistics: Sequence[str]
) -> dict[str, np.ndarray]:
    frames = sliding_window_view(values, width)
    valid_mask = (
        np.arange(width, 0, -1) <= row_numbers[:, None]
    ) & sliding_window_view(~np.isnan(values), width)
    count = valid_mask.sum(axis=1)

    def get_value_at_rank(rank: np.ndarray) -> np.ndarray:
        return np.where(
            count > 0, sorted_frames[np.arange(len(row_numbers)), rank], np.nan
        )

    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.where(valid_mask, frames, 0.0).sum(axis=1) / count
        if set(statistics) == {"mean"}:
            return {"mean": mean}
        sorted_frames = np.where(valid_mask, frames, np.inf)
        sorted_frames.sort(axis=1)
        deviations = np.where(valid_mask, frames - mean[:, None], 0.0)
        stddev = np.sqrt(np.einsum("ij,ij->i", deviations, deviations) / (count - 1))
        maximum = get_value_at_rank(count - 1)
        return {
            "mean": mean,
            "std": np.where(sorted_frames[:, 0] < maximum, stddev, 0.0),
            "max": maximum,
            "median": (
                get_value_at_rank((count - 1) // 2) + get_value_at_rank(count // 2)
            )
            / 2,
        }
