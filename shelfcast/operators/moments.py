"""Means and covariances of many columns in one pass, with a matrix product for each Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def compute_means_and_covariances(
    vectors_df: DataFrame, centers: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and population covariance matrix of a single array column of finite doubles.

    Requires at least one row. Features are shifted by `centers`, a typical value for each, to avoid
    precision loss when means are large. Each task emits only one partial sum per pair of features.
    """
    origin = np.array(centers, float)
    size = len(centers) + 1

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((size, size))
        for batch in batches:
            shifted = np.ones((batch.num_rows, size))
            np.subtract(
                batch.column(0).flatten().to_numpy().reshape(-1, size - 1),
                origin,
                out=shifted[:, :-1],
            )
            gram_matrix += shifted.T @ shifted
        yield pa.record_batch(
            {"cell": np.arange(gram_matrix.size), "total": gram_matrix.ravel()}
        )

    cell_totals = (
        vectors_df.mapInArrow(sum_products, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    sums = cell_totals.sort_by("cell").column(1).to_numpy().reshape(size, size)
    mean_offsets = sums[-1, :-1] / sums[-1, -1]
    return origin + mean_offsets, sums[:-1, :-1] / sums[-1, -1] - np.outer(
        mean_offsets, mean_offsets
    )
