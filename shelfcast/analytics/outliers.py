"""Detect missing targets and z-score outliers, per series and hour of day, in hourly training data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SALES, Panel, require_columns
from shelfcast.functions.values import is_finite
from shelfcast.operators.copies import count_duplicates
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import materialize
from shelfcast.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

SCREENING_COLUMNS = ("n_copies", "z_score", "verdict")

# Z-scores in small groups often fall exactly on the threshold; floating-point error must not make them outliers.
_ROUNDING_TOLERANCE = 1e-9


def screen_outliers(
    hourly_df: DataFrame, threshold: float = 3.0, panel: Panel = SALES
) -> DataFrame:
    """Deduplicate rows and add `n_copies`, `z_score`, and a `verdict` of `kept`, `outlier` or `missing`.

    Each finite target value is scored against all finite values for the same series and hour of day, including
    itself and counting duplicate rows once. The z-score is null if those values are all equal.
    """
    require_columns(hourly_df, panel.columns)
    group_cols = [*panel.keys, "_hour"]
    target = F.when(is_finite(F.col(panel.target)), F.col(panel.target))
    distinct_df = materialize(count_duplicates(hourly_df), "distinct-hours").withColumn(
        "_hour", F.hour(panel.time)
    )
    stats_df = distinct_df.groupBy(*group_cols).agg(
        F.avg(target).alias("_mean"),
        F.when(F.min(target) < F.max(target), F.stddev_samp(target)).alias(
            "_deviation"
        ),
    )
    z_score = F.try_divide(target - F.col("_mean"), "_deviation")
    verdict = F.when(target.isNull(), "missing").when(
        F.abs(z_score) > threshold + _ROUNDING_TOLERANCE, "outlier"
    )
    return join_lookup(distinct_df, stats_df, group_cols).select(
        *hourly_df.columns,
        F.col("_copies").alias("n_copies"),
        z_score.alias("z_score"),
        verdict.otherwise("kept").alias("verdict"),
    )


def quarantine_outliers(
    hourly_df: DataFrame, output_dir: str, threshold: float = 3.0, panel: Panel = SALES
) -> DataFrame:
    """Screen for outliers, overwrite the `kept` and `quarantine` tables in `output_dir`, and return all screened rows.

    The `kept` table has the input's columns, so its logged path can be used as an experiment's training split.
    """
    spark = hourly_df.sparkSession
    screened_df = materialize(screen_outliers(hourly_df, threshold, panel), "screened")
    is_valid = F.col("verdict") == "kept"
    valid_path = VersionedTable(spark, f"{output_dir}/kept").replace(
        screened_df.filter(is_valid).select(*hourly_df.columns)
    )
    quarantine_path = VersionedTable(spark, f"{output_dir}/quarantine").replace(
        screened_df.filter(~is_valid)
    )
    log.info(
        "Kept rows are at %s, and quarantined ones at %s", valid_path, quarantine_path
    )
    return screened_df
