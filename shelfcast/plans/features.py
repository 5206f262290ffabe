"""Feature tables and preprocessed model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SALES
from shelfcast.models.preprocessing import Preprocessor, feature_columns
from shelfcast.operators.features import (
    build_full_features,
    leak_free_features,
    build_light_features,
)
from shelfcast.sources.outputs import resolve_output_dir
from shelfcast.sources.splits import read_hourly_splits
from shelfcast.sources.tables import read_table
from shelfcast.sources.versioned import VersionedTable


def full_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly training data with all 56 engineered features used in experiments."""
    return build_full_features(read_table(spark, data_dir, "hourly_train"))


def light_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly training data with a small feature set: cyclical calendar features and three lags."""
    return build_light_features(read_table(spark, data_dir, "hourly_train"))


def leak_free_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features for both hourly splits from past data only and write them to `<output_dir>/features`.

    Experiments read the table with `Splits.unstack(VersionedTable(...).read())` and the feature set `given`.
    """
    features_df = leak_free_features(read_hourly_splits(spark, data_dir))
    table = VersionedTable(
        spark,
        f"{resolve_output_dir(spark, 'leak-free', output_dir)}/features",
        features_df.schema,
    )
    table.replace(features_df)
    return table.read()


def standard_scaled_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fill_missing: bool = True,
    scaling: str | None = "standard",
) -> DataFrame:
    """Impute and standardise the hourly evaluation split using statistics from the training split only.

    The fitted statistics are saved as `<output_dir>/features.json`.
    """
    return _fit_and_preprocess(
        *read_hourly_splits(spark, data_dir), output_dir, fill_missing, scaling
    )


def robust_scaled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the daily training data by median and interquartile range, which are robust to outliers.

    The fitted statistics are saved as `<output_dir>/features.json`.
    """
    daily_df = read_table(spark, data_dir, "daily_train")
    return _fit_and_preprocess(daily_df, daily_df, output_dir, True, "robust")


def _fit_and_preprocess(
    train_df: DataFrame,
    df: DataFrame,
    output_dir: str | None,
    fill_missing: bool,
    scaling: str | None,
) -> DataFrame:
    """Fit on `train_df` and transform `df`. Features with no training values stay as nulls for a stable schema."""
    spark = train_df.sparkSession
    columns = feature_columns(train_df)
    preprocessor = Preprocessor.fit(train_df, columns, fill_missing, scaling)
    preprocessor.save(
        spark, f"{resolve_output_dir(spark, 'preprocessing', output_dir)}/features.json"
    )
    null_columns = {
        f"{name}_scaled": F.lit(None).cast("double")
        for name in columns
        if name not in preprocessor.names
    }
    scaled_df = preprocessor.transform(df.withColumns(null_columns))
    return scaled_df.select(*SALES.columns, *(f"{name}_scaled" for name in columns))
