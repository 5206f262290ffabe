"""Row-level data cleaning shared by profiles, features and models."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shelfcast.columns import SALES, Panel, require_columns
from shelfcast.functions.values import is_finite, nan_to_null


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return rows.withColumns(
        {name: nan_to_null(name) for name in _get_float_columns(rows)}
    )


def only_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return rows.withColumns(
        {
            name: F.when(is_finite(F.col(name)), F.col(name))
            for name in _get_float_columns(rows)
        }
    )


def drop_missing_target(rows: DataFrame, panel: Panel = SALES) -> DataFrame:
    """Drop rows whose target is null or NaN."""
    return rows.filter(F.col(panel.target).isNotNull() & ~F.isnan(panel.target))


def observations(rows: DataFrame, panel: Panel = SALES) -> DataFrame:
    """Select the key, time and target columns, and drop rows missing any of them. Duplicates are kept."""
    require_columns(rows, panel.columns)
    return rows.select(*panel.columns).dropna()


def get_max_timestamp(rows: DataFrame, panel: Panel = SALES) -> datetime.date | None:
    return rows.agg(F.max(panel.time)).first()[0]


def _get_float_columns(rows: DataFrame) -> list[str]:
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
