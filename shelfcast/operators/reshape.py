"""Reshape stock vectors, category levels and labels for aggregation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from shelfcast.columns import CATEGORY_LEVELS, STOCK_STATUS_COLUMN
from shelfcast.functions import stock
from shelfcast.functions.calendar import HOURS_PER_DAY


def with_slot_counts(df: DataFrame, allocate: bool = False) -> DataFrame:
    """Add `n_slots`, `n_out` and `n_in`, so rows can be weighted by slot count without exploding them.

    Each slot carries its row's full sale amount, so a sum over 24 slots is 24 times the amount sold.
    With `allocate`, the amount is divided evenly among the slots instead.
    """
    data_type = df.schema[STOCK_STATUS_COLUMN].dataType
    counts = stock.slot_counts(data_type)
    if isinstance(data_type, StringType):
        df = df.withColumn("_tidy_outs", stock.count_stockout_slots_fast())
        n_out = F.col("_tidy_outs")
        fast_counts = {
            "n_slots": F.when(n_out.isNotNull(), HOURS_PER_DAY),
            "n_out": n_out,
            "n_in": HOURS_PER_DAY - n_out,
        }
        counts = {
            name: F.coalesce(fast_counts[name], count) for name, count in counts.items()
        }
    counts_df = df.withColumns(counts).drop("_tidy_outs")
    return (
        counts_df.withColumn("sale_amount", F.try_divide("sale_amount", "n_slots"))
        if allocate
        else counts_df
    )


def explode_slots(df: DataFrame) -> DataFrame:
    """Explode the stock vector to one row per slot, replacing it with `hour_of_day`, `hour_flag` and `is_out`.

    A null or empty vector produces no rows, and a non-integer token produces a null flag.
    """
    data_type = df.schema[STOCK_STATUS_COLUMN].dataType
    exploded_df = df.select(
        "*",
        F.posexplode(stock.parse_stock_slots(data_type)).alias("hour_of_day", "_slot"),
    )
    slot = F.col("_slot")
    status_cols = {
        "hour_flag": slot.try_cast("int"),
        "is_out": slot.eqNullSafe(stock.slot_value(data_type, stock.OUT)),
    }
    return exploded_df.withColumns(status_cols).drop(STOCK_STATUS_COLUMN, "_slot")


def unpivot_categories(df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null category, with `category_level` (1 to 3) and `category_id`."""
    levels = F.posexplode(F.array(*CATEGORY_LEVELS)).alias(
        "category_level", "category_id"
    )
    return (
        df.select("*", levels)
        .filter(F.col("category_id").isNotNull())
        .withColumn("category_level", F.col("category_level") + 1)
        .drop(*CATEGORY_LEVELS)
    )


def unpivot_labels(
    df: DataFrame, labels: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Repeat each row once per label, with the label's key in `name_col` and its value in `value_col`.

    Grouping by the two new columns then aggregates along several dimensions in one pass.
    """
    entries = [
        F.struct(F.lit(key).alias(name_col), label.alias(value_col))
        for key, label in labels.items()
    ]
    return df.select("*", F.inline(F.array(*entries)))


def invert_stock_flags(df: DataFrame) -> DataFrame:
    """Swap 0 and 1 in the stock status, for feeds that mark a stockout with 1."""
    data_type = df.schema[STOCK_STATUS_COLUMN].dataType
    stockout, in_stock = (
        stock.slot_value(data_type, state) for state in (stock.OUT, stock.IN)
    )
    inverted = F.transform(
        stock.parse_stock_slots(data_type),
        lambda slot: F.when(slot == stockout, in_stock)
        .when(slot == in_stock, stockout)
        .otherwise(slot),
    )
    if isinstance(data_type, StringType):
        inverted = F.concat(F.lit("["), F.array_join(inverted, " "), F.lit("]"))
    elif not isinstance(data_type, ArrayType):
        inverted = inverted[0]
    return df.withColumn(STOCK_STATUS_COLUMN, inverted)
