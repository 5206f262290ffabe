"""Sales analysis by time, location and category. All public functions take point-of-sale (POS) transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.analytics.views import category_grain
from shelfcast.columns import PRODUCT_HIERARCHY
from shelfcast.functions.calendar import weekday_from_sunday
from shelfcast.functions.values import alias_columns
from shelfcast.operators.ordering import sort_descending
from shelfcast.operators.reshape import (
    unpivot_labels,
    unpivot_categories,
    with_slot_counts,
)


def overview(postings: DataFrame) -> DataFrame:
    """Return one row with distinct store, city, product and category counts, the date range and total sales."""
    category_count = (
        unpivot_categories(postings).agg(F.count_distinct("category_id")).scalar()
    )
    totals_df = postings.agg(
        F.count_distinct("store_id").alias("total_stores"),
        F.count_distinct("city_id").alias("total_cities"),
        F.min("dt").alias("start_date"),
        F.max("dt").alias("end_date"),
        F.count_distinct("product_id").alias("total_products"),
        F.sum("sale_amount").alias("total_sales_volume"),
    )
    *coverage_cols, volume_col = totals_df.columns
    return totals_df.select(
        *coverage_cols, category_count.alias("total_categories"), volume_col
    )


def hourly_activity(postings: DataFrame) -> DataFrame:
    """Return one row with mean chain-wide hourly sales and the counts of hours with zero and positive sales."""
    total_sales = F.col("total_sales")
    return _aggregate_sales(postings, "dt", "hours_sale").agg(
        F.avg(total_sales).alias("avg_sales_per_hour"),
        F.count_if(total_sales == 0).alias("zero_sales_hours"),
        F.count_if(total_sales > 0).alias("non_zero_sales_hours"),
    )


def by_hour_and_weekday(postings: DataFrame) -> DataFrame:
    """Return total sales by hour of day and by weekday (Sunday = 0), descending within each dimension."""
    sales_df = _aggregate_sales(
        postings,
        F.col("hours_sale").alias("hour"),
        weekday_from_sunday("dt").alias("weekday"),
    )
    dimensions = {"hour_of_day": F.col("hour"), "day_of_week": F.col("weekday")}
    return (
        unpivot_labels(sales_df, dimensions, "dimension", "bucket")
        .groupBy("dimension", "bucket")
        .agg(F.sum("total_sales").alias("total_sales"))
        .orderBy(
            "dimension", F.desc_nulls_first("total_sales"), F.asc_nulls_last("bucket")
        )
    )


def holiday_sales(postings: DataFrame) -> DataFrame:
    """Return mean chain-wide hourly sales for each value of the holiday flag."""
    hourly_df = _aggregate_sales(postings, "dt", "hours_sale", "holiday_flag")
    return hourly_df.groupBy("holiday_flag").agg(
        F.avg("total_sales").alias("avg_hourly_sales")
    )


def by_condition(postings: DataFrame) -> DataFrame:
    """Return transaction counts, mean sales and total sales by weather, by price type and by campaign flag."""
    factors = {
        "weather": F.when(F.col("precpt") > 0, "Rainy").otherwise("Clear"),
        "price": F.when(F.col("discount") > 0, "Discounted").otherwise("Regular Price"),
        "activity": F.col("activity_flag"),
    }
    totals_df = postings.groupBy(*alias_columns(factors)).agg(
        F.count("*").alias("rows"),
        F.count("sale_amount").alias("amounts"),
        F.sum("sale_amount").alias("sales"),
    )
    unpivoted_df = unpivot_labels(
        totals_df,
        {name: F.col(name).cast("string") for name in factors},
        "factor",
        "label",
    )
    return unpivoted_df.groupBy("factor", "label").agg(
        F.sum("rows").alias("total_hours"),
        F.try_divide(F.sum("sales"), F.sum("amounts")).alias("avg_sales"),
        F.sum("sales").alias("total_sales"),
    )


def top_stores(postings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top stores by total sales. A store that changed city is ranked separately for each city."""
    group_keys = ["store_id", "city_id"]
    return sort_descending(
        _aggregate_sales(postings, *group_keys), "total_sales", group_keys
    ).limit(limit)


def city_sales_per_store(postings: DataFrame) -> DataFrame:
    """Return mean total sales per store for each city, in descending order."""
    store_sales_df = _aggregate_sales(postings, "city_id", "store_id")
    city_sales_df = store_sales_df.groupBy("city_id").agg(
        F.avg("total_sales").alias("avg_sales_per_store")
    )
    return sort_descending(city_sales_df, "avg_sales_per_store", ["city_id"])


def top_products(
    postings: DataFrame, limit: int = 10, more_rows_than: int = 50
) -> DataFrame:
    """Return the top products by mean sale amount, among those with more than `more_rows_than` transactions."""
    product_sales_df = postings.groupBy("product_id").agg(
        F.avg("sale_amount").alias("avg_hourly_sales"), F.count("*").alias("rows")
    )
    eligible_df = product_sales_df.filter(F.col("rows") > more_rows_than).drop("rows")
    return sort_descending(eligible_df, "avg_hourly_sales", ["product_id"]).limit(limit)


def category_sales(postings: DataFrame, by_level: bool = False) -> DataFrame:
    """Return total sales per category, descending. Equal IDs are grouped across levels unless `by_level` is set."""
    grain = category_grain(by_level)
    return sort_descending(
        _aggregate_sales(unpivot_categories(postings), *grain), "total_sales", grain
    )


def by_temperature(postings: DataFrame) -> DataFrame:
    """Return mean sales by first-level category and temperature bucket.

    The highest bucket is the fallback for unmatched values, including 10.5 °C and null temperatures.
    """
    temperature = F.col("avg_temperature")
    temperature_bucket = (
        F.when(temperature < 0, "Below 0°C")
        .when(temperature.between(0, 10), "0–10°C")
        .when(temperature.between(11, 20), "11–20°C")
        .otherwise("21°C+")
    )
    return (
        postings.filter(F.col("first_category_id").isNotNull())
        .groupBy(
            F.col("first_category_id").alias("category_id"),
            temperature_bucket.alias("temp_range"),
        )
        .agg(F.avg("sale_amount").alias("avg_sales"))
        .orderBy("category_id", "temp_range")
    )


def hierarchy_rollup(postings: DataFrame) -> DataFrame:
    """Roll up sales and stockouts to the chain total (`depth` 0) and each product hierarchy node (1 to 4).

    Each sale is counted once per depth and allocated evenly across its transaction's stock slots.
    """
    amount = F.col("sale_amount")
    stockout_slots = F.col("n_out")
    additive_metrics = {
        "n_rows": F.count("*"),
        "total_sales": F.sum(amount),
        "total_hours": F.sum("n_slots"),
        "stockout_hours": F.sum(stockout_slots),
        "sales_during_stockout": F.sum(
            F.when(stockout_slots > 0, amount * stockout_slots / F.col("n_slots"))
        ),
    }
    leaf_totals_df = (
        with_slot_counts(postings)
        .groupBy(*PRODUCT_HIERARCHY)
        .agg(*alias_columns(additive_metrics))
    )
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in additive_metrics
    ]
    n_levels = len(PRODUCT_HIERARCHY)
    grouping_sets = [PRODUCT_HIERARCHY[:depth] for depth in range(1, n_levels + 1)]
    depth = (n_levels - F.bit_count(F.grouping_id())).alias("depth")
    subtotals_df = leaf_totals_df.groupingSets(grouping_sets, *PRODUCT_HIERARCHY).agg(
        depth, *sum_exprs
    )
    grand_total_df = leaf_totals_df.agg(F.lit(0).alias("depth"), *sum_exprs)
    return subtotals_df.unionByName(grand_total_df, allowMissingColumns=True).select(
        "depth",
        *PRODUCT_HIERARCHY,
        "n_rows",
        "total_sales",
        "total_hours",
        "stockout_hours",
        F.try_divide("stockout_hours", "total_hours").alias("stockout_rate"),
        "sales_during_stockout",
    )


def _aggregate_sales(df: DataFrame, *grain: Column | str) -> DataFrame:
    return df.groupBy(*grain).agg(F.sum("sale_amount").alias("total_sales"))
