"""Build the four business views over POS transactions and register them as SQL temp views.

The store, category and rhythm views are defined over stock slots: a transaction is counted once per
slot in its stock vector, and contributes its full amount to each slot unless `allocate` is set. They are
computed with slot counts as weights to avoid exploding the transactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ID_COLUMNS, STOCK_STATUS_COLUMN
from shelfcast.functions.calendar import is_weekend, weekday_from_sunday
from shelfcast.functions.stock import has_slots
from shelfcast.functions.values import flag, alias_columns
from shelfcast.functions.weighted import (
    weighted_count,
    weighted_mean,
    weighted_stddev,
    weighted_sum,
)
from shelfcast.operators.reshape import (
    explode_slots,
    unpivot_categories,
    with_slot_counts,
)
from shelfcast.sources.tables import read_catalog_transactions

FACT_TABLE = "raw_sales_data"
STORE_GRAIN = ("city_id", "store_id", "management_group_id")
HOURLY_GRAIN = ("dt", "hour_of_day", *ID_COLUMNS)

# Business thresholds: the stockout rate that indicates risk, and the mean sale amount that indicates high demand.
STOCKOUT_RISK_THRESHOLD = 0.2
HIGH_DEMAND_THRESHOLD = 1000
EVENING_HOURS = (18, 23)


def hourly_business_summary(postings: DataFrame) -> DataFrame:
    """Aggregate sales, stock and external factors by product, store and hour."""
    return merge_hourly_summaries(
        postings.select(
            "dt",
            F.col("hours_sale").alias("hour_of_day"),
            *ID_COLUMNS,
            F.col("sale_amount").alias("hourly_sales"),
            F.lit(1).alias("transaction_count"),
            F.col("stock_hour6_22_cnt").alias("stock_hours_available"),
            F.col("discount").alias("discount_rate"),
            "holiday_flag",
            flag(F.col("precpt") > 0).alias("is_rainy"),
        )
    )


def merge_hourly_summaries(partial_summaries_df: DataFrame) -> DataFrame:
    """Merge partial hourly summaries that cover disjoint sets of transactions."""
    hourly_df = partial_summaries_df.groupBy(*HOURLY_GRAIN).agg(
        *(F.sum(name).alias(name) for name in ("hourly_sales", "transaction_count")),
        *(
            F.max(name).alias(name)
            for name in (
                "stock_hours_available",
                "discount_rate",
                "holiday_flag",
                "is_rainy",
            )
        ),
    )
    has_sales = F.col("hourly_sales") > 0
    is_stockout = F.col("stock_hours_available") == 0
    return hourly_df.select(
        "dt",
        "hour_of_day",
        weekday_from_sunday("dt").alias("day_of_week"),
        F.month("dt").alias("month"),
        flag(is_weekend("dt")).alias("is_weekend"),
        flag(F.col("hour_of_day").between(*EVENING_HOURS)).alias("is_evening"),
        *ID_COLUMNS,
        "hourly_sales",
        "transaction_count",
        "stock_hours_available",
        flag(is_stockout).alias("stockout_flag"),
        "discount_rate",
        "holiday_flag",
        "is_rainy",
        flag(has_sales).alias("has_sales"),
        flag(has_sales & is_stockout).alias("high_sales_stockout_risk"),
    )


def store_performance(
    postings: DataFrame, grain: Sequence[str] = STORE_GRAIN, allocate: bool = False
) -> DataFrame:
    """Compute store dashboard metrics: sales, activity, stockouts, discount effect and volatility.

    The default grain includes the management group, so a store has one row for each group it sells.
    """
    amount = F.col("sale_amount")
    slot_count = F.col("n_slots")
    hours_with_sales = weighted_count(amount > 0, slot_count)
    metrics = {
        "active_days": F.count_distinct(F.when(slot_count > 0, F.col("dt"))),
        "total_store_hours": F.sum(slot_count),
        "total_sales": weighted_sum(amount, slot_count),
        "avg_sales_per_hour": weighted_mean(amount, slot_count),
        "sales_activity_rate": F.try_divide(hours_with_sales, F.sum(slot_count)),
        "stockout_hours": F.sum("n_out"),
        "stockout_rate": stockout_rate(),
        "sales_during_stockout": _sum_stockout_sales(),
        "hours_with_sales": hours_with_sales,
        "avg_sales_with_discount": _mean_sales_where(F.col("discount") > 0),
        "avg_sales_without_discount": _mean_sales_where(F.col("discount") == 0),
        "sales_volatility": weighted_stddev(amount, slot_count),
    }
    metrics_df = (
        with_slot_counts(postings, allocate)
        .groupBy(*grain)
        .agg(*alias_columns(metrics))
    )
    return metrics_df.filter(F.col("total_store_hours") > 0)


def category_intelligence(
    postings: DataFrame, by_level: bool = False, allocate: bool = False
) -> DataFrame:
    """Compute store coverage, stockouts, and the effect of discounts, rain and holidays for each category.

    Equal IDs at different hierarchy levels are grouped together unless `by_level` is set.
    """
    amount = F.col("sale_amount")
    slot_count = F.col("n_slots")
    promo_mean = _mean_sales_where(F.col("discount") > 0)
    regular_mean = _mean_sales_where(F.col("discount") == 0)
    rainy_mean = _mean_sales_where(F.col("precpt") > 0)
    clear_mean = _mean_sales_where(F.col("precpt") == 0)
    metrics = {
        "total_category_hours": F.sum(slot_count),
        "total_sales": weighted_sum(amount, slot_count),
        "avg_sales_per_hour": weighted_mean(amount, slot_count),
        "sales_volatility": weighted_stddev(amount, slot_count),
        "stockout_hours": F.sum("n_out"),
        "stockout_rate": stockout_rate(),
        "lost_sales_due_to_stockout": _sum_stockout_sales(),
        "avg_sales_with_discount": promo_mean,
        "avg_sales_without_discount": regular_mean,
        "promo_sales_lift": promo_mean - regular_mean,
        "avg_sales_rainy": rainy_mean,
        "avg_sales_clear": clear_mean,
        "weather_sales_impact": rainy_mean - clear_mean,
        "avg_sales_holiday": _mean_sales_where(F.col("holiday_flag") == 1),
        "avg_sales_non_holiday": _mean_sales_where(F.col("holiday_flag") == 0),
    }
    grain = category_grain(by_level)
    valid_df = postings.filter(has_slots(postings.schema[STOCK_STATUS_COLUMN].dataType))
    metrics_df = (
        unpivot_categories(with_slot_counts(valid_df, allocate))
        .groupBy(*grain)
        .agg(*alias_columns(metrics))
    )
    # Count distinct stores separately; a single aggregation would shuffle every metric for every store.
    coverage_df = (
        unpivot_categories(valid_df)
        .groupBy(*grain)
        .agg(F.count_distinct("store_id").alias("stores_covered"))
    )
    return metrics_df.join(coverage_df, grain, "left").select(
        *grain, "stores_covered", *metrics
    )


def business_rhythm(
    postings: DataFrame, exact_rates: bool = False, allocate: bool = False
) -> DataFrame:
    """Compute sales load, stockouts and operational mode by slot hour, weekday and month.

    By default, `activity_rate` and `stockout_rate` are binary: 1 if every slot has sales or is out of stock,
    respectively, else 0. With `exact_rates` they are fractions, which flags many more periods as at risk.
    """
    mean_cols = {
        "sales": "sale_amount",
        "rain": "precpt",
        "temperature": "avg_temperature",
    }
    agg_exprs = {
        "hours": F.count("*"),
        "busy": F.count_if(F.col("sale_amount") > 0),
        "holidays": F.count_if(F.col("holiday_flag") == 1),
        "promotions": F.count_if(F.col("discount") > 0),
        **{name: F.sum(column) for name, column in mean_cols.items()},
        **{f"n_{name}": F.count(column) for name, column in mean_cols.items()},
    }
    date_parts = {
        "day_of_week": weekday_from_sunday("dt"),
        "month": F.month("dt"),
        "is_weekend": flag(is_weekend("dt")),
    }
    # Stock vectors have low cardinality, so pre-aggregate by vector before exploding.
    vectors_df = (
        with_slot_counts(postings, allocate)
        .groupBy(STOCK_STATUS_COLUMN, *alias_columns(date_parts))
        .agg(*alias_columns(agg_exprs))
    )
    periods_df = (
        explode_slots(vectors_df)
        .groupBy("hour_of_day", *date_parts)
        .agg(
            *(F.sum(name).alias(name) for name in agg_exprs),
            weighted_count(F.col("is_out"), F.col("hours")).alias("out"),
        )
    )

    def mean(name: str) -> Column:
        return F.try_divide(name, f"n_{name}")

    def per_hour(name: str) -> Column:
        return F.col(name) / F.col("hours")

    def rate(name: str) -> Column:
        return (
            per_hour(name)
            if exact_rates
            else (F.col(name) == F.col("hours")).cast("double")
        )

    return periods_df.select(
        "hour_of_day",
        *date_parts,
        F.col("hours").alias("total_hours"),
        F.col("sales").alias("total_sales"),
        mean("sales").alias("avg_sales_per_hour"),
        rate("busy").alias("activity_rate"),
        F.col("out").alias("stockout_hours"),
        rate("out").alias("stockout_rate"),
        per_hour("sales").alias("sales_load_index"),
        F.col("busy").alias("busy_hours"),
        mean("rain").alias("avg_precipitation"),
        mean("temperature").alias("avg_temperature"),
        per_hour("holidays").alias("holiday_frequency"),
        per_hour("promotions").alias("promo_frequency"),
        _operational_mode(mean("sales"), rate("out")).alias("operational_mode"),
    )


VIEWS = {
    "hourly_business_summary": hourly_business_summary,
    "store_performance": store_performance,
    "category_intelligence": category_intelligence,
    "business_rhythm": business_rhythm,
}


def publish_view(
    spark: SparkSession, name: str, postings: DataFrame | str = FACT_TABLE
) -> DataFrame:
    """Register and return one of `VIEWS`, built from a transactions DataFrame or a catalog table name.

    The view can be queried as `<name>` in this session, and from other sessions in the application as
    `global_temp.<name>`.
    """
    view_df = VIEWS[name](
        read_catalog_transactions(spark, postings)
        if isinstance(postings, str)
        else postings
    )
    view_df.createOrReplaceTempView(name)
    view_df.createOrReplaceGlobalTempView(name)
    return spark.table(name)


def publish_views(spark: SparkSession, fact_table: str = FACT_TABLE) -> None:
    for name in VIEWS:
        publish_view(spark, name, fact_table)


def category_grain(by_level: bool) -> list[str]:
    return ["category_level", "category_id"] if by_level else ["category_id"]


def stockout_rate() -> Column:
    """Return the fraction (0 to 1) of a group's slots that are out of stock, or null if it has no slots."""
    return F.try_divide(F.sum("n_out"), F.sum("n_slots"))


def _mean_sales_where(condition: Column) -> Column:
    return weighted_mean(F.when(condition, F.col("sale_amount")), F.col("n_slots"))


def _sum_stockout_sales() -> Column:
    """Sum sales over stockout slots.

    Other slots contribute 0, so the sum is null only if every slot is a stockout with a null amount.
    """
    n_out = F.col("n_out")
    return F.coalesce(
        weighted_sum(F.col("sale_amount"), n_out),
        F.when(F.sum("n_slots") > F.sum(n_out), 0.0),
    )


def _operational_mode(mean_sales: Column, rate: Column) -> Column:
    is_high_demand = mean_sales > HIGH_DEMAND_THRESHOLD
    is_at_risk = rate > STOCKOUT_RISK_THRESHOLD
    return (
        F.when(is_high_demand & is_at_risk, "High Pressure")
        .when(is_high_demand, "High Demand")
        .when(is_at_risk, "Inventory Risk")
        .otherwise("Normal")
    )
