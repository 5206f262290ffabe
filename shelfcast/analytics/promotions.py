"""Analysis of the effect of discounts on sales. Every function takes point-of-sale transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.analytics.views import category_grain
from shelfcast.functions.weighted import weighted_mean, weighted_sum
from shelfcast.operators.ordering import sort_descending
from shelfcast.operators.reshape import unpivot_categories, with_slot_counts


def discount_bands(postings: DataFrame) -> DataFrame:
    """Compute transaction count, mean sales and total sales per discount range, highest mean first.

    The top range is a catch-all: it also includes values between ranges (0.5, 10.5), negative discounts and nulls.
    """
    discount_pct = F.col("discount")
    band = (
        F.when(discount_pct == 0, "0%")
        .when(discount_pct.between(1, 10), "1–10%")
        .when(discount_pct.between(11, 20), "11–20%")
        .otherwise("21%+")
    )
    bands_df = postings.groupBy(band.alias("discount_range")).agg(
        F.count("*").alias("total_hours"),
        F.avg("sale_amount").alias("avg_sales"),
        F.sum("sale_amount").alias("total_sales"),
    )
    return sort_descending(bands_df, "avg_sales", ["discount_range"])


def category_lift(
    postings: DataFrame, more_rows_than: int = 100, by_level: bool = False
) -> DataFrame:
    """Compute lift (discounted minus full-price mean sales) for categories above the row threshold, highest first."""
    grain = category_grain(by_level)
    avg_promo_sales = F.avg(F.when(F.col("discount") > 0, F.col("sale_amount")))
    avg_regular_sales = F.avg(F.when(F.col("discount") == 0, F.col("sale_amount")))
    categories_df = (
        unpivot_categories(postings)
        .groupBy(*grain)
        .agg(
            avg_promo_sales.alias("avg_sales_with_discount"),
            avg_regular_sales.alias("avg_sales_without_discount"),
            (avg_promo_sales - avg_regular_sales).alias("promo_lift"),
            F.count("*").alias("rows"),
        )
    )
    return sort_descending(
        categories_df.filter(F.col("rows") > more_rows_than).drop("rows"),
        "promo_lift",
        grain,
    )


def during_stockout(postings: DataFrame, allocate: bool = False) -> DataFrame:
    """Aggregate stockout hours and the sales attributed to them by promotion status."""
    amount = F.col("sale_amount")
    stockout_slots = F.col("n_out")
    promo_status = F.when(F.col("discount") > 0, "Promotion").otherwise("No Promotion")
    return (
        with_slot_counts(postings, allocate)
        .groupBy(promo_status.alias("promo_status"))
        .agg(
            F.sum(stockout_slots).alias("stockout_hours"),
            weighted_mean(amount, stockout_slots).alias("avg_sales_during_stockout"),
            weighted_sum(amount, stockout_slots).alias("total_sales_during_stockout"),
        )
        .filter(F.col("stockout_hours") > 0)
    )
