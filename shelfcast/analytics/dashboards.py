"""Dashboard queries that read the published views rather than the raw transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.analytics.views import STOCKOUT_RISK_THRESHOLD, STORE_GRAIN
from shelfcast.operators.ordering import sort_descending, with_global_rank
from shelfcast.sources.scratch import checkpoint

# Weights of the three store health score components.
SALES_WEIGHT = 0.5
AVAILABILITY_WEIGHT = 0.3
STEADINESS_WEIGHT = 0.2


def weekend_promo_sales(hourly_view: DataFrame) -> DataFrame:
    """Sum sales in discounted weekend product-hours by city, highest first."""
    promo_df = hourly_view.filter(
        (F.col("is_weekend") == 1) & (F.col("discount_rate") > 0)
    )
    city_sales_df = promo_df.groupBy("city_id").agg(
        F.sum("hourly_sales").alias("weekend_promo_sales")
    )
    return sort_descending(city_sales_df, "weekend_promo_sales", ["city_id"])


def store_extremes(store_view: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` store view rows by sales (`top_sales`) and by stockout rate (`worst_stockout`)."""
    id_cols = [name for name in STORE_GRAIN if name in store_view.columns]

    def get_top_rows(ranking: str, metric_col: str) -> DataFrame:
        top_df = sort_descending(store_view, metric_col, id_cols).limit(limit)
        return top_df.withColumns(
            {"ranking": F.lit(ranking), "_measure": F.col(metric_col)}
        )

    combined_df = get_top_rows("top_sales", "total_sales").unionByName(
        get_top_rows("worst_stockout", "stockout_rate")
    )
    window = Window.partitionBy("ranking").orderBy(
        F.desc_nulls_first("_measure"), *map(F.asc_nulls_last, id_cols)
    )
    ranked_df = combined_df.select(
        "ranking", F.row_number().over(window).alias("place"), *store_view.columns
    )
    return ranked_df.orderBy("ranking", "place")


def high_sales_high_stockout(
    store_view: DataFrame, min_rate: float = STOCKOUT_RISK_THRESHOLD
) -> DataFrame:
    """Return store view rows with above-average sales and a stockout rate above `min_rate`, highest sales first."""
    id_cols = _get_store_id_columns(store_view)
    stores_df = checkpoint(store_view.select(*id_cols, "total_sales", "stockout_rate"))
    avg_sales = stores_df.agg(F.avg("total_sales")).scalar()
    at_risk_df = stores_df.filter(
        (F.col("total_sales") > avg_sales) & (F.col("stockout_rate") > min_rate)
    )
    return sort_descending(at_risk_df, "total_sales", id_cols)


def store_health(store_view: DataFrame) -> DataFrame:
    """Score each store view row from 0 to 1 on sales rank, availability and sales stability, highest first."""
    id_cols = _get_store_id_columns(store_view)
    metrics_df = store_view.select(
        *id_cols, "total_sales", "stockout_rate", "sales_volatility"
    )
    score = (
        SALES_WEIGHT / F.col("sales_rank")
        + AVAILABILITY_WEIGHT * (1 - F.col("stockout_rate"))
        + STEADINESS_WEIGHT / (1 + F.col("sales_volatility"))
    )
    scored_df = with_global_rank(
        metrics_df, "total_sales", "sales_rank", descending=True
    ).select(
        *id_cols,
        "sales_rank",
        "stockout_rate",
        "sales_volatility",
        score.alias("store_health_score"),
    )
    return sort_descending(scored_df, "store_health_score", id_cols)


def promo_categories_at_risk(
    category_view: DataFrame, min_rate: float = STOCKOUT_RISK_THRESHOLD
) -> DataFrame:
    """Return categories with positive promotional lift and a stockout rate above `min_rate`, highest lift first."""
    id_cols = [
        name
        for name in ("category_level", "category_id")
        if name in category_view.columns
    ]
    at_risk_df = category_view.filter(
        (F.col("promo_sales_lift") > 0) & (F.col("stockout_rate") > min_rate)
    )
    report_df = at_risk_df.select(
        *id_cols, "promo_sales_lift", "stockout_rate", "total_sales"
    )
    return sort_descending(report_df, "promo_sales_lift", id_cols)


def high_pressure_periods(rhythm_view: DataFrame) -> DataFrame:
    """Return periods with high demand and frequent stockouts, highest mean sales first."""
    period_cols = ["hour_of_day", "day_of_week", "month"]
    high_pressure_df = rhythm_view.filter(F.col("operational_mode") == "High Pressure")
    report_df = high_pressure_df.select(
        *period_cols, "avg_sales_per_hour", "stockout_rate", "operational_mode"
    )
    return sort_descending(report_df, "avg_sales_per_hour", period_cols)


def _get_store_id_columns(store_view: DataFrame) -> list[str]:
    return [
        name
        for name in ("store_id", "city_id", "management_group_id")
        if name in store_view.columns
    ]
