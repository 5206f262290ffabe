"""Business views and analytical queries over point-of-sale transactions.

`data_dir` is either a directory containing `raw_sales_data` or `catalog:<name>` for a catalog table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.analytics import dashboards, promotions, sales, stockouts, views
from shelfcast.sources.tables import read_catalog_transactions, read_table

_CATALOG_PREFIX = "catalog:"


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    if data_dir.startswith(_CATALOG_PREFIX):
        return read_catalog_transactions(spark, data_dir.removeprefix(_CATALOG_PREFIX))
    return read_table(spark, data_dir, views.FACT_TABLE)


def _publish_view(spark: SparkSession, data_dir: str, view_name: str) -> DataFrame:
    return views.publish_view(spark, view_name, _read_transactions(spark, data_dir))


def hourly_business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of sales, stock and external factors per product, store and hour."""
    return _publish_view(spark, data_dir, "hourly_business_summary")


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store dashboard, with one row per city, store and management group."""
    return _publish_view(spark, data_dir, "store_performance")


def category_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of category sales, stockouts and sensitivity to discounts, rain and holidays."""
    return _publish_view(spark, data_dir, "category_intelligence")


def business_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of demand and stockouts by hour, weekday and month, for staffing and restocking."""
    return _publish_view(spark, data_dir, "business_rhythm")


def store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard at store grain, counting each sale once to match point-of-sale totals."""
    return views.store_performance(
        _read_transactions(spark, data_dir), grain=["store_id"], allocate=True
    )


def category_intelligence_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category view by hierarchy level, counting each sale once per level."""
    return views.category_intelligence(
        _read_transactions(spark, data_dir), by_level=True, allocate=True
    )


def business_rhythm_exact_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `business_rhythm` view with exact rates, so that partial stockouts register as a risk."""
    return views.business_rhythm(_read_transactions(spark, data_dir), exact_rates=True)


def weekend_promo_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per city during discounted weekend hours."""
    return dashboards.weekend_promo_sales(hourly_business_summary(spark, data_dir))


def store_dashboard_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five dashboard rows by sales and the top five by stockout rate."""
    return dashboards.store_extremes(store_performance(spark, data_dir))


def high_sales_high_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores with both high sales and a high stockout rate."""
    return dashboards.high_sales_high_stockout(store_performance(spark, data_dir))


def store_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a composite score of sales rank, availability and stability for each dashboard row."""
    return dashboards.store_health(store_performance(spark, data_dir))


def promo_categories_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories that respond to promotions but are at risk of stockouts."""
    return dashboards.promo_categories_at_risk(category_intelligence(spark, data_dir))


def high_pressure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours, weekdays and months with high demand and a 100% stockout rate."""
    return dashboards.high_pressure_periods(business_rhythm(spark, data_dir))


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of stores, cities, dates, products, categories and sales volume."""
    return sales.overview(_read_transactions(spark, data_dir))


def hourly_sales_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide average hourly sales and the frequency of zero-sales hours."""
    return sales.hourly_activity(_read_transactions(spark, data_dir))


def sales_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hours of the day and days of the week by total sales."""
    return sales.by_hour_and_weekday(_read_transactions(spark, data_dir))


def holiday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare chain-wide average hourly sales on holidays and non-holidays."""
    return sales.holiday_sales(_read_transactions(spark, data_dir))


def sales_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales with and without rain, discounts and campaigns."""
    return sales.by_condition(_read_transactions(spark, data_dir))


def store_sales_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stores by sales."""
    return sales.top_stores(_read_transactions(spark, data_dir))


def city_sales_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by average sales per store."""
    return sales.city_sales_per_store(_read_transactions(spark, data_dir))


def product_avg_sales_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regularly sold products by average transaction amount."""
    return sales.top_products(_read_transactions(spark, data_dir))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank category IDs by total sales, pooling all three hierarchy levels."""
    return sales.category_sales(_read_transactions(spark, data_dir))


def temperature_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per first-level category in freezing, cool, mild and warm weather."""
    return sales.by_temperature(_read_transactions(spark, data_dir))


def category_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and stockouts over the product hierarchy, for drill-down from the grand total."""
    return sales.hierarchy_rollup(_read_transactions(spark, data_dir))


def discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales across discount bands."""
    return promotions.discount_bands(_read_transactions(spark, data_dir))


def category_promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by sales lift when discounted."""
    return promotions.category_lift(_read_transactions(spark, data_dir))


def promo_during_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stockout hours that overlap a promotion and the sales in those hours."""
    return promotions.during_stockout(_read_transactions(spark, data_dir))


def sales_by_stock_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare in-stock and out-of-stock hours by frequency and sales."""
    return stockouts.by_stock_state(_read_transactions(spark, data_dir))


def stockout_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stockout rate by hour of day, for scheduling deliveries."""
    return stockouts.by_hour(_read_transactions(spark, data_dir))


def product_stockout_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the highest stockout rate."""
    return stockouts.worst_products(_read_transactions(spark, data_dir))


def store_stockout_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five stores with the highest stockout rate."""
    return stockouts.worst_stores(_read_transactions(spark, data_dir))


def high_potential_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-selling store-product pairs with frequent stockouts, which gain most from extra stock."""
    return stockouts.high_potential_pairs(_read_transactions(spark, data_dir))


def peak_hour_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the most stockout hours recorded on peak-hour transactions."""
    return stockouts.in_peak_hours(_read_transactions(spark, data_dir))


def stockout_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's sales uplift from eliminating stockouts."""
    return stockouts.store_uplift(_read_transactions(spark, data_dir))
