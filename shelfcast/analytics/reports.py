"""Build the full business report: materialize every view and query over a catalog table, with control totals."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfcast.analytics import dashboards, promotions, sales, stockouts, views
from shelfcast.session import run_concurrently
from shelfcast.sources.tables import read_catalog_transactions
from shelfcast.sources.versioned import VersionedTable

ReportQuery = Callable[[DataFrame], DataFrame]

# Queries that run directly on the transactions.
REPORT_QUERIES: dict[str, ReportQuery] = {
    "sales_overview": sales.overview,
    "hourly_sales_activity": sales.hourly_activity,
    "sales_by_hour_and_weekday": sales.by_hour_and_weekday,
    "holiday_sales": sales.holiday_sales,
    "sales_by_condition": sales.by_condition,
    "store_sales_top": sales.top_stores,
    "city_sales_per_store": sales.city_sales_per_store,
    "category_sales": sales.category_sales,
    "product_avg_sales_top": sales.top_products,
    "temperature_category_sales": sales.by_temperature,
    "sales_by_stock_state": stockouts.by_stock_state,
    "product_stockout_top": stockouts.worst_products,
    "stockout_by_hour": stockouts.by_hour,
    "store_stockout_top": stockouts.worst_stores,
    "high_potential_pairs": stockouts.high_potential_pairs,
    "peak_hour_stockouts": stockouts.in_peak_hours,
    "stockout_uplift": stockouts.store_uplift,
    "discount_bands": promotions.discount_bands,
    "category_promo_lift": promotions.category_lift,
    "promo_during_stockout": promotions.during_stockout,
}

# Queries that run on the materialized copy of a view.
DASHBOARDS: dict[str, tuple[ReportQuery, str]] = {
    "weekend_promo_sales": (dashboards.weekend_promo_sales, "hourly_business_summary"),
    "store_dashboard_extremes": (dashboards.store_extremes, "store_performance"),
    "high_sales_high_stockout": (
        dashboards.high_sales_high_stockout,
        "store_performance",
    ),
    "store_health_score": (dashboards.store_health, "store_performance"),
    "promo_categories_at_risk": (
        dashboards.promo_categories_at_risk,
        "category_intelligence",
    ),
    "high_pressure_periods": (dashboards.high_pressure_periods, "business_rhythm"),
}


def write_business_report(
    spark: SparkSession, fact_table: str, output_dir: str, max_workers: int = 4
) -> DataFrame:
    """Publish the four views over a catalog table, and write each view and query result to `<output_dir>/<report>`.

    A rerun overwrites the output tables. The fact table is never modified. Returns `compute_control_totals`
    for every output table, so that a scheduler can compare consecutive nightly runs.
    """
    transactions_df = read_catalog_transactions(spark, fact_table)
    if fact_table.lower() in views.VIEWS:
        raise ValueError(
            f"The view {fact_table} would hide the fact table; name the table with its database"
        )
    views.publish_views(spark, fact_table)

    def write_report(
        name: str, query: ReportQuery, source_df: DataFrame
    ) -> tuple[str, DataFrame]:
        result_df = query(source_df)
        table = VersionedTable(spark, f"{output_dir}/{name}", result_df.schema)
        table.replace(result_df)
        return name, table.read()

    tasks = [
        partial(write_report, name, query, transactions_df)
        for name, query in (views.VIEWS | REPORT_QUERIES).items()
    ]
    outputs = dict(run_concurrently(spark, tasks, max_workers))
    tasks = [
        partial(write_report, name, query, outputs[view])
        for name, (query, view) in DASHBOARDS.items()
    ]
    outputs.update(run_concurrently(spark, tasks, max_workers))
    return reduce(
        DataFrame.union,
        (compute_control_totals(name, df) for name, df in outputs.items()),
    )


def compute_control_totals(report_name: str, df: DataFrame) -> DataFrame:
    """Return each column's row count (`n_rows`), non-null count (`n_values`) and, if numeric, `abs_total`."""
    column_totals = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count(field.name).alias("n_values"),
            F.sum(F.abs(value.cast("double"))).alias("abs_total"),
        )
        for field in df.schema
        for value in [
            (
                F.col(field.name)
                if isinstance(field.dataType, NumericType)
                else F.lit(None)
            )
        ]
    ]
    return df.agg(F.array(*column_totals).alias("columns")).select(
        F.lit(report_name).alias("report"), F.inline("columns")
    )
