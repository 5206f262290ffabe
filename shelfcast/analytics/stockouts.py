"""Stockout rates, stockout episodes and lost sales estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.analytics.views import STOCKOUT_RISK_THRESHOLD, stockout_rate
from shelfcast.columns import SALES, STOCK_STATUS_COLUMN, Panel
from shelfcast.functions import stock
from shelfcast.functions.calendar import add_hours
from shelfcast.functions.values import flag, nan_to_null, quoted
from shelfcast.functions.weighted import weighted_count, weighted_mean, weighted_sum
from shelfcast.operators.cleaning import drop_missing_target
from shelfcast.operators.lookup import join_lookup
from shelfcast.operators.ordering import sort_descending
from shelfcast.operators.reshape import explode_slots, with_slot_counts
from shelfcast.sources.scratch import checkpoint, materialize


def by_stock_state(postings: DataFrame) -> DataFrame:
    """Return the slot count, slot percentage and mean sale amount for stockout slots and for all other slots."""

    def build_status_summary(label: str, slot_count: Column) -> Column:
        return F.struct(
            F.lit(label).alias("stock_status"),
            F.sum(slot_count).alias("total_hours"),
            F.try_divide(F.sum(slot_count) * 100.0, F.sum("n_slots")).alias(
                "hour_percentage"
            ),
            weighted_mean(F.col("sale_amount"), slot_count).alias("avg_sales"),
        )

    n_out = F.col("n_out")
    states = F.array(
        build_status_summary("Stockout", n_out),
        build_status_summary("In Stock", F.col("n_slots") - n_out),
    )
    totals_df = with_slot_counts(postings).agg(states.alias("states"))
    return totals_df.select(F.inline("states")).filter(F.col("total_hours") > 0)


def by_hour(postings: DataFrame) -> DataFrame:
    """Return the stockout percentage for each hourly slot of the stock vector."""
    row_count = F.col("count")
    # Stock vectors have low cardinality, so pre-aggregate and explode each distinct vector only once.
    slots_df = explode_slots(postings.groupBy(STOCK_STATUS_COLUMN).count())
    hourly_df = slots_df.groupBy("hour_of_day").agg(
        F.sum(row_count).alias("total_hours"),
        weighted_count(F.col("is_out"), row_count).alias("stockout_hours"),
    )
    return hourly_df.withColumn("stockout_rate", _stockout_percentage()).orderBy(
        "hour_of_day"
    )


def worst_products(
    postings: DataFrame, limit: int = 10, more_slots_than: int = 50
) -> DataFrame:
    """Return the products with the highest stockout percentage."""
    return _top_by_stockout_rate(postings, ["product_id"], limit, more_slots_than)


def worst_stores(
    postings: DataFrame, limit: int = 5, more_slots_than: int = 100
) -> DataFrame:
    """Return the stores with the highest stockout percentage."""
    return _top_by_stockout_rate(
        postings, ["store_id", "city_id"], limit, more_slots_than
    )


def daily_store_stockout_rates(
    postings: DataFrame, max_rate: float = STOCKOUT_RISK_THRESHOLD
) -> DataFrame:
    """Return each store's daily stockout rate, flagged `at_risk` above `max_rate`. Supports streaming input."""
    rate = F.try_divide("stockout_hours", "total_hours")
    daily_df = _aggregate_slot_totals(postings, ["store_id", "dt"], more_slots_than=0)
    return daily_df.withColumns(
        {"stockout_rate": rate, "at_risk": flag(rate > max_rate)}
    )


def high_potential_pairs(
    postings: DataFrame, min_rate: float = STOCKOUT_RISK_THRESHOLD
) -> DataFrame:
    """Return store-product pairs with in-stock sales above the overall mean and a stockout rate above `min_rate`."""
    group_keys = ["store_id", "product_id"]
    overall_mean = postings.agg(F.avg("sale_amount")).scalar()
    pairs_df = (
        with_slot_counts(postings)
        .groupBy(*group_keys)
        .agg(
            weighted_mean(F.col("sale_amount"), F.col("n_in")).alias(
                "avg_sales_in_stock"
            ),
            stockout_rate().alias("stockout_rate"),
        )
        .filter(
            (F.col("stockout_rate") > min_rate)
            & (F.col("avg_sales_in_stock") > overall_mean)
        )
    )
    return sort_descending(pairs_df, "avg_sales_in_stock", group_keys)


def in_peak_hours(postings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the products with the most stockout slots across peak-hour transactions.

    A peak hour is an hour of day whose mean sale amount exceeds the mean across all transactions.
    """
    agg_exprs = F.sum("sale_amount").alias("sales"), F.count("sale_amount").alias(
        "amounts"
    )
    hourly_df = checkpoint(postings.groupBy("hours_sale").agg(*agg_exprs))
    overall_mean = hourly_df.agg(
        F.try_divide(F.sum("sales"), F.sum("amounts"))
    ).scalar()
    hourly_means_df = hourly_df.select(
        "hours_sale", F.try_divide("sales", "amounts").alias("peak_mean")
    )
    peak_hours_df = hourly_means_df.filter(
        F.col("hours_sale").isNotNull() & (F.col("peak_mean") > overall_mean)
    )
    peak_sales_df = join_lookup(postings, peak_hours_df, ["hours_sale"]).filter(
        F.col("peak_mean").isNotNull()
    )
    products_df = (
        with_slot_counts(peak_sales_df)
        .groupBy("product_id")
        .agg(F.sum("n_out").alias("stockout_hours"))
    )
    stockouts_df = products_df.filter(F.col("stockout_hours") > 0)
    return sort_descending(stockouts_df, "stockout_hours", ["product_id"]).limit(limit)


def store_uplift(postings: DataFrame, allocate: bool = False) -> DataFrame:
    """Estimate each store's sales if stockout slots sold at its in-stock mean, sorted by uplift descending.

    Uplift can be negative. Stores with no in-stock slots have no baseline and are excluded.
    """
    amount = F.col("sale_amount")
    n_out = F.col("n_out")
    in_stock_mean = weighted_mean(amount, F.col("n_in"))
    imputed_sales = F.when(F.sum(n_out) > 0, in_stock_mean * F.sum(n_out))
    non_stockout_sales = weighted_sum(amount, F.col("n_slots") - n_out)
    uplift = in_stock_mean * weighted_count(amount.isNotNull(), n_out) - weighted_sum(
        amount, n_out
    )
    stores_df = (
        with_slot_counts(postings.filter(F.col("store_id").isNotNull()), allocate)
        .groupBy("store_id")
        .agg(
            weighted_sum(amount, F.col("n_slots")).alias("actual_sales"),
            F.coalesce(
                imputed_sales + non_stockout_sales, imputed_sales, non_stockout_sales
            ).alias("potential_sales"),
            F.coalesce(uplift, F.lit(0.0)).alias("potential_uplift"),
            F.sum("n_in").alias("in_slots"),
        )
    )
    return sort_descending(
        stores_df.filter(F.col("in_slots") > 0).drop("in_slots"),
        "potential_uplift",
        ["store_id"],
    )


def estimate_censored_demand(hourly_df: DataFrame, panel: Panel = SALES) -> DataFrame:
    """Estimate the sales lost to stockouts for each hourly series.

    Expected sales for a stockout hour are the series' in-stock mean for that hour of day, falling back to
    its overall in-stock mean if that hour was never in stock. Lost sales are clipped at zero for each hour.
    Rows are deduplicated, and series that were never in stock are excluded.
    """
    amount = F.col(panel.target)
    keys = list(panel.keys)
    deduped_df = (
        drop_missing_target(hourly_df, panel)
        .select(*panel.columns, STOCK_STATUS_COLUMN)
        .distinct()
    )
    observations_df = materialize(
        deduped_df.withColumn("hour", F.hour(panel.time)).drop(panel.time),
        "stock-hours",
    )
    in_stock_amount = F.when(F.col(STOCK_STATUS_COLUMN) == stock.IN, amount)
    window = Window.partitionBy(*keys)
    series_mean = F.try_divide(F.sum("sold").over(window), F.sum("n").over(window))
    demand_profile_df = (
        observations_df.groupBy(*keys, "hour")
        .agg(F.sum(in_stock_amount).alias("sold"), F.count(in_stock_amount).alias("n"))
        .select(
            *keys,
            "hour",
            F.coalesce(F.try_divide("sold", "n"), series_mean).alias("expected"),
        )
    )
    is_stockout = F.col(STOCK_STATUS_COLUMN) == stock.OUT
    lost_sales = F.sum(
        F.when(
            is_stockout, F.greatest(F.col("expected") - amount, F.lit(0.0))
        ).otherwise(0.0)
    )
    return (
        join_lookup(observations_df, demand_profile_df, [*keys, "hour"])
        .filter(F.col("expected").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count_if(is_stockout).alias("stockout_hours"),
            F.sum(amount).alias("observed_sales"),
            lost_sales.alias("lost_sales"),
            (F.sum(amount) + lost_sales).alias("estimated_demand"),
        )
    )


def find_stockout_episodes(hourly_df: DataFrame, panel: Panel = SALES) -> DataFrame:
    """Return one row per run of consecutive stockout hours. A time gap or status change ends the run.

    `end_dt` is one hour after the last stockout hour, and `restocked` indicates whether the series is
    recorded as in stock at that time. Rows are deduplicated before partitioning by series, so each window
    partition holds at most one row per calendar hour, even when the input is skewed.
    """
    timestamp, one_hour = F.col(panel.time), F.lit(1)
    deduped_df = hourly_df.groupBy(*panel.keys, timestamp).agg(
        F.max(STOCK_STATUS_COLUMN).alias("status"),
        F.max(nan_to_null("discount")).alias("discount"),
        F.max(nan_to_null(panel.target)).alias("amount"),
    )
    window = Window.partitionBy(*panel.keys).orderBy(timestamp)
    is_stockout = F.col("status") == stock.OUT
    in_episode = F.lag(is_stockout).over(window) & (
        add_hours(F.lag(timestamp).over(window), one_hour) == timestamp
    )
    next_hour_window_sql = (
        f"PARTITION BY {', '.join(map(quoted, panel.keys))} ORDER BY {quoted(panel.time)} "
        "RANGE BETWEEN INTERVAL '1' HOUR FOLLOWING AND INTERVAL '1' HOUR FOLLOWING"
    )
    flagged_df = deduped_df.withColumns(
        {
            "begins": F.when(~in_episode.eqNullSafe(True), timestamp),
            "next_status": F.expr(f"max(status) OVER ({next_hour_window_sql})"),
        }
    )
    stockouts_df = flagged_df.withColumn(
        "start_dt", F.max("begins").over(window)
    ).filter(is_stockout)
    return stockouts_df.groupBy(*panel.keys, "start_dt").agg(
        add_hours(F.max(timestamp), one_hour).alias("end_dt"),
        F.count("*").alias("stockout_hours"),
        F.count_if(F.col("discount") > 0).alias("promo_hours"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("sales_during_stockout"),
        flag(F.max_by("next_status", timestamp) == stock.IN).alias("restocked"),
    )


def _aggregate_slot_totals(
    postings: DataFrame, grain: Sequence[str], more_slots_than: int
) -> DataFrame:
    grouped = with_slot_counts(postings).groupBy(*grain)
    totals_df = grouped.agg(
        F.sum("n_slots").alias("total_hours"), F.sum("n_out").alias("stockout_hours")
    )
    return totals_df.filter(F.col("total_hours") > more_slots_than)


def _top_by_stockout_rate(
    postings: DataFrame, grain: Sequence[str], limit: int, more_slots_than: int
) -> DataFrame:
    df = _aggregate_slot_totals(postings, grain, more_slots_than).withColumn(
        "stockout_rate", _stockout_percentage()
    )
    return sort_descending(df, "stockout_rate", grain).limit(limit)


def _stockout_percentage() -> Column:
    return F.try_divide(F.col("stockout_hours") * 100.0, F.col("total_hours"))
