"""Aggregations for exploratory charts of an hourly panel. Duplicate rows are counted, and NaN is treated as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SALES, STOCK_STATUS_COLUMN, Panel
from shelfcast.functions import stock
from shelfcast.functions.calendar import HOURS_PER_DAY
from shelfcast.functions.values import is_finite, alias_columns, nan_to_null
from shelfcast.functions.weighted import weighted_count, weighted_stddev
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.reshape import unpivot_labels
from shelfcast.sources.schemas import DOUBLE, INT, LONG, TEXT, struct_of
from shelfcast.sources.tables import from_records

_HISTOGRAM_SCHEMA = struct_of(
    histogram=TEXT, bin=INT, bin_start=DOUBLE, bin_end=DOUBLE, n_rows=LONG
)


def describe_target(hourly_df: DataFrame, panel: Panel = SALES) -> DataFrame:
    """Return one row with the target's moments, exact quartiles, sample skewness and share of zeros."""
    target = nan_to_null(panel.target)
    n = F.count(target).cast("double")
    q25, q50, q75 = (
        F.lit(q).cast("double")
        for q in exact_quantiles(hourly_df, panel.target, [0.25, 0.5, 0.75])
    )
    skew = F.when(F.min(target) == F.max(target), 0.0).otherwise(
        F.try_divide(F.skewness(target) * F.sqrt(n * (n - 1)), n - 2)
    )
    metrics = {
        "n_amounts": F.count(target),
        "mean_sales": F.avg(target),
        "std_sales": F.stddev_samp(target),
        "min_sales": F.min(target),
        "q25": q25,
        "median_sales": q50,
        "q75": q75,
        "max_sales": F.max(target),
        "skew": F.when(n >= 3, skew),
        "zero_rows": F.count_if(target == 0),
        "positive_rows": F.count_if(target > 0),
        "zero_share": F.try_divide(F.count_if(target == 0), F.count("*")),
    }
    return hourly_df.agg(*alias_columns(metrics))


def target_histograms(
    hourly_df: DataFrame, bins: int = 50, panel: Panel = SALES
) -> DataFrame:
    """Build equal-width histograms of the finite target values (`plain`) and of log1p of the positive ones (`log`).

    Empty bins are included. Bins are left-closed, and the last bin also includes the maximum.
    """
    target = F.col(panel.target)
    scales = {"plain": target, "log": F.when(target > 0, F.log1p(target))}
    values_df = hourly_df.filter(is_finite(target)).select(*alias_columns(scales))
    bounds = values_df.agg(
        *(F.array(F.min(name), F.max(name)) for name in scales)
    ).first()
    bin_records, bin_exprs = [], {}
    for name, (start, end) in zip(scales, bounds):
        if start is None:
            continue
        if start == end:
            start, end = start - 0.5, end + 0.5
        edges = [start + index * (end - start) / bins for index in range(bins)] + [end]
        bin_records += [
            dict(zip(_HISTOGRAM_SCHEMA.names, (name, i + 1, edges[i], edges[i + 1], 0)))
            for i in range(bins)
        ]
        bin_number = F.floor(bins * (F.col(name) - start) / (end - start)) + 1
        bin_exprs[name] = (
            F.when(bin_number > bins, bins).otherwise(bin_number).cast("int")
        )
    empty_bins_df = from_records(hourly_df.sparkSession, bin_records, _HISTOGRAM_SCHEMA)
    if not bin_exprs:
        return empty_bins_df
    binned_df = unpivot_labels(values_df, bin_exprs, "histogram", "bin").filter(
        F.col("bin").isNotNull()
    )
    return (
        empty_bins_df.unionByName(
            binned_df.select("histogram", "bin", F.lit(1).alias("n_rows")),
            allowMissingColumns=True,
        )
        .groupBy("histogram", "bin")
        .agg(
            *alias_columns(
                {
                    "bin_start": F.max("bin_start"),
                    "bin_end": F.max("bin_end"),
                    "n_rows": F.sum("n_rows"),
                }
            )
        )
        .orderBy(F.desc("histogram"), "bin")
    )


def pivot_sales_by_weekday_hour(
    hourly_df: DataFrame, panel: Panel = SALES
) -> DataFrame:
    """Pivot mean sales into one row per weekday (Monday = 0) and one column per hour of day."""
    grouped = hourly_df.groupBy(
        F.weekday(panel.time).alias("day_of_week"), F.hour(panel.time).alias("hour")
    )
    means_df = grouped.agg(F.avg(nan_to_null(panel.target)).alias("mean"))
    pivot_df = (
        means_df.groupBy("day_of_week")
        .pivot("hour", list(range(HOURS_PER_DAY)))
        .max("mean")
    )
    return pivot_df.toDF(
        "day_of_week", *(f"hour_{hour}" for hour in range(HOURS_PER_DAY))
    ).orderBy("day_of_week")


def peak_and_trough(hourly_df: DataFrame, panel: Panel = SALES) -> DataFrame:
    """Find the hours and weekdays (Monday = 0) with the highest and lowest mean sales. Ties go to the earliest."""
    target = nan_to_null(panel.target)
    preagg_df = hourly_df.groupBy(
        F.hour(panel.time).alias("hour"), F.weekday(panel.time).alias("weekday")
    ).agg(F.sum(target).alias("sales"), F.count(target).alias("amounts"))
    hour, weekday = F.col("hour"), F.col("weekday")
    bucket_exprs = {
        "peak_hour": hour,
        "lowest_hour": hour,
        "busiest_day": weekday,
        "quietest_day": weekday,
    }
    means_df = (
        unpivot_labels(
            preagg_df.filter(F.col("amounts") > 0), bucket_exprs, "extreme", "bucket"
        )
        .groupBy("extreme", "bucket")
        .agg((F.sum("sales") / F.sum("amounts")).alias("avg_sales"))
    )
    mean = F.col("avg_sales")
    sort_key = F.when(
        F.col("extreme").isin("peak_hour", "busiest_day"), -mean
    ).otherwise(mean)
    extremes_df = means_df.groupBy("extreme").agg(
        F.min(F.struct(sort_key, "bucket", mean)).alias("winner")
    )
    return extremes_df.select("extreme", "winner.bucket", "winner.avg_sales")


def censoring_crosstab(hourly_df: DataFrame, panel: Panel = SALES) -> DataFrame:
    """Compute the share of zero-sales hours for each non-null stock status, plus an `All` total row.

    A much higher share among stockout hours indicates censored demand.
    """
    zero_count = F.count_if(F.col(panel.target) == 0)
    known_status_df = hourly_df.filter(F.col(STOCK_STATUS_COLUMN).isNotNull())
    counts_df = known_status_df.groupBy(STOCK_STATUS_COLUMN).agg(
        F.count("*").alias("rows"), zero_count.alias("zeros")
    )
    with_margin_df = counts_df.withColumn(
        "stock_status",
        F.explode(F.array(F.col(STOCK_STATUS_COLUMN).cast("string"), F.lit("All"))),
    )
    return with_margin_df.groupBy("stock_status").agg(
        F.sum("rows").alias("n_rows"),
        (F.sum("zeros") / F.sum("rows")).alias("zero_share"),
        ((F.sum("rows") - F.sum("zeros")) / F.sum("rows")).alias("non_zero_share"),
    )


def sales_pattern_report(hourly_df: DataFrame, panel: Panel = SALES) -> DataFrame:
    """Compute sales statistics and stockout rate by hour of day, weekday, date, stock status, and overall."""
    target = nan_to_null(panel.target)
    preagg_df = hourly_df.groupBy(
        F.col(panel.time).cast("date").alias("date"),
        F.hour(panel.time).alias("hour"),
        STOCK_STATUS_COLUMN,
    ).agg(
        F.count("*").alias("rows"),
        F.count(target).alias("amounts"),
        F.sum(target).alias("sales"),
        F.avg(target).alias("mean"),
        F.var_pop(target).alias("variance"),
    )
    sections = {
        "hour": F.col("hour").cast("string"),
        "weekday": F.dayname("date"),
        "date": F.col("date").cast("string"),
        "stock_status": F.col(STOCK_STATUS_COLUMN).cast("string"),
        "all": F.lit("all"),
    }
    metrics = {
        "n_rows": F.sum("rows"),
        "n_amounts": F.sum("amounts"),
        "total_sales": F.coalesce(F.sum("sales"), F.lit(0.0)),
        "mean_sales": F.try_divide(F.sum("sales"), F.sum("amounts")),
        "std_sales": weighted_stddev(
            F.col("mean"), F.col("amounts"), F.col("variance")
        ),
        "stockout_rate": weighted_count(
            F.col(STOCK_STATUS_COLUMN) == stock.OUT, F.col("rows")
        )
        / F.sum("rows"),
    }
    bucketed_df = unpivot_labels(preagg_df, sections, "section", "bucket").filter(
        F.col("bucket").isNotNull()
    )
    return bucketed_df.groupBy("section", "bucket").agg(*alias_columns(metrics))
