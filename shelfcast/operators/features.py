"""Forecasting features: calendar, store, product and city statistics, lags and rolling windows.

Lags and windows count rows, not hours; gaps in a series are not filled.

`build_full_features` computes features from each row's own split, including the row's target value, so
it leaks the target. Report accuracy using `leak_free_features` or `build_next_hour_features`, which use
only data available before the forecast hour.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType, StringType

from shelfcast.columns import SALES, STOCK_STATUS_COLUMN, Panel, require_columns
from shelfcast.functions import stock
from shelfcast.functions.calendar import (
    HOURS_PER_DAY,
    as_timestamp_ntz,
    encode_cyclical,
    hours_between,
    is_weekend,
)
from shelfcast.functions.values import flag, alias_columns, round_cents
from shelfcast.functions.weighted import weighted_stddev
from shelfcast.operators.cleaning import only_finite, replace_nan_with_null
from shelfcast.operators.lookup import LookupTable
from shelfcast.operators.rolling import STATISTICS, with_rolling_statistics
from shelfcast.operators.series import apply_series_window
from shelfcast.session import run_concurrently
from shelfcast.sources.schemas import WEATHER
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.splits import Splits

LAGS = (1, 2, 3, 7, 14, 21)
LIGHT_LAGS = (1, 7, 168)
WINDOWS = (6, 24, 168)
MAX_STOCK_LAG = 7

# Inclusive hour range of each daypart; late night wraps around midnight.
DAYPARTS = {
    "is_morning_rush": (7, 9),
    "is_lunch_time": (11, 14),
    "is_evening_rush": (17, 20),
    "is_late_night": (22, 5),
}

# Each interaction is the product of two other features.
INTERACTIONS = {
    "temp_hour_interaction": ("avg_temperature", "hour"),
    "rain_weekend_interaction": ("precpt", "is_weekend"),
    "discount_weekend": ("discount", "is_weekend"),
    "discount_evening": ("discount", "is_evening_rush"),
    "stock_hour_interaction": (STOCK_STATUS_COLUMN, "hour"),
}

# Covariates that are planned or forecast, and therefore available at prediction time.
KNOWN_COVARIATES = ("discount", "holiday_flag", "activity_flag", *WEATHER)


def calendar_features(timestamp: Column) -> dict[str, Column]:
    """Return calendar fields (Monday = 0, ISO week), their cyclical encodings and daypart flags."""
    hour = F.hour(timestamp)
    weekday = F.weekday(timestamp)
    month = F.month(timestamp)
    dayparts = {
        name: flag(
            hour.between(start, end)
            if start <= end
            else (hour >= start) | (hour <= end)
        )
        for name, (start, end) in DAYPARTS.items()
    }
    return {
        "hour": hour,
        "day_of_week": weekday,
        "day_of_month": F.dayofmonth(timestamp),
        "month": month,
        "quarter": F.quarter(timestamp),
        "week_of_year": F.weekofyear(timestamp),
        **encode_cyclical("hour", hour, HOURS_PER_DAY),
        **encode_cyclical("day_of_week", weekday, 7),
        **encode_cyclical("month", month, 12),
        "is_weekend": flag(is_weekend(timestamp)),
        "is_weekday": flag(~is_weekend(timestamp)),
        **dayparts,
    }


def cyclical_time_features(timestamp: Column) -> dict[str, Column]:
    return encode_cyclical("hour", F.hour(timestamp), HOURS_PER_DAY) | encode_cyclical(
        "dow", F.weekday(timestamp), 7
    )


def trend_features(timestamp: Column, origin: Column) -> dict[str, Column]:
    """Return the complete 24-hour periods and fractional hours elapsed since `origin`."""
    hours = hours_between(origin, timestamp)
    return {
        "days_since_start": F.floor(hours / HOURS_PER_DAY).cast("int"),
        "hours_since_start": hours,
    }


def lag_features(
    column: str, lags: Sequence[int], window: WindowSpec, prefix: str | None = None
) -> dict[str, Column]:
    """Return a `<prefix>_lag_<k>` column for each lag `k`; the prefix defaults to the column name."""
    return {f"{prefix or column}_lag_{k}": F.lag(column, k).over(window) for k in lags}


def with_numeric_stock(rows: DataFrame, average_vectors: bool = False) -> DataFrame:
    """Convert the stock status to a numeric scalar, using 0 for missing or non-numeric values.

    Vectors count as non-numeric. With `average_vectors`, they become the fraction of in-stock slots instead.
    """
    data_type = rows.schema[STOCK_STATUS_COLUMN].dataType
    if isinstance(data_type, NumericType):
        status = F.col(STOCK_STATUS_COLUMN)
    elif average_vectors:
        counts = stock.slot_counts(data_type)
        status = F.try_divide(counts["n_in"], counts["n_slots"])
    else:
        status = (
            F.col(STOCK_STATUS_COLUMN).try_cast("double")
            if isinstance(data_type, StringType)
            else F.lit(None)
        )
    return rows.withColumn(STOCK_STATUS_COLUMN, F.coalesce(status, F.lit(0)))


def build_full_features(
    rows: DataFrame,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    average_vectors: bool = False,
    panel: Panel = SALES,
) -> DataFrame:
    """Add calendar, trend, entity, lag, rolling and interaction features to every row.

    With the defaults, the 19 fact columns become 75. `stockout_lag_<k>` is the lagged stock status
    itself, so 1 means in stock. Restated rows with the same timestamp are ordered by the target and then
    by the remaining atomic columns, nulls last, so that lag and rolling features are deterministic.
    """
    require_columns(rows, panel.columns)
    rows = replace_nan_with_null(with_numeric_stock(rows, average_vectors))
    stats_df = _aggregate_entity_statistics(rows, panel)
    entity_lookups = _build_entity_lookups(stats_df)
    stock_lags = [k for k in lags if k <= MAX_STOCK_LAG]

    def add_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        for lookup in entity_lookups:
            df = lookup.attach(df)
        lag_cols = lag_features(panel.target, lags, window) | lag_features(
            STOCK_STATUS_COLUMN, stock_lags, window, "stockout"
        )
        return with_rolling_statistics(
            df.withColumns(lag_cols), window, panel.target, windows
        )

    timestamp = as_timestamp_ntz(panel.time)
    tiebreakers = [
        f.name
        for f in rows.schema
        if isinstance(f.dataType, AtomicType) and f.name not in panel.columns
    ]
    order = [panel.time, *map(F.asc_nulls_last, [panel.target, *tiebreakers])]
    return (
        apply_series_window(
            rows, add_features, max([*lags, *windows, 0]), panel, order=order
        )
        .withColumns(
            calendar_features(timestamp)
            | trend_features(timestamp, stats_df.agg(F.min("first")).scalar())
        )
        .withColumns(
            {name: F.col(a) * F.col(b) for name, (a, b) in INTERACTIONS.items()}
        )
    )


def build_light_features(
    rows: DataFrame, lags: Sequence[int] = LIGHT_LAGS, panel: Panel = SALES
) -> DataFrame:
    """Add hour, weekday and month, their cyclical encodings, and target lags to every row."""
    require_columns(rows, panel.columns)
    timestamp = as_timestamp_ntz(panel.time)
    date_parts = {
        "hour": F.hour(timestamp),
        "day_of_week": F.weekday(timestamp),
        "month": F.month(timestamp),
    }
    calendar_cols = (
        date_parts
        | cyclical_time_features(timestamp)
        | encode_cyclical("month", F.month(timestamp), 12)
    )

    def add_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        lag_cols = lag_features(panel.target, lags, window)
        return df.withColumns(lag_cols).select(
            *df.columns, *alias_columns(calendar_cols), *lag_cols
        )

    return apply_series_window(
        replace_nan_with_null(rows), add_features, max(lags, default=0), panel
    )


def leak_free_features(
    splits: Splits,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    panel: Panel = SALES,
) -> DataFrame:
    """Return one row per series and hour across both splits, with features from earlier hours only.

    Each series continues from training into evaluation; the training row takes precedence on overlap.
    The store and product means and the trend origin are computed from the training split only.
    """
    timestamp = as_timestamp_ntz(panel.time)
    train_df = replace_nan_with_null(splits.train.select(*panel.columns))
    deduplicated_df = apply_series_window(
        train_df, lambda df, _: df, 0, panel, partial(_deduplicate_by_hour, panel=panel)
    )
    series_stats_df = checkpoint(
        deduplicated_df.groupBy(*panel.keys).agg(
            F.sum(panel.target).alias("sales"),
            F.count(panel.target).alias("n"),
            F.min(timestamp).alias("first"),
        )
    )
    mean = F.try_divide(F.sum("sales"), F.sum("n"))
    mean_names = {key: f"{key.removesuffix('_id')}_avg_sales" for key in panel.keys}
    entity_lookups = _build_per_key_lookups(
        splits.evaluation.select(*panel.keys).union(
            series_stats_df.select(*panel.keys)
        ),
        {
            key: series_stats_df.groupBy(key).agg(mean.alias(name))
            for key, name in mean_names.items()
        },
    )
    elapsed_hours = hours_between(
        series_stats_df.agg(F.min("first")).scalar(), timestamp
    )

    def add_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        for lookup in entity_lookups:
            df = lookup.attach(df)
        return _with_target_history_features(
            df, window, panel, lags, windows, STATISTICS
        )

    features_df = _apply_across_splits(
        splits, [], add_features, max([*lags, *windows, 0]), panel
    )
    leading_cols = ["split", *panel.columns, "hours_since_start", *mean_names.values()]
    features_df = features_df.withColumns(
        {
            "split": F.when(F.col("_in_train"), "train").otherwise("eval"),
            "hours_since_start": elapsed_hours,
        }
    ).drop("_in_train", "_in_eval", "_eval_target")
    return features_df.select(
        *leading_cols,
        *(name for name in features_df.columns if name not in leading_cols),
    )


def build_next_hour_features(
    splits: Splits,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    panel: Panel = SALES,
    finite_only: bool = False,
) -> Splits:
    """Return each split deduplicated by series and hour, with known covariates, target lags and rolling means.

    Evaluation rows look back over both splits. Training rows use training history only, even where the
    splits overlap in time, so evaluation targets cannot leak into a fitted model. NaN is always treated
    as missing; with `finite_only`, so are infinite values.
    """
    if finite_only:
        splits = Splits(*map(only_finite, splits))
    lookback = max([*lags, *windows, 0])
    add_features = partial(
        _with_target_history_features,
        panel=panel,
        lags=lags,
        windows=windows,
        statistics=["mean"],
    )
    train_input_df = replace_nan_with_null(
        splits.train.select(*panel.columns, *KNOWN_COVARIATES)
    )
    train_df = apply_series_window(
        train_input_df,
        add_features,
        lookback,
        panel,
        partial(_deduplicate_by_hour, panel=panel),
    )
    combined_df = _apply_across_splits(
        splits, KNOWN_COVARIATES, add_features, lookback, panel
    )
    eval_df = (
        combined_df.filter("_in_eval")
        .withColumn(panel.target, F.col("_eval_target"))
        .select(*train_df.columns)
    )
    timestamp = as_timestamp_ntz(panel.time)
    calendar_cols = {"hour": F.hour(timestamp), "day_of_week": F.weekday(timestamp)}
    return Splits(
        train_df.withColumns(calendar_cols), eval_df.withColumns(calendar_cols)
    )


def _aggregate_entity_statistics(rows: DataFrame, panel: Panel) -> DataFrame:
    """Pre-aggregate the statistics for the store, product, city and trend features in a single scan."""
    aggregations = {
        "rows": F.count("*"),
        "first": F.min(as_timestamp_ntz(panel.time)),
        "stocked": F.sum(STOCK_STATUS_COLUMN),
        "n": F.count(panel.target),
        "sales": F.sum(panel.target),
        "largest": F.max(panel.target),
        "variance": F.var_pop(panel.target),
    }
    return checkpoint(
        rows.groupBy("store_id", "product_id", "city_id").agg(
            *alias_columns(aggregations)
        )
    )


def _build_entity_lookups(stats_df: DataFrame) -> list[LookupTable]:
    mean = round_cents(F.try_divide(F.sum("sales"), F.sum("n")))
    volatility = round_cents(
        weighted_stddev(F.try_divide("sales", "n"), F.col("n"), F.col("variance"))
    )

    def aggregate_by(key: str, **aggregations: Column) -> DataFrame:
        return (
            stats_df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(*alias_columns(aggregations))
        )

    city_df = aggregate_by(
        "city_id",
        city_avg_sales=mean,
        city_stock_availability=round_cents(F.sum("stocked") / F.sum("rows")),
    )
    store_df = aggregate_by(
        "store_id",
        store_avg_sales=mean,
        store_sales_volatility=volatility,
        store_max_sales=round_cents(F.max("largest")),
        store_product_count=F.count_distinct("product_id"),
    )
    product_df = aggregate_by(
        "product_id",
        product_avg_sales=mean,
        product_sales_volatility=volatility,
        product_store_count=F.count_distinct("store_id"),
    )
    city_lookup, series_lookups = run_concurrently(
        stats_df.sparkSession,
        [
            lambda: LookupTable(city_df, ["city_id"]),
            lambda: _build_per_key_lookups(
                stats_df, {"store_id": store_df, "product_id": product_df}
            ),
        ],
    )
    return [city_lookup, *series_lookups]


def _build_per_key_lookups(
    series_df: DataFrame, tables: dict[str, DataFrame]
) -> list[LookupTable]:
    """Build lookups from tables each keyed by one series key column; `series_df` lists all series to cover.

    If any table is too large to broadcast, they are pre-joined into one lookup per series. The fact rows
    are then shuffled once, on the key their window already partitions by, rather than once per table.
    """
    builders = [partial(LookupTable, table, [key]) for key, table in tables.items()]
    lookups = run_concurrently(series_df.sparkSession, builders)
    if all(lookup.fits_broadcast for lookup in lookups):
        return lookups
    combined_df = series_df.select(*tables).distinct()
    for lookup in lookups:
        combined_df = lookup.attach(combined_df)
    return [LookupTable(combined_df, list(tables))]


def _deduplicate_by_hour(rows: DataFrame, panel: Panel) -> DataFrame:
    grain = [*panel.keys, panel.time]
    return rows.groupBy(*grain).agg(
        *(F.max(name).alias(name) for name in rows.columns if name not in grain)
    )


def _apply_across_splits(
    splits: Splits,
    passthrough_cols: Sequence[str],
    transform,
    lookback: int,
    panel: Panel,
) -> DataFrame:
    """Apply `transform` to series spanning both splits, deduplicated by hour and preferring the training target.

    Adds `_in_train` and `_in_eval`, plus `_eval_target` and `passthrough_cols` from the evaluation split.
    """
    grain = [*panel.keys, panel.time]
    train_df = splits.train.select(*panel.columns, F.lit(True).alias("_in_train"))
    eval_df = splits.evaluation.select(
        *grain,
        *passthrough_cols,
        F.col(panel.target).alias("_eval_target"),
        F.lit(True).alias("_in_eval"),
    )

    def deduplicate(rows: DataFrame) -> DataFrame:
        resolved_target = F.when(F.col("_in_train"), F.col(panel.target)).otherwise(
            F.col("_eval_target")
        )
        return _deduplicate_by_hour(rows, panel).withColumn(
            panel.target, resolved_target
        )

    combined_df = replace_nan_with_null(
        train_df.unionByName(eval_df, allowMissingColumns=True)
    )
    return apply_series_window(combined_df, transform, lookback, panel, deduplicate)


def _with_target_history_features(
    rows: DataFrame,
    window: WindowSpec,
    panel: Panel,
    lags: Sequence[int],
    windows: Sequence[int],
    statistics: Sequence[str],
) -> DataFrame:
    lagged_df = rows.withColumns(lag_features(panel.target, lags, window))
    return with_rolling_statistics(
        lagged_df, window, panel.target, windows, statistics, include_current=False
    )
