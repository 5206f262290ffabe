"""Recursive multi-step forecasting, where each hourly prediction becomes a lag feature for later steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from shelfcast.columns import SALES, Panel
from shelfcast.functions.calendar import (
    HOURS_PER_WEEK,
    clock_literal,
    as_timestamp_ntz,
    add_hours,
)
from shelfcast.models.linear import LinearForecaster
from shelfcast.operators.cleaning import get_max_timestamp, observations
from shelfcast.operators.features import (
    LIGHT_LAGS,
    cyclical_time_features,
    lag_features,
)
from shelfcast.operators.series import apply_series_window
from shelfcast.operators.summaries import get_series_tails
from shelfcast.sources.scratch import materialize


def recursive_forecast(
    train_df: DataFrame,
    hours: int = HOURS_PER_WEEK,
    lags: Sequence[int] = LIGHT_LAGS,
    panel: Panel = SALES,
) -> DataFrame:
    """Forecast every series for `hours` hours past the table's last timestamp, using one global ridge model.

    The model is fitted on deduplicated rows, with target lags and daily and weekly cyclical features. The
    recursion is an array aggregation over each series' trailing values, so it takes one job for any horizon.
    """

    def with_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(lag_features(panel.target, lags, window))

    lagged_df = apply_series_window(
        observations(train_df, panel),
        with_lags,
        max(lags),
        panel,
        lambda df: df.distinct(),
    )
    history_df = materialize(
        lagged_df.withColumns(cyclical_time_features(as_timestamp_ntz(panel.time))),
        "lagged-history",
    )
    model = LinearForecaster("ridge", panel=panel).fit(history_df)
    end_time = clock_literal(get_max_timestamp(train_df, panel))

    def append_prediction(acc: Column, horizon: Column) -> Column:
        lag_values = {
            f"{panel.target}_lag_{k}": F.try_element_at(acc, F.lit(-k)) for k in lags
        }
        return F.array_append(
            acc,
            model.formula(
                lag_values | cyclical_time_features(add_hours(end_time, horizon))
            ),
        )

    extended_series = F.aggregate(
        F.sequence(F.lit(1), F.lit(hours)), F.col("tail.value"), append_prediction
    )
    forecast_df = get_series_tails(history_df, max(lags), panel).select(
        *panel.keys,
        F.posexplode(F.slice(extended_series, -hours, hours)).alias(
            "step", "prediction"
        ),
    )
    horizon = F.col("step") + 1
    return forecast_df.select(
        *panel.keys,
        horizon.alias("horizon"),
        add_hours(end_time, horizon).alias(panel.time),
        "prediction",
    )
