"""Backtests for the per-series baselines: fit on data up to a cutoff and evaluate on data after it.

Rows are deduplicated. Baseline predictions are floored at 0, and default to 0 when there is no history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SALES, Panel
from shelfcast.functions.calendar import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    clock_literal,
    hours_between,
    add_hours,
)
from shelfcast.functions.values import flag, alias_columns
from shelfcast.operators.cleaning import get_max_timestamp, observations
from shelfcast.operators.lookup import LookupTable, join_lookups
from shelfcast.operators.reshape import unpivot_labels
from shelfcast.operators.summaries import (
    STRATEGIES,
    TRAILING_ROWS,
    merge_summaries,
    naive_forecasts,
    summarize_series,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize
from shelfcast.sources.splits import Splits

BASELINES = (*STRATEGIES, "hour_profile")
HORIZONS = (1, 6, 24, 168)

# Validation errors within this tolerance are tied. Ties are broken by the order of `BASELINES`.
_TIE_TOLERANCE = 1e-9


def rolling_backtest(
    train_df: DataFrame,
    n_folds: int = 5,
    horizons: Sequence[int] = HORIZONS,
    panel: Panel = SALES,
) -> DataFrame:
    """Compute each baseline's error metrics across all series, by fold and forecast horizon in hours.

    The cutoff for fold 1 is `max(horizons)` hours before the last timestamp. Each subsequent fold's cutoff
    is one day earlier. Horizons are cumulative: each covers all rows up to that many hours after the cutoff.
    """
    keys = list(panel.keys)
    time = F.col(panel.time)
    fold = F.col("fold")
    end_time = clock_literal(get_max_timestamp(train_df, panel))

    def get_cutoff(fold_number: Column) -> Column:
        return add_hours(end_time, -(max(horizons) + (fold_number - 1) * HOURS_PER_DAY))

    # A row is training data for folds 1 to `last_fold`. Rows are aggregated once, and only the aggregates
    # are replicated per fold.
    last_fold = sum(
        flag(time <= get_cutoff(F.lit(fold_number)))
        for fold_number in range(1, n_folds + 1)
    )
    observations_df = _distinct_observations(train_df, panel).withColumn(
        "last_fold", last_fold
    )
    history_df = observations_df.filter(F.col("last_fold") > 0)

    def explode_folds(df: DataFrame) -> DataFrame:
        return df.withColumn("fold", F.explode(F.sequence(F.lit(1), "last_fold")))

    summaries = explode_folds(
        summarize_series(history_df, TRAILING_ROWS, panel, ["last_fold"])
    )
    hour_totals = explode_folds(
        _aggregate_hour_totals(history_df, [*keys, "last_fold"], panel)
    )
    holdout_df = (
        observations_df.filter(F.col("last_fold") < n_folds)
        .withColumn(
            "fold", F.explode(F.sequence(F.col("last_fold") + 1, F.lit(n_folds)))
        )
        .withColumn("lead", F.ceil(hours_between(get_cutoff(fold), time)))
        .filter(F.col("lead") <= max(horizons))
    )
    grain = [*keys, "fold"]
    errors = _with_baseline_errors(
        holdout_df,
        merge_summaries(summaries, grain, TRAILING_ROWS),
        hour_totals,
        grain,
        panel,
    )

    error, n = F.col("error"), F.sum("n")
    sums = {
        "n": F.count("*"),
        "signed": F.sum(error),
        "absolute": F.sum(F.abs(error)),
        "squared": F.sum(error * error),
    }
    return (
        unpivot_labels(
            errors,
            {name: F.col(f"error_{name}") for name in BASELINES},
            "model",
            "error",
        )
        .groupBy("fold", "model", "lead")
        .agg(*alias_columns(sums))
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .filter(F.col("lead") <= F.col("horizon"))
        .groupBy("fold", get_cutoff(fold).alias("cutoff"), "model", "horizon")
        .agg(
            n.alias("n_observations"),
            (F.sum("absolute") / n).alias("mae"),
            F.sqrt(F.sum("squared") / n).alias("rmse"),
            (F.sum("signed") / n).alias("bias"),
        )
    )


def select_baselines(
    splits: Splits, validation_hours: int = HOURS_PER_WEEK, panel: Panel = SALES
) -> DataFrame:
    """Select each series' best baseline by validation MAE, refit it, and score it on the evaluation split.

    The validation window is the last `validation_hours` of the training split. A series must have training
    rows both before and within that window.
    """
    keys = list(panel.keys)
    cutoff = add_hours(
        clock_literal(get_max_timestamp(splits.train, panel)), F.lit(-validation_hours)
    )
    train_df = _distinct_observations(splits.train, panel)
    is_history = F.col(panel.time) <= cutoff

    def compute_maes(
        history_df: DataFrame, holdout_df: DataFrame, prefix: str
    ) -> DataFrame:
        summaries = summarize_series(history_df, TRAILING_ROWS, panel)
        hour_totals = _aggregate_hour_totals(history_df, keys, panel)
        mae_array = F.array(*(F.avg(F.abs(f"error_{name}")) for name in BASELINES))
        errors = _with_baseline_errors(
            holdout_df, summaries, hour_totals, keys, panel
        ).filter(F.col("pred_last").isNotNull())
        return errors.groupBy(*keys).agg(
            F.count("*").alias(f"{prefix}_rows"), mae_array.alias(f"{prefix}_maes")
        )

    validation_scores, eval_scores = run_concurrently(
        train_df.sparkSession,
        [
            lambda: compute_maes(
                train_df.filter(is_history), train_df.filter(~is_history), "validation"
            ),
            lambda: compute_maes(
                train_df, observations(splits.evaluation, panel).distinct(), "eval"
            ),
        ],
    )
    maes = F.col("validation_maes")
    best_index = (
        F.array_position(
            F.transform(maes, lambda mae: mae <= F.array_min(maes) + _TIE_TOLERANCE),
            True,
        )
        - 1
    ).cast("int")
    return validation_scores.join(eval_scores, keys, "left").select(
        *keys,
        F.get(F.lit(list(BASELINES)), best_index).alias("best_model"),
        F.get(maes, best_index).alias("validation_mae"),
        F.coalesce("eval_rows", F.lit(0)).alias("eval_rows"),
        F.get("eval_maes", best_index).alias("eval_mae"),
    )


def _distinct_observations(df: DataFrame, panel: Panel) -> DataFrame:
    return materialize(observations(df, panel).distinct(), "observations")


def _aggregate_hour_totals(
    history_df: DataFrame, grain: Sequence[str], panel: Panel
) -> DataFrame:
    grouped = history_df.groupBy(*grain, F.hour(panel.time).alias("hour"))
    return grouped.agg(F.sum(panel.target).alias("total"), F.count("*").alias("n_rows"))


def _with_baseline_errors(
    df: DataFrame,
    summaries: DataFrame,
    hour_totals: DataFrame,
    grain: Sequence[str],
    panel: Panel,
) -> DataFrame:
    """Add an `error_<baseline>` column (prediction minus target) for each of `BASELINES`."""
    naive_df = summaries.select(*grain, *alias_columns(naive_forecasts()))
    profile_df = hour_totals.groupBy(*grain, "hour").agg(
        (F.sum("total") / F.sum("n_rows")).alias("pred_hour_profile")
    )
    lookups = run_concurrently(
        df.sparkSession,
        [
            lambda: LookupTable(naive_df, grain),
            lambda: LookupTable(profile_df, [*grain, "hour"]),
        ],
    )
    predictions = join_lookups(df.withColumn("hour", F.hour(panel.time)), lookups)
    return predictions.withColumns(
        {
            f"error_{name}": F.greatest(f"pred_{name}", F.lit(0.0))
            - F.col(panel.target)
            for name in BASELINES
        }
    )
