"""Select a linear model and its regularization strength with expanding-window cross-validation.

A linear fit depends on the training data only through its correlations. Each fold therefore computes them
once, fits every candidate from that small matrix, and scores all candidates in one additional pass.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SALES, Panel
from shelfcast.experiments.feature_sets import FeatureSet
from shelfcast.experiments.runner import Setup, record_run
from shelfcast.experiments.store import RunStore, new_run_name
from shelfcast.functions.calendar import clock_literal, as_timestamp_ntz
from shelfcast.functions.values import double_sql, quoted
from shelfcast.models import LinearForecaster, TrainingSet
from shelfcast.models.linear import solve_elastic_net
from shelfcast.models.preprocessing import Preprocessor, feature_columns
from shelfcast.operators.features import build_next_hour_features
from shelfcast.operators.moments import compute_means_and_covariances
from shelfcast.session import run_concurrently
from shelfcast.sources.schemas import DOUBLE, INT, LONG, TEXT, struct_of
from shelfcast.sources.scratch import materialize
from shelfcast.sources.splits import Splits
from shelfcast.sources.tables import from_records

CANDIDATES = tuple(product(("ridge", "lasso", "elasticnet"), (0.01, 0.1, 1.0, 10.0)))

_FEATURES = FeatureSet("next_hour", {"finite_only": True})
_RESULT_SCHEMA = struct_of(
    model=TEXT,
    alpha=DOUBLE,
    fold=INT,
    n_train=LONG,
    n_validation=LONG,
    mae=DOUBLE,
    cv_mae=DOUBLE,
    is_best=INT,
)
_MAX_ITERATIONS = 20_000


class _FoldResult(NamedTuple):
    """Results for one fold. `errors` holds each candidate's MAE, or is empty if either split has no rows."""

    n_train: int
    n_validation: int
    errors: Sequence[float]


def tune_linear_models(
    hourly_df: DataFrame,
    output_dir: str,
    candidates: Sequence[tuple[str, float]] = CANDIDATES,
    folds: int = 5,
    panel: Panel = SALES,
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Return one row per candidate (model name and `alpha`) and fold, with the best candidate flagged `is_best`.

    The time range is split into `folds + 1` equal periods; fold f trains on the first f and validates on the
    next. Only features known before an hour starts are used, and each fold fits imputation and scaling on its
    own training rows. The candidate with the lowest mean MAE across folds is refitted on all periods and
    saved as a run in `output_dir`. If no fold can be scored, no candidate is selected.
    """
    if folds < 1 or not candidates:
        raise ValueError("Tuning needs at least one fold and one candidate")
    spark = hourly_df.sparkSession
    setup = Setup(_FEATURES, panel, inputs=tuple(inputs))
    models = [
        LinearForecaster(name, {"alpha": float(alpha)}, panel)
        for name, alpha in candidates
    ]
    features_df = build_next_hour_features(
        Splits(hourly_df, hourly_df.limit(0)), panel=panel, **_FEATURES.options
    ).train
    df = materialize(
        _with_periods(features_df, hourly_df, folds + 1, panel).dropna(
            subset=[panel.target]
        ),
        "features",
    )
    sizes = dict(df.groupBy("_period").count().collect())
    results = run_concurrently(
        spark,
        [
            partial(_score_fold, df, sizes, f, models, panel)
            for f in range(1, folds + 1)
        ],
    )

    cv_maes = [
        fmean(errors)
        for errors in zip(*(fold.errors for fold in results if fold.errors))
    ]
    best_idx = int(np.argmin(cv_maes)) if cv_maes else None
    if best_idx is not None:
        metrics = {
            "mae": cv_maes[best_idx],
            "n_observations": sum(fold.n_validation for fold in results if fold.errors),
        }
        _refit_and_save(
            models[best_idx],
            TrainingSet(df.drop("_period"), panel),
            setup,
            output_dir,
            metrics,
        )
    records = [
        {
            "model": model.name,
            "alpha": model.settings["alpha"],
            "fold": fold_number,
            **fold._asdict(),
        }
        | {
            "mae": fold.errors[model_idx] if fold.errors else None,
            "cv_mae": cv_maes[model_idx] if cv_maes else None,
        }
        | {"is_best": int(model_idx == best_idx)}
        for model_idx, model in enumerate(models)
        for fold_number, fold in enumerate(results, start=1)
    ]
    return from_records(spark, records, _RESULT_SCHEMA)


def _with_periods(
    rows: DataFrame, hourly_df: DataFrame, n_periods: int, panel: Panel
) -> DataFrame:
    """Add a zero-based `_period` index that splits the time range of `hourly_df` into equal intervals.

    A row on a boundary is assigned to the later period.
    """
    timestamp = as_timestamp_ntz(panel.time)
    start, end = map(
        clock_literal, hourly_df.agg(F.min(timestamp), F.max(timestamp)).first()
    )
    boundary_flags = [
        ((timestamp - start) * n_periods >= (end - start) * i).cast("int")
        for i in range(1, n_periods)
    ]
    return rows.withColumn("_period", sum(boundary_flags))


def _score_fold(
    rows: DataFrame,
    sizes: dict[int, int],
    fold: int,
    models: Sequence[LinearForecaster],
    panel: Panel,
) -> _FoldResult:
    n_train = sum(size for period, size in sizes.items() if period < fold)
    n_validation = sizes.get(fold, 0)
    if not n_train or not n_validation:
        return _FoldResult(n_train, n_validation, ())
    train = TrainingSet(rows.filter(F.col("_period") < fold).drop("_period"), panel)
    preprocessor = Preprocessor.fit(train.rows, feature_columns(train.rows, panel))
    names = [
        feature.name
        for feature in preprocessor.features
        if train.target_deviation and not feature.is_constant
    ]
    covariances = np.ones((1, 1))
    if names:
        xy_array = F.array_append(
            preprocessor.input_array(train.rows, names),
            F.col(panel.target).cast("double"),
        )
        vectors_df = train.rows.select(xy_array.alias("x"))
        _, covariances = compute_means_and_covariances(
            vectors_df, [0.0] * len(names) + [train.target_mean]
        )
    variances = covariances.diagonal()[:-1]
    stddevs = np.sqrt(np.where(variances > 0, variances, 1.0))
    correlations = covariances[:-1, :-1] / np.outer(stddevs, stddevs)
    target_cov = covariances[:-1, -1] / stddevs

    mae_exprs = []
    for model in models:
        weights = solve_elastic_net(
            correlations, target_cov, *model.penalties(n_train), _MAX_ITERATIONS
        )
        terms = [
            f"{double_sql(weight)} * {quoted(name + '_scaled')}"
            for name, weight in zip(names, weights)
        ]
        forecast = F.greatest(
            F.expr(" + ".join([double_sql(train.target_mean), *terms])), F.lit(0.0)
        )
        mae_exprs.append(F.avg(F.abs(forecast - F.col(panel.target))))
    validation_df = preprocessor.transform(rows.filter(F.col("_period") == fold))
    return _FoldResult(n_train, n_validation, validation_df.agg(*mae_exprs).first())


def _refit_and_save(
    model: LinearForecaster,
    train: TrainingSet,
    setup: Setup,
    output_dir: str,
    cv_metrics: dict,
) -> None:
    start_time = time.perf_counter()
    model.fit(train)
    fit_seconds = time.perf_counter() - start_time
    store = RunStore(train.rows.sparkSession, output_dir)
    run_name = new_run_name(f"tuned_{model.name}")
    model.save(store.model_path(run_name))
    setup.features.save(store.spark, store.model_path(run_name))
    record_run(
        store,
        run_name,
        model,
        setup,
        fit_seconds,
        {"train": model.training_scores(train), "eval": cv_metrics},
    )
