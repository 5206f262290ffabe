"""Synthetic hourly panel data with a known demand pattern, and NumPy reference implementations of the models."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd

from shelfcast.sources.schemas import HOURLY
from tests.support import INF, NAN, hour, write_table

TRAIN_HOURS, EVAL_HOURS = 384, 72
NON_FEATURE_COLUMNS = ["city_id", "store_id", "product_id", "dt", "sale_amount"]


def make_synthetic_records(first_hour: int, n_hours: int, seed: int) -> list[dict]:
    """Generate sales that depend on series, hour and discount, with gaps, duplicates, nulls, NaN and infinities."""
    rng = np.random.default_rng(seed)
    records = []
    for store, product in [(0, 0), (0, 1), (1, 0), (1, 2), (2, 1), (2**40, 3)]:
        for offset in range(first_hour, first_hour + n_hours):
            discount = float(rng.choice([0, 0, 10, 30]))
            in_stock = int(rng.random() > 0.1)
            demand = (
                (4 + 9 * product + store % 3)
                * (1.2 + np.sin(offset * np.pi / 12))
                * (1 + discount / 50)
            )
            amount = round(max(demand + rng.normal(), 0) * 4) / 4 * in_stock
            record = {
                "city_id": None if store == 2 else store % 2,
                "store_id": store,
                "management_group_id": 1,
                "first_category_id": product % 2,
                "second_category_id": product,
                "product_id": product,
                "dt": hour(offset),
                "sale_amount": rng.choice(
                    [amount, None, NAN, -2.0], p=[0.97, 0.01, 0.01, 0.01]
                ),
                "hours_sale": int(amount > 0),
                "stock_hour6_22_cnt": int(rng.integers(17)),
                "hours_stock_status": in_stock if rng.random() > 0.02 else None,
                "discount": discount if rng.random() > 0.02 else None,
                "holiday_flag": int(offset // 24 % 9 == 0),
                "activity_flag": (
                    int(rng.random() > 0.7) if rng.random() > 0.6 else None
                ),
                "precpt": float(offset // 24 % 3),
                "avg_temperature": rng.normal(12, 5),
                "avg_humidity": rng.choice([rng.uniform(30, 90), NAN], p=[0.9, 0.1]),
                "avg_wind_level": rng.choice(
                    [rng.uniform(0, 5), INF, -INF], p=[0.99, 0.005, 0.005]
                ),
            }
            records += [record] * rng.choice([0, 1, 2], p=[0.03, 0.95, 0.02])
    singleton_series_record = {
        "store_id": 100 + seed,
        "product_id": 0,
        "dt": hour(first_hour),
        "sale_amount": 3.0,
    }
    return [*records, singleton_series_record]


def write_synthetic_data(
    output_dir: Path, eval_records: Sequence[dict] | None = None
) -> str:
    write_table(
        output_dir / "hourly_train.parquet",
        make_synthetic_records(0, TRAIN_HOURS, seed=1),
        HOURLY,
    )
    write_table(
        output_dir / "hourly_eval.parquet",
        eval_records or make_synthetic_records(TRAIN_HOURS, EVAL_HOURS, seed=2),
        HOURLY,
    )
    return str(output_dir)


def standardise_features(
    train_pdf: pd.DataFrame, other_pdf: pd.DataFrame
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Clip the features of both DataFrames, then median-impute and standardise them using training statistics."""
    train_pdf, other_pdf = (
        pdf.drop(columns=NON_FEATURE_COLUMNS, errors="ignore")
        .astype(float)
        .clip(-1e10, 1e10)
        for pdf in (train_pdf, other_pdf)
    )
    medians = train_pdf.median().dropna()
    train_pdf, other_pdf = (
        pdf[medians.index].fillna(medians) for pdf in (train_pdf, other_pdf)
    )
    scale = train_pdf.std(ddof=0).where(train_pdf.nunique() > 1, 1.0)
    return (train_pdf - train_pdf.mean()) / scale, (
        other_pdf - train_pdf.mean()
    ) / scale


def solve_linear(
    model_name: str, features: pd.DataFrame, target: pd.Series, alpha: float = 1.0
) -> np.ndarray:
    """Return the fitted coefficients. Features must be standardised, so the intercept is the target mean."""
    x = features.to_numpy()
    y = (target - target.mean()).to_numpy()
    if model_name == "linear":
        return np.linalg.lstsq(x, y, rcond=1e-9)[0]
    if model_name == "ridge":
        return np.linalg.solve(x.T @ x + alpha * np.eye(x.shape[1]), x.T @ y)
    l1_penalty, l2_penalty = {
        "lasso": (alpha, 0.0),
        "elasticnet": (alpha / 2, alpha / 2),
    }[model_name]
    gram, xty = x.T @ x / len(y), x.T @ y / len(y)
    step_size = 1 / (np.linalg.norm(gram, 2) + l2_penalty)
    weights = np.zeros(x.shape[1])
    for _ in range(50_000):
        updated_weights = weights - step_size * (
            gram @ weights - xty + l2_penalty * weights
        )
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - step_size * l1_penalty, 0
        )
    return weights


def relative_mae(predictions: pd.DataFrame, data_dir: str) -> float:
    """Return the forecast MAE divided by the MAE of a baseline that always predicts the training mean."""
    train_mean = pd.read_parquet(f"{data_dir}/hourly_train.parquet").sale_amount.mean()
    actual = predictions.sale_amount
    return (predictions.prediction - actual).abs().mean() / (
        train_mean - actual
    ).abs().mean()
