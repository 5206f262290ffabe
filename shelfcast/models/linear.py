"""Linear demand models: least squares, ridge, lasso and elastic net.

The covariance matrix is computed in one distributed pass. The coefficients and the training R-squared
are derived from it, so solver iterations require no further passes over the data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import double_sql, quoted
from shelfcast.models.base import GlobalForecaster, TrainingSet
from shelfcast.operators.moments import compute_means_and_covariances
from shelfcast.sources import files

_PREPROCESSING = {"fill_missing": True, "scaling": "standard"}

# An L2 penalty too small to affect the fit. It selects the minimum-norm solution when features are collinear.
_TIE_BREAKING_PENALTY = 1e-9


class LinearForecaster(GlobalForecaster):
    """Linear regression with optional regularization. For coefficients w, the models minimize:

    - `linear`: the sum of squared errors, choosing the minimum-norm solution among equally good fits
    - `ridge`: the sum of squared errors + alpha * ||w||_2^2
    - `lasso`: half the mean squared error + alpha * ||w||_1
    - `elasticnet`: half the mean squared error + alpha * (l1_ratio * ||w||_1 + (1 - l1_ratio) * ||w||_2^2 / 2)

    The intercept is never penalized.
    """

    PRESETS = {
        "linear": _PREPROCESSING,
        "ridge": {"alpha": 1.0, **_PREPROCESSING},
        "lasso": {"alpha": 1.0, "max_iter": 1000, **_PREPROCESSING},
        "elasticnet": {
            "alpha": 1.0,
            "l1_ratio": 0.5,
            "max_iter": 1000,
            **_PREPROCESSING,
        },
    }

    _weights: dict[str, float]
    _intercept: float

    def coefficients(self) -> dict[str, float]:
        """Return each feature's coefficient on the preprocessed scale, followed by the `intercept`."""
        self._require_fitted()
        return self._weights | {"intercept": self._intercept}

    def feature_importance(self) -> dict[str, float]:
        self._require_fitted()
        return {name: abs(weight) for name, weight in self._weights.items()}

    def formula(self, feature_values: Mapping[str, Column]) -> Column:
        """Build the prediction expression, floored at 0, for higher-order functions. Inputs must be finite or null."""
        self._require_fitted()
        prediction = F.lit(self._intercept)
        for feature in self.preprocessor.features:
            value = F.coalesce(feature_values[feature.name], F.lit(feature.if_missing))
            prediction = prediction + (value - feature.center) * (
                self._weights[feature.name] / feature.scale
            )
        return F.greatest(prediction, F.lit(0.0))

    def penalties(self, n_rows: int) -> tuple[float, float]:
        """Return the penalties (l1, l2) in the objective MSE / 2 + l1 * ||w||_1 + l2 * ||w||_2^2 / 2."""
        if self.name == "linear":
            return 0.0, _TIE_BREAKING_PENALTY
        alpha = self.settings["alpha"]
        if self.name == "ridge":
            return 0.0, alpha / n_rows
        l1_ratio = self.settings.get("l1_ratio", 1.0)
        return alpha * l1_ratio, alpha * (1 - l1_ratio)

    def _fit_inputs(self, train: TrainingSet) -> dict[str, Any]:
        """Fit the coefficients. `train_r2` uses raw (unfloored) predictions, and is None for a constant target."""
        target = self.panel.target
        target_std = train.target_deviation
        self._weights, self._intercept = (
            dict.fromkeys(self.preprocessor.names, 0.0),
            train.target_mean,
        )
        nonconstant_features = [
            feature for feature in self.preprocessor.features if not feature.is_constant
        ]
        if not nonconstant_features or target_std == 0:
            return {"train_r2": 0.0 if target_std else None}
        if not math.isfinite(target_std):
            raise ValueError("A training target is infinite")
        inputs = self.preprocessor.inputs_sql(train.rows)
        columns = [
            *(inputs[feature.name] for feature in nonconstant_features),
            f"double({quoted(target)})",
        ]
        vectors_df = train.rows.selectExpr(f"array({', '.join(columns)}) AS x")
        scaled_fill_values = [
            (feature.if_missing - feature.center) / feature.scale
            for feature in nonconstant_features
        ]
        means, covariances = compute_means_and_covariances(
            vectors_df, [*scaled_fill_values, train.target_mean]
        )

        # Standardize the inputs to keep the system well conditioned when feature scales differ widely.
        variances = covariances.diagonal()[:-1]
        stds = np.sqrt(np.where(variances > 0, variances, 1.0))
        gram = covariances[:-1, :-1] / np.outer(stds, stds)
        xty = covariances[:-1, -1] / stds
        l1, l2 = self.penalties(train.n_rows)
        scale = 1.0 if self.name == "linear" else stds
        weights = solve_elastic_net(
            gram, xty, l1 / scale, l2 / scale**2, self.settings.get("max_iter", 0)
        )
        self._weights.update(
            zip(
                (feature.name for feature in nonconstant_features),
                (weights / stds).tolist(),
            )
        )
        self._intercept = float(means[-1] - means[:-1] @ (weights / stds))
        return {
            "train_r2": min(
                float(weights @ (2 * xty - gram @ weights) / covariances[-1, -1]), 1.0
            )
        }

    def _score(self, rows: DataFrame, output_col: str) -> DataFrame:
        inputs = self.preprocessor.inputs_sql(rows)
        terms = [
            f"{double_sql(weight)} * {inputs[name]}"
            for name, weight in self._weights.items()
            if weight
        ]
        return rows.withColumn(
            output_col, F.expr(" + ".join([double_sql(self._intercept), *terms]))
        )

    def _save_state(self, path: str) -> None:
        super()._save_state(path)
        files.write_json(
            self._spark,
            f"{path}/linear.json",
            {"intercept": self._intercept, "weights": self._weights},
        )

    def _load_state(self, path: str) -> None:
        super()._load_state(path)
        state = files.read_json(self._spark, f"{path}/linear.json")
        self._weights, self._intercept = state["weights"], state["intercept"]


def solve_elastic_net(
    gram: np.ndarray,
    xty: np.ndarray,
    l1: float | np.ndarray,
    l2: float | np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Find the weights w that minimize w'(gram)w / 2 - xty'w + l1 |w| + l2 w'w / 2, using coordinate descent.

    Each penalty is either a scalar or an array with one value per weight.
    """
    gram = gram + l2 * np.eye(len(xty))
    thresholds = np.broadcast_to(l1, len(xty))
    if not thresholds.any():
        return np.linalg.lstsq(gram, xty, rcond=None)[0]
    weights = np.zeros(len(xty))
    for _ in range(max_iter):
        previous_weights = weights.copy()
        for index, (row, threshold) in enumerate(zip(gram, thresholds)):
            rho = xty[index] - row @ weights + row[index] * weights[index]
            weights[index] = (
                (rho - math.copysign(threshold, rho)) / row[index]
                if abs(rho) > threshold
                else 0.0
            )
        if np.abs(weights - previous_weights).max() <= 1e-12 * np.abs(weights).max():
            break
    return weights
