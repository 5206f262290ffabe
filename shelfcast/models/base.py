"""Forecaster base classes: settings, input validation, non-negative predictions and model persistence."""

from __future__ import annotations

import json
import logging
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import partial
from typing import Any, ClassVar, Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SALES, Panel, require_columns
from shelfcast.functions.accuracy import accuracy_metrics, r_squared
from shelfcast.functions.values import alias_columns, nan_to_null
from shelfcast.models.preprocessing import Preprocessor, feature_columns
from shelfcast.operators.cleaning import drop_missing_target
from shelfcast.sources import files

log = logging.getLogger(__name__)

Settings = Mapping[str, Any]
T = TypeVar("T")

_METADATA_FILE = "model.json"
_MODEL_REGISTRY: dict[str, type[Forecaster]] = {}


class NotFittedError(RuntimeError):
    """Raised when a model is used before it is fitted or loaded."""


class TrainingSet:
    """Training rows with a non-missing target, validated once, with a cache of results shared across models."""

    def __init__(self, rows: DataFrame, panel: Panel = SALES):
        require_columns(rows, [panel.target])
        target = nan_to_null(panel.target)
        stats = rows.agg(
            F.count("*"), F.count(target), F.avg(target), F.stddev_pop(target)
        ).first()
        total, self.n_rows, self.target_mean, self.target_deviation = stats
        if self.n_rows == 0:
            raise ValueError(
                "The training input is empty"
                if total == 0
                else "No training row has a target"
            )
        if self.n_rows < total:
            log.warning(
                "%d of %d training rows have a missing target and are left out",
                total - self.n_rows,
                total,
            )
        self.rows = drop_missing_target(rows, panel)
        self._results: dict[str, Any] = {}
        self._locks: dict[str, threading.Lock] = {}

    def shared(self, cache_key: Any, compute: Callable[[], T]) -> T:
        """Return the result of `compute`, memoized by the JSON-serializable `cache_key`. Thread-safe."""
        key = json.dumps(cache_key, sort_keys=True)
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]


class Forecaster(ABC):
    """Base class for demand models. Subclasses register their model names and default settings in `PRESETS`."""

    PRESETS: ClassVar[dict[str, Settings]] = {}

    def __init_subclass__(cls) -> None:
        _MODEL_REGISTRY.update(dict.fromkeys(vars(cls).get("PRESETS", ()), cls))

    def __init__(
        self, name: str, settings: Settings | None = None, panel: Panel = SALES
    ):
        if name not in self.PRESETS:
            raise ValueError(
                f"Unknown model {name!r}; choose from {', '.join(self.PRESETS)}"
            )
        self.name = name
        self.settings = _apply_overrides(self.PRESETS[name], settings or {})
        self.panel = panel
        self.training: dict[str, Any] | None = None
        self._spark: SparkSession | None = None

    @property
    def is_fitted(self) -> bool:
        return self.training is not None

    def fit(self, train: DataFrame | TrainingSet) -> Self:
        """Fit on the rows with a non-missing target. Raise `ValueError` if there are none."""
        if isinstance(train, DataFrame):
            train = TrainingSet(train, self.panel)
        self._spark, self.training = train.rows.sparkSession, None
        self.training = {"n_samples": train.n_rows} | self._fit(train)
        log.info("Fitted %s", self.summary())
        return self

    def predict(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, floored at 0 because demand cannot be negative."""
        self._require_fitted()
        return self._score(rows, output_col).withColumn(
            output_col, F.greatest(F.col(output_col), F.lit(0.0))
        )

    def training_scores(self, train: TrainingSet) -> dict[str, Any]:
        """Return accuracy metrics on the training set. `r2` uses the raw (unfloored) predictions."""

        def compute_scores() -> dict[str, Any]:
            actual = F.col(self.panel.target)
            fitted = F.col("_fitted")
            scores = accuracy_metrics(actual, F.greatest(fitted, F.lit(0.0))) | {
                "r2": r_squared(actual, fitted)
            }
            return (
                self._score_training(train, "_fitted")
                .agg(*alias_columns(scores))
                .first()
                .asDict()
            )

        return train.shared(["scores", self.name, self.settings], compute_scores)

    def feature_importance(self) -> dict[str, float]:
        """Return the importance of each feature, or an empty dict for models without features."""
        self._require_fitted()
        return {}

    def summary(self) -> dict[str, Any]:
        """Return the model's name and settings, plus training statistics if it is fitted."""
        return {
            "model": self.name,
            "is_fitted": self.is_fitted,
            "settings": self.settings,
            **(self.training or {}),
        }

    def save(self, path: str) -> None:
        """Save everything needed for scoring to a directory, creating it if needed. Never overwrites a saved model.

        Each attempt writes to its own subdirectory, and the metadata file that points to it is written last
        as a commit marker. An interrupted save is therefore not treated as a model and does not block a retry.
        """
        self._require_fitted()
        if is_saved(self._spark, path):
            raise FileExistsError(f"A model is already saved at {path}")
        state_dir = f"state-{uuid.uuid4().hex}"
        self._save_state(f"{path}/{state_dir}")
        metadata = {
            "name": self.name,
            "settings": self.settings,
            "panel": asdict(self.panel),
            "state": state_dir,
        }
        files.write_json(
            self._spark,
            f"{path}/{_METADATA_FILE}",
            metadata | {"training": self.training},
        )

    def _require_fitted(self) -> None:
        if not self.is_fitted:
            raise NotFittedError(f"Model {self.name!r} has not been fitted")

    def _score_training(self, train: TrainingSet, output_col: str) -> DataFrame:
        """Return the target and the raw (unfloored) prediction for every training row."""
        return self._score(train.rows, output_col)

    @abstractmethod
    def _fit(self, train: TrainingSet) -> dict[str, Any]:
        """Fit the model and return training statistics."""

    @abstractmethod
    def _score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the raw (unfloored) prediction, or null where the model cannot predict."""

    @abstractmethod
    def _save_state(self, path: str) -> None:
        """Write the fitted state to `path`."""

    @abstractmethod
    def _load_state(self, path: str) -> None:
        """Load the fitted state written by `_save_state`."""


class GlobalForecaster(Forecaster):
    """A single model for all series, fitted on preprocessed numeric features."""

    preprocessor: Preprocessor

    @property
    def _preprocessing(self) -> Settings:
        return {name: self.settings[name] for name in ("fill_missing", "scaling")}

    def _fit(self, train: TrainingSet) -> dict[str, Any]:
        fit = partial(
            Preprocessor.fit,
            train.rows,
            feature_columns(train.rows, self.panel),
            **self._preprocessing,
        )
        self.preprocessor = train.shared(["preprocessor", self._preprocessing], fit)
        return {"n_features": len(self.preprocessor.features)} | self._fit_inputs(train)

    @abstractmethod
    def _fit_inputs(self, train: TrainingSet) -> dict[str, Any]:
        """Fit the model on the preprocessed features and return training statistics."""

    def _save_state(self, path: str) -> None:
        self.preprocessor.save(self._spark, f"{path}/features.json")

    def _load_state(self, path: str) -> None:
        self.preprocessor = Preprocessor.load(self._spark, f"{path}/features.json")


def model_names() -> list[str]:
    return sorted(_MODEL_REGISTRY)


def create_model(
    name: str, settings: Settings | None = None, panel: Panel = SALES
) -> Forecaster:
    """Create an unfitted model, with `settings` overriding its defaults."""
    if name not in _MODEL_REGISTRY:
        raise ValueError(
            f"Unknown model {name!r}; choose from {', '.join(model_names())}"
        )
    return _MODEL_REGISTRY[name](name, settings, panel)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a fully saved model."""
    return files.exists(spark, f"{path}/{_METADATA_FILE}")


def load_model(spark: SparkSession, path: str) -> Forecaster:
    """Load a saved model for scoring. The training data is not required."""
    if not is_saved(spark, path):
        raise FileNotFoundError(f"No saved model at {path}")
    metadata = files.read_json(spark, f"{path}/{_METADATA_FILE}")
    panel = Panel(**metadata["panel"] | {"keys": tuple(metadata["panel"]["keys"])})
    model = create_model(metadata["name"], metadata["settings"], panel)
    model._spark, model.training = spark, metadata["training"]
    model._load_state(f"{path}/{metadata['state']}")
    return model


def _apply_overrides(defaults: Settings, overrides: Settings) -> dict[str, Any]:
    unknown_keys = sorted(set(overrides) - set(defaults))
    if unknown_keys:
        raise ValueError(
            f"Unknown settings {', '.join(unknown_keys)}; choose from {', '.join(defaults)}"
        )
    return {
        key: (
            _apply_overrides(value, overrides.get(key, {}))
            if isinstance(value, Mapping)
            else overrides.get(key, value)
        )
        for key, value in defaults.items()
    }
