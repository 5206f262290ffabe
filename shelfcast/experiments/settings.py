"""Declarative experiment configuration: input paths, column names, feature set and model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import SALES, Panel
from shelfcast.experiments.feature_sets import FeatureSet
from shelfcast.experiments.runner import Run, compare_models, run_experiment
from shelfcast.functions.calendar import as_timestamp_ntz
from shelfcast.models.base import Settings
from shelfcast.sources.schemas import DAILY, HOURLY, with_panel_names
from shelfcast.sources.splits import (
    Splits,
    read_parquet_and_csv_splits,
    read_parquet_splits,
)


@dataclass(frozen=True)
class ExperimentSettings:
    """Experiment configuration. Each field corresponds to a key in the settings file.

    Both splits are hourly Parquet by default. With `daily`, they hold daily rows with stock vectors, as Parquet
    for training and CSV for evaluation. `target` and `time` are the source column names for the amount and date.
    `feature_options` holds the feature set's `lags` and `windows`, and `model_settings` overrides the model defaults.
    """

    train_path: str
    eval_path: str
    output_dir: str
    daily: bool = False
    target: str = SALES.target
    time: str = SALES.time
    features: str = "full"
    feature_options: Mapping[str, Any] = field(default_factory=dict)
    model: str = "linear"
    model_settings: Settings = field(default_factory=dict)
    name: str | None = None
    sample_size: int | None = None
    sample_fraction: float | None = None

    @property
    def panel(self) -> Panel:
        return Panel(time=self.time, target=self.target)

    def read_splits(self, spark: SparkSession) -> Splits:
        """Read both splits, which must contain the configured columns. Dates are cast to midnight timestamps."""
        paths = (self.train_path, self.eval_path)
        required = self.panel.columns
        schema = with_panel_names(DAILY if self.daily else HOURLY, self.panel)
        if not self.daily:
            return read_parquet_splits(spark, *paths, schema, required)
        splits = read_parquet_and_csv_splits(
            spark, *paths, schema, f"{self.output_dir}/rejected", required=required
        )
        return Splits(
            *(df.withColumn(self.time, as_timestamp_ntz(self.time)) for df in splits)
        )

    def run(self, spark: SparkSession) -> Run:
        """Fit, score and save the configured model; see `run_experiment`."""
        splits = self.read_splits(spark)
        return run_experiment(
            splits,
            self.output_dir,
            self.model,
            self.model_settings,
            self.name,
            **self._setup(),
        )

    def compare(self, spark: SparkSession, models: Mapping[str, Settings]) -> DataFrame:
        """Run the given models instead of the configured one; see `compare_models`."""
        splits = self.read_splits(spark)
        return compare_models(
            splits, self.output_dir, models, self.name or "comparison", **self._setup()
        )

    def _setup(self) -> dict[str, Any]:
        return {
            "features": FeatureSet(self.features, self.feature_options),
            "panel": self.panel,
            "sample_size": self.sample_size,
            "sample_fraction": self.sample_fraction,
            "inputs": (self.train_path, self.eval_path),
        }
