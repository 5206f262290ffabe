"""Demand forecasting models. All of them support `create_model(name).fit(train).predict(rows)`."""

from shelfcast.models.base import (
    Forecaster,
    NotFittedError,
    TrainingSet,
    create_model,
    is_saved,
    load_model,
    model_names,
)
from shelfcast.models.linear import LinearForecaster

__all__ = [
    "Forecaster",
    "LinearForecaster",
    "NotFittedError",
    "TrainingSet",
    "create_model",
    "is_saved",
    "load_model",
    "model_names",
]
