"""Build DataFrames of coefficients, feature importances and training summaries from fitted models."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.base import Forecaster
from shelfcast.models.linear import LinearForecaster
from shelfcast.models.trees import TreeForecaster
from shelfcast.sources.schemas import DOUBLE, INT, LONG, TEXT, struct_of
from shelfcast.sources.tables import from_records


def sort_by_importance(importances: Mapping[str, float]) -> list[tuple[str, float]]:
    """Sort features by descending importance, breaking ties by name."""
    return sorted(importances.items(), key=lambda entry: (-entry[1], entry[0]))


def coefficient_table(spark: SparkSession, model: LinearForecaster) -> DataFrame:
    """Return each feature's coefficient and its absolute value as `importance`, followed by an intercept row."""
    importances = model.feature_importance()
    records = [
        {"feature": name, "coefficient": value, "importance": importances.get(name)}
        for name, value in model.coefficients().items()
    ]
    return from_records(
        spark, records, struct_of(feature=TEXT, coefficient=DOUBLE, importance=DOUBLE)
    )


def importance_ranking(spark: SparkSession, model: TreeForecaster) -> DataFrame:
    """Rank features by importance (`place`), with the top 5 and top 10 features' shares of total importance."""
    ranked = sort_by_importance(model.feature_importance())
    values = [value for _, value in ranked]
    model_stats = {
        f"top_{k}_share": sum(values[:k]) / sum(values) if any(values) else None
        for k in (5, 10)
    }
    model_stats["n_estimators"] = model.summary()["n_estimators"]
    records = [
        {"feature": name, "importance": value, "place": rank, **model_stats}
        for rank, (name, value) in enumerate(ranked, start=1)
    ]
    schema = struct_of(
        feature=TEXT,
        importance=DOUBLE,
        place=INT,
        top_5_share=DOUBLE,
        top_10_share=DOUBLE,
        n_estimators=INT,
    )
    return from_records(spark, records, schema)


def member_importance_table(spark: SparkSession, model: TreeForecaster) -> DataFrame:
    """Return each feature's importance per ensemble member (`<member>_importance`) and the mean across members."""
    by_member = {
        f"{member}_importance": importances
        for member, importances in model.member_importances().items()
    }
    records = [
        {
            "feature": name,
            "importance": mean,
            **{column: importances[name] for column, importances in by_member.items()},
        }
        for name, mean in sort_by_importance(model.feature_importance())
    ]
    return from_records(
        spark,
        records,
        struct_of(feature=TEXT, **dict.fromkeys(by_member, DOUBLE), importance=DOUBLE),
    )


def training_summaries(spark: SparkSession, models: Iterable[Forecaster]) -> DataFrame:
    """Return each model's feature count, row count and training R-squared, based on raw (unfloored) predictions."""
    schema = struct_of(model=TEXT, n_features=INT, n_samples=LONG, train_r2=DOUBLE)
    return from_records(spark, (model.summary() for model in models), schema)
