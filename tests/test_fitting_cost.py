"""Tests that bound the cost of fitting a linear model: data passes, row counts and memory usage."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from shelfcast.models import LinearForecaster, TrainingSet
from shelfcast.operators import rolling
from shelfcast.operators.quantiles import compute_histograms, find_values_at_ranks
from tests.support import physical_plan, session_settings


def count_fit_passes(spark, model_name):
    """Count the data passes of a model fit when preprocessing is already fitted. Also verify the training R-squared."""
    inputs = np.random.default_rng(0).normal(size=(500, 3)) * [1, 50, 2] + [0, 1e9, 0]
    pdf = pd.DataFrame(
        {
            "a": inputs[:, 0],
            "b": inputs[:, 1],
            "sale_amount": (inputs - [0, 1e9, 0]) @ [9, 0.1, 1],
        }
    )
    df = spark.createDataFrame(pdf).coalesce(2)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    training_set = TrainingSet(df.mapInArrow(count_rows, df.schema))
    LinearForecaster(model_name).fit(training_set)
    rows_read_before = rows_read.value
    model = LinearForecaster(model_name).fit(training_set)
    passes = (rows_read.value - rows_read_before) / len(pdf)
    assert model.summary()["train_r2"] == pytest.approx(
        model.training_scores(training_set)["r2"], abs=1e-9
    )
    return passes


@pytest.mark.parametrize("name", ["ridge", "elasticnet", "linear", "lasso"])
def test_fit_and_r2_are_computed_in_one_pass(spark, name):
    assert count_fit_passes(spark, name) == 1


def test_wide_table_statistics_are_exact_without_explode(spark, monkeypatch):
    edge_case_exprs = [
        "double(NULL)",
        "0.1D",
        "1e9 + id % 3",
        "IF(id % 4 = 0, double(id), NULL)",
        "double(id % 3 - 1)",
    ]
    exprs = [*edge_case_exprs, *(f"hash(id, {n}) / 1e{n}" for n in range(15))]
    wide_df = spark.range(3000, numPartitions=3).selectExpr(
        *(f"{sql} AS c{n}" for n, sql in enumerate(exprs))
    )
    expected = wide_df.toPandas().drop(columns="c0")
    original_to_arrow = type(wide_df).toArrow
    plans = []
    monkeypatch.setattr(
        type(wide_df),
        "toArrow",
        lambda df: plans.append(physical_plan(df)) or original_to_arrow(df),
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        histograms = compute_histograms(wide_df)
    assert len(plans) == 1 and "Generate" not in plans[0]
    assert histograms["c0"].count == 0 and histograms["c1"].is_constant
    values_at_ranks = find_values_at_ranks(
        wide_df, histograms, dict.fromkeys(expected, [333])
    )
    for name, column in expected.items():
        assert (histograms[name].count, values_at_ranks[name][333]) == (
            column.count(),
            column.sort_values().iloc[333],
        )
        assert (histograms[name].mean, histograms[name].variance) == pytest.approx(
            (column.mean(), column.var(ddof=0))
        )


def test_batch_statistics_do_not_materialize_all_weekly_windows_at_once():
    amounts = pd.Series(np.random.default_rng(0).random(10_000))
    padded_values = np.r_[np.full(167, np.nan), amounts]
    tracemalloc.start()
    actual = rolling._batch_statistics(
        padded_values, np.arange(1, 10_001), 168, rolling.STATISTICS
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 10_000 * 168 * 8 / 3
    for name in rolling.STATISTICS:
        np.testing.assert_allclose(
            actual[name], amounts.rolling(168, min_periods=1).agg(name).fillna(0)
        )
