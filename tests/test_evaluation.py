"""Tests for forecast accuracy metrics, using hand-calculated expected values."""

import pytest

from shelfcast.analytics import evaluation
from shelfcast.sources.schemas import SCORED_HOURS
from shelfcast.sources.tables import from_records
from tests.support import NAN, column, make_hourly_df, make_series_records

COLUMNS = ("y_true", "pred_candidate")


def scored(spark, *pairs):
    return from_records(
        spark, [dict(zip(COLUMNS, pair)) for pair in pairs], SCORED_HOURS
    )


@pytest.fixture(scope="module")
def two_usable(spark):
    return scored(spark, (2.0, 3.0), (4.0, 2.0), (50.0, NAN), (None, 50.0))


def test_computes_all_seven_metrics(spark, two_usable):
    history_df = make_hourly_df(
        spark,
        make_series_records([1.0, 2.0, None, 10.0, 4.0]),
        make_series_records([500.0], store=2),
    )
    metrics = evaluation.metrics_by_group(two_usable, [], *COLUMNS, history_df).first()
    assert tuple(metrics) == pytest.approx(
        (2, 1.5, 1.581139, 50, 53.33333, -0.5, -16.66667, 0.3)
    )


def test_zero_actual_inflates_mape(spark):
    assert evaluation.metrics_by_group(
        scored(spark, (0.0, 1.0)), [], *COLUMNS
    ).first().mape == pytest.approx(1e10)


def test_naive_error_falls_back_to_mean_when_period_is_too_long_for_all_series(
    spark, two_usable
):
    history_df = make_hourly_df(spark, make_series_records([1.0, 2.0, 10.0, 7.0]))
    errors_df = evaluation.mase_by_seasonal_period(
        two_usable, "y_true", ["pred_candidate"], history_df, periods=[2, 4]
    )
    assert column(errors_df, "naive_error", "seasonal_period") == [7, 2]


def test_tail_scale_uses_only_last_rows_of_history(spark, two_usable):
    history_df = make_hourly_df(spark, make_series_records([1.0, 2.0, 10.0, 7.0]))
    errors_df = evaluation.mase_by_seasonal_period(
        two_usable,
        "y_true",
        ["pred_candidate"],
        history_df,
        periods=[1, 3, 4],
        scale=evaluation.tail_errors,
    )
    assert column(errors_df, "naive_error", "seasonal_period") == pytest.approx(
        [NAN, 5.5, 2], nan_ok=True
    )


def test_mase_is_null_without_history(spark, two_usable):
    errors_df = evaluation.mase_by_seasonal_period(
        two_usable, "y_true", ["pred_candidate"], make_hourly_df(spark), periods=[1]
    )
    assert errors_df.collect() == [("pred_candidate", 1, 1.5, None, None)]
    assert (
        evaluation.compare_predictions(
            two_usable, "y_true", ["pred_candidate"], make_hourly_df(spark)
        )
        .first()
        .mase
        is None
    )


def test_null_stock_status_is_stockout_in_status_report_but_not_in_segments(two_usable):
    assert column(
        evaluation.metrics_by_stock_status(two_usable, *COLUMNS), "stock_status"
    ) == ["stockout"]
    segments_df = evaluation.error_by_segment(two_usable, *COLUMNS, volume_threshold=4)
    counts = dict(segments_df.select("segment", "n_observations").collect())
    assert counts == {
        "high": 1,
        "low": 1,
        "peak": 0,
        "offpeak": 2,
        "stockout": 0,
        "in-stock": 2,
    }


def test_empty_input_returns_all_six_segments(spark):
    assert (
        column(evaluation.error_by_segment(scored(spark), *COLUMNS), "mae")
        == [None] * 6
    )
