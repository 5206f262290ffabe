"""Tests for data profiling, approximate statistics and exploration tables on small synthetic inputs."""

import datetime

import numpy as np
import pandas as pd
import pytest

from shelfcast.analytics import exploration, profiling
from shelfcast.plans.exploration import approx_feature_quartiles
from shelfcast.sources.schemas import DAILY
from shelfcast.sources.tables import from_records
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_hourly_df,
    make_transactions_df,
    make_series_records,
)


def test_summary_computes_stockout_hours_by_slot_and_rate_by_row(spark):
    base_record = {"store_id": 1, "dt": datetime.date(2025, 1, 20), "sale_amount": NAN}
    daily_df = from_records(
        spark,
        [base_record | {"hours_stock_status": v} for v in ([1, 0, 0], [1, 1, None])],
        DAILY,
    )
    summary = profiling.summarize_data(daily_df, daily_df.limit(1)).first()
    assert (
        summary.stockout_hours,
        summary.stockout_rate_percent,
        summary.duplicate_rows,
    ) == (2, 50, 1)
    assert (
        summary.eval_rows,
        summary.median_sales,
        summary.total_store_product_combinations,
    ) == (1, None, 0)


def test_summary_accepts_scalar_stock_flags_and_counts_whole_days(spark):
    stockout_records = make_series_records([0.0], start=23, hours_stock_status=0)
    df = make_hourly_df(
        spark,
        stockout_records,
        make_series_records([4.0], start=46, hours_stock_status=1),
    )
    summary = profiling.summarize_data(df, df).first()
    assert (
        summary.stockout_hours,
        summary.zero_sales_percentage,
        summary.duration_days,
    ) == (1, 50, 0)


def test_validation_warns_on_quality_issues_and_raises_on_invalid_input(spark, caplog):
    df = make_hourly_df(
        spark,
        make_series_records([1.0, NAN], discount=5.0),
        make_series_records([1.0, 2.0], store=2, precpt=INF),
    )
    findings = dict(
        profiling.validate_training_input(df).select("column_name", "finding").collect()
    )
    assert (
        findings.items()
        >= {
            "sale_amount": "missing_target",
            "discount": "ok",
            "city_id": "mostly_missing",
        }.items()
    )
    assert "missing_target: sale_amount lacks 1 values" in caplog.text
    with pytest.raises(ValueError, match="empty"):
        profiling.validate_training_input(make_hourly_df(spark))
    with pytest.raises(ValueError, match="absent: product_id, dt"):
        profiling.validate_training_input(df.drop("dt", "product_id"))


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(150_000).selectExpr(
        "nullif(id % 3, 2) AS city_id",
        "nullif(id % 101, 0) AS store_id",
        "id % 997 AS product_id",
        "date_add(DATE '2025-01-20', int(id % 89)) AS dt",
    )
    estimates_df = profiling.approx_dimension_counts(df)
    pdf = df.toPandas()
    dimensions = [
        ["store_id"],
        ["product_id"],
        ["store_id", "product_id"],
        ["store_id", "product_id", "dt"],
    ]
    assert estimates_df.count() == 4
    for scope, city, n_rows, *estimates in estimates_df.collect():
        group_pdf = (
            pdf
            if scope == "all"
            else pdf[pdf.city_id.isna() if city is None else pdf.city_id == city]
        )
        assert n_rows == len(group_pdf)
        exact_counts = [
            len(group_pdf[key_columns].dropna().drop_duplicates())
            for key_columns in dimensions
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.03)
    assert_same_rows(
        estimates_df.drop("n_rows"),
        profiling.approx_dimension_counts(df.union(df)).drop("n_rows"),
    )


def test_approx_distinct_counts_are_zero_for_empty_input(spark):
    assert profiling.approx_dimension_counts(make_transactions_df(spark)).collect() == [
        ("all", None, 0, 0, 0, 0, 0)
    ]


def test_approx_quartiles_stay_within_rank_error_bound(spark, planted_data):
    pdf = pd.read_parquet(f"{planted_data}/hourly_train.parquet")
    actual = approx_feature_quartiles(spark, planted_data).collect()
    assert len(actual) == 15
    for name, n, *quartiles in actual:
        values = pdf[name].astype(float)[lambda values: np.isfinite(values)]
        assert n == len(values)
        for probability, estimate in zip([0.25, 0.5, 0.75], quartiles):
            if n == 0:
                assert estimate is None
            else:
                assert (values < estimate).sum() <= (probability + 0.001) * n + 1
                assert (values <= estimate).sum() >= (probability - 0.001) * n - 1


def test_merged_sketches_stay_within_rank_error_bound_on_large_input(spark):
    ranks_df = spark.range(0, 3_000_017, numPartitions=40).selectExpr(
        "id * 7919 % 3000017 AS shuffled", "id AS sorted"
    )
    for _, n, *quartiles in profiling.approx_quartiles(
        ranks_df, ranks_df.columns
    ).collect():
        assert n == 3_000_017 and quartiles == pytest.approx(
            [n / 4, n / 2, 3 * n / 4], abs=0.001 * n
        )


@pytest.mark.parametrize(
    ("amounts", "median", "skew"),
    [
        ([1.0, 2.0, 10.0, 4.0, NAN], 3, 1.469335),
        ([0.1] * 3, 0.1, 0),
        ([1.0, 2.0], 1.5, None),
        ([None], None, None),
    ],
)
def test_describe_target_returns_interpolated_median_and_sample_skewness(
    spark, amounts, median, skew
):
    stats = exploration.describe_target(
        make_hourly_df(spark, make_series_records(amounts))
    ).first()
    assert (stats.median_sales, stats.skew) == pytest.approx((median, skew))


def test_histograms_handle_constant_and_all_null_input(spark):
    bins_df = exploration.target_histograms(
        make_hourly_df(spark, make_series_records([0.0, 0.0, INF, NAN])), bins=4
    )
    expected = [
        (1, -0.5, -0.25, 0),
        (2, -0.25, 0, 0),
        (3, 0, 0.25, 2),
        (4, 0.25, 0.5, 0),
    ]
    assert bins_df.drop("histogram").collect() == expected
    assert exploration.target_histograms(
        make_hourly_df(spark, make_series_records([None]))
    ).isEmpty()


def test_peak_and_trough_break_ties_by_earliest_hour(spark):
    extremes_df = exploration.peak_and_trough(
        make_hourly_df(spark, make_series_records([None, 5.0, 1.0, 5.0, 1.0]))
    )
    actual = dict(extremes_df.select("extreme", "bucket").collect())
    assert actual == {
        "peak_hour": 1,
        "lowest_hour": 2,
        "busiest_day": 0,
        "quietest_day": 0,
    }
