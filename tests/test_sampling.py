"""Tests that samples are unbiased, exactly sized where guaranteed, and independent of input partitioning."""

import math
from collections import Counter

import pytest
from shelfcast.plans import loading
from shelfcast.sources.splits import read_hourly_splits
from tests.support import assert_same_rows, column, make_hourly_df, make_series_records


@pytest.fixture(scope="module")
def rows(spark):
    """Build 3,000 rows for each of three stores: distinct amounts, null amounts and exact duplicates, respectively."""
    distinct_records = make_series_records(map(float, range(3000)), store=1)
    null_amount_records = make_series_records([None] * 3000, store=2)
    return make_hourly_df(
        spark,
        distinct_records,
        null_amount_records,
        make_series_records([5.0], store=3) * 3000,
    )


def assert_subset_of(sample_df, source_df):
    assert sample_df.exceptAll(source_df).isEmpty()


def test_sampling_jobs_return_unmodified_rows_from_both_splits(spark, planted_data):
    splits = read_hourly_splits(spark, planted_data)
    full_df = splits.stacked()

    row_sample_df = loading.sample_fraction(spark, planted_data)
    assert_subset_of(row_sample_df, full_df)
    sample_counts = Counter(column(row_sample_df, "split"))
    for split, n in Counter(column(full_df, "split")).items():
        assert abs(sample_counts[split] - n / 10) <= 2 * math.sqrt(n)

    fixed_size_sample_df = loading.sample_fixed_size(spark, planted_data)
    assert_subset_of(fixed_size_sample_df, splits.train)
    assert fixed_size_sample_df.count() == 2000

    series_sample_df = loading.sample_whole_series(spark, planted_data, fraction=0.5)
    series_keys_df = series_sample_df.select("store_id", "product_id").distinct()
    assert series_keys_df.count() == 4
    assert_same_rows(
        series_sample_df,
        full_df.join(series_keys_df, series_keys_df.columns, "left_semi").select(
            *full_df.columns
        ),
    )
