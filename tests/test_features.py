"""Tests for feature definitions and the absence of look-ahead leakage in the leak-free feature sets."""

import pytest

from shelfcast.columns import STOCK_STATUS_COLUMN, Panel
from shelfcast.operators import features
from shelfcast.sources.splits import Splits
from tests.support import (
    assert_same_rows,
    column,
    make_hourly_df,
    physical_plan,
    make_series_records,
    session_settings,
)

AMOUNTS = [1.0, 2.0, 10.0, 4.0]


def test_full_features_add_56_columns_with_one_shuffle(spark):
    features_df = features.build_full_features(
        make_hourly_df(spark, make_series_records(AMOUNTS))
    )
    assert len(features_df.columns) == 75
    assert physical_plan(features_df).count("Exchange hashpartitioning") == 1


def test_rolling_windows_include_current_row_and_elapsed_days_are_truncated(spark):
    features_df = features.build_full_features(
        make_hourly_df(spark, make_series_records(AMOUNTS, start=23)),
        lags=[1],
        windows=[2],
    )
    assert column(features_df, "sale_amount_rolling_median_2", "dt") == [1, 1.5, 6, 7]
    assert column(features_df, "hours_since_start", "dt") == [0, 1, 2, 3]
    assert column(features_df, "days_since_start", "dt") == [0, 0, 0, 0]


def test_leak_free_windows_exclude_current_row_and_span_splits(spark):
    splits = Splits(
        make_hourly_df(spark, make_series_records(AMOUNTS[:2]) * 2),
        make_hourly_df(spark, make_series_records([99.0, 10.0, 4.0], start=1)),
    )
    features_df = features.leak_free_features(splits, lags=[1], windows=[2])
    assert column(features_df, "split", "dt") == ["train", "train", "eval", "eval"]
    assert column(features_df, "sale_amount_rolling_mean_2", "dt") == [None, 1, 1.5, 6]
    assert set(column(features_df, "store_avg_sales")) == {1.5}


def test_next_hour_features_do_not_leak_interleaved_eval_rows_into_training(spark):
    train = make_hourly_df(
        spark, make_series_records([1.0]), make_series_records([3.0], start=2) * 2
    )
    evaluation = make_hourly_df(
        spark, make_series_records([20.0, 30.0, 40.0], start=1, discount=5.0) * 2
    )
    feature_splits = features.build_next_hour_features(
        Splits(train, evaluation), lags=[1], windows=[2]
    )
    output_columns = [
        "sale_amount",
        "discount",
        "sale_amount_lag_1",
        "sale_amount_rolling_mean_2",
    ]
    train, evaluation = (
        df.orderBy("dt").select(*output_columns).collect() for df in feature_splits
    )
    assert train == [(1, None, None, None), (3, None, 1, 1)]
    assert evaluation == [(20, 5, 1, 1), (30, 5, 20, 10.5), (40, 5, 3, 11.5)]
    assert not {"hours_sale", STOCK_STATUS_COLUMN, "stock_hour6_22_cnt"} & set(
        feature_splits.evaluation.columns
    )


@pytest.mark.parametrize(
    ("literals", "average_vectors", "expected"),
    [
        ("'1', '[1 0]', NULL", False, [1, 0, 0]),
        ("array(1, 1), NULL", False, [0, 0]),
        ("array(1, 0, 1, -1), array(), NULL", True, [0.5, 0, 0]),
    ],
)
def test_stock_status_is_converted_to_numeric(
    spark, literals, average_vectors, expected
):
    df = spark.sql(f"SELECT explode(array({literals})) AS {STOCK_STATUS_COLUMN}")
    assert (
        column(features.with_numeric_stock(df, average_vectors), STOCK_STATUS_COLUMN)
        == expected
    )


def test_time_and_target_column_names_are_configurable(spark):
    df = make_hourly_df(spark, make_series_records(AMOUNTS))
    renamed_df = df.withColumnsRenamed({"dt": "sold_at", "sale_amount": "units"})
    default_df = features.build_light_features(df)
    custom_df = features.build_light_features(
        renamed_df, panel=Panel(time="sold_at", target="units")
    )
    assert "units_lag_7" in custom_df.columns
    assert_same_rows(custom_df.toDF(*default_df.columns), default_df)


def max_rows_per_task(spark, build_features):
    train_df = make_hourly_df(
        spark, *(make_series_records([1.0] * 10, store=store) for store in range(400))
    )
    with session_settings(spark, {"spark.shelfcast.taskRows": "250"}):
        partition_ids_df = build_features(
            Splits(train_df, train_df.limit(0))
        ).selectExpr("spark_partition_id() AS task")
        partition_sizes = column(partition_ids_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 4000
    return max(partition_sizes)


def test_leak_free_features_scale_partitions_with_row_count(spark):
    assert max_rows_per_task(spark, features.leak_free_features) <= 500


def test_next_hour_features_scale_partitions_with_row_count(spark):
    assert (
        max_rows_per_task(
            spark, lambda splits: features.build_next_hour_features(splits).train
        )
        <= 500
    )


def test_oversized_series_uses_more_partitions_than_shuffle_setting(spark):
    train_df = make_hourly_df(spark, make_series_records([1.0] * 4000))
    conf = {
        "spark.shelfcast.taskRows": "250",
        "spark.shelfcast.groupRows": "20",
        "spark.sql.shuffle.partitions": "2",
    }
    with session_settings(spark, conf):
        features_df = features.build_next_hour_features(
            Splits(train_df, train_df.limit(0)), lags=[1], windows=[2]
        ).train
        partition_sizes = column(
            features_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count(),
            "count",
        )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 600
