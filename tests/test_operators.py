"""Tests that operators return exact results and distribute skewed keys across partitions."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.functions.weighted import weighted_mean, weighted_stddev
from shelfcast.operators.features import lag_features
from shelfcast.operators.lookup import LookupTable, join_lookup
from shelfcast.operators.ordering import with_global_row_index, with_global_rank
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.rolling import with_rolling_statistics
from shelfcast.operators.series import apply_series_window, with_row_index
from shelfcast.operators.summaries import (
    merge_summaries,
    summarize_series,
    get_series_tails,
)
from shelfcast.sources.schemas import DOUBLE, LONG, struct_of
from shelfcast.sources.tables import from_records
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    column,
    make_hourly_df,
    max_partition_fraction,
    physical_plan,
    make_series_records,
    session_settings,
)

QUANTILES = [0.0, 0.25, 0.5, 0.9, 1.0]


def make_doubles_df(spark, values):
    return from_records(spark, ({"x": value} for value in values), struct_of(x=DOUBLE))


def make_skewed_df(spark):
    """Build a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    return spark.range(0, 10_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 = 0 THEN NULL ELSE id END AS key", "id"
    )


def labels(spark):
    return spark.range(-1, 5000).selectExpr("nullif(id, -1) AS key", "id * 10 AS label")


def test_small_lookup_uses_null_safe_broadcast_join(spark):
    joined_df = join_lookup(make_skewed_df(spark), labels(spark), ["key"])
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert joined_df.where(
        "NOT label <=> CASE WHEN key IS NULL THEN -10 WHEN key < 5000 THEN key * 10 END"
    ).isEmpty()
    assert joined_df.count() == 10_000


def test_large_lookup_salts_skewed_keys(spark, as_if_huge):
    df = make_skewed_df(spark)
    lookup = LookupTable(labels(spark), ["key"])
    assert not lookup.fits_broadcast
    joined_df = lookup.attach(df)
    expected_df = df.selectExpr(
        "*", "CASE WHEN key IS NULL THEN -10 WHEN key < 5000 THEN key * 10 END AS label"
    )
    assert_same_rows(joined_df, expected_df)
    assert max_partition_fraction(joined_df) < 0.3


def test_lookup_size_estimate_includes_string_lengths(spark):
    lookup = LookupTable(
        spark.range(100).selectExpr("id", "repeat('x', 10000) AS text"), ["id"]
    )
    assert lookup.n_rows == 100
    assert lookup.n_bytes > 1_000_000


def test_global_row_index_is_ordered_and_contiguous_with_many_ties(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = with_global_row_index(
            make_skewed_df(spark).dropna(), ["key"], "position"
        )
    assert column(indexed_df, "position", "position") == list(range(9000))
    assert column(indexed_df, "key", "position") == sorted(column(indexed_df, "key"))
    assert max_partition_fraction(indexed_df) < 0.3


def test_global_row_index_handles_empty_input(spark):
    assert with_global_row_index(spark.range(0), ["id"], "position").count() == 0


@pytest.mark.parametrize(
    ("descending", "expected"), [(False, [4, 4, 1, 2, 2]), (True, [1, 1, 5, 3, 3])]
)
def test_global_rank_is_equal_for_ties_and_treats_null_as_largest(
    spark, descending, expected
):
    ranked_df = with_global_rank(
        make_doubles_df(spark, [30.0, None, 10.0, 30.0, None]), "x", "rank", descending
    )
    assert column(ranked_df, "rank", "x") == expected


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(
        st.floats(-1e300, 1e300) | st.sampled_from([0.0, -0.0, 1.0, 5e-324]),
        min_size=1,
        max_size=40,
    )
)
def test_quantiles_equal_numpy_for_any_floats(spark, values):
    actual = exact_quantiles(
        make_doubles_df(spark, [*values, None, NAN]), "x", QUANTILES
    )
    np.testing.assert_allclose(
        actual, np.quantile(values, QUANTILES), rtol=1e-12, atol=1e-300
    )


def test_quantiles_are_exact_for_nearly_equal_floats(spark):
    values = [
        *(1e9 + np.random.default_rng(0).integers(0, 5000, 3001) * 2.0**-23),
        1e9 - 1,
        1e9 + 1e5,
    ]
    assert exact_quantiles(make_doubles_df(spark, values), "x", [0.5]) == [
        np.median(values)
    ]


def test_quantiles_handle_infinities_and_all_missing_values(spark):
    assert exact_quantiles(
        make_doubles_df(spark, [-INF, 1.0, 2.0, INF, INF]), "x", [0, 0.5, 0.9]
    ) == [-INF, 2.0, INF]
    assert exact_quantiles(make_doubles_df(spark, [None, NAN]), "x", [0.5]) == [None]


def test_weighted_statistics_match_repeated_rows_with_large_mean_and_small_variance(
    spark,
):
    rng = np.random.default_rng(0)
    values = 1e9 + rng.normal(size=200)
    weights = rng.integers(0, 25, 200)
    records = [{"x": x, "w": w} for x, w in zip(values, weights)] + [
        {"x": None, "w": 9},
        {"x": INF, "w": 0},
    ]
    df = from_records(spark, records, struct_of(x=DOUBLE, w=LONG))
    actual = df.agg(
        weighted_mean(F.col("x"), F.col("w")), weighted_stddev(F.col("x"), F.col("w"))
    ).first()
    repeated = np.repeat(values, weights)
    assert tuple(actual) == pytest.approx(
        (repeated.mean(), repeated.std(ddof=1)), rel=1e-6
    )


def with_history(rows, window):
    return with_rolling_statistics(
        rows.withColumns(lag_features("sale_amount", [1, 30], window)),
        window,
        "sale_amount",
        [1, 30],
    )


def test_windows_over_oversized_series_match_pandas_and_use_multiple_partitions(
    spark, as_if_huge
):
    rng = np.random.default_rng(0)
    amounts = [
        None if rng.random() < 0.2 else float(rng.integers(50)) for _ in range(4000)
    ]
    amounts[700:760] = [None] * 60
    duplicates = make_series_records([7.0], start=2000.5) * 500
    df = make_hourly_df(
        spark,
        make_series_records(amounts),
        duplicates,
        make_series_records([1.0, None, 3.0], store=2),
        make_series_records([5.0], 3),
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        result_df = apply_series_window(df, with_history, lookback=30)
        actual = result_df.select("store_id", "dt", *result_df.columns[19:]).toArrow()

    pdf = df.toPandas().sort_values(["store_id", "dt"], ignore_index=True)
    series = pdf.groupby("store_id").sale_amount
    expected = pdf[["store_id", "dt"]].assign(
        sale_amount_lag_1=series.shift(1), sale_amount_lag_30=series.shift(30)
    )
    for window_size in (1, 30):
        for statistic in ("mean", "std", "max", "median"):
            values = (
                series.rolling(window_size, min_periods=1).agg(statistic).droplevel(0)
            )
            expected[f"sale_amount_rolling_{statistic}_{window_size}"] = (
                values.fillna(0) if statistic == "std" else values
            )
    assert_same_rows(
        actual, actual.from_pandas(expected, actual.schema), tolerance=1e-7
    )
    assert max_partition_fraction(result_df) < 0.35


def test_normal_sized_series_use_one_shuffle_and_one_sort(spark):
    plan = physical_plan(
        apply_series_window(
            make_hourly_df(spark, make_series_records([1.0, 2.0])),
            with_history,
            lookback=30,
        )
    )
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)


def test_row_index_restarts_for_each_series(spark):
    df = make_hourly_df(
        spark,
        make_series_records([3.0, 2.0, 1.0]),
        make_series_records([9.0, 8.0], store=2),
    )
    assert column(with_row_index(df, "index"), "index", "store_id", "dt") == [
        0,
        1,
        2,
        0,
        1,
    ]


def test_merging_interleaved_partial_summaries_matches_full_summary(spark):
    df = make_hourly_df(
        spark,
        make_series_records(map(float, range(50))),
        make_series_records([4.0], store=2),
    )
    partial_summaries_df = summarize_series(
        df.withColumn("part", F.hour("dt") % 3), 5, also_by=["part"]
    )
    merged_df = merge_summaries(partial_summaries_df, ["store_id", "product_id"], 5)
    assert (
        merged_df.orderBy("store_id").collect()
        == summarize_series(df, 5).orderBy("store_id").collect()
    )


def test_series_tail_limit_is_applied_before_shuffle(spark):
    plan = physical_plan(
        get_series_tails(make_hourly_df(spark, make_series_records([1.0] * 200)), 168)
    )
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]
