"""Tests for edge cases in the business views and queries, using hand-calculated expected values."""

import datetime

import pytest

from shelfcast.analytics import dashboards, promotions, sales, stockouts, views
from shelfcast.columns import STOCK_STATUS_COLUMN
from shelfcast.operators.reshape import (
    explode_slots,
    invert_stock_flags,
    with_slot_counts,
)
from shelfcast.plans import discover_jobs, business
from tests.support import column, physical_plan, make_transactions_df

SUNDAY = datetime.date(2024, 1, 7)


def make_transaction(amount, stock_status, **overrides):
    return {"sale_amount": amount, STOCK_STATUS_COLUMN: stock_status, **overrides}


def collect_slot_counts(df):
    return [
        (row.n_slots, row.n_out, row.n_in) for row in with_slot_counts(df).collect()
    ]


def test_slot_counts_handle_well_formed_and_malformed_strings(spark):
    expected = {
        "[" + " ".join("100" * 8) + "]": (24, 16, 8),
        "[" + " ".join("120" * 8) + "]": (24, 8, 8),
        "[ 1  0 -1 ... 10 ]": (5, 1, 1),
        "0 0": (2, 2, 0),
        "[]": (0, 0, 0),
        "": (0, 0, 0),
        None: (0, 0, 0),
    }
    assert collect_slot_counts(
        make_transactions_df(spark, *(make_transaction(1.0, text) for text in expected))
    ) == list(expected.values())


def test_string_and_array_vectors_produce_same_slots(spark):
    for literal in ("'[1  0 ... -1]'", "array(1, 0, NULL, -1)"):
        df = spark.sql(f"SELECT {literal} AS {STOCK_STATUS_COLUMN}")
        assert explode_slots(df).collect() == [
            (0, 1, False),
            (1, 0, True),
            (2, None, False),
            (3, -1, False),
        ]
        assert collect_slot_counts(df) == [(4, 1, 1)]


@pytest.mark.parametrize(
    ("literal", "expected"),
    [("'[1 0  -1 1]'", "[0 1 -1 0]"), ("array(1, 0, NULL)", [0, 1, None]), ("1", 0)],
)
def test_stock_flags_can_be_inverted(spark, literal, expected):
    assert (
        invert_stock_flags(
            spark.sql(f"SELECT {literal} AS {STOCK_STATUS_COLUMN}")
        ).first()[0]
        == expected
    )


def test_sale_amount_is_repeated_per_slot_unless_allocated(spark):
    df = make_transactions_df(
        spark, make_transaction(10.0, "[1 0 0]"), make_transaction(99.0, "[]")
    )
    store = views.store_performance(df).first()
    assert (store.total_sales, store.stockout_hours, store.sales_during_stockout) == (
        30,
        2,
        20,
    )
    assert store.sales_volatility == 0
    assert views.store_performance(
        df, allocate=True
    ).first().total_sales == pytest.approx(10)


def test_sales_during_stockout_is_null_only_if_every_slot_contributes_null(spark):
    df = make_transactions_df(
        spark,
        make_transaction(None, "[0 0]", store_id=1),
        make_transaction(None, "[0 1]", store_id=2),
    )
    assert column(views.store_performance(df), "sales_during_stockout", "store_id") == [
        None,
        0,
    ]


def test_category_sales_combines_matching_ids_unless_grouped_by_level(spark):
    df = make_transactions_df(
        spark, make_transaction(5.0, None, first_category_id=1, second_category_id=1)
    )
    assert sales.category_sales(df).collect() == [(1, 10)]
    assert sales.category_sales(df, by_level=True).collect() == [(1, 1, 5), (2, 1, 5)]


def test_business_rhythm_truncates_rates_unless_exact_rates_is_set(spark):
    df = make_transactions_df(
        spark,
        make_transaction(2000.0, "[0]", dt=SUNDAY),
        make_transaction(2000.0, "[1]", dt=SUNDAY),
    )
    output_columns = ["day_of_week", "is_weekend", "stockout_rate", "operational_mode"]
    assert views.business_rhythm(df).select(*output_columns).collect() == [
        (0, 1, 0, "High Demand")
    ]
    assert views.business_rhythm(df, exact_rates=True).select(
        *output_columns
    ).collect() == [(0, 1, 0.5, "High Pressure")]


def test_unmatched_discounts_default_to_top_band(spark):
    df = make_transactions_df(
        spark, *({"discount": percent} for percent in (0, 0.5, 10, 10.5, 20, -5, None))
    )
    bands_df = promotions.discount_bands(df).select("discount_range", "total_hours")
    assert dict(bands_df.collect()) == {"0%": 1, "1–10%": 1, "11–20%": 1, "21%+": 4}


def test_worst_products_requires_more_than_fifty_slots(spark):
    df = make_transactions_df(
        spark,
        *(
            make_transaction(1.0, " ".join("0" * n_slots), product_id=n_slots)
            for n_slots in (50, 51)
        ),
    )
    assert column(stockouts.worst_products(df), "product_id") == [51]


def test_top_stores_ranks_null_totals_first_and_breaks_ties_by_lowest_id(spark):
    totals = [(None, 5.0), (2, 5.0), (1, 5.0), (3, None), (4, 9.0)]
    df = make_transactions_df(
        spark,
        *(make_transaction(amount, None, store_id=store) for store, amount in totals),
    )
    assert column(sales.top_stores(df, limit=4), "store_id") == [3, 4, 1, 2]


def test_uplift_imputes_stockout_slots_with_in_stock_mean(spark):
    df = make_transactions_df(
        spark,
        make_transaction(10.0, "[1 1]", store_id=1),
        make_transaction(4.0, "[1 0]", store_id=1),
        make_transaction(None, "[0]", store_id=1),
        make_transaction(7.0, "[0 0]", store_id=2),
        make_transaction(None, "[1 0]", store_id=3),
    )
    assert stockouts.store_uplift(df).collect() == [(1, 28, 40, 4), (3, None, None, 0)]


def test_store_health_skips_ranks_after_ties_and_supports_custom_grain(spark):
    df = make_transactions_df(
        spark,
        *(
            make_transaction(amount, "[1 1]", store_id=store)
            for store, amount in enumerate([15.0, 15.0, 5.0])
        ),
    )
    health_df = dashboards.store_health(views.store_performance(df, grain=["store_id"]))
    assert column(health_df, "sales_rank") == [1, 1, 3]
    assert column(health_df, "store_health_score") == pytest.approx(
        [1, 1, 0.5 / 3 + 0.5]
    )


def test_published_views_are_queryable_across_sessions(spark):
    make_transactions_df(
        spark, make_transaction(10.0, "[1 0]", first_category_id=1)
    ).createOrReplaceTempView("till_rolls")
    views.publish_views(spark, "till_rolls")
    assert spark.sql("SELECT total_sales FROM store_performance").first()[0] == 20
    for name in views.VIEWS:
        assert not spark.newSession().table(f"global_temp.{name}").isEmpty()


@pytest.mark.parametrize(
    ("job", "measure"),
    [
        ("store_health_score", "store_health_score"),
        ("weekend_promo_sales", "weekend_promo_sales"),
        ("high_sales_high_stockout", "total_sales"),
        ("promo_categories_at_risk", "promo_sales_lift"),
        ("high_pressure_periods", "avg_sales_per_hour"),
        ("city_sales_per_store", "avg_sales_per_store"),
        ("category_sales", "total_sales"),
        ("discount_bands", "avg_sales"),
        ("category_promo_lift", "promo_lift"),
        ("high_potential_pairs", "avg_sales_in_stock"),
        ("stockout_uplift", "potential_uplift"),
    ],
)
def test_reports_are_sorted_descending_with_nulls_first(
    spark, small_data, job, measure
):
    values = column(discover_jobs()[job](spark, small_data), measure)
    assert len(values) > 1
    assert values == sorted(
        values, key=lambda value: (value is None, value), reverse=True
    )


def test_store_performance_scans_once_with_column_pruning_and_no_explode(
    spark, small_data
):
    plan = physical_plan(business.store_performance(spark, small_data))
    assert plan.count("FileScan") == 1
    assert (
        "Generate" not in plan
        and "Python" not in plan
        and "avg_temperature" not in plan
    )


def test_view_filter_is_pushed_down_to_file_scan(spark, small_data):
    business.hourly_business_summary(spark, small_data)
    assert "EqualTo(store_id,7)" in physical_plan(
        spark.sql("SELECT * FROM hourly_business_summary WHERE store_id = 7")
    )
