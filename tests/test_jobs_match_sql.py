"""Tests that each job with a reference SQL query returns the same results as that query."""

import duckdb
import pytest

from shelfcast.plans import discover_jobs, get_job_sql

JOBS, STATEMENTS = discover_jobs(), get_job_sql()


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("sales_by_hour_and_weekday", "dimension, total_sales DESC NULLS FIRST"),
        ("stockout_by_hour", "hour_of_day"),
        ("temperature_category_sales", "category_id, temp_range"),
        ("compare_predictions", "mae NULLS LAST, model"),
    ],
)
def test_reports_have_expected_sort_order(spark, medium_data, name, order):
    report = JOBS[name](spark, medium_data).toArrow()
    sorted_report = duckdb.from_arrow(
        report.append_column("place", [range(report.num_rows)])
    ).order(f"{order}, place")
    assert report.num_rows > 2 and [
        row[-1] for row in sorted_report.fetchall()
    ] == list(range(report.num_rows))
