"""Tests that business jobs and the full report read a catalog table without modifying or shadowing it."""

import pandas as pd
import pyarrow as pa
import pytest

from shelfcast.analytics.reports import compute_control_totals, write_business_report
from shelfcast.plans import business, get_job_sql
from shelfcast.sources.tables import read_table
from tests.support import assert_same_rows, run_sql

TABLE = "shop.raw_sales_data"


@pytest.fixture(scope="module", autouse=True)
def catalog_table(spark, small_data):
    spark.sql("CREATE DATABASE shop")
    read_table(spark, small_data, "raw_sales_data").write.saveAsTable(TABLE)


def test_job_reads_catalog_table_and_file_based_job_does_not_shadow_it(
    spark, small_data, medium_data
):
    business.store_performance(spark, medium_data)
    assert not spark.catalog.tableExists("raw_sales_data")
    scores_df = business.store_health_score(spark, f"catalog:{TABLE}")
    assert_same_rows(
        scores_df, run_sql(get_job_sql()["store_health_score"], small_data)
    )


def test_empty_report_has_control_totals(spark):
    assert compute_control_totals("none", spark.range(0)).collect() == [
        ("none", "id", 0, 0, None)
    ]


def test_error_message_names_missing_table_or_column(spark, tmp_path):
    spark.table(TABLE).drop("discount").write.saveAsTable("shop.partial")
    for table, message in [
        ("shop.missing", "no table shop.missing"),
        ("shop.partial", "absent: discount"),
    ]:
        with pytest.raises(ValueError, match=message):
            write_business_report(spark, table, str(tmp_path))
