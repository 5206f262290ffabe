"""Tests that results do not depend on executor-local state."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shelfcast.plans import discover_jobs
from tests.support import assert_same_rows, simulate_executor_loss


@pytest.mark.parametrize("name", ["light_feature_table", "sample_fixed_size"])
def test_job_output_is_unchanged_by_executor_loss_after_each_checkpoint(
    spark, rough_data, as_if_huge, monkeypatch, name
):
    job = discover_jobs()[name]
    original_checkpoint = DataFrame.checkpoint
    expected = job(spark, rough_data).toArrow()

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    result_df = job(spark, rough_data)
    for _ in range(2):
        assert_same_rows(result_df, expected)
        simulate_executor_loss(spark)
