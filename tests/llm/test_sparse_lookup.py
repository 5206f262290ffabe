"""Test that the Bloom filter has no false negatives, prunes most unmatched rows before the shuffle and preserves results."""

import pytest

from shelfcast.llm.secret_scan import redact_secrets
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.sparse_lookup import SparseLookup
from shelfcast.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tests.llm.corpus import (
    collect_sorted_ids,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, physical_plan, session_settings

# This broadcast limit fits a single-block Bloom filter but is too small for any table.
FILTER_ONLY_CONF = {BROADCAST_BYTES_KEY: "16"}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame in which a third of the rows have a null join key."""
    return spark.range(30_000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")


@pytest.fixture(scope="module")
def decisions(rows):
    return SparseLookup(
        rows.filter("id % 20 = 0")
        .selectExpr("key", "nvl(-key, 1) AS value")
        .distinct(),
        ["key"],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(rows, decisions):
    candidates_df, unmatched_df = decisions.sieve(rows, n_blocks=250)
    has_decision = "key IS NULL OR key % 20 = 0"
    assert unmatched_df.filter(has_decision).isEmpty()
    assert (
        candidates_df.filter(f"NOT ({has_decision})").count()
        < 0.02 * unmatched_df.count()
    )


@pytest.mark.parametrize(
    ("limit", "is_filtered"), [(8000, True), (1200, True), (100, False)]
)
def test_lookup_result_is_independent_of_broadcast_limit(
    spark, rows, decisions, limit, is_filtered
):
    with session_settings(
        spark, {BROADCAST_BYTES_KEY: str(limit), GROUP_ROWS_KEY: "1000"}
    ):
        joined_df = decisions.attach(rows)
    assert ("_bits" in physical_plan(joined_df)) == is_filtered
    assert "Union" not in physical_plan(joined_df.filter("value IS NOT NULL"))
    assert_same_rows(joined_df, decisions.attach(rows))


def test_deduplicates_and_redacts_edge_case_rows_with_bloom_filter(spark, tmp_path):
    docs_df = make_edge_case_documents(spark, "token=made-up-for-the-test")
    with session_settings(spark, FILTER_ONLY_CONF):
        deduped_df = drop_near_duplicates(docs_df)
        redacted_df = redact_secrets(docs_df, str(tmp_path))
    assert all(
        "_bits" in physical_plan(df) and df.dtypes == docs_df.dtypes
        for df in (deduped_df, redacted_df)
    )
    assert collect_sorted_ids(deduped_df) == [
        -(2**63),
        1,
        2,
        5,
        6,
    ] and collect_sorted_ids(redacted_df) == collect_sorted_ids(docs_df)
    assert set(redacted_df.select("doc_id", "text").collect()) == {
        row[:2] for row in make_edge_case_rows("[REDACTED]")
    }
