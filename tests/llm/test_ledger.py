"""Tests that the backlog has each pending text once regardless of progress, and that a first run shuffles no text."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.documents import text_or_empty
from shelfcast.llm.ledger import Backlog, digest
from shelfcast.session import BROADCAST_BYTES_KEY
from tests.llm.corpus import table
from tests.support import LARGE_SCALE_CONF, physical_plan, session_settings

TEXTS = ["", *(f"text {n}" for n in range(1, 600))]
# Skewed data: one text makes up a third of the rows. Includes both null and empty text, and two null IDs.
ROWS = [
    *enumerate(TEXTS),
    *((1000 + n, TEXTS[-1]) for n in range(300)),
    (None, None),
    (None, TEXTS[3]),
    (1, TEXTS[4]),
]


def make_backlog(spark, n_known):
    """Build a backlog where, of the first `n_known` texts, every third is partly processed and the rest are complete."""
    progress_rows = [
        (text, None if n % 3 else "half") for n, text in enumerate(TEXTS[:n_known])
    ]
    progress = table(spark, "text string, pending string", progress_rows).withColumn(
        "digest", digest(F.col("text"))
    )
    return Backlog(
        table(spark, "doc_id long, text string", ROWS),
        text_or_empty(),
        progress,
        F.lit("all"),
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {BROADCAST_BYTES_KEY: "256"}, LARGE_SCALE_CONF],
    ids=["broadcast", "filter", "shuffle"],
)
@pytest.mark.parametrize("n_known", [0, 30, 590])
def test_reads_each_pending_text_once(spark, n_known, settings):
    expected = [(text, "half") for text in TEXTS[:n_known:3]] + [
        (text, "all") for text in TEXTS[n_known:]
    ]
    with session_settings(spark, settings):
        backlog = make_backlog(spark, n_known)
        assert sorted(backlog.texts().select("text", "pending").collect()) == sorted(
            expected
        )
    assert backlog.size == backlog.entries().count() == len(expected)


def test_first_run_avoids_text_shuffle_when_entries_exceed_broadcast_threshold(spark):
    with session_settings(spark, {BROADCAST_BYTES_KEY: "2000"}):
        assert "Exchange hashpartitioning" not in physical_plan(
            make_backlog(spark, 0).texts()
        )
