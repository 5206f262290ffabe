"""Test that Python workers receive texts untruncated, in Arrow batches of bounded size."""

import pyarrow as pa

from shelfcast.llm.workers import (
    ARROW_BATCH_BYTES_CONF,
    CHUNK_BYTES,
    as_bytes,
    prepare_workers,
    make_text_udf,
)
from tests.support import session_settings


def test_large_partition_is_split_into_bounded_arrow_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    prepare_workers(spark)
    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "repeat('a', 10000) AS text"
    )
    assert (
        max(
            row.size
            for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
        )
        < 5 * CHUNK_BYTES
    )


def test_text_exceeding_batch_size_is_not_truncated(spark):
    length_udf = make_text_udf(
        spark, lambda texts: [list(map(len, as_bytes(texts)))], "n long"
    )
    texts_df = spark.range(3, numPartitions=1).selectExpr(
        "repeat('a', if(id = 1, 9000000, 1)) AS text"
    )
    assert texts_df.select(length_udf("text")["n"]).collect() == [
        (1,),
        (9_000_000,),
        (1,),
    ]


def test_prepare_workers_preserves_configured_batch_size(spark):
    with session_settings(spark, {ARROW_BATCH_BYTES_CONF: "12345"}):
        prepare_workers(spark)
        assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "12345"
