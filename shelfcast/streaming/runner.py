"""Start streaming queries that write their micro-batches to versioned tables.

A job's `output_dir` holds its tables and, under `progress`, the Spark checkpoint that tracks processed
files and aggregation state. Restarting a job with the same directory resumes it. No job sets a
watermark, because a posting may arrive weeks late and must still be counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources import files
from shelfcast.sources.versioned import VersionedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and the table that it maintains."""

    query: StreamingQuery
    table: VersionedTable

    def wait(self) -> DataFrame:
        """Block until the query terminates, then return the table's contents."""
        self.query.awaitTermination()
        return self.table.read()


def start_table_stream(
    stream_df: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None = None,
) -> LiveTable:
    """Pass each batch of new or updated rows, with its ID, to `write_batch`, which commits it to `table`.

    By default the query processes the available files and stops. With a trigger interval in `every`
    (e.g. "5 minutes") it keeps polling.
    """
    checkpoint_dir = f"{output_dir}/progress"
    if table.latest_number() >= 0 and not files.exists(
        stream_df.sparkSession, checkpoint_dir
    ):
        raise FileNotFoundError(
            f"{table.path} cannot be continued without the saved progress at {checkpoint_dir}"
        )

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.latest_number():
            write_batch(batch_df, batch_id)
        else:
            # This replayed batch is already committed, but must still run so that Spark can rebuild its state.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch_once)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return LiveTable(
            writer.option("checkpointLocation", checkpoint_dir).start(), table
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is already configured, as state that is never evicted outgrows the heap."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
