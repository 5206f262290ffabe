"""Streaming forecasts that update as new data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.columns import SALES, Panel
from shelfcast.functions.values import alias_columns
from shelfcast.models import load_model
from shelfcast.operators.cleaning import observations
from shelfcast.operators.summaries import (
    TRAILING_ROWS,
    merge_summaries,
    naive_forecasts,
    summarize_series,
)
from shelfcast.sources.csv_lines import parse_lines
from shelfcast.sources.schemas import DAILY, DOUBLE
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.tables import from_records
from shelfcast.sources.versioned import PartitionedTable, VersionedTable
from shelfcast.streaming.runner import LiveTable, start_table_stream

# Internal columns of the forecast table that carry state to the next batch; not intended for readers.
SUMMARY_COLUMNS = ("n_rows", "total", "first", "tail")

_STORE_BUCKETS = 64


def stream_naive_forecasts(
    hourly_df: DataFrame,
    output_dir: str,
    every: str | None = None,
    panel: Panel = SALES,
) -> LiveTable:
    """Maintain four naive forecasts per series from hourly rows that may be late or duplicated.

    Each series' row stores its summary alongside its forecasts. A batch summarises only previously unseen
    hours and merges the result in, so history is never rescanned. The query itself is stateless: seen hours
    are stored in a table partitioned by date, and forecasts in a table partitioned by store. A batch reads
    only the affected partitions of each.
    """
    spark = hourly_df.sparkSession
    keys = list(panel.keys)
    dedup_keys = [*panel.keys, panel.time]
    observed_df = observations(hourly_df, panel)

    def with_forecasts(summaries_df: DataFrame) -> DataFrame:
        output_columns = {
            "n_hours": F.col("n_rows"),
            "last_dt": F.element_at("tail.time", -1),
            **naive_forecasts(),
        }
        return summaries_df.select(
            *keys, *alias_columns(output_columns), *SUMMARY_COLUMNS
        )

    schema = with_forecasts(
        summarize_series(
            from_records(spark, [], observed_df.schema), TRAILING_ROWS, panel
        )
    ).schema
    table = PartitionedTable(
        spark, f"{output_dir}/table", schema, F.pmod(F.hash(keys[0]), _STORE_BUCKETS)
    )
    seen_table = PartitionedTable(
        spark,
        f"{output_dir}/delivered",
        observed_df.select(*dedup_keys).schema,
        F.to_date(panel.time),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        dates = seen_table.partitions_of(batch_df)
        # A replayed batch may have already committed its hours, so read the snapshot from before this batch.
        seen_df = seen_table.read(dates, before=batch_id)
        deduplicated_df = batch_df.groupBy(*dedup_keys).agg(
            F.max(panel.target).alias(panel.target)
        )
        new_hours_df = checkpoint(deduplicated_df.join(seen_df, dedup_keys, "anti"))
        seen_table.rewrite(
            new_hours_df.select(*dedup_keys).union(seen_df), dates, batch_id
        )

        buckets = table.partitions_of(new_hours_df)
        new_summaries_df = summarize_series(new_hours_df, TRAILING_ROWS, panel)
        summaries_df = new_summaries_df.union(
            table.read(buckets).select(*new_summaries_df.columns)
        )
        table.rewrite(
            with_forecasts(merge_summaries(summaries_df, keys, TRAILING_ROWS)),
            buckets,
            batch_id,
        )

    return start_table_stream(observed_df, table, merge_batch, output_dir, every)


def score_csv_lines(
    lines_df: DataFrame,
    model_path: str,
    output_dir: str,
    every: str | None = None,
    schema: StructType = DAILY,
) -> LiveTable:
    """Score a stream of CSV lines (see `read_csv_lines`) with a saved model, processing each file exactly once.

    Predictions are appended to `<output_dir>/table`, and rejected lines to `<output_dir>/rejected`.
    """
    spark = lines_df.sparkSession
    model = load_model(spark, model_path)
    scored_schema = StructType([schema[name] for name in model.panel.columns]).add(
        "prediction", DOUBLE
    )
    predictions_table = VersionedTable(spark, f"{output_dir}/table", scored_schema)
    rejected_table = VersionedTable(spark, f"{output_dir}/rejected")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch_df, schema)
        rejected_table.append(parsed.rejected, batch_id)
        predictions_table.append(
            model.predict(parsed.rows).select(*scored_schema.names), batch_id
        )

    return start_table_stream(
        lines_df, predictions_table, score_batch, output_dir, every
    )
