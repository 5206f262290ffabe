"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from shelfcast.sources.schemas import HOURLY, TRANSACTIONS, TABLES
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.tables import from_records

MONDAY = datetime.datetime(2025, 3, 17)
NAN, INF = math.nan, math.inf

# Lower the thresholds so that small test tables exercise the large-scale code paths.
LARGE_SCALE_CONF = {
    GROUP_ROWS_KEY: "200",
    BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def hour(offset: float) -> datetime.datetime:
    return MONDAY + datetime.timedelta(hours=offset)


def make_transactions_df(spark: SparkSession, *records: Mapping[str, Any]) -> DataFrame:
    return from_records(spark, records, TRANSACTIONS)


def make_series_records(
    amounts: Iterable[float | None],
    store: int = 1,
    product: int = 1,
    start: int = 0,
    **constant_fields,
) -> list:
    """Build records for consecutive hours of one store-product series."""
    return [
        {
            "store_id": store,
            "product_id": product,
            "dt": hour(start + index),
            "sale_amount": amount,
            **constant_fields,
        }
        for index, amount in enumerate(amounts)
    ]


def make_hourly_df(spark: SparkSession, *series: list) -> DataFrame:
    return from_records(
        spark, [record for records in series for record in records], HOURLY
    )


def write_table(
    path: Path, records: Iterable[Mapping[str, Any]], schema: StructType
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), path)


def column(df: DataFrame, col_name: str, *order_by: str) -> list:
    return [
        row[col_name] for row in (df.orderBy(*order_by) if order_by else df).collect()
    ]


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE partition coalescing disabled."""
    with session_settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        row_counts = column(
            checkpoint(df.withColumn("task", F.spark_partition_id()))
            .groupBy("task")
            .count(),
            "count",
        )
    return max(row_counts) / sum(row_counts)


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by this local-mode session."""
    spark_context = spark._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for table_name in TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, _normalize_type_name(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type_name(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for col_name in actual.column_names:
        if pa.types.is_floating(actual[col_name].type):
            assert (
                actual[col_name].is_null().equals(expected[col_name].is_null())
            ), col_name
            actual_values = actual[col_name].to_numpy()
            expected_values = expected[col_name].to_numpy()
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=col_name,
            )
        else:
            assert (
                actual[col_name].to_pylist() == expected[col_name].to_pylist()
            ), col_name


def _normalize_type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, then by floats at reduced precision so rounding errors do not affect the order."""
    exact_keys, float_keys = [], []
    for values in table.columns:
        if pa.types.is_floating(values.type):
            float_keys.append(pc.add(values, math.pi).cast(pa.float32(), safe=False))
        elif pa.types.is_nested(values.type):
            exact_keys.append(pa.array(map(str, values.to_pylist()), pa.string()))
        else:
            exact_keys.append(values)
    sort_keys = pa.table(
        {str(index): values for index, values in enumerate(exact_keys + float_keys)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(col_name, "ascending") for col_name in sort_keys.column_names]
        )
    )
