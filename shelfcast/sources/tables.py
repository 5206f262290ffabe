"""Readers for the tables in a data directory, each stored as `<name>.parquet` (a file or a directory)."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.columns import require_columns
from shelfcast.sources import files
from shelfcast.sources.schemas import TRANSACTIONS, TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def register_table(spark: SparkSession, data_dir: str, name: str) -> None:
    """Register a table from the data directory as a temporary view with the same name."""
    read_table(spark, data_dir, name).createOrReplaceTempView(name)


def read_catalog_transactions(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table and cast it to the transactions schema. `name` may be database-qualified."""
    if not spark.catalog.tableExists(name):
        raise ValueError(f"The catalog has no table {name}")
    df = spark.table(name)
    require_columns(df.toDF(*map(str.lower, df.columns)), TRANSACTIONS.names)
    return df.select(
        *(
            df[field.name].cast(field.dataType).alias(field.name)
            for field in TRANSACTIONS
        )
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Create a streaming DataFrame from the directory or single file at `path`."""
    reader = spark.readStream.schema(schema).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so wrap a single file name in a glob pattern.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    # The default maxFileAge would skip files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").load(path)


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small set of in-memory records, such as model coefficients."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
