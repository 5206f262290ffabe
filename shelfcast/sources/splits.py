"""The training and evaluation splits of a forecasting dataset."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.columns import require_columns
from shelfcast.sources import files
from shelfcast.sources.csv_lines import read_csv_lines, parse_lines
from shelfcast.sources.schemas import DAILY, HOURLY
from shelfcast.sources.tables import table_path
from shelfcast.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class Splits(NamedTuple):
    train: DataFrame
    evaluation: DataFrame

    def stacked(self) -> DataFrame:
        """Union both splits, adding a leading `split` column set to `train` or `eval`."""
        train_df = self.train.select(F.lit("train").alias("split"), "*")
        return train_df.unionByName(
            self.evaluation.select(F.lit("eval").alias("split"), "*")
        )

    @classmethod
    def unstack(cls, df: DataFrame) -> Splits:
        """Separate a DataFrame by its `split` column; the inverse of `stacked`."""
        return cls(
            *(
                df.filter(F.col("split") == name).drop("split")
                for name in ("train", "eval")
            )
        )


def read_parquet_splits(
    spark: SparkSession,
    train_path: str,
    eval_path: str,
    schema: StructType = HOURLY,
    required: Sequence[str] = (),
) -> Splits:
    """Read both splits from Parquet. Missing columns are read as null, or raise an error if `required`."""
    return Splits(
        *(
            _read_parquet(spark, path, schema, required)
            for path in (train_path, eval_path)
        )
    )


def read_parquet_and_csv_splits(
    spark: SparkSession,
    train_path: str,
    eval_path: str,
    schema: StructType = DAILY,
    rejects_path: str | None = None,
    strict: bool = False,
    required: Sequence[str] = (),
) -> Splits:
    """Read the training split from Parquet, and the evaluation split from CSV files with a header.

    Malformed lines are excluded and, if `rejects_path` is given, written to a table there.
    With `strict`, an invalid date raises an error instead. A `required` column missing from
    either split always raises an error.
    """
    train_df = _read_parquet(spark, train_path, schema, required)
    parsed = parse_lines(read_csv_lines(spark, eval_path), schema, strict, required)
    if rejects_path:
        VersionedTable(spark, rejects_path).replace(parsed.rejected)
        log.info("Rejected lines are kept at %s", rejects_path)
    return Splits(train_df, parsed.rows)


def read_hourly_splits(spark: SparkSession, data_dir: str) -> Splits:
    return read_parquet_splits(
        spark, table_path(data_dir, "hourly_train"), table_path(data_dir, "hourly_eval")
    )


def read_daily_splits(
    spark: SparkSession,
    data_dir: str,
    rejects_path: str | None = None,
    strict: bool = False,
) -> Splits:
    train_path = table_path(data_dir, "daily_train")
    eval_path = daily_eval_path(spark, data_dir)
    return read_parquet_and_csv_splits(
        spark, train_path, eval_path, DAILY, rejects_path, strict
    )


def daily_eval_path(spark: SparkSession, data_dir: str) -> str:
    """Return the `daily_eval` CSV directory if it exists, otherwise the path of the archived lines table."""
    csv_dir = f"{data_dir}/daily_eval"
    return (
        csv_dir
        if files.exists(spark, csv_dir)
        else table_path(data_dir, "daily_eval_lines")
    )


def _read_parquet(
    spark: SparkSession, path: str, schema: StructType, required: Sequence[str]
) -> DataFrame:
    if required:
        require_columns(spark.read.parquet(path), required)
    return spark.read.schema(schema).parquet(path)
