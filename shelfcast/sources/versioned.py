"""Versioned Parquet tables that are updated without overwriting or deleting any file.

Every write goes to a new numbered directory and is committed once Spark writes its `_SUCCESS` marker.
Readers therefore never see a partial write, and a stream can detect that a replayed batch is already
committed. Old directories may contain live rows, so a table must not be subject to an age-based
retention policy. Reading a table with a missing version directory raises an error.
"""

from __future__ import annotations

import math
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.sources import files
from shelfcast.sources.tables import from_records

_COMPACTION_INTERVAL = 8
_PARTITION_MANIFEST = "_partitions.json"
_VERSION_DIR_PATTERN = re.compile(r"(\d{12})-since-(\d+)-[0-9a-f]+")


class _Version(NamedTuple):
    """A committed write that supersedes earlier versions numbered `since` or higher."""

    number: int
    since: int
    path: str


class VersionedTable:
    """A single-writer table that supports full replacement and appending numbered batches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def replace(self, df: DataFrame) -> str:
        """Replace the table's contents with `df` and return the new version's plain Parquet directory."""
        version_dir = self._new_folder(self.latest_number() + 1, 0)
        self._write(df.write, version_dir)
        return version_dir

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append `df` as batch `batch_id`, unless that batch is already committed."""
        if batch_id > self.latest_number():
            self._write(df.write, self._new_folder(batch_id, batch_id))

    def read(self) -> DataFrame:
        """Read the current snapshot. Before the first write it is empty and requires an explicit schema."""
        return self._scan(list(self._current_versions()))

    def latest_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return next((version.number for version in self._current_versions()), -1)

    def _new_folder(self, version_number: int, since: int) -> str:
        return f"{self.path}/{version_number:012d}-since-{since}-{uuid.uuid4().hex}"

    def _write(self, writer: DataFrameWriter, version_dir: str) -> None:
        writer.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(version_dir)

    def _current_versions(self, before: float = math.inf) -> Iterator[_Version]:
        """Yield the active versions, newest first. Together they must cover every batch ID from 0."""
        for name in reversed(files.list_directory(self.spark, self.path)):
            match = _VERSION_DIR_PATTERN.fullmatch(name)
            path = f"{self.path}/{name}"
            if (
                match
                and int(match[1]) < before
                and files.exists(self.spark, f"{path}/_SUCCESS")
            ):
                if int(match[1]) + 1 < before < math.inf:
                    break
                before = int(match[2])
                yield _Version(int(match[1]), before, path)
        if 0 < before < math.inf:
            raise FileNotFoundError(f"{self.path} has lost its batch {before - 1}")

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        if versions:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*(version.path for version in versions))
        if self.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return from_records(self.spark, [], self.schema)


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, taken from the latest batch that wrote the key.

    A batch writes only its own rows, except that every 8th batch compacts the last 8, every 64th the
    last 64, and so on. This tiered compaction leaves readers few versions of a key to merge while
    rarely rewriting old rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert `updates_df`, which has one row per changed key, unless the batch is already committed."""
        if batch_id <= self.latest_number():
            return
        span = 1
        while (batch_id + 1) % (span * _COMPACTION_INTERVAL) == 0:
            span *= _COMPACTION_INTERVAL
        since = batch_id + 1 - span
        to_compact = [
            version for version in self._current_versions() if version.number >= since
        ]
        version_dir = self._new_folder(
            batch_id, min([since, *(version.since for version in to_compact)])
        )
        self._write(self._laid_over(updates_df, to_compact).write, version_dir)

    def read(self) -> DataFrame:
        versions = list(self._current_versions())
        return self._laid_over(self._scan(versions[:1]), versions[1:])

    def _laid_over(
        self, latest_df: DataFrame, older_versions: Sequence[_Version]
    ) -> DataFrame:
        if not older_versions:
            return latest_df
        combined_df = latest_df.withColumn("_age", F.lit(0))
        for age, version in enumerate(older_versions, start=1):
            combined_df = combined_df.unionByName(
                self._scan([version]).withColumn("_age", F.lit(age))
            )
        row_number = F.row_number().over(Window.partitionBy(*self.keys).orderBy("_age"))
        return (
            combined_df.withColumn("_place", row_number)
            .filter(F.col("_place") == 1)
            .drop("_age", "_place")
        )


class PartitionedTable(VersionedTable):
    """A table in which each batch reads and rewrites only the affected partitions.

    `partition_expr` is a low-cardinality expression, such as a date or a bucket number. Each version
    directory has a manifest that maps every partition to its location as of that version.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_expr: Column
    ):
        super().__init__(spark, path, schema)
        self._partition = F.coalesce(partition_expr.cast("string"), F.lit("none"))

    def partitions_of(self, df: DataFrame) -> list[str]:
        return [name for (name,) in df.select(self._partition).distinct().collect()]

    def read(
        self, partitions: Sequence[str] | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the given partitions (all by default) as they were prior to batch ID `before`."""
        manifest = self._folders(before)
        paths = [
            f"{self.path}/{manifest[name]}"
            for name in manifest
            if partitions is None or name in partitions
        ]
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def rewrite(self, df: DataFrame, partitions: Sequence[str], batch_id: int) -> None:
        """Replace the full contents of `partitions` with `df`, unless the batch is already committed."""
        if batch_id <= self.latest_number():
            return
        version_dir = self._new_folder(batch_id, 0)
        updated_paths = {
            name: f"{posixpath.basename(version_dir)}/part={name}"
            for name in partitions
        }
        files.write_json(
            self.spark,
            f"{version_dir}/{_PARTITION_MANIFEST}",
            self._folders(batch_id) | updated_paths,
        )
        rebalanced_df = df.withColumn("part", self._partition).hint("rebalance", "part")
        self._write(rebalanced_df.write.partitionBy("part"), version_dir)

    def _folders(self, before: float) -> dict[str, str]:
        latest = next(self._current_versions(before), None)
        return (
            files.read_json(self.spark, f"{latest.path}/{_PARTITION_MANIFEST}")
            if latest
            else {}
        )
