"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get(SHARED_FOLDER, None)
        if root is None:
            if not re.fullmatch(r"local(\[.*])?", sc.master):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER} to a folder that every executor can reach"
                )
            root = tempfile.mkdtemp(prefix="shelfcast-")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the scratch directory, preserving partitioning and order."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to Parquet and read them back. Suited to wide tables that benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
