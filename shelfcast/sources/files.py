"""File utilities built on the Hadoop FileSystem API, so they work with any URI that Spark can read."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a file atomically, creating parent directories as needed. Raise `FileExistsError` if it exists."""
    (fs, hadoop_path), (_, temp_path) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
