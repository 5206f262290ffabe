"""Spark session defaults, partition and broadcast size limits, and concurrent job submission."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

GROUP_ROWS_KEY = "spark.shelfcast.groupRows"
TASK_ROWS_KEY = "spark.shelfcast.taskRows"
BROADCAST_BYTES_KEY = "spark.shelfcast.broadcastBytes"
_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def build_session(
    app_name: str = "shelfcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and checkpoint directory come from spark-submit."""
    defaults = {"spark.ui.enabled": "false", "spark.sql.adaptive.enabled": "true"}
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. Larger groups are split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "20000"))


def get_skew_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for skewed groups: `n_rows` / max group size, capped at the shuffle partitions."""
    return min(
        math.ceil(n_rows / get_max_group_rows(spark)),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_window_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for sorting `n_rows`: 1 for small inputs, otherwise a multiple of the core count."""
    n_tasks = math.ceil(n_rows / int(spark.conf.get(TASK_ROWS_KEY, "250000")))
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * math.ceil(n_tasks / n_cores) if n_tasks > 1 else 1


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured table size, in bytes, to broadcast instead of shuffling."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def configure_codegen_method_limit(spark: SparkSession) -> None:
    """Limit generated methods to a size the JVM will JIT-compile, unless a limit is already configured.

    One expression for each of 70 features exceeds HotSpot's 8,000-byte limit and runs two to three times
    slower. Plans are evaluated lazily, so the setting must stay on the session. It does not affect results.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, "8000")


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent Spark actions, `max_workers` at a time (all by default), and return results in input order.

    Each action inherits the caller's job group and scheduler pool, so cancelling the group cancels them all.
    """
    actions = list(actions)
    with ThreadPoolExecutor(
        max_workers=max(len(actions) if max_workers is None else max_workers, 1)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
