"""Helpers for processing text with NumPy inside Spark tasks, in chunks of bounded size."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources import files
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.tasks import freeze_worker_gc

# A chunk's working arrays take about 40 bytes per byte of text, so keep chunks small for CPU cache locality.
CHUNK_BYTES = 1 << 19

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_LIBRARY_ARCHIVE_NAME = "shelfcast-library.zip"
_CHUNKS_PER_BATCH = 4
_VALUES_PER_SLICE = 1 << 16
_SPLITS_PER_TASK = 8
_FAN_IN = 128

Columns = Sequence[Sequence]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library and limit Arrow batches to a few chunks, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and Spark's default allows batches of up to 64 MB.
    Plans are evaluated lazily, so the setting must stay on the session. A text over the limit is never split.
    """
    ship_library(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(_CHUNKS_PER_BATCH * CHUNK_BYTES))


def ship_library(spark: SparkSession) -> None:
    """Distribute the library once per application, so Python workers can import it without installing it."""
    if any(
        path.endswith(_LIBRARY_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
    ):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}/{_LIBRARY_ARCHIVE_NAME}"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to strings, treating nulls as empty and decoding invalid UTF-8 as the replacement character."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def make_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], Columns], fields: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps text to a struct. `compute` returns the field values for a chunk of texts."""
    prepare_workers(spark)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(compute(texts[chunk]), arrow_schema)
            for chunk in _chunk_slices(texts, CHUNK_BYTES)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return F.arrow_udf(process_texts, schema)


def map_chunks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    fields: str,
    chunk_size: int = CHUNK_BYTES,
    size_column: str = "text",
) -> DataFrame:
    """Map each chunk of rows to the columns returned by `compute`. Chunks are sized by a text or list column."""
    return map_batches(
        rows,
        lambda batches: map(compute, iter_chunks(batches, chunk_size, size_column)),
        fields,
    )


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    fields: str,
) -> DataFrame:
    """Apply `compute` to each partition's Arrow batches, emitting one batch per non-empty set of columns."""
    prepare_workers(rows.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in compute(batches)
            if columns
        )

    return rows.mapInArrow(process_partition, schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_size: int = CHUNK_BYTES,
    size_column: str = "text",
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in _chunk_slices(batch[size_column], chunk_size)
    )


def sum_chunks(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Aggregate rows into one array by calling `accumulate(total, chunk)` on every chunk.

    Each task sums several input splits. The partial sums are sliced and merged by a tree reduction with
    bounded fan-in, so that only the final array is collected to the driver.
    """
    spark = rows.sparkSession
    prepare_workers(spark)
    fields = "task int, piece int, values binary"
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            for chunk in _chunk_slices(batch["text"], 2 * CHUNK_BYTES):
                accumulate(total, batch[chunk])
        for start in range(0, total.size, _VALUES_PER_SLICE):
            if (values := total.ravel()[start : start + _VALUES_PER_SLICE]).any():
                yield _to_record_batch([[None], [start], [values.tobytes()]], schema)

    def merge_partials(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(values.as_buffer(), dtype)
            for values in partials.sort_by("values")["values"]
        )
        return partials.slice(0, 1).set_column(2, "values", pa.array([total.tobytes()]))

    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        rows.rdd.getNumPartitions() // _SPLITS_PER_TASK,
    )
    partials_df = (
        rows.coalesce(n_tasks)
        .mapInArrow(sum_partition, fields)
        .withColumn("task", F.spark_partition_id())
    )
    for _ in range(math.floor(math.log(n_tasks, _FAN_IN)) + 1):
        grouped = partials_df.withColumn(
            "task", F.floor(F.col("task") / _FAN_IN).cast("int")
        ).groupBy("task", "piece")
        partials_df = grouped.applyInArrow(merge_partials, fields)
    result = np.zeros(shape, dtype)
    for _, start, values in partials_df.collect():
        result.ravel()[start : start + _VALUES_PER_SLICE] += np.frombuffer(
            values, dtype
        )
    return result


def _chunk_slices(values: pa.Array, chunk_size: int) -> list[slice]:
    """Split rows into slices of up to `chunk_size` bytes or list elements, exceeding it by at most one row."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + 1
    boundaries = (np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_size)) + 1).tolist()
    return [
        slice(start, end)
        for start, end in zip([0, *boundaries], [*boundaries, len(values)])
    ]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )
