"""A strict CSV reader that classifies every line as a header, a valid row or a rejected line.

Spark's built-in CSV reader skips blank lines, accepts `NaN` and `2025-4-7` as values and cannot parse
arrays. This module instead reads files as text and validates each field against its declared type.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from shelfcast.functions.values import quoted
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.schemas import ARCHIVED_LINES
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import stream_files

WRONG_FIELD_COUNT = "field_count"

_QUOTED_FIELD = r'(?<![^,])"([^",]*)"(?![^,])'

# Regex patterns for valid values of each supported CSV column type.
_INTEGER = r"[+-]?\d+"
_TYPE_PATTERNS = {
    IntegerType: _INTEGER,
    LongType: _INTEGER,
    DoubleType: r"[+-]?(\d++\.?\d*+|\.\d+)([eE][+-]?\d+)?",
    DateType: r"\d{4}-\d\d-\d\d",
    TimestampNTZType: r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?",
    ArrayType: rf"\[ *+({_INTEGER}( ++|(?=\])))*+\]",
    StringType: r".*",
}


class ParsedLines(NamedTuple):
    rows: DataFrame
    rejected: DataFrame


def read_csv_lines(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read raw lines from the CSV files at `path`, or from a `.parquet` table of archived lines."""
    is_archive = path.rstrip("/").endswith(".parquet")
    schema, file_format = (
        (ARCHIVED_LINES, "parquet") if is_archive else ("value string", "text")
    )
    if streaming:
        lines_df = stream_files(spark, path, schema, file_format, files_per_batch)
    else:
        lines_df = spark.read.schema(schema).format(file_format).load(path)
    if is_archive:
        return lines_df
    return lines_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )


def parse_lines(
    lines_df: DataFrame,
    schema: StructType,
    strict: bool = False,
    required: Sequence[str] = (),
) -> ParsedLines:
    """Drop each file's header and split the remaining lines into typed rows and rejected lines.

    A line is valid if it has one comma-separated field per column of `schema`, each optionally
    double-quoted and either empty (null) or a valid literal of its type. A rejected line keeps its
    `file_name` and `line_text`; `bad_fields` lists the invalid columns, or is `[field_count]`.
    Raises `ValueError` if a header is missing a `required` column or, with `strict`, if a date is invalid.
    """
    lines_df = _with_header_flag(lines_df)
    if required:
        _check_required_columns(lines_df.filter("is_header"), required)
    line_text = F.col("line_text")
    unquoted = F.when(
        line_text.contains('"'), F.regexp_replace(line_text, _QUOTED_FIELD, "$1")
    ).otherwise(line_text)
    fields_df = lines_df.filter("NOT is_header").select(
        "file_name", line_text, F.split(unquoted, ",").alias("f")
    )
    typed_df = fields_df.selectExpr(
        "*",
        *(
            f"{_parse_field_sql(index, field.dataType)} AS {quoted(field.name)}"
            for index, field in enumerate(schema)
        ),
    )
    field_checks_sql = ", ".join(
        f"IF(get(f, {index}) <> '' AND {quoted(name)} IS NULL, '{name}', NULL)"
        for index, name in enumerate(schema.names)
    )
    bad_fields_sql = f"IF(size(f) = {len(schema)}, array_compact(array({field_checks_sql})), array('{WRONG_FIELD_COUNT}'))"
    validated_df = typed_df.withColumn("bad_fields", F.expr(bad_fields_sql)).drop("f")
    is_valid = F.size("bad_fields") == 0
    # Materialize so that both outputs share one parse. Only rejected lines need their raw text.
    parsed_df = materialize(
        validated_df.withColumn("line_text", F.when(~is_valid, F.col("line_text"))),
        "csv-lines",
    )
    rejected_df = parsed_df.filter(~is_valid).select(
        "file_name", "line_text", "bad_fields"
    )
    if strict:
        _fail_on_invalid_date(rejected_df, schema)
    return ParsedLines(parsed_df.filter(is_valid).select(*schema.names), rejected_df)


def _with_header_flag(lines_df: DataFrame) -> DataFrame:
    if "line_no" in lines_df.columns:
        return lines_df.withColumn("is_header", F.col("line_no") <= 1)
    # A large file is read in several blocks; its header is the first line of the block at offset 0.
    indexed_df = materialize(
        lines_df.withColumn("id", F.monotonically_increasing_id()), "csv-text"
    )
    headers_df = (
        indexed_df.filter(F.col("block_start") == 0)
        .groupBy("file_name")
        .agg(F.min("id").alias("header_id"))
    )
    return join_lookup(indexed_df, headers_df, ["file_name"]).withColumn(
        "is_header", F.col("id") == F.col("header_id")
    )


def _check_required_columns(headers_df: DataFrame, required: Sequence[str]) -> None:
    missing_columns = F.array_except(
        F.lit(list(required)),
        F.split(F.regexp_replace("line_text", _QUOTED_FIELD, "$1"), ","),
    )
    invalid_header = (
        headers_df.select("file_name", missing_columns.alias("absent"))
        .filter(F.size("absent") > 0)
        .first()
    )
    if invalid_header is not None:
        raise ValueError(
            f"Required columns are absent: {', '.join(invalid_header.absent)} (in {invalid_header.file_name})"
        )


def _parse_field_sql(index: int, data_type: DataType) -> str:
    """Build SQL that parses a field, yielding null if it is empty, malformed, out of range or an invalid date."""
    field_sql = f"get(f, {index})"
    matches_pattern = f"{field_sql} RLIKE r'\\A{_TYPE_PATTERNS[type(data_type)]}\\z'"
    if not isinstance(data_type, ArrayType):
        return f"IF({matches_pattern}, try_cast({field_sql} AS {data_type.simpleString()}), NULL)"
    array_sql = f"try_cast(array_remove(split(btrim({field_sql}, '[]'), ' '), '') AS {data_type.simpleString()})"
    return f"IF({matches_pattern} AND forall({array_sql}, element -> element IS NOT NULL), {array_sql}, NULL)"


def _fail_on_invalid_date(rejected_df: DataFrame, schema: StructType) -> None:
    date_columns = [
        field.name
        for field in schema
        if isinstance(field.dataType, (DateType, TimestampNTZType))
    ]
    invalid_row = rejected_df.filter(
        F.arrays_overlap("bad_fields", F.lit(date_columns))
    ).first()
    if invalid_row is not None:
        raise ValueError(
            f"Unreadable date in {invalid_row.file_name}: {invalid_row.line_text}"
        )
