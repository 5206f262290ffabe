"""Helpers for identifying documents by a compact key and joining per-key results back to the full rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.values import alias_columns
from shelfcast.llm.sparse_lookup import SparseLookup
from shelfcast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

# The text hash disambiguates documents with a null or duplicate id.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def select_doc_keys(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the document key columns and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), *extra_cols
    )


def pack_row() -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def left_join_on_doc_key(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Pack each document into `row` and left join `lookup_df`, which must have at most one row per document key.

    Texts are shuffled only if `lookup_df` is too large to broadcast, in which case a prefilter limits the shuffle.
    """
    return SparseLookup(lookup_df, DOC_KEY_COLUMNS).attach(
        select_doc_keys(docs, pack_row())
    )


def unpack_row(
    packed_df: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, replacing any existing columns of the same name."""
    result_cols = result_cols or {}
    names = [
        name.lower() if name.lower() in result_cols else name
        for name in packed_df.schema["row"].dataType.names
    ]
    return packed_df.select(
        *alias_columns({name: F.col("row")[name] for name in names} | dict(result_cols))
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct column to the documents as top-level columns."""
    packed_df = docs.select(pack_row(), struct_col.alias("result"))
    return unpack_row(
        packed_df,
        {
            name: F.col("result")[name]
            for name in packed_df.schema["result"].dataType.names
        },
    )


def with_spans_replaced(
    packed_df: DataFrame, spans: Column, replacement: str
) -> DataFrame:
    """Unpack `row`, replace each group of overlapping spans in its text, and update `n_chars` if present.

    Spans have a `start` and an exclusive `end` in code points, and must be sorted by start.
    """
    text = F.col("row.text")

    def replace_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(text, acc.end + 1, span.start - acc.end)
        appended = F.when(
            span.start >= acc.end, F.concat(acc.text, gap_text, F.lit(replacement))
        )
        return F.struct(
            appended.otherwise(acc.text).alias("text"),
            F.greatest(acc.end, span.end).alias("end"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    edited = F.aggregate(
        spans,
        initial,
        replace_span,
        lambda acc: F.concat(acc.text, F.substr(text, acc.end + 1)),
    )
    result_cols = {"text": F.coalesce("edited", text)}
    if "n_chars" in packed_df.schema["row"].dataType.names:
        result_cols["n_chars"] = F.coalesce(F.length("edited"), "row.n_chars")
    return unpack_row(
        packed_df.select("row", F.when(F.size(spans) > 0, edited).alias("edited")),
        result_cols,
    )
