"""Helpers for building small test corpora. All text, insults and credentials in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.documents import SCHEMAS
from shelfcast.sources.tables import from_records

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa"

# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "result",
    "text_hash",
    "count",
    "blob",
    "size",
    "spans",
    "score",
    "findings",
    "copy",
    "_salt",
    "a.b",
)


@cache
def _build_vocabulary(syllables: str) -> tuple[list[str], list[float]]:
    words = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(syllables.split(), repeat=length)
    ]
    return words, list(accumulate(1 / (rank + 5) for rank in range(len(words))))


def prose(seed: int, n_words: int = 120, syllables: str = SYLLABLES) -> str:
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    words, cum_weights = _build_vocabulary(syllables)
    return " ".join(
        random.Random(seed).choices(words, cum_weights=cum_weights, k=n_words)
    )


def edited(text: str, interval: int) -> str:
    """Edit the text every `interval` words, cycling through substitution, deletion and insertion."""
    words = text.split()
    for edit_index, position in enumerate(
        range(interval - 1, len(words) - 4, interval)
    ):
        words[position] = (f"new{position}", "", f"{words[position]} more{position}")[
            edit_index % 3
        ]
    return " ".join(words)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return from_records(
        spark, [dict(zip(struct_type.names, row)) for row in rows], struct_type
    ).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(
        spark,
        "documents",
        ((n, text, "xx", "web", len(text or "")) for n, text in enumerate(texts)),
    )


def make_edge_case_rows(marker_text: str) -> list[tuple]:
    """Build rows with nulls in every column, blank and very long texts, a duplicate row, and one ID with two texts.

    `marker_text` appears under ID 1 (twice), under a null ID, in one row with ID 6, and at the end of document 5.
    """
    return [
        (1, marker_text, "xx", "web", 0),
        (1, marker_text, "xx", "web", 0),
        (None, marker_text, None, None, None),
        (None, None, None, None, None),
        (2, None, "xx", "web", None),
        (3, "", "xx", None, 0),
        (4, " \t\n\x0b\x0c\r", None, "web", 6),
        (5, f"{prose(905, 120_000)} {marker_text}", "xx", "books", 0),
        (6, marker_text, "xx", "web", 0),
        (6, prose(906), "xx", "web", 0),
        (-(2**63), f"İ ẞ 😀 \0 \xa0 日本語 {prose(907)}", "xx", "web", 0),
    ]


def make_edge_case_documents(spark: SparkSession, marker_text: str) -> DataFrame:
    return table(spark, "documents", make_edge_case_rows(marker_text)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )


def collect_sorted_ids(df: DataFrame) -> list[int | None]:
    """Collect the document IDs in ascending order, nulls first."""
    return sorted(
        (row.doc_id for row in df.collect()),
        key=lambda doc_id: (doc_id is not None, doc_id),
    )


def write_data_dir(data_dir, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)
