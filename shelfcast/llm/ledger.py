"""Append-only state shared across runs of an incremental job, and the backlog of texts still to process."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.documents import DOC_KEY_COLUMNS, select_doc_keys
from shelfcast.llm.sparse_lookup import SparseLookup
from shelfcast.sources import files
from shelfcast.sources.scratch import checkpoint


@dataclass(frozen=True)
class Ledger:
    """An append-only Parquet table.

    Each row must be valid independently of the others. A partial write then only causes some reprocessing,
    and a retried write only produces identical rows, which readers deduplicate.
    """

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first append."""
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)


def digest(text: Column) -> Column:
    """Return the binary SHA-256 digest used as a text's ledger key."""
    return F.unhex(F.sha2(text, 256))


class Backlog:
    """The distinct document texts that still need processing, identified by digest alone.

    `progress` has one row per `digest` in the ledger, with its remaining work in `pending` (null if complete).
    Texts missing from `progress` use `everything` as their `pending` value.
    """

    def __init__(
        self, docs: DataFrame, text: Column, progress: DataFrame, everything: Column
    ):
        self._texts = select_doc_keys(docs, text.alias("text"))
        self._everything = everything
        self._digested = self._texts.withColumn("digest", digest(F.col("text")))
        digests = self._digested.groupBy("digest").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("holder"), F.count("*").alias("n")
        )
        joined = digests.join(
            progress.select("digest", "pending", F.lit(True).alias("known")),
            "digest",
            "left",
        )
        is_new = F.col("known").isNull()
        pending = F.when(is_new, everything).otherwise(F.col("pending"))
        is_new_unique = is_new & (F.col("n") == 1)
        self._contents = checkpoint(
            joined.withColumns(
                {"pending": pending, "new_and_single": is_new_unique}
            ).drop("known")
        )
        self.size, self._n_known_or_copied = self._contents.selectExpr(
            "count(pending)", "coalesce(sum(n) FILTER (WHERE NOT new_and_single), 0)"
        ).first()

    def entries(self) -> DataFrame:
        """Return each unfinished `digest`, its `pending` work and a representative document's key (`holder`)."""
        return self._contents.filter("pending IS NOT NULL").select(
            "digest", "pending", "holder"
        )

    def texts(self) -> DataFrame:
        """Return each entry's `digest`, `pending` and `text`, once per row matching its `holder` on id and text.

        The lookup uses whichever set covers fewer rows: pending texts (typical on a rerun), or known and
        duplicate texts (typical on a first run). Other texts are never shuffled. Both give the same result.
        """
        if self.size <= self._n_known_or_copied:
            joined = SparseLookup(
                self.entries().select("holder.*", "digest", "pending"), DOC_KEY_COLUMNS
            ).attach(self._texts)
        else:
            known_or_duplicate = self._contents.filter("NOT new_and_single").select(
                "digest", "pending", "holder"
            )
            canonical_key = F.col("holder")
            pending = F.when(canonical_key.isNull(), self._everything).when(
                canonical_key == F.struct(*DOC_KEY_COLUMNS), F.col("pending")
            )
            joined = (
                SparseLookup(known_or_duplicate, ["digest"])
                .attach(self._digested)
                .withColumn("pending", pending)
            )
        return joined.filter("pending IS NOT NULL").select("digest", "pending", "text")
