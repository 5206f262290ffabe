"""Run corpus stages sequentially as a resumable pipeline with per-stage statistics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.documents import read_corpus_table, text_or_empty
from shelfcast.sources import files
from shelfcast.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StagedRun:
    """A pipeline of named stages over `documents` in `data_dir`, with each output stored as Parquet in `output_dir`.

    A stage is complete once its output is fully written. The output directory is tied to one data directory and
    list of stage names, and rejects any other. Use a new one if the data at that path or the settings change.
    """

    spark: SparkSession
    stages: Sequence[tuple[str, Stage]]
    data_dir: str
    output_dir: str

    def result(self) -> DataFrame:
        """Run any incomplete stages and return the stored output of the last stage."""
        return self._tables()[-1]

    def funnel(self) -> DataFrame:
        """Return row counts and text bytes per `source`, for the input (`step` 0) and after each `stage`.

        A null source forms its own group. A source is omitted from steps where it has no rows left.
        """
        stage_names = ["input", *(name for name, _ in self.stages)]
        text_bytes = F.octet_length(text_or_empty()).alias("size")
        stage_sizes = [
            docs.select(
                F.lit(step).alias("step"),
                F.lit(name).alias("stage"),
                "source",
                text_bytes,
            )
            for step, (name, docs) in enumerate(zip(stage_names, self._tables()))
        ]
        by_source = reduce(DataFrame.union, stage_sizes).groupBy(
            "step", "stage", "source"
        )
        totals = by_source.agg(
            F.count("*").alias("n_rows"), F.sum("size").alias("n_bytes")
        )
        return totals.orderBy("step", F.asc_nulls_last("source"))

    def _tables(self) -> list[DataFrame]:
        """Return the input and every stage's output, running any incomplete stages."""
        self._claim_output_dir()
        tables = [read_corpus_table(self.spark, self.data_dir, "documents")]
        for step, (name, stage) in enumerate(self.stages, 1):
            output_table = VersionedTable(
                self.spark, f"{self.output_dir}/{step}-{name}"
            )
            if output_table.latest_number() < 0:
                version_dir = output_table.replace(
                    stage(self.spark, tables[-1], self.data_dir)
                )
                log.info("Stage %s is stored in %s", name, version_dir)
            else:
                log.info("Stage %s was finished earlier", name)
            tables.append(output_table.read())
        return tables

    def _claim_output_dir(self) -> None:
        path = f"{self.output_dir}/run.json"
        manifest = {
            "data_dir": self.data_dir.rstrip("/"),
            "stages": [name for name, _ in self.stages],
        }
        if not files.exists(self.spark, path):
            files.write_json(self.spark, path, manifest)
        elif (existing_manifest := files.read_json(self.spark, path)) != manifest:
            raise ValueError(
                f"{self.output_dir} holds another run: {existing_manifest}"
            )
