"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the input columns. Null, empty, duplicate and very long documents are handled as documented by the
operators in `shelfcast.llm`, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.documents import read_corpus_table
from shelfcast.llm.jobs import SOURCE_WEIGHTS
from shelfcast.llm.mixing import ParetoMixer, assign_round_robin_weights
from shelfcast.llm.secret_scan import redact_secrets
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.stages import StagedRun
from shelfcast.llm.toxicity import fit_from_document_labels
from shelfcast.session import build_session
from shelfcast.sources.scratch import new_scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on `labels` and drop documents scoring 0.5 or more. Empty documents are kept."""
    return fit_from_document_labels(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 2), keeping the smallest id. Empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy or paraphrase an item in the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Redact secrets, keeping every row. A persistent `ledger_dir` lets later runs skip already scanned texts."""
    return redact_secrets(docs, ledger_dir or new_scratch_path(spark, "ledger"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match the target source weights, numbering the copies in `copy`."""
    return ParetoMixer(assign_round_robin_weights(docs, SOURCE_WEIGHTS)).mix(docs)


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", near_duplicates),
    ("benchmark_decontamination", decontamination),
    ("secret_scan", secrets),
    ("source_mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output to Parquet.

    Output goes to the shared scratch directory unless a persistent `output_dir` is given. Rerunning with the
    same `output_dir` resumes an interrupted run after the last completed stage.
    """
    return StagedRun(
        spark, STAGES, sf_dir, output_dir or new_scratch_path(spark, "pipeline")
    ).result()


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Build a training mix, or resume it, and show what each stage left."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="where every stage's result is kept")
    parser.add_argument(
        "--ledger-dir",
        help="a lasting ledger, which spares the secret scan the texts seen before",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)

    stages = dict(STAGES, secret_scan=partial(secrets, ledger_dir=args.ledger_dir))
    funnel_df = StagedRun(
        build_session("corpus pipeline"),
        list(stages.items()),
        args.data_dir,
        args.output_dir,
    ).funnel()
    funnel_df.groupBy("step", "stage").sum("n_rows", "n_bytes").orderBy("step").show(
        truncate=False
    )


if __name__ == "__main__":
    main()
