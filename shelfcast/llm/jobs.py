"""Report jobs that run each operator with its production settings on a data directory's `documents` table."""

from __future__ import annotations

import os
from operator import attrgetter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import find_leaks
from shelfcast.llm.documents import read_corpus_table, text_or_empty
from shelfcast.llm.language import fit_language_filters
from shelfcast.llm.license_templates import LICENSE_NAMES, TEMPLATES
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.mixing import ParetoMixer, assign_round_robin_weights
from shelfcast.llm.quality import plan_cascade
from shelfcast.llm.quality_rules import REPETITIVE, TOO_SHORT
from shelfcast.llm.secret_scan import GENERIC_RULES, scan_secrets
from shelfcast.llm.simhash import group_near_duplicates
from shelfcast.llm.substrings import SubstringDeduplicator
from shelfcast.llm.token_counts import TokenizerFile, count_tokens
from shelfcast.llm.toxicity import fit_from_document_labels
from shelfcast.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)

_BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that copy or paraphrase a benchmark item, with the item, evidence and match location."""
    return find_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).drop("text_hash")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint over 3-word shingles and its near-duplicate group.

    Groups are connected components of fingerprints within Hamming distance 2, identified by their smallest id.
    """
    groups = group_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "printf('%016x', fingerprint) AS fingerprint",
        "component_id",
        "group_size",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count `taken` per document, with round-robin source weights 1, 2, 3 and at most three copies."""
    docs = _read_documents(spark, data_dir)
    plan = ParetoMixer(assign_round_robin_weights(docs, SOURCE_WEIGHTS)).plan(docs)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. The `base` columns cover only the three `LICENSE_NAMES` templates."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    base_matches = F.filter(
        "matches",
        lambda match: match.template.isin(
            [TEMPLATES.index(name) for name in LICENSE_NAMES]
        ),
    )
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def secret_report(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of the generic rules' findings.

    Reuse `ledger_dir` across runs to scan incrementally. If it is omitted, all documents are scanned.
    """
    scanned = scan_secrets(
        _texts(spark, data_dir), ledger_dir or new_scratch_path(spark, "ledger")
    )
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_findings(filter_findings(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
    )


def token_report(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_path: str | None = None,
    context_tokens: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window.

    The tokenizer defaults to byte_bpe_50k.json in TOKENIZER_DIR. Reuse `cache_dir` across runs to
    tokenize only new texts.
    """
    tokenizer = TokenizerFile.read(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    docs = _texts(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("long")
    )
    token_counts = count_tokens(
        docs, tokenizer, cache_dir or new_scratch_path(spark, "token-cache")
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > context_tokens).alias("over_limit"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = _texts(spark, data_dir)
    metrics = {name: attrgetter(name) for name in _BASE_METRICS}
    base_failed = {
        "base_failed": lambda text: TOO_SHORT.rejects(text) or REPETITIVE.rejects(text)
    }
    evaluated = plan_cascade(docs).judge(docs, metrics | base_failed)
    return evaluated.select(
        "doc_id", *metrics, F.col("base_failed").cast("boolean"), "kept"
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from training for evaluation."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(1, 3))
    filters = fit_language_filters(docs.filter("NOT held_out"))
    return filters.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and toxic spans. A fifth of the documents are `held_out` from training for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    scored = fit_from_document_labels(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    spans = F.array_join(
        F.transform("spans", lambda span: F.concat_ws(":", span.start, span.end)), ","
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        spans.alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of 50+ words that also occur in an earlier document, with both locations and their identity."""
    return (
        SubstringDeduplicator().find(_read_documents(spark, data_dir)).drop("text_hash")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_documents(spark, data_dir).select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
