"""Incremental secret scanning with a ledger of content-addressed blobs, using only built-in DataFrame functions.

Each row is one version of one path, identified by `doc_id`, and its blob key is the SHA-256 of its text. The
ledger records which rule versions have scanned which blobs, and stores findings as offsets, never as values.
Each distinct text is scanned once, however many paths and versions contain it. Adding or editing a rule
triggers a rescan with that rule only.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import array_literal
from shelfcast.llm.documents import (
    text_or_empty,
    unpack_row,
    pack_row,
    with_spans_replaced,
)
from shelfcast.llm.ledger import Backlog, Ledger, digest
from shelfcast.llm.sparse_lookup import SparseLookup
from shelfcast.operators.lookup import join_lookup

_LEDGER_SCHEMA = "blob binary, rule_versions array<bigint>, findings array<struct<rule_version:bigint,start:int,end:int>>"
_FINDINGS_TYPE = "array<struct<start:int,rule:int,end:int,kind:string>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost matches are reported if `value_group` captures at least `min_length` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """Hash of all the rule's fields, so any edit produces a new version."""
        return int.from_bytes(
            hashlib.sha256(json.dumps(astuple(self)).encode()).digest()[:8], signed=True
        )


# Credential assignments, cloud access key ids and long hex strings. The lookahead and the enumerated hex
# digits do not affect the matches; they let Java test each character with a single table lookup.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?=[psta])(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0123456789abcdef]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "jwt",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame, ledger_dir: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Update the ledger in `ledger_dir` and return the documents with a `findings` column.

    Each finding has the `start` and exclusive `end` of the full match in code points, the index of its `rule`
    and that rule's `kind`. Findings are sorted by start and then rule; those of different rules may overlap.
    Null or empty text has no findings, and rows with identical text get identical findings.
    """
    return unpack_row(
        _with_findings(docs, ledger_dir, rules), {"findings": F.col("findings")}
    )


def redact_secrets(
    docs: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each finding with `placeholder`, keeping all rows and columns. Other texts, including null, are unchanged."""
    return with_spans_replaced(
        _with_findings(docs, ledger_dir, rules), F.col("findings"), placeholder
    )


def update_ledger(
    docs: DataFrame, ledger_dir: str, rules: Sequence[SecretRule] = RULES
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger and return the number of blobs scanned."""
    if not rules:
        raise ValueError("At least one rule is needed")
    ledger = Ledger(docs.sparkSession, ledger_dir, _LEDGER_SCHEMA)
    backlog = Backlog(
        docs,
        text_or_empty(),
        _get_scan_progress(ledger, rules),
        everything=F.lit("1" * len(rules)),
    )
    if backlog.size:
        pending_versions = F.filter(
            _rule_versions(rules), lambda _, index: _is_pending(index)
        )
        entries = backlog.entries().select(
            F.col("digest").alias("blob"), pending_versions.alias("rule_versions")
        )
        ledger.append(
            join_lookup(
                entries,
                _scan(backlog.texts().withColumnRenamed("digest", "blob"), rules),
                ["blob"],
            )
        )
    return backlog.size


def _with_findings(
    docs: DataFrame, ledger_dir: str, rules: Sequence[SecretRule]
) -> DataFrame:
    update_ledger(docs, ledger_dir, rules)
    all_findings = (
        Ledger(docs.sparkSession, ledger_dir, _LEDGER_SCHEMA)
        .read()
        .select("blob", F.inline("findings"))
    )
    rule_index = (
        F.array_position(_rule_versions(rules), F.col("rule_version")) - 1
    ).cast("int")
    active_findings = all_findings.withColumn("rule", rule_index).filter("rule >= 0")
    finding = F.struct(
        "start",
        "rule",
        "end",
        F.lit([rule.kind for rule in rules])[F.col("rule")].alias("kind"),
    )
    findings_by_blob = active_findings.groupBy("blob").agg(
        F.sort_array(F.collect_set(finding)).alias("findings")
    )
    keyed_docs = docs.select(
        pack_row(), "doc_id", digest(text_or_empty()).alias("blob")
    )
    joined = SparseLookup(findings_by_blob, ["blob"]).attach(keyed_docs)
    return joined.withColumn(
        "findings", F.coalesce("findings", F.array().cast(_FINDINGS_TYPE))
    )


def _get_scan_progress(ledger: Ledger, rules: Sequence[SecretRule]) -> DataFrame:
    """Return a `pending` bit string per known blob, with 1 for each rule yet to scan it, or null if none remain."""
    scanned = (
        ledger.read()
        .groupBy("blob")
        .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
    )
    pending_mask = F.concat(
        *(
            F.when(F.array_contains("seen", rule.version), "0").otherwise("1")
            for rule in rules
        )
    )
    return scanned.select(
        F.col("blob").alias("digest"),
        F.when(pending_mask.contains("1"), pending_mask).alias("pending"),
    )


def _scan(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Run each blob's pending rules and return the findings. Lengths are shuffled, never the text itself."""
    match_arrays = [
        F.when(
            _is_pending(index) & F.col("text").rlike(rule.pattern),
            _extract_matches(rule),
        )
        for index, rule in enumerate(rules)
    ]
    matches = texts.select(
        "blob", F.inline(F.flatten(F.array_compact(F.array(*match_arrays))))
    ).distinct()
    cumulative_window = Window.partitionBy("blob", "rule_version").orderBy("index")
    with_offsets = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window).cast("int")
    )
    finding = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    return (
        with_offsets.filter("counts")
        .groupBy("blob")
        .agg(F.collect_list(finding).alias("findings"))
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Return each match's length and preceding `gap`. Their running sum gives the offsets, which Spark does not expose."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.value_group).alias("value"),
    )
    return F.transform(
        parts,
        lambda part, index: F.struct(
            F.lit(rule.version).cast("long").alias("rule_version"),
            index.alias("index"),
            F.length(part.gap).alias("gap"),
            F.length(part.match).alias("length"),
            (F.length(part.value) >= rule.min_length).alias("counts"),
        ),
    )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return array_literal((rule.version for rule in rules), "bigint")


def _is_pending(rule_index: Column | int) -> Column:
    return F.substring("pending", rule_index + 1, 1) == "1"
