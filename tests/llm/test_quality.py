"""Tests that text metrics match reference definitions, and that rule ordering saves work without changing results."""

import re
import time

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs
from shelfcast.llm.quality import RuleCascade, CascadeStep, plan_cascade
from shelfcast.llm.quality_rules import RULES, TOO_SHORT, QualityRule, TextMetrics
from tests.llm.corpus import (
    documents,
    collect_sorted_ids,
    make_edge_case_documents,
    prose,
)

TEXT_FRAGMENTS = ["a ", "a ", "a ", "é\n", "\n", " ", "#|", "\r", "\xa0", "\x1c", "😀"]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(pieces=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60))
def test_text_metrics_match_reference_definitions(pieces):
    text = "".join(pieces)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [words[start : start + 5] for start in range(len(words) - 4)]
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for n in range(5)
    }
    metrics = TextMetrics(text.encode())
    assert (metrics.n_words, metrics.word_chars) == (len(words), len("".join(words)))
    assert metrics.n_symbols == len(
        re.findall("[#*$%&|<>]", text)
    ) and metrics.n_repeat_words == len(repeated_positions)
    assert metrics.n_dup_lines == sum(line in lines[:n] for n, line in enumerate(lines))


def test_each_low_quality_text_triggers_only_its_rule():
    words = prose(1).split()
    # Synthetic low-quality texts, keyed by the rule that should reject them.
    low_quality_texts = {
        "too_short": "only a few words",
        "repetitive": prose(1, 30) * 3,
        "stuttering": " ".join(f"{word} {word}" for word in dict.fromkeys(words)),
        "symbols": "$$ ".join(words),
        "duplicate_lines": "\nhome\n".join(words),
        "odd_word_length": prose(1).replace(" ", "-" * 20 + " "),
        "shouting": prose(1).upper(),
        "mostly_digits": " ".join(map(str, range(100, 200))),
        "bullet_list": "\n".join(f"- {prose(n, 8)}" for n in range(20)),
        "trailing_off": "…\n".join(prose(n, 8) for n in range(20)),
    }
    for name, text in [*low_quality_texts.items(), (None, prose(1))]:
        assert {
            rule.name for rule in RULES if rule.rejects(TextMetrics(text.encode()))
        } == {name} - {None}


def test_orders_rules_by_marginal_rejection_rate_per_cost(spark):
    def make_rule(name, delay_ms, rejected_letters):
        return QualityRule(
            name,
            lambda metrics: time.sleep(delay_ms / 1000)
            or metrics.content in rejected_letters,
        )

    rules = [
        make_rule("slow", 60, b"abcdefg"),
        make_rule("covered", 6, b"abc"),
        make_rule("rare", 6, b"h"),
        make_rule("best", 3, b"abcde"),
    ]
    docs = documents(spark, "abcdefghij" * 4)
    cascade = plan_cascade(docs, rules)
    expected = [("best", 0.5), ("rare", 0.2), ("slow", 0.5), ("covered", 0)]
    assert [(step.rule.name, step.rejection_rate) for step in cascade.steps] == expected
    assert {row.text for row in cascade.judge(docs).where("kept").collect()} == {
        "i",
        "j",
    }


def test_cascade_short_circuits_on_first_rejection():
    cascade = RuleCascade(
        (
            CascadeStep(TOO_SHORT, 0, 0),
            CascadeStep(
                QualityRule("fails", lambda metrics: 1 / metrics.n_words > 1), 0, 0
            ),
        )
    )
    assert cascade.first_rejection(TextMetrics(b"")) == "too_short"


def test_report_agrees_with_quality_labels(spark, medium_data):
    report = jobs.quality_report(spark, medium_data).toPandas()
    assert report.base_failed.equals(
        (report.n_words < 10) | (100 * report.n_repeat_words > 20 * report.n_words)
    )
    assert not (report.base_failed & report.kept).any()
    labeled = report[~report.base_failed].merge(
        pd.read_parquet(f"{medium_data}/labels.parquet")
    )
    assert (labeled.kept == labeled.quality).mean() > 0.98


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "too short")
    empty_docs = documents(spark, [])
    assert collect_sorted_ids(plan_cascade(docs).judge(docs).where("kept")) == [
        -(2**63),
        5,
        6,
    ]
    cascade = plan_cascade(empty_docs)
    assert (
        tuple(step.rule for step in cascade.steps) == RULES
        and cascade.judge(empty_docs).isEmpty()
    )
