"""Tests for diagonal voting: exact matching of licence names and fuzzy matching of edited notices."""

import random
import re

import pytest

from shelfcast.llm import jobs
from shelfcast.llm.license_templates import NOTICES, Template
from shelfcast.llm.licenses import scan_licenses
from tests.llm.corpus import (
    write_data_dir,
    documents,
    collect_sorted_ids,
    make_edge_case_documents,
    prose,
)
from tests.support import physical_plan

NAMES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def reference_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    matches = [
        (n, label)
        for n in range(len(words))
        for label, name in NAMES.items()
        if words[n:][: len(name)] == name
    ]
    starts = [n for n, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, labels, labels, float(bool(matches))


def test_report_matches_reference_scan(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "MIT ",
        "mit-",
        "License ",
        "license_",
        "APACHE\n",
        "General Public ",
        "public ",
        "é",
        "MİT ",
        "2",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(300)]
    report = jobs.license_report(
        spark, write_data_dir(tmp_path, documents=documents(spark, texts))
    )
    assert sorted(report.collect()) == [
        (n, *reference_scan(text)) for n, text in enumerate(texts)
    ]
    assert "Python" not in physical_plan(report)


def test_merges_and_verifies_adjacent_diagonals_for_edited_notices(spark):
    words = re.findall(r"\w+", NOTICES[0].text)
    edited = [*words[:9], "kindly", "also", *words[9:18], *words[19:]]
    swapped = [
        word
        for start in range(0, 24, 6)
        for word in (*words[start + 3 : start + 6], *words[start : start + 3])
    ]
    docs = documents(
        spark,
        [
            f"{prose(1, 10)} {' '.join(variant)} {prose(2)}"
            for variant in (edited, words[:12], swapped)
        ],
    )
    matched, *unmatched = scan_licenses(docs).orderBy("doc_id").collect()
    assert matched.matches[0][:2] == (10, 9 + len(edited)) and matched.labels == ["mit"]
    assert matched.score == pytest.approx(1 - 3 / len(words))
    assert [(row.labels, row.score) for row in unmatched] == [([], 0)] * 2
    assert scan_licenses(docs, max_drift=0).filter("score > 0").isEmpty()


def test_handles_edge_case_rows_and_empty_input(spark, as_if_huge):
    scanned = scan_licenses(
        make_edge_case_documents(spark, "Licensed under CC BY-NC 4.0.")
    )
    assert scanned.count() == 11
    assert collect_sorted_ids(
        scanned.filter("labels = array('cc-by-nc') AND size(matches) = 1")
    ) == [None, 1, 1, 5, 6]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="Templates need"):
        scan_licenses(documents(spark, []), [Template("none", "...")])
