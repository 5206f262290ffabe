"""Tests for the language filters' held-out accuracy and false positive correction."""

import string
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from shelfcast.llm import jobs
from shelfcast.llm.language import fit_language_filters
from tests.llm.corpus import (
    documents,
    collect_sorted_ids,
    make_edge_case_documents,
    prose,
    table,
)

# Ten synthetic languages (more than fit in a one-byte mask) with a shared alphabet but distinct syllables.
SYLLABLES = {
    f"l{n}": " ".join(
        vowel + string.ascii_lowercase[(3 * k + n) % 26]
        for k, vowel in enumerate("aeiouäöü")
    )
    for n in range(10)
}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (n, prose(n, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(12)
    ]
    return fit_language_filters(table(spark, "documents", rows), docs_per_language=8)


def test_identifies_unseen_short_texts_in_ten_languages(spark, filters):
    rows = [
        (n, prose(n, 8, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(50, 70)
    ]
    unseen_docs = table(spark, "documents", rows)
    assert (
        filters.identify(unseen_docs)
        .where("lang <> lang_pred OR score NOT BETWEEN 0.5 AND 1")
        .isEmpty()
    )


def test_corrects_for_false_positives_in_saturated_filter(filters):
    noise = np.random.default_rng(0).random(filters.masks.shape[1]) < 0.9
    saturated = replace(
        filters, masks=filters.masks | np.outer([1, 0], noise).astype(np.uint8)
    )
    corrected = replace(
        saturated, false_positives=np.r_[0.9**2, filters.false_positives[1:]]
    )
    cjk_texts = ["".join(map(chr, range(0x4E00, 0x6000)))]
    assert (
        saturated.shares(cjk_texts)[0, 0] > 0.75
        and corrected.shares(cjk_texts)[0, 0] < 0.05
    )


def test_batch_scores_match_individual_scores(filters):
    texts = ["", "a", "?!", prose(1, 9, SYLLABLES["l3"]), "ab", "", " eb. "]
    np.testing.assert_array_equal(
        filters.shares(texts), np.vstack([filters.shares([text]) for text in texts])
    )


def test_report_is_accurate_on_held_out_split(spark, medium_data):
    docs = pd.read_parquet(f"{medium_data}/documents.parquet")
    report = jobs.language_report(spark, medium_data).toPandas().merge(docs)
    assert (
        0.3 < report.held_out.mean() < 0.37
        and (report.lang == report.lang_pred)[report.held_out].mean() > 0.98
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "12 345 ½ 😀")
    empty_docs = documents(spark, [])
    model = fit_language_filters(docs)
    assert collect_sorted_ids(
        model.identify(docs).where("lang_pred <> 'und' OR score > 0")
    ) == [-(2**63), 5, 6]
    assert model.identify(empty_docs).isEmpty()
    assert (
        fit_language_filters(empty_docs)
        .identify(docs)
        .select("lang_pred", "score")
        .collect()
        == [("und", 0)] * 11
    )
