"""Test that collinear chaining is optimal and that exact and near-duplicate passages are detected in full."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs, substrings
from shelfcast.llm.chaining import collinear_chains
from shelfcast.llm.documents import DOC_KEY_COLUMNS, select_doc_keys
from shelfcast.llm.sorting import stable_argsort
from shelfcast.llm.substrings import SubstringDeduplicator
from tests.llm.corpus import (
    write_data_dir,
    documents,
    edited,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
)
from tests.support import get_shuffle_write_bytes


@settings(deadline=None, database=None, derandomize=True)
@given(
    anchors=st.lists(
        st.tuples(st.integers(0, 30), st.integers(0, 30)),
        min_size=1,
        max_size=40,
        unique=True,
    )
)
def test_first_chain_score_matches_exhaustive_predecessor_search(anchors):
    best_scores = {}
    for x, y in sorted(anchors):
        best_scores[x, y] = 12 + max(
            [
                0,
                *(
                    score - (x - a) - (y - b)
                    for (a, b), score in best_scores.items()
                    if a < x and b < y
                ),
            ]
        )
    chains = collinear_chains(anchors, 12)
    assert 12 * len(chains[0]) - sum(chains[0][-1]) + sum(chains[0][0]) == max(
        best_scores.values()
    )
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)
    assert all(
        a < x and b < y for chain in chains for (a, b), (x, y) in pairwise(chain)
    )


def find_duplicate_word_positions(texts):
    """Return every (doc_id, position) in a 50-word window that also occurs in an earlier document."""
    first_doc_by_window = {}
    duplicate_positions = set()
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                duplicate_positions.update(
                    (doc_id, pos) for pos in range(start, start + 50)
                )
    return duplicate_positions


def get_covered_word_positions(texts, matches):
    return {
        (row.doc_id, pos)
        for row in matches
        for pos in range(
            *(
                len(texts[row.doc_id][:offset].split())
                for offset in (row.start, row.end)
            )
        )
    }


@pytest.mark.parametrize("overlapping", [False, True])
def test_report_covers_windows_duplicated_from_earlier_documents(
    spark, tmp_path, overlapping
):
    rng = random.Random(6)
    source_words = prose(0, 9000).split()
    starts = rng.sample(range(1400), 150) if overlapping else range(0, 9000, 150)
    passages = [
        " ".join(source_words[start : start + rng.randrange(20, 110)])
        for start in starts
    ]
    texts = [
        " ".join(
            f"{passage} {prose(9 * n + k + 1, 40)}"
            for k, passage in enumerate(["", *rng.sample(passages, n % 3)])
        )
        for n in range(150)
    ]
    matches = jobs.repeated_passages(
        spark, write_data_dir(tmp_path, documents=documents(spark, texts))
    ).collect()
    assert all(
        row.source_doc_id < row.doc_id and row.n_words >= 50 and row.doc_id % 3
        for row in matches
    )
    duplicate_positions = find_duplicate_word_positions(texts)
    assert (
        len(duplicate_positions) > 3000
        and get_covered_word_positions(texts, matches) >= duplicate_positions
    )


def test_finds_exact_duplicate_when_earlier_document_contains_halves_separately(spark):
    texts = []
    for n in range(0, 400, 10):
        first_half, second_half = prose(n, 40), prose(n + 1, 40)
        texts += [f"{first_half} {prose(n + 2, 25)} {second_half}"]
        texts += [
            f"{prose(n + k, 30)} {first_half} {second_half} {prose(n + k + 1, 30)}"
            for k in (3, 5)
        ]
    duplicate_positions = find_duplicate_word_positions(texts)
    matches = SubstringDeduplicator().find(documents(spark, texts)).collect()
    assert (
        len(duplicate_positions) >= 3200
        and len(duplicate_positions - get_covered_word_positions(texts, matches)) == 0
    )


def test_finds_near_duplicate_when_earlier_documents_contain_all_its_phrases(spark):
    texts, expected = [], set()
    for n, (is_fragmented, edit_interval) in enumerate(
        product((False, True), (5, 8, 10, 20, 40))
    ):
        words = prose(1000 + n, 80).split()
        if is_fragmented:
            texts += [
                " ".join(words[start : start + 12]) for start in range(0, 76, 4)
            ] * 3
        else:
            texts += [" ".join([*words[:40], prose(2000 + n, 25), *words[40:]])]
        # Substitute words to build a synthetic near-duplicate.
        edited_words = [
            f"new{pos}" if pos and pos % edit_interval == 0 else word
            for pos, word in enumerate(words)
        ]
        texts += [" ".join(words), " ".join(edited_words)]
        expected.add((len(texts) - 1, len(texts) - 2, 80))
    matches_df = SubstringDeduplicator().find(documents(spark, texts))
    assert (
        set(matches_df.select("doc_id", "source_doc_id", "n_words").collect())
        == expected
    )


def test_finds_short_passages_down_to_minimum_identity(spark):
    rng = random.Random(3)
    texts = []
    passage_lengths = {}
    for n_words, identity_pct, evenly_spaced, _ in product(
        (50, 60, 75, 100), (80, 85, 90, 95), (True, False), range(10)
    ):
        seed, n_edits = 9 * len(texts), n_words * (100 - identity_pct) // 100
        spaced_positions = [(k + 1) * n_words // (n_edits + 1) for k in range(n_edits)]
        edit_positions = (
            spaced_positions
            if evenly_spaced
            else rng.sample(range(1, n_words - 1), n_edits)
        )
        # Substitute words to build a synthetic near-duplicate.
        words = prose(seed, n_words).split()
        edited_words = [
            f"new{pos}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        ]
        texts += [
            " ".join([prose(seed + k, 30), *passage, prose(seed + k + 1, 30)])
            for k, passage in ((1, words), (3, edited_words))
        ]
        passage_lengths[len(texts) - 1] = n_words
    matches = SubstringDeduplicator().find(documents(spark, texts)).collect()
    assert all(
        row.source_doc_id == row.doc_id - 1
        and row.n_words >= 50
        and row.identity >= 0.8
        for row in matches
    )
    assert len({row.doc_id for row in matches} & set(passage_lengths)) == len(
        passage_lengths
    )
    interior_positions = {
        (doc_id, 30 + pos)
        for doc_id, n_words in passage_lengths.items()
        for pos in range(12, n_words - 12)
    }
    assert get_covered_word_positions(texts, matches) >= interior_positions


def test_covers_exact_duplicates_in_highly_repetitive_corpus(spark):
    rng = random.Random(4)
    phrases = [prose(n, 5 + 4 * n) for n in range(8)] + [" ".join(["ba"] * 30)]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(1, 12))) for _ in range(120)]
    duplicate_positions = find_duplicate_word_positions(texts)
    matches = SubstringDeduplicator().find(documents(spark, texts)).collect()
    assert (
        len(duplicate_positions) > 3000
        and get_covered_word_positions(texts, matches) >= duplicate_positions
    )
    assert all(row.source_doc_id < row.doc_id for row in matches)


def test_matches_edited_passage_once_and_ignores_short_or_intra_document_duplicates(
    spark,
):
    passage = prose(1, 400)
    short_passage = prose(2, 49)
    intra_doc_passage = prose(3, 80)
    texts = [
        f"{passage} {prose(4)} {short_passage}",
        f"Now: {edited(passage, 20).upper()}.",
    ]
    texts += [f"see {short_passage}", f"{intra_doc_passage} {intra_doc_passage}"]
    [match] = SubstringDeduplicator().find(documents(spark, texts)).collect()
    assert (match.doc_id, match.start, match.end) == (1, 5, len(texts[1]) - 1)
    assert (match.source_doc_id, match.source_start, match.source_end) == (
        0,
        0,
        len(passage),
    )
    assert 0.94 < match.identity < 0.96


def test_passage_shared_by_all_documents_yields_one_match_per_duplicate(
    spark, as_if_huge
):
    boilerplate = " ".join([prose(1, 15)] * 8)
    matches_df = SubstringDeduplicator().find(
        documents(spark, [f"first{n} {boilerplate} last{n}" for n in range(400)])
    )
    assert sorted(
        matches_df.select("doc_id", "source_doc_id", "n_words").collect()
    ) == [(n, 0, 120) for n in range(1, 400)]


def test_find_shuffles_under_ten_bytes_per_word(spark):
    docs_df = documents(spark, [prose(n % 299, 1000) for n in range(300)])
    bytes_before = get_shuffle_write_bytes(spark)
    [match] = SubstringDeduplicator().find(docs_df).collect()
    assert (match.doc_id, match.source_doc_id, match.n_words) == (299, 0, 1000)
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 10 * 300_000


def test_preserves_document_order_and_keys_with_null_duplicate_and_extreme_ids(spark):
    doc_ids = [2**63 - 1, 0, 0, 0, -(2**63), None, -1]
    rows = [(doc_id, f"first{n} {prose(1, 60)}") for n, doc_id in enumerate(doc_ids)]
    docs_df = spark.createDataFrame(rows * 2, "doc_id bigint, text string")
    matches = (
        SubstringDeduplicator()
        .find(docs_df)
        .select(*DOC_KEY_COLUMNS, "source_doc_id")
        .collect()
    )
    assert sorted(matches) == sorted(
        {(*key, None) for key in select_doc_keys(docs_df).dropna().collect()}
    )


def test_remove_handles_edge_case_rows_and_empty_input(spark):
    text = f"😀 ({prose(1, 60)})"
    docs_df = make_edge_case_documents(spark, text)
    deduped_df = SubstringDeduplicator().remove(docs_df)
    expected = {row[:2] for row in make_edge_case_rows("😀 ()")} - {(None, "😀 ()")} | {
        (None, text)
    }
    assert (
        deduped_df.dtypes == docs_df.dtypes
        and set(deduped_df.select("doc_id", "text").collect()) == expected
    )
    assert SubstringDeduplicator().remove(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("n_rows", [0, 1, 2, 1024, 5000])
def test_stable_argsort_matches_lexsort_across_value_ranges(n_rows):
    rng = np.random.default_rng(0)
    choices = [
        [0, 1],
        [-(2**63), -1, 0, 2**63 - 1],
        [7],
        rng.integers(-(2**62), 2**62, 9),
        range(-20, 20),
    ]
    columns = [rng.choice(np.array(values, np.int64), n_rows) for values in choices]
    np.testing.assert_array_equal(stable_argsort(*columns), np.lexsort(columns[::-1]))


def test_chaining_skips_matches_that_cannot_form_a_passage(monkeypatch):
    calls = []
    monkeypatch.setattr(
        substrings,
        "collinear_chains",
        lambda anchors, _: calls.append(anchors) or [anchors],
    )
    # Document 9 has two self-matches, two widely spaced matches with document 1 and two nearby ones with document 2.
    matches = [
        (10, 1, 10),
        (100, 2, 30),
        (110, 2, 40),
        (200, 9, 20),
        (210, 9, 30),
        (500, 1, 70),
    ]
    SubstringDeduplicator()._chain_chunk(
        np.array([(1, 9, 0, x, 1, source_id, 0, y) for x, source_id, y in matches]).T
    )
    assert calls == [[(100, 30), (110, 40)]]
