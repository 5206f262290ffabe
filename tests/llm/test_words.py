"""Test the vectorised word helpers against pure Python, and tree aggregation of arrays across tasks."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import workers
from shelfcast.llm.words import TokenizedTexts


@settings(deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text("abAB1 éÉ_\n\0😀日", max_size=30), max_size=6))
def test_tokens_are_alphanumeric_runs_with_case_insensitive_hashes(texts):
    tokens = TokenizedTexts(texts)
    matches = [match for text in texts for match in re.finditer(r"[^\W_]+", text)]
    indices = np.arange(len(tokens))
    assert list(zip(*tokens.span(indices, indices))) == [
        match.span() for match in matches
    ]
    lowercase_words = [match[0].lower() for match in matches]
    assert (
        len(set(zip(lowercase_words, tokens.hashes)))
        == len(set(lowercase_words))
        == len(set(tokens.hashes))
    )


def test_neighbours_do_not_cross_text_boundaries():
    tokens = TokenizedTexts(["a b", "", "c"])
    hash_a, hash_b, _ = tokens.hashes
    assert (list(tokens.neighbours(-1)), list(tokens.neighbours(1))) == (
        [0, hash_a, 0],
        [hash_b, 0, 0],
    )


def test_sum_chunks_tree_aggregates_partial_arrays(spark, monkeypatch):
    def accumulate_counts(acc, chunk):
        np.add.at(acc, chunk["id"].to_numpy() % 7 * 20_000, 1)

    monkeypatch.setattr(workers, "_FAN_IN", 2)
    counts = workers.sum_chunks(
        spark.range(700).selectExpr("id", "'' AS text"),
        accumulate_counts,
        (140_000,),
        np.int64,
    )
    assert list(counts[::20_000]) == [100] * 7 and counts.sum() == 700
