"""Tests that latent retrieval detects copies and paraphrases of benchmark items without false positives."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs
from shelfcast.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    longest_common_subsequence,
)
from shelfcast.llm.latent import Passages, LatentSpaceSettings, fit_latent_space
from shelfcast.llm.words import TokenizedTexts
from tests.llm.corpus import (
    documents,
    edited,
    collect_sorted_ids,
    make_edge_case_documents,
    prose,
    table,
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    a=st.lists(st.integers(0, 4), max_size=80),
    b=st.lists(st.integers(0, 4), max_size=30),
)
def test_bit_parallel_lcs_matches_dynamic_programming(a, b):
    row = [0] * (len(b) + 1)
    for token_a in a:
        prev_row, row = row, [0]
        for index, token_b in enumerate(b):
            row.append(
                prev_row[index] + 1
                if token_a == token_b
                else max(prev_row[index + 1], row[-1])
            )
    assert longest_common_subsequence(a, b) == (row[-1], row.index(row[-1]))


def test_randomized_svd_matches_exact_dense_svd(spark):
    config = LatentSpaceSettings(rank=6, n_terms=256, power_iterations=3)
    corpora = [
        [prose(n, 5 * n) for n in range(30)],
        [prose(100 + n, 30) for n in range(6)],
    ]
    space = fit_latent_space(*(documents(spark, texts) for texts in corpora), config)
    blocks = []
    for passages in (Passages(TokenizedTexts(texts), config) for texts in corpora):
        halves = np.zeros((len(passages.halves), 256))
        np.put_along_axis(halves, passages.halves.astype(int), 1, axis=1)
        vectors = (
            halves[passages.first_half] + halves[passages.first_half + 1]
        ) * space.idf
        blocks.append(
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            / np.sqrt(len(halves))
        )
    assert space.singular_values == pytest.approx(
        np.linalg.svd(np.vstack(blocks))[1][:6], rel=1e-3
    )


def test_blockwise_search_finds_all_leak_spans_when_items_far_outnumber_dimensions(
    spark,
):
    items = [prose(1000 + n, 12 + n % 53) for n in range(600)]
    texts = [
        f"{prose(n, n % 47)} {items[n].upper() if n % 2 else ''} {prose(-n - 2000, 80)}"
        for n in range(600)
    ]
    benchmark = table(spark, "benchmark", enumerate(items))
    leaks = find_leaks(
        documents(spark, texts), benchmark, LeakSettings(block_bytes=70_000)
    ).collect()
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == [
        (n, n) for n in range(1, 600, 2)
    ]
    assert all(
        texts[leak.doc_id][leak.start : leak.end] == items[leak.item_id].upper()
        for leak in leaks
    )


def test_flags_long_item_excerpt_and_requires_answer_for_loose_paraphrase(spark):
    question, long_item = prose(1, 48), prose(2, 600)
    paraphrase = " ".join(
        f"other{n}" if n % 5 < 2 else word for n, word in enumerate(question.split())
    )
    excerpt = " ".join(long_item.split()[200:300])
    snippets = [
        edited(question, 6),
        f"{paraphrase} so it is forty two",
        paraphrase,
        "forty two",
        excerpt,
    ]
    texts = [
        f"{prose(10 + n)} {snippet} {prose(20 + n)}"
        for n, snippet in enumerate(snippets)
    ]
    texts += map(prose, range(50, 150))
    benchmark = table(
        spark,
        "item_id long, text string, answer string",
        [(0, question, "Forty-two"), (1, long_item)],
    )
    leaks = {
        leak.doc_id: leak
        for leak in find_leaks(documents(spark, texts), benchmark).collect()
    }
    assert {doc_id: leak.answer_found for doc_id, leak in leaks.items()} == {
        0: False,
        1: True,
        4: False,
    }
    assert leaks[1].lcs_share < 0.7 < leaks[0].lcs_share < 1


def test_flags_long_verbatim_quote_regardless_of_item_coverage(spark):
    items = [prose(1000 + n, (59, 300)[n % 2]) for n in range(120)]
    lengths = [(12, 13, 20, 35)[n // 2 % 4] for n in range(120)]
    quotes = [
        " ".join(item.split()[n % 17 :][:length])
        for n, (item, length) in enumerate(zip(items, lengths))
    ]
    texts = [
        f"{prose(n, n % 47)} quote {quote} unquote {prose(n + 500, 80)}"
        for n, quote in enumerate(quotes)
    ]
    docs = documents(spark, texts)
    benchmark = table(spark, "benchmark", enumerate(items))
    leaks = find_leaks(docs, benchmark).collect()
    assert len(leaks) == 90 and all(leak.doc_id == leak.item_id for leak in leaks)
    assert all(
        texts[leak.doc_id][leak.start : leak.end] == quotes[leak.doc_id]
        for leak in leaks
    )
    assert collect_sorted_ids(drop_contaminated(docs, benchmark)) == [
        n for n, length in enumerate(lengths) if length == 12
    ]


def test_report_lists_contaminated_documents(spark, small_data):
    docs, items = (
        pd.read_parquet(f"{small_data}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    item_hashes = [TokenizedTexts([text]).hashes[1:-1].tobytes() for text in items.text]
    expected_ids = {
        doc.doc_id
        for doc in docs.itertuples()
        if any(map(TokenizedTexts([doc.text]).hashes.tobytes().count, item_hashes))
    }
    assert (
        expected_ids
        and set(collect_sorted_ids(jobs.benchmark_leaks(spark, small_data)))
        == expected_ids
    )


def test_handles_edge_case_rows_in_both_tables(spark, as_if_huge):
    item = prose(1, 30)
    docs = make_edge_case_documents(spark, item)
    benchmark = table(spark, "benchmark", [(None, item)] * 2 + [(1, None), (2, "ba")])
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and collect_sorted_ids(clean_docs) == [
        None,
        -(2**63),
        2,
        3,
        4,
        6,
    ]


def test_empty_benchmark_yields_no_leaks(spark):
    assert find_leaks(
        documents(spark, [prose(1)]), table(spark, "benchmark", [])
    ).isEmpty()
