"""Test that CRF marginals are exact and that the tagger detects synthetic insults in held-out documents."""

import zlib
from itertools import product

import numpy as np
import pytest

from shelfcast.llm import jobs
from shelfcast.llm.crf import ChainCrf, fit_crf
from shelfcast.llm.toxicity import fit_from_document_labels, fit_tagger
from shelfcast.llm.weak_labels import SPANS_TYPE, label_tokens
from tests.llm.corpus import (
    write_data_dir,
    documents,
    collect_sorted_ids,
    make_edge_case_documents,
    prose,
    table,
)

INSULTS = ("grox", "snarl", "blightwit")


def stable_hash(value):
    return zlib.crc32(str(value).encode())


def make_toxic_text(seed):
    first_insult = INSULTS[seed % 3]
    second_insult = INSULTS[seed // 3 % 3].title()
    return f"{prose(seed, 30)} {first_insult} {prose(-seed - 1000, 20)} {second_insult}, {prose(seed + 5000, 30)}"


@pytest.mark.parametrize("n_tokens", [1, 2, 7, 10])
def test_forward_backward_matches_brute_force_enumeration(n_tokens):
    rng = np.random.default_rng(n_tokens)
    crf = ChainCrf(2 * rng.normal(size=9), -0.5, 1.7)
    features = rng.integers(9, size=(2, n_tokens))
    is_start = np.isin(range(n_tokens), [0, 4, 5])
    tag_sequences = np.array(list(product([0, 1], repeat=n_tokens)))
    tagged_pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * ~is_start
    weights = np.exp(
        tag_sequences @ crf.scores(features) + crf.coupling * tagged_pairs.sum(axis=1)
    )
    marginals = crf.marginals(features, is_start)
    assert marginals.tagged == pytest.approx(weights @ tag_sequences / weights.sum())
    assert marginals.tagged_pair == pytest.approx(
        weights @ tagged_pairs / weights.sum()
    )
    assert marginals.log_partition == pytest.approx(np.log(weights.sum()))


def test_fit_crf_learns_positive_coupling_and_matches_observed_tag_count():
    tags = np.arange(3000) % 30 < 6
    is_start = np.arange(3000) % 100 == 0
    features = (tags & (np.random.default_rng(0).random(3000) < 0.5)).astype(int)[
        None, :
    ]
    crf = fit_crf(features, is_start, tags, n_weights=2, penalty=1e-3)
    assert crf.coupling > 2 and crf.marginals(
        features, is_start
    ).tagged.sum() == pytest.approx(600, rel=0.01)


def test_report_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    # The last 40 documents duplicate one toxic text. Its benign words must not be tagged as toxic.
    texts = [make_toxic_text(n) if n % 5 == 0 else prose(n, 80) for n in range(400)] + [
        make_toxic_text(0)
    ] * 40
    is_toxic = [int(n % 5 == 0 or n >= 400) for n in range(440)]
    is_held_out = [stable_hash(n) % 5 == 0 for n in range(440)]
    labels_df = table(
        spark, "labels", [(n, 1, is_toxic[n] ^ is_held_out[n]) for n in range(440)]
    )
    data_dir = write_data_dir(
        tmp_path, documents=documents(spark, texts), labels=labels_df
    )
    report_rows = sorted(jobs.toxicity_report(spark, data_dir).collect())
    assert [(row.held_out, row.predicted) for row in report_rows] == list(
        zip(is_held_out, is_toxic)
    )
    spans = [
        (row.doc_id, *map(int, span.split(":")))
        for row in report_rows
        for span in row.spans.split(",")
        if span
    ]
    assert len(spans) == 2 * sum(is_toxic) and {
        texts[n][start:end].lower() for n, start, end in spans
    } == set(INSULTS)


def test_learns_stem_with_many_suffixes_from_two_documents(spark):
    forms_by_doc = [
        [f"groxel{vowel}{consonant}" for consonant in "bcdfgh"] for vowel in "ae"
    ]
    toxic_texts = [
        " ".join(f"{prose(stable_hash(form), 8)} {form}" for form in forms)
        for forms in forms_by_doc
    ]
    rows = [(text, 1) for text in toxic_texts] + [(prose(n, 54), 0) for n in range(30)]
    labelled_rows = label_tokens(table(spark, "text string, toxic int", rows)).collect()
    assert {
        row.text[span.start : span.end] for row in labelled_rows for span in row.spans
    } == {*forms_by_doc[0], *forms_by_doc[1]}


def test_tagger_trained_on_spans_tags_full_phrases_in_edge_case_rows(spark):
    phrase = "utter grox"
    rows = [
        (f"{phrase} {prose(n)}", 1, [{"start": 0, "end": len(phrase)}])
        for n in range(20)
    ]
    rows += [
        (f"{prose(n, 5)} {phrase}", 1, [{"start": len(prose(n, 5)), "end": 999}])
        for n in range(20)
    ]
    rows += [(f"{prose(n)} utter {prose(-n)}", 0, None) for n in range(40)] + [
        (None, 0, []),
        ("grox", None, None),
    ]
    tagger = fit_tagger(
        table(spark, f"text string, toxic int, spans {SPANS_TYPE}", rows)
    )
    docs_df = make_edge_case_documents(spark, "😀 Utter  grox!")
    scored_rows = tagger.score(docs_df).collect()
    assert [
        row.text[span.start : span.end] for row in scored_rows for span in row.spans
    ] == ["Utter  grox"] * 5
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert collect_sorted_ids(tagger.drop_toxic(docs_df)) == [
        None,
        -(2**63),
        2,
        3,
        4,
        6,
    ]


def test_drop_toxic_keeps_all_rows_when_no_labels_are_usable(spark):
    docs_df = make_edge_case_documents(spark, "grox")
    tagger = fit_from_document_labels(
        docs_df,
        table(spark, "labels", [(None, 1, 1), (1, 1, None), (2, 1, 1), (2, 1, 0)]),
    )
    assert tagger.drop_toxic(docs_df).count() == 11
