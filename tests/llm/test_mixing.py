"""Tests that targets respect weights and caps, and Pareto sampling meets them with the stated inclusion probabilities."""

import random
from dataclasses import replace

import pytest

from shelfcast.llm import jobs
from shelfcast.llm.mixing import ParetoMixer, assign_round_robin_weights
from tests.llm.corpus import write_data_dir, make_edge_case_documents, table
from tests.support import assert_same_rows, physical_plan

# Sorted by code point, nulls last. These counts trigger two rounds of capping.
DOCUMENTS_PER_SOURCE = {"Z": 2400, "a": 5, "b": 420, "é": 700, "😀": 1, None: 600}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    sources = [
        source for source, count in DOCUMENTS_PER_SOURCE.items() for _ in range(count)
    ]
    rows = [
        (n, "w\t" * int(rng.lognormvariate(4, 1)), "xx", source)
        for n, source in enumerate(sources)
    ]
    return table(spark, "documents", rows)


def test_source_targets_are_capped_redistributed_and_approximately_met(
    spark, docs, tmp_path
):
    mix = (
        jobs.source_mix(spark, write_data_dir(tmp_path, documents=docs))
        .toPandas()
        .fillna({"source": "null"})
    )
    sources = mix.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    weights = dict(zip(["Z", "a", "b", "é", "😀", "null"], [1, 2, 3] * 2))
    targets = {}
    while weights:
        unit_budget = (sources["size"].sum() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name in weights
            if unit_budget * weights[name] > 3 * sources["size"][name]
        ]
        targets |= {
            name: min(unit_budget * weights.pop(name), 3 * sources["size"][name])
            for name in capped or list(weights)
        }
    assert sources.target.to_dict() == pytest.approx(targets) and sources[
        "size"
    ].equals(sources.source_size)
    assert sources.taken.to_dict() == pytest.approx(targets, rel=0.02)
    assert (
        (mix.copies - mix.target / mix.source_size)[mix["size"] > 0].abs() < 1
    ).all() and mix.copies.max() == 3


def test_sampling_follows_inclusion_probabilities_regardless_of_partitioning(
    spark, docs
):
    mixer = ParetoMixer(
        table(spark, "source string, weight double", [("Z", 1.0), ("a", -1.0)]),
        budget=0.25,
    )
    plan = mixer.plan(docs)
    plan_pdf = plan.toPandas()
    assert set(plan_pdf.source[plan_pdf.copies > 0]) == {"Z"}
    by_length = (
        plan_pdf[plan_pdf.source == "Z"]
        .groupby(plan_pdf["size"] > 60)[["chance", "copies"]]
        .mean()
    )
    assert list(by_length.copies) == pytest.approx(list(by_length.chance), abs=0.02)
    assert by_length.chance[True] > by_length.chance[False] + 0.1
    assert_same_rows(
        mixer.mix(docs.repartition(7)).select("doc_id"),
        plan.where("copies = 1").select("doc_id"),
    )
    assert not replace(mixer, seed=7).plan(docs).exceptAll(plan).isEmpty()


def test_upsamples_edge_case_rows_to_cap_without_python_udfs(spark, as_if_huge):
    edge_case_docs = make_edge_case_documents(spark, "two words")
    mix = ParetoMixer(assign_round_robin_weights(edge_case_docs, [1]), budget=10).mix(
        edge_case_docs
    )
    assert mix.columns == edge_case_docs.columns and "Python" not in physical_plan(mix)
    assert sorted(mix.groupBy("copy", "size").count().collect()) == [
        (copy, "mine", 7) for copy in range(3)
    ]
