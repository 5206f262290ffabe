"""Test SimHash fingerprints, near-duplicate pairs and connected components against brute-force references."""

import random
import re
from itertools import combinations

import pandas as pd
import pytest
import xxhash

from shelfcast.llm import jobs
from shelfcast.llm.components import connected_components
from shelfcast.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
)
from tests.llm.corpus import collect_sorted_ids, make_edge_case_documents, prose, table


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a\x0bB",
        "a b c d",
        "É é\xa0x\x1cy z",
        "a a a a a",
        prose(1, 40_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(("distance", "cell_size"), [(2, 4), (3, 128)])
def test_pivot_partitioning_finds_all_pairs_in_dense_cluster(
    spark, distance, cell_size
):
    rng, fingerprints = random.Random(1), set()
    for cluster_size in (400, *[6] * 60):
        centre = rng.getrandbits(64)
        bit_flips = [
            rng.sample(range(64), rng.randrange(4)) for _ in range(cluster_size)
        ]
        fingerprints |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    signed = sorted(value - (value >> 63 << 64) for value in fingerprints)
    pairs = find_near_duplicate_pairs(
        table(spark, "fingerprint long", zip(signed * 2)), distance, cell_size
    ).collect()
    assert set(pairs) == {
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }


def test_connected_components_handles_path_and_star_exceeding_task_limit(spark):
    nodes = random.Random(2).sample(range(-5000, 5000), 900)
    path_edges = zip(nodes[:400], nodes[1:400])
    star_edges = [(9999, node) for node in nodes[400:800]]
    edges = [*path_edges, *star_edges, *zip(nodes[800::2], nodes[801::2])]
    components_df = connected_components(
        table(spark, "a long, b long", edges), links_per_task=250
    )
    assert sorted(components_df.collect()) == sorted(
        reference_connected_components([*nodes, 9999], edges).items()
    )


def test_simhash_groups_match_all_pairs_comparison(spark, small_data):
    docs_pdf = pd.read_parquet(f"{small_data}/documents.parquet")
    fingerprints = dict(zip(docs_pdf.doc_id, map(plain_fingerprint, docs_pdf.text)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = reference_connected_components(fingerprints, edges)
    actual = (
        jobs.simhash_groups(spark, small_data)
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    assert sorted(actual) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_drop_near_duplicates_keeps_one_edge_case_row_per_component(spark, as_if_huge):
    docs_df = make_edge_case_documents(spark, prose(1))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_ids(deduped_df) == [
        -(2**63),
        1,
        2,
        5,
        6,
    ]


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="between 0 and 7"):
        find_near_duplicate_pairs(table(spark, "fingerprint long", []), 12)
