"""Tests for SimHash fingerprints, threshold allocation and connected components against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    Doc,
    collect_row_counts,
    collect_doc_counts,
    documents,
    lower_ascii,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import create_df
from wakeline.llm import simhash
from wakeline.workspace import materialize


def compute_reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted([components[a], components[b]], key=len)
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return components


def find_links_brute_force(fingerprints, max_distance):
    values = np.array(sorted(fingerprints), np.uint64)
    pair_indices = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return values[pair_indices].tolist()


def stored(spark, fingerprints):
    signed_values = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    return materialize(create_df(spark, "fingerprint bigint", zip(signed_values)))


@pytest.fixture(scope="module")
def corpus():
    words = generate_text("original", 1500).split()
    near_duplicates = [" ".join(words[n:]) for n in range(0, 120, 3)]
    texts = [
        *near_duplicates,
        *[generate_text("copied", 90)] * 60,
        generate_text("copied", 90).replace("ka", "KA"),
    ]
    texts += [generate_text(n, 80) for n in range(40)]
    return [*(Doc(*entry) for entry in enumerate(texts)), *make_edge_case_docs()]


@pytest.fixture(scope="module")
def expected(corpus):
    """Map each distinct document to its expected fingerprint and component ID."""
    fingerprints = {doc: compute_reference_simhash(doc.text) for doc in set(corpus)}
    components = find_connected_components(
        fingerprints.values(), find_links_brute_force(fingerprints.values(), 3)
    )
    id_fingerprints = [
        (doc.doc_id, value)
        for doc, value in fingerprints.items()
        if doc.doc_id is not None
    ]
    return {
        doc: (
            f"{fingerprint:016x}",
            min(
                (i for i, value in id_fingerprints if value in components[fingerprint]),
                default=None,
            ),
        )
        for doc, fingerprint in fingerprints.items()
    }


def test_components_match_brute_force(spread_out, corpus, expected):
    components_df = simhash.find_near_duplicates(documents(spread_out, corpus))
    columns = ("doc_id", "format_string('%016x', fingerprint)", "component_id")
    assert collect_row_counts(components_df, *columns) == Counter(
        (doc.doc_id, *expected[doc]) for doc in corpus
    )
    assert (
        len(
            {
                fingerprint
                for fingerprint, component_id in expected.values()
                if component_id == 0
            }
        )
        > 3
    )


def test_deduplication_keeps_one_row_per_component(spark, corpus, expected):
    deduplicated_counts = collect_doc_counts(
        simhash.drop_near_duplicates(documents(spark, corpus))
    )
    assert deduplicated_counts == {
        doc: 1
        for doc, (_, component_id) in expected.items()
        if doc.doc_id == component_id
    }


@pytest.mark.parametrize("distance", [0, 3, 7])
def test_hamming_links_preserve_components_for_skewed_fingerprints(
    spread_out, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "_BUCKET_SIZE", 64)
    rng, fingerprints = Random(distance), set()
    for mask in [2**64 - 1, 2**30 - 1, 0xF0F0F0F0F0F0F0F0] * 150:
        fingerprint = rng.getrandbits(64) & mask
        for _ in range(4):
            fingerprints.add(fingerprint)
            flipped_bits = rng.sample(range(64), distance + rng.randrange(2))
            fingerprint ^= sum(1 << bit for bit in flipped_bits)

    edges = simhash.find_hamming_links(
        stored(spread_out, fingerprints), distance
    ).collect()
    actual = find_connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    assert actual == find_connected_components(
        fingerprints, find_links_brute_force(fingerprints, distance)
    )


def test_correlated_bits_are_grouped_into_one_skipped_partition(spark):
    rng = Random(0)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints = {
        rng.getrandbits(64) & ~correlated_mask | rng.choice([0, correlated_mask])
        for _ in range(5000)
    }
    index = simhash.PigeonholeIndex.fit(
        stored(spark, fingerprints), len(fingerprints), 3
    )
    assert sorted(index.partitions[0]) == list(range(0, 63, 3))
    assert sorted(sum(index.partitions, [])) == list(range(64))
    assert (
        index.thresholds(np.array(list(fingerprints), np.uint64)).tolist()
        == [[-1, 1, 1]] * 5000
    )


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((4, 50, 4)).cumsum(axis=2)
    allocations = [
        allocation for allocation in product(range(4), repeat=4) if sum(allocation) == 6
    ]
    for row, actual in enumerate(simhash.find_min_cost_allocation(list(costs), 6)):
        assert tuple(actual) == min(
            allocations, key=lambda allocation: costs[range(4), row, allocation].sum()
        )


def test_partition_count_drops_only_when_candidate_cost_exceeds_probe_cost():
    counts = [0, 10**5, 10**7, 5 * 10**7, 10**8, 10**11]
    assert [simhash.partition_count(count, 3) for count in counts] == [3, 3, 3, 3, 2, 2]


@pytest.mark.parametrize("count", [0, 10**6, 10**11])
def test_threshold_allocation_is_feasible_for_every_distance(count):
    for distance in range(simhash.MAX_DISTANCE + 1):
        costs = [np.zeros((1, 4))] * simhash.partition_count(count, distance)
        assert (
            simhash.find_min_cost_allocation(costs, distance + 1).sum() == distance + 1
        )
