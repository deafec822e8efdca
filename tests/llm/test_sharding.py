"""Tests that shards cover all rows, are balanced, and cut far fewer edges than a random split."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm.corpus import Doc, documents, make_edge_case_docs, generate_text
from tests.support import create_df
from wakeline.llm.sharding import assign_balanced_shards, link_exact_duplicates


def collect_shard_sizes(assignments):
    sizes = Counter()
    for row in assignments:
        sizes[row.shard] += row.size
    return sizes


@pytest.fixture(scope="module")
def corpus():
    rng = Random(0)
    unique_texts = [generate_text(n, rng.randrange(300)) for n in range(500)]
    duplicate_texts = [
        generate_text(f"group {n}", 100) for n in range(30) for _ in range(2 + n % 5)
    ]
    hot_key_texts = [generate_text("flood", 200)] * 400
    return [
        *(
            Doc(*entry)
            for entry in enumerate([*unique_texts, *duplicate_texts, *hot_key_texts])
        ),
        *make_edge_case_docs(),
    ]


@pytest.fixture(scope="module")
def placed(spread_out, corpus):
    docs_df = documents(spread_out, corpus)
    return assign_balanced_shards(
        docs_df, link_exact_duplicates(docs_df), 6, max_steps=3
    ).documents.collect()


def test_every_row_is_assigned_a_unique_slot(corpus, placed):
    encoded = [(doc.doc_id, (doc.text or "").encode()) for doc in corpus]
    expected = Counter(
        (doc_id, len(raw) + 8, zlib.crc32(raw)) for doc_id, raw in encoded
    )
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in placed) == expected
    for shard in range(6):
        slots = sorted(row.slot for row in placed if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_oversized_duplicate_group_is_split_to_balance_shards(placed):
    sizes = collect_shard_sizes(placed)
    assert max(sizes.values()) <= 1.03 * sizes.total() / 6
    assert min(sizes.values()) >= 0.95 * sizes.total() / 6


def test_small_duplicate_groups_are_colocated(placed):
    shards_by_checksum = defaultdict(set)
    for row in placed:
        if row.doc_id in range(500, 620):
            shards_by_checksum[row.text_crc32].add(row.shard)
    assert [len(shards) for shards in shards_by_checksum.values()] == [1] * 30


def test_sharding_reduces_edge_cut_on_synthetic_communities(spark):
    rng = Random(1)
    edges = [(n, n - n % 12 + rng.randrange(12)) for n in range(600) for _ in range(5)]
    edges += [(None, 1), (1, 1), (1, 10**6), edges[0]]
    docs_df = documents(spark, [Doc(n, f"text {n:03d}") for n in range(600)])
    sharding = assign_balanced_shards(
        docs_df, create_df(spark, "a bigint, b bigint", edges), 4, max_steps=5
    )
    assignments = sharding.documents.collect()

    shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
    unique_edges = {
        frozenset(edge) for edge in edges if set(edge) <= shard_by_doc_id.keys()
    }
    cut_size = sum(
        len({shard_by_doc_id[doc_id] for doc_id in edge}) == 2 for edge in unique_edges
    )
    assert cut_size == min(sharding.cut_links) < 0.2 * sharding.cut_links[0]
    assert (
        max(collect_shard_sizes(assignments).values())
        <= 1.02 * collect_shard_sizes(assignments).total() / 4
    )
