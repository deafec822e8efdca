"""Tests for link traversal and connected components against naive reference implementations."""

from __future__ import annotations

from itertools import pairwise
from random import Random

from tests.support import create_df, rows
from wakeline.operators.graph import connected_components, follow_links


def test_follow_links_resolves_terminal_nodes_and_detects_cycles(large_scale):
    chain = dict(pairwise(range(20)))
    star = dict.fromkeys(range(100, 160), 5)
    cyclic_links = {200: 201, 201: 202, 202: 200, 203: 200, 204: 203, 205: 205}
    links = chain | star | cyclic_links

    def traverse(node):
        for hops in range(len(links) + 1):
            if node not in links:
                return node, hops
            node = links[node]
        return None, None

    actual_df = follow_links(
        create_df(large_scale, "node bigint, target bigint", links.items())
    )
    assert rows(actual_df) == [(node, *traverse(node)) for node in sorted(links)]


def test_connected_components_uses_min_node_id_as_root(any_scale):
    rng = Random(0)
    shuffled_chain = pairwise(rng.sample(range(-20, 40), 60))
    star = ((999, leaf) for leaf in range(100, 160))
    random_edges = (
        (rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)
    )
    edges = [*shuffled_chain, *star, *random_edges, (500, 500), (999, 100)]

    root_by_node = {node: node for edge in edges for node in edge}
    for _ in root_by_node:
        for a, b in edges:
            root_by_node[a] = root_by_node[b] = min(root_by_node[a], root_by_node[b])

    actual_df = connected_components(create_df(any_scale, "a bigint, b bigint", edges))
    expected = sorted(
        (node, root) for node, root in root_by_node.items() if node != root
    )
    assert rows(actual_df, "node", "root") == expected
