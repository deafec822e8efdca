"""Resolve paths and connected components with a logarithmic number of join iterations.

Each iteration is materialized to shared storage to truncate lineage and tolerate executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wakeline.operators.changes import union_all
from wakeline.operators.skew import HotKeys, find_hot_keys
from wakeline.workspace import materialize, row_count


def follow_links(links: DataFrame) -> DataFrame:
    """Follow materialized links (``node``, ``target``), one per node, to their terminal nodes.

    Returns ``node``, the ``end`` of its path and the number of ``hops``; both are null if the path
    enters a cycle. Uses pointer jumping: each iteration joins the unresolved paths to the paths
    that start at their targets, which doubles their length.
    """
    paths = links.selectExpr("node", "target", "1L AS hops", "false AS ended")
    resolved_paths: list[DataFrame] = []
    unresolved_count = row_count(links)
    while unresolved_count:
        next_paths = union_all([paths, *resolved_paths]).selectExpr(
            "node AS target", "struct(target, hops, ended) AS onward"
        )
        hot_keys = find_hot_keys(paths, ["target"], count=unresolved_count)
        joined = hot_keys.join(paths, next_paths, "left").selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        observation = Observation()
        extended = materialize(
            joined.observe(observation, F.expr("count_if(NOT ended) AS open"))
        )
        resolved_paths.append(extended.filter("ended"))
        paths = extended.filter("NOT ended")
        # The shortest unresolved acyclic path always resolves in the next iteration. So if an
        # iteration resolves nothing, every remaining path leads into a cycle.
        previous_count = unresolved_count
        unresolved_count = observation.get["open"]
        if unresolved_count == previous_count:
            break
    return union_all([paths, *resolved_paths]).selectExpr(
        "node", "IF(ended, target, NULL) AS end", "IF(ended, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``root``, its component's smallest node.

    Roots themselves are omitted. Each iteration links every node to its smallest neighbour, if
    smaller than the node, and contracts the resulting trees into their roots. Every two iterations
    at least halve the node count.
    """
    root_mappings: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while edge_count := row_count(edges):
        links = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("target"))
        roots = follow_links(materialize(links)).selectExpr("node", "end AS root")
        root_mappings.append(roots)
        contracted = edges
        for endpoint in ("a", "b"):
            contracted = _replace_with_roots(
                contracted, find_hot_keys(edges, [endpoint], count=edge_count), roots
            )
        edges = _normalize_edges(contracted)

    if not root_mappings:
        return edges.selectExpr("a AS node", "b AS root")
    resolved = root_mappings.pop()
    for mapping in reversed(root_mappings):
        remapped = _replace_with_roots(
            mapping, find_hot_keys(mapping, ["root"]), resolved
        )
        resolved = materialize(remapped.unionByName(resolved))
    return resolved


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from larger to smaller node, deduplicate and materialize."""
    oriented = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return materialize(oriented.distinct())


def _replace_with_roots(
    df: DataFrame, hot_keys: HotKeys, roots: DataFrame
) -> DataFrame:
    """Replace each node in the join key column of ``hot_keys`` with its root."""
    (join_key,) = hot_keys.keys
    joined = hot_keys.join(
        df, roots.selectExpr(f"node AS {join_key}", "root AS _root"), "left"
    )
    return joined.withColumn(join_key, F.coalesce("_root", join_key)).drop("_root")
