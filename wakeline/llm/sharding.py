"""Co-locate linked documents in evenly sized shards using balanced label propagation.

Linked documents start in random shards. Each step proposes moving every document to the shard that
holds most of its neighbours, and quotas accept as many moves as shard capacity allows. Unlinked
documents do not affect the edge cut, so they are assigned last to balance the shard sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wakeline.llm.documents import doc_key_columns, text
from wakeline.llm.prefix_sums import with_prefix_sums
from wakeline.operators.skew import HotKeys, find_hot_keys, lookup_join
from wakeline.workspace import materialize

# Size of a record excluding its text.
RECORD_OVERHEAD_BYTES = 8
# Capped because quotas are tracked for every pair of shards.
MAX_SHARDS = 512
# Moves are accepted in batches. Approximate limit per step, regardless of how many documents move.
_MAX_MOVE_BATCHES = MAX_SHARDS**2
# Number of log2 buckets for ranking moves by bytes moved per cut link eliminated.
_GAIN_BUCKETS = 20


class ShardingResult(NamedTuple):
    """``documents`` has ``size``, ``text_crc32``, ``shard`` and a contiguous, zero-based ``slot``.

    ``cut_links`` holds the number of cross-shard links at the start and after every step.
    """

    documents: DataFrame
    cut_links: list[int]


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one link (``a``, ``b``) from each duplicate to the smallest id with the same text."""
    doc_keys = materialize(docs.select(*doc_key_columns()))
    canonical_ids = materialize(
        doc_keys.groupBy("text_hash")
        .agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
        .filter("b < last")
    )
    duplicates = lookup_join(doc_keys, canonical_ids, ["text_hash"], "inner")
    return duplicates.selectExpr("doc_id AS a", "b").filter("a != b")


def assign_balanced_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    max_steps: int = 12,
    slack: float = 0.02,
) -> ShardingResult:
    """Assign documents to shards of near-equal byte size, cutting few ``links`` (``a``, ``b``).

    No move grows a shard beyond ``1 + slack`` times the mean size, so a group too large for one
    shard is split. The step with the fewest cut links is kept. Slots are ordered by ``doc_id``.

    Null text counts as zero bytes. Every row gets its own slot; rows that share a linked id move
    together, and null ids have no links. Links are deduplicated, and links to unknown ids are
    ignored. Ties are broken by id hashes, so the result does not depend on partitioning.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    size = (F.octet_length(text()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size")
    records = materialize(
        docs.select(
            *doc_key_columns(), size, F.crc32(text().cast("binary")).alias("text_crc32")
        )
    )
    total_size, mean_size = (
        value or 0 for value in records.agg(F.sum("size"), F.avg("size")).first()
    )

    forward_edges = links.filter("a != b").selectExpr(
        "bigint(a) AS doc_id", "bigint(b) AS other"
    )
    bidirectional_expr = (
        "inline(array(struct(doc_id, other), struct(other AS doc_id, doc_id AS other)))"
    )
    edges = materialize(forward_edges.selectExpr(bidirectional_expr).distinct())
    nodes = (
        records.groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
        .join(edges.select("doc_id").distinct(), "doc_id")
    )
    initial = materialize(_fill_shards_evenly(nodes, [0] * shards, mean_size))
    assignments, cut_links = _run_label_propagation(
        initial, edges, shards, (1 + slack) * total_size / shards, max_steps
    )

    key = F.struct("doc_id").alias("key")
    joined = lookup_join(
        records.select("*", key), assignments.select(key, "shard"), ["key"], "left"
    )
    unlinked = joined.filter("shard IS NULL").drop("key", "shard")
    linked = joined.filter("shard IS NOT NULL").drop("key")
    sharded = linked.unionByName(
        _fill_shards_evenly(
            unlinked, _collect_shard_sizes(assignments, shards), mean_size
        )
    )
    docs_with_slots = with_prefix_sums(
        materialize(sharded),
        {"slot": F.lit(1)},
        ["doc_id", "text_hash"],
        within=["shard"],
    )
    return ShardingResult(docs_with_slots, cut_links)


def _run_label_propagation(
    assignments: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: float,
    max_steps: int,
) -> tuple[DataFrame, list[int]]:
    """Run to convergence or ``max_steps``; return the best assignments and each step's cut size."""
    hot_keys = find_hot_keys(edges, ["other"])
    loads = _collect_shard_sizes(assignments, shards)
    history: list[tuple[int, DataFrame]] = []
    for step in range(max_steps + 1):
        proposals = materialize(
            _propose_moves(assignments, edges, hot_keys, shards, step)
        )
        assignments = proposals.select("doc_id", "size", "shard")
        history.append(
            ((proposals.agg(F.sum("cut")).first()[0] or 0) // 2, assignments)
        )
        if step == max_steps or history[-1][0] == 0:
            break
        batches = (
            proposals.filter("lot IS NOT NULL")
            .groupBy("follows", "shard", "wanted", "lot")
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        # Two neighbours moving at once would just swap shards, so alternate between nodes that move
        # towards a smaller id and the remaining nodes.
        for follows_smaller_id in (step % 2 == 0, step % 2 == 1):
            quotas, loads = _compute_move_quotas(
                [batch for batch in batches if batch.follows == follows_smaller_id],
                loads,
                capacity,
            )
            if quotas:
                break
        else:
            break
        assignments = _apply_moves(proposals, quotas, follows_smaller_id)
    return min(history, key=lambda entry: entry[0])[1], [cut for cut, _ in history]


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, hot_keys: HotKeys, shards: int, step: int
) -> DataFrame:
    """Compute each node's ``cut`` link count, target shard (``wanted``) and move batch (``lot``).

    The batch is null unless moving reduces the cut. Lower batch numbers have a higher gain per byte.
    """
    neighbours = hot_keys.join(
        edges, assignments.selectExpr("doc_id AS other", "shard AS there"), "inner"
    )
    vote = F.struct(
        "n", F.xxhash64("doc_id", "there", F.lit(step)).alias("draw"), "there", "first"
    )
    votes = (
        neighbours.groupBy("doc_id", "there")
        .agg(F.count("*").alias("n"), F.min("other").alias("first"))
        .groupBy("doc_id")
        .agg(
            F.max(vote).alias("best"),
            F.sum("n").alias("degree"),
            F.map_from_entries(F.collect_list(F.struct("there", "n"))).alias(
                "by_shard"
            ),
        )
    )
    internal_degree = F.zeroifnull(F.try_element_at("by_shard", "shard"))
    gain = F.col("best.n") - internal_degree
    cost_bucket = F.least(
        F.floor(F.log2(1 + F.col("size") / gain)), F.lit(_GAIN_BUCKETS - 1)
    )
    rank = (cost_bucket + F.pmod("best.draw", 2**20) / 2**20) / _GAIN_BUCKETS
    return assignments.join(votes, "doc_id", "left").select(
        *assignments.columns,
        (F.zeroifnull("degree") - internal_degree).alias("cut"),
        F.col("best.there").alias("wanted"),
        (F.col("best.first") < F.col("doc_id")).alias("follows"),
        F.when(gain > 0, F.floor(rank * (_MAX_MOVE_BATCHES // shards**2))).alias("lot"),
    )


def _compute_move_quotas(
    batches: Sequence[Row], loads: Sequence[int], capacity: float
) -> tuple[dict[tuple[int, int], int], list[int]]:
    """Return the last accepted batch per (source, target) shard pair, and the resulting loads.

    All batches are accepted initially, so that moves in opposite directions offset each other.
    Overloaded shards then reject their lowest-gain batches until every shard fits.
    """
    new_loads = list(loads)
    incoming: list[list[Row]] = [[] for _ in loads]
    for batch in sorted(batches, key=lambda batch: (batch.lot, batch.shard)):
        incoming[batch.wanted].append(batch)
        new_loads[batch.shard] -= batch.size
        new_loads[batch.wanted] += batch.size
    pending = list(range(len(loads)))
    while pending:
        shard = pending.pop()
        while new_loads[shard] > max(capacity, loads[shard]):
            rejected = incoming[shard].pop()
            new_loads[shard] -= rejected.size
            new_loads[rejected.shard] += rejected.size
            pending.append(rejected.shard)
    return {
        (batch.shard, batch.wanted): batch.lot
        for accepted in incoming
        for batch in accepted
    }, new_loads


def _apply_moves(
    proposals: DataFrame, quotas: dict[tuple[int, int], int], follows_smaller_id: bool
) -> DataFrame:
    # Build the table from one string literal, as a list of rows would require a Python task.
    quota_csv = ";".join(
        f"{source},{target},{batch_id}" for (source, target), batch_id in quotas.items()
    )
    quota_table = (
        proposals.sparkSession.range(1)
        .select(F.explode(F.split(F.lit(quota_csv), ";")).alias("line"))
        .select(
            F.inline(F.array(F.from_csv("line", "shard int, wanted int, quota long")))
        )
    )
    is_accepted = (F.col("follows") == follows_smaller_id) & (
        F.col("lot") <= F.col("quota")
    )
    shard = (
        F.when(is_accepted, F.col("wanted")).otherwise(F.col("shard")).alias("shard")
    )
    joined = proposals.join(F.broadcast(quota_table), ["shard", "wanted"], "left")
    return joined.select("doc_id", "size", shard)


def _collect_shard_sizes(assignments: DataFrame, shards: int) -> list[int]:
    size_by_shard = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [size_by_shard.get(shard, 0) for shard in range(shards)]


def _fill_shards_evenly(
    df: DataFrame, loads: Sequence[int], mean_size: float
) -> DataFrame:
    """Assign each row a ``shard`` to balance shard sizes, starting from the given loads.

    Rows are ordered by hash and split into shards by cumulative size. Large, medium and small rows
    are assigned in that order, so that each tier corrects the imbalance left by the previous one.
    """
    size = F.col("size")
    tier = F.when(size > 4 * mean_size, 0).when(size > mean_size / 2, 1).otherwise(2)
    hash_order = [F.xxhash64(*df.columns), *df.columns]
    with_offsets = materialize(
        with_prefix_sums(
            df.withColumn("tier", tier), {"before": size}, hash_order, within=["tier"]
        )
    )
    shard = F.lit(0)
    for tier_id, tier_size in sorted(
        with_offsets.groupBy("tier").agg(F.sum(size)).collect()
    ):
        boundaries = F.lit(list(accumulate(_water_fill(loads, tier_size))))
        tier_shard = F.size(
            F.filter(
                boundaries, lambda boundary: boundary <= F.col("before") + size / 2
            )
        )
        shard = F.when(F.col("tier") == tier_id, tier_shard).otherwise(shard)
        assignments = with_offsets.filter(F.col("tier") == tier_id).withColumn(
            "shard", tier_shard
        )
        loads = [
            load + added
            for load, added in zip(
                loads, _collect_shard_sizes(assignments, len(loads)), strict=True
            )
        ]
    return with_offsets.select(*df.columns, shard.alias("shard"))


def _water_fill(loads: Sequence[int], amount: int) -> list[float]:
    """Allocate ``amount`` by water-filling, raising the lowest loads to a common level."""
    level = min(
        (amount + load_sum) / n
        for n, load_sum in enumerate(accumulate(sorted(loads)), start=1)
    )
    return [max(level - load, 0.0) for load in loads]
