"""SimHash near-duplicate detection using the generalised pigeonhole principle.

Split the 64 bits into m partitions and assign them thresholds of -1 or more that sum to
``distance - m + 1``. Two fingerprints within ``distance`` are then within the threshold in at least
one partition, however the thresholds were chosen. Thresholds are chosen per fingerprint to minimise
the estimated candidate count, skipping partitions where its bit pattern is frequent. The estimates
affect only performance, not correctness.

See Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wakeline.llm.arrays import (
    DOC_KEY_SCHEMA,
    encode_docs_utf8,
    build_result_batch,
    split_batches,
)
from wakeline.llm.documents import select_distinct_docs, exclude_docs
from wakeline.llm.task_files import ship_library
from wakeline.operators.graph import connected_components
from wakeline.operators.skew import lookup_join, skew_join
from wakeline.workspace import materialize, row_count

SEED = 42
MAX_DISTANCE = 15
# Kept small because a threshold of t in a partition of w bits requires about w^t / t! probes.
_MAX_THRESHOLD = 2
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 16
# Number of bits per joint histogram. The bit groups are assumed to be independent.
_HISTOGRAM_BITS = 11
# Approximate maximum number of fingerprints with the same partition signature packed into one row.
_BUCKET_SIZE = 4096


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Return each document's 64-bit ``fingerprint`` and ``component_id`` (smallest connected id).

    Fingerprints within Hamming distance ``distance`` are linked, with no false negatives. Identical
    fingerprints are deduplicated before the search. Text shorter than ``shingle_words`` forms one
    shingle. Null or blank text has fingerprint 0 and is linked like any other. Null ids are ignored
    when taking the minimum, so ``component_id`` is null only if all ids in the component are null.
    """
    if shingle_words < 1 or not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive and distance at most {MAX_DISTANCE}"
        )

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            fingerprints = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield build_result_batch(
                batch, fingerprint=np.array(fingerprints, np.uint64).view(np.int64)
            )

    doc_fingerprints = materialize(
        encode_docs_utf8(docs).mapInArrow(
            compute_fingerprints, f"{DOC_KEY_SCHEMA}, fingerprint long"
        )
    )
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(find_hamming_links(distinct, distance))
    components = materialize(
        distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .withColumn("component", F.coalesce("root", "fingerprint"))
        .drop("root")
    )
    component_ids = materialize(
        components.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    component_lookup = materialize(
        lookup_join(components.drop("first_id"), component_ids, ["component"], "inner")
    )
    return lookup_join(doc_fingerprints, component_lookup, ["fingerprint"], "inner")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`find_near_duplicates` component.

    Only the rows to drop are joined back to the texts, so unique documents add no cost to that join.
    """
    components = materialize(
        find_near_duplicates(docs, shingle_words, distance).select(
            "component", "doc_id", "text_hash"
        )
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "count"
    )
    canonical_docs = materialize(
        components.groupBy(components.columns)
        .count()
        .groupBy("component")
        .agg(F.min(sort_key).alias("first"), F.sum("count").alias("rows"))
        .filter("rows > 1")
    )
    is_unique_canonical = (
        "doc_id <=> first.doc_id AND text_hash = first.text_hash AND first.count = 1"
    )
    members = lookup_join(components, canonical_docs, ["component"], "inner")
    deduplicated = exclude_docs(docs, members.filter(f"NOT ({is_unique_canonical})"))
    # Rows with the same key are indistinguishable, so drop them all and add one back.
    duplicate_keys = canonical_docs.select("first.*").filter("count > 1")
    return (
        deduplicated
        if duplicate_keys.isEmpty()
        else deduplicated.union(select_distinct_docs(docs, duplicate_keys))
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bitwise majority of its lower-cased shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    majority = 2 * _unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes)
    return int.from_bytes(np.packbits(majority, bitorder="little").tobytes(), "little")


def find_hamming_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return links (``a``, ``b``) that connect all fingerprints within ``distance`` bits.

    The input must be materialized and distinct. Tasks reduce their verified pairs to a spanning
    forest, so a dense cluster yields few links.
    """
    ship_library(fingerprints.sparkSession)
    count = row_count(fingerprints)
    fingerprints = fingerprints.select("fingerprint")
    index = PigeonholeIndex.fit(fingerprints, count, distance)
    flips = F.broadcast(fingerprints.sparkSession.createDataFrame(index.flips()))
    join_keys = ["part", "signature"]
    signature_exprs = (
        "fingerprint",
        "part",
        "(fingerprint & mask) ^ flip AS signature",
    )

    def allocate_thresholds(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, threshold in enumerate(
                index.thresholds(_fingerprints_to_uint64(batch)).T
            ):
                yield pa.record_batch(
                    [batch["fingerprint"], np.full_like(threshold, part), threshold],
                    ["fingerprint", "part", "threshold"],
                )

    thresholds = materialize(
        fingerprints.mapInArrow(
            allocate_thresholds, "fingerprint long, part long, threshold long"
        )
    )
    probes = thresholds.join(flips, ["part", "threshold"]).selectExpr(*signature_exprs)
    entries = thresholds.join(flips.filter("threshold = 0"), "part").selectExpr(
        *signature_exprs
    )

    hot_keys = materialize(
        entries.groupBy(join_keys).count().filter(F.col("count") > _BUCKET_SIZE)
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / _BUCKET_SIZE))
    buckets = (
        lookup_join(entries, hot_keys, join_keys, "left")
        .groupBy(*join_keys, salt.alias("share"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    is_near = f"other < fingerprint AND bit_count(other ^ fingerprint) <= {distance:d}"
    verified = skew_join(probes, buckets, join_keys, "inner").selectExpr(
        "fingerprint", f"filter(members, other -> {is_near}) AS near"
    )
    return verified.filter("size(near) > 0").mapInArrow(
        _build_spanning_forest, "a long, b long"
    )


@dataclass(frozen=True)
class PigeonholeIndex:
    """Bit partitions and fixed-size summary statistics over all fingerprints.

    ``shares[part][group][value, d]`` is the fraction of fingerprints that differ from ``value`` in
    exactly d bits within that bit group of the partition.
    """

    distance: int
    count: int
    partitions: list[list[int]]
    shares: list[list[np.ndarray]]

    @classmethod
    def fit(cls, fingerprints: DataFrame, count: int, distance: int) -> PigeonholeIndex:
        """Partition the bits and build their histograms, in two passes over the fingerprints."""
        cooccurrence = _sum_count_vectors(fingerprints, _count_bit_pairs).reshape(
            64, 64
        ) / max(count, 1)
        partitions = group_correlated_bits(
            cooccurrence, partition_count(count, distance)
        )
        groups = [group for bits in partitions for group in _chunk_bits(bits)]
        histograms = iter(
            _sum_count_vectors(
                fingerprints, partial(_compute_histograms, groups)
            ).reshape(len(groups), -1)
        )
        shares = [
            [
                _compute_shares_by_distance(
                    next(histograms) / max(count, 1), len(group)
                )
                for group in _chunk_bits(bits)
            ]
            for bits in partitions
        ]
        return cls(distance, count, partitions, shares)

    def flips(self) -> pa.Table:
        """Return all ``flip`` masks of up to ``threshold`` bits, per ``part`` and ``threshold``."""
        return pa.Table.from_pylist(
            [
                {
                    "part": part,
                    "threshold": threshold,
                    "mask": _to_bitmask(bits),
                    "flip": _to_bitmask(flipped),
                }
                for part, bits in enumerate(self.partitions)
                for threshold in range(_MAX_THRESHOLD + 1)
                for n_flips in range(threshold + 1)
                for flipped in combinations(bits, n_flips)
            ]
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds for each fingerprint, one column per partition."""
        costs = [
            self._costs(fingerprints, part) for part in range(len(self.partitions))
        ]
        return find_min_cost_allocation(costs, self.distance + 1) - 1

    def _costs(self, fingerprints: np.ndarray, part: int) -> np.ndarray:
        """Estimate the candidate count plus probe cost for each threshold, starting at -1."""
        bits = self.partitions[part]
        distances = range(_MAX_THRESHOLD + 1)
        costs = np.zeros((len(fingerprints), len(distances)))
        costs[:, 0] = self.count
        for group, shares in zip(_chunk_bits(bits), self.shares[part], strict=True):
            group_shares = shares[_project_bits(fingerprints, group)]
            costs = np.stack(
                [
                    (costs[:, : d + 1] * group_shares[:, d::-1]).sum(axis=1)
                    for d in distances
                ],
                axis=1,
            )
        costs += [_PROBE_COST * math.comb(len(bits), d) for d in distances]
        return np.pad(costs.cumsum(axis=1), ((0, 0), (1, 0)))


def partition_count(count: int, distance: int) -> int:
    """Return the lowest-cost number of bit partitions for ``count`` uniformly random fingerprints.

    Narrower partitions need fewer probes, but each probe returns more candidates. The threshold
    budget always has a spare unit, which can be allocated where a fingerprint's bit pattern is rare.
    """

    def estimate_cost(n_parts: int) -> float:
        width = 64 // n_parts
        allocation = [(distance + 1 + part) // n_parts for part in range(n_parts)]
        probes = sum(
            math.comb(width, n_flips)
            for units in allocation
            for n_flips in range(units)
        )
        return probes * (_PROBE_COST + count / 2**width)

    min_parts = math.ceil((distance + 1) / _MAX_THRESHOLD)
    return min(range(min_parts, max(min_parts, distance) + 1), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, n_parts: int) -> list[list[int]]:
    """Split the bits into partitions of near-equal width, given their co-occurrence frequencies.

    Each partition is built greedily by adding the bit most correlated with its current bits. This
    concentrates the skew in a few partitions, which can then be skipped when probing.
    """
    marginals = np.diag(cooccurrence)
    stddev = np.sqrt(np.maximum(marginals * (1 - marginals), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(marginals, marginals)) / np.outer(
        stddev, stddev
    )
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(64)), []
    for remaining in range(n_parts, 0, -1):
        bits: list[int] = []
        for _ in range(len(unassigned) // remaining):
            bits.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(bits)
    return partitions


def find_min_cost_allocation(costs: list[np.ndarray], budget: int) -> np.ndarray:
    """Allocate ``budget`` units across partitions by dynamic programming, vectorised over rows.

    ``costs[part][row, u]`` is the cost of allocating u units to a partition.
    """
    rows = np.arange(len(costs[0]))
    min_cost = np.full((len(rows), budget + 1), np.inf)
    min_cost[:, 0] = 0
    choices = []
    for cost in costs:
        options = np.full((min(cost.shape[1], budget + 1), *min_cost.shape), np.inf)
        for units, option in enumerate(options):
            option[:, units:] = min_cost[:, : budget + 1 - units] + cost[:, [units]]
        min_cost = options.min(axis=0)
        choices.append(options.argmin(axis=0))
    remaining = np.full(len(rows), budget)
    allocation = []
    for choice in reversed(choices):
        allocation.append(choice[rows, remaining])
        remaining = remaining - allocation[-1]
    return np.stack(allocation[::-1], axis=1)


def _build_spanning_forest(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch's pairs to one link from every node to its component's smallest node."""
    for batch in batches:
        neighbours = batch["near"]
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        nodes, edges = np.unique(
            np.stack([sources, neighbours.flatten().to_numpy()]), return_inverse=True
        )
        edges = edges.reshape(2, -1)
        root = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            edges = root[edges]
            edges = edges[:, edges[0] != edges[1]]
        yield pa.record_batch({"a": nodes, "b": nodes[root]})


def _sum_count_vectors(
    fingerprints: DataFrame, count: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-length vectors returned by ``count`` over all batches of fingerprints."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count(_fingerprints_to_uint64(batch)).astype(np.int64)
            yield pa.record_batch({"cell": np.arange(len(counts)), "n": counts})

    totals = count(np.empty(0, np.uint64))
    aggregated = (
        fingerprints.mapInArrow(compute_partial_sums, "cell long, n long")
        .groupBy("cell")
        .sum("n")
    )
    for cell, total in aggregated.collect():
        totals[cell] = total
    return totals


def _count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
    bits = _unpack_bits(fingerprints).astype(float)
    return (bits.T @ bits).ravel()


def _compute_histograms(
    groups: list[list[int]], fingerprints: np.ndarray
) -> np.ndarray:
    n_bins = 1 << _HISTOGRAM_BITS
    return np.concatenate(
        [np.bincount(_project_bits(fingerprints, g), minlength=n_bins) for g in groups]
    )


def _compute_shares_by_distance(histogram: np.ndarray, width: int) -> np.ndarray:
    values = np.arange(1 << width)
    shares = np.zeros((len(values), _MAX_THRESHOLD + 1))
    for distance in range(_MAX_THRESHOLD + 1):
        for flipped in combinations(range(width), distance):
            shares[:, distance] += histogram[values ^ _to_bitmask(flipped)]
    return shares


def _chunk_bits(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + _HISTOGRAM_BITS]
        for start in range(0, len(bits), _HISTOGRAM_BITS)
    ]


def _project_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    return _unpack_bits(fingerprints)[:, bits] @ (1 << np.arange(len(bits)))


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def _to_bitmask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _fingerprints_to_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)
