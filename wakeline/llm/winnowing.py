"""Detect benchmark contamination in a corpus by winnowing.

In each window of words, the k-gram with the minimum hash is a *fingerprint*. The selection depends
only on the window, so a document and a benchmark item that share a window share its fingerprint.
They are joined on fingerprint, and each match is extended word by word to verify a full window.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm import arrays
from wakeline.llm.arrays import DOC_KEY_SCHEMA, HashedWords
from wakeline.llm.documents import merge_overlapping_spans, text
from wakeline.operators.skew import lookup_join, skew_join
from wakeline.workspace import materialize, row_count

# Words are runs of ASCII alphanumeric or non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# An anchor is a fingerprint with its position, length in words and context words (nearest first).
_ANCHORS_SCHEMA = (
    "anchors array<struct<fingerprint: long, at: long, length: long, "
    "before: array<long>, after: array<long>>>"
)
_FILTER_BITS_PER_FINGERPRINT = 1024
_MAX_FILTER_BYTES = 32 << 20


@dataclass(frozen=True)
class Winnower:
    """Finds every shared sequence of ``window`` words using hashes of ``gram``-word k-grams."""

    window: int = 10
    gram: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError("gram must be between 1 and window")

    def select(
        self, words: HashedWords, window: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the fingerprint positions, hashes and k-gram length for a window size.

        Windows smaller than ``self.window`` are used for short items and are hashed whole.
        """
        length = self.gram if window == self.window else window
        gram_hashes = arrays.hash_rows(arrays.sliding_windows(words.hashes, length))
        candidates = arrays.sliding_windows(gram_hashes, window - length + 1)
        min_hash = candidates[0]
        min_offset = np.zeros(len(candidates[0]), np.int64)
        for offset, candidate in enumerate(candidates[1:], start=1):
            min_offset = np.where(candidate <= min_hash, offset, min_offset)
            min_hash = np.minimum(min_hash, candidate)
        text_ids = arrays.sliding_windows(
            arrays.offsets_to_segment_ids(words.bounds), window
        )
        starts = np.flatnonzero(text_ids[0] == text_ids[-1])
        positions = starts + min_offset[starts]
        positions = positions[np.diff(positions, prepend=-1) > 0]
        return positions, gram_hashes[positions], length

    def anchors(
        self, words: HashedWords, fingerprints: list[tuple[np.ndarray, np.ndarray, int]]
    ) -> pa.Array:
        """Group fingerprints by text, with enough context on each side to cover a window."""
        positions, hashes = (
            np.concatenate([part[i] for part in fingerprints]) for i in (0, 1)
        )
        lengths = np.concatenate(
            [np.full(len(part[0]), part[2]) for part in fingerprints]
        )
        order = np.argsort(positions)
        positions, hashes, lengths = positions[order], hashes[order], lengths[order]
        anchor_offsets = np.searchsorted(positions, words.bounds)
        text_ids = arrays.offsets_to_segment_ids(anchor_offsets)
        text_starts = words.bounds[text_ids]
        text_ends = words.bounds[text_ids + 1]
        context_offsets = np.arange(self.window - self.gram)

        def gather_context(indices: np.ndarray) -> pa.Array:
            out_of_bounds = (
                (indices < text_starts[:, None]) | (indices >= text_ends[:, None])
            ).ravel()
            values = words.hashes.take(indices.ravel(), mode="clip").view(np.int64)
            offsets = np.arange(len(positions) + 1) * len(context_offsets)
            return pa.ListArray.from_arrays(
                offsets, pa.array(values, mask=out_of_bounds)
            )

        fields = {
            "fingerprint": hashes.view(np.int64),
            "at": positions - text_starts,
            "length": lengths,
            "before": gather_context(positions[:, None] - 1 - context_offsets),
            "after": gather_context((positions + lengths)[:, None] + context_offsets),
        }
        return pa.ListArray.from_arrays(
            anchor_offsets, pa.record_batch(fields).to_struct_array()
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, winnower: Winnower = Winnower()
) -> DataFrame:
    """Find document spans that match a window of a ``benchmark`` item (``item_id``, ``text``).

    Returns ``n_words``, the merged ``spans`` of matching words (``start``, exclusive ``end``),
    their total length ``n_hit`` and the sorted ``item_ids`` as strings. Matching is ASCII
    case-insensitive, ASCII punctuation separates words, and words are compared by 64-bit hash.

    An item shorter than a window must match in full. Null and empty texts never match. Item ids are
    deduplicated; an item with a null id contributes spans but is omitted from ``item_ids``.
    """
    texts = arrays.encode_docs_utf8(docs)
    item_anchors = _extract_item_anchors(benchmark, winnower)
    window_sizes = {
        winnower.window,
        *(row.needed for row in item_anchors.select("needed").distinct().collect()),
    }
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_anchors)
    )

    def fingerprint_docs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.hash_words(batch["text"], _SEPARATORS)
            fingerprints = []
            for size in window_sizes:
                positions, hashes, length = winnower.select(words, size)
                is_candidate = _may_contain(bloom_filter.value, hashes)
                fingerprints.append(
                    (positions[is_candidate], hashes[is_candidate], length)
                )
            anchors = winnower.anchors(words, fingerprints)
            yield arrays.build_result_batch(
                batch, n_words=np.diff(words.bounds), anchors=anchors
            )

    fingerprinted = texts.mapInArrow(
        fingerprint_docs, f"{DOC_KEY_SCHEMA}, n_words long, {_ANCHORS_SCHEMA}"
    )
    keyed_docs = materialize(
        fingerprinted.selectExpr("struct(doc_id, text_hash) key", "n_words", "anchors")
    )
    doc_anchors = keyed_docs.selectExpr("key", "inline(anchors)")
    candidates = lookup_join(doc_anchors, item_anchors, ["fingerprint"], "inner")
    span = F.struct(
        (F.col("at") - _common_prefix_length("before", "item_before")).alias("start"),
        (
            F.col("at") + F.col("length") + _common_prefix_length("after", "item_after")
        ).alias("end"),
    )
    matches = (
        candidates.withColumn("span", span)
        .filter("span.end - span.start >= needed")
        .groupBy("key")
        .agg(
            F.collect_set("span").alias("spans"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return (
        skew_join(keyed_docs.select("key", "n_words"), matches, ["key"], "left")
        .withColumns(
            {c: F.sort_array(F.coalesce(c, F.array())) for c in ("spans", "item_ids")}
        )
        .select(
            "key.*",
            "n_words",
            merge_overlapping_spans(F.col("spans")).alias("spans"),
            "item_ids",
        )
        .withColumn(
            "n_hit",
            F.expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)"),
        )
    )


def _extract_item_anchors(benchmark: DataFrame, winnower: Winnower) -> DataFrame:
    """Return each item's fingerprints and its minimum match length in words (``needed``)."""

    def fingerprint_items(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.hash_words(batch["text"], _SEPARATORS)
            fingerprints = []
            window_sizes = np.clip(np.diff(words.bounds), 1, winnower.window)
            window_size_by_word = window_sizes[
                arrays.offsets_to_segment_ids(words.bounds)
            ]
            for size in np.unique(window_sizes):
                positions, hashes, length = winnower.select(words, size)
                matches_size = window_size_by_word[positions] == size
                fingerprints.append(
                    (positions[matches_size], hashes[matches_size], length)
                )
            columns = [
                batch["item_id"],
                window_sizes,
                winnower.anchors(words, fingerprints),
            ]
            yield pa.record_batch(columns, ["item_id", "needed", "anchors"])

    return materialize(
        benchmark.select(
            F.col("item_id").cast("string"), text().cast("binary").alias("text")
        )
        .mapInArrow(
            fingerprint_items, f"item_id string, needed long, {_ANCHORS_SCHEMA}"
        )
        .selectExpr("item_id", "needed", "inline(anchors)")
        .drop("at", "length")
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        .distinct()
    )


def _build_bloom_filter(item_anchors: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter so tasks can drop most non-matching fingerprints locally.

    Its size is capped. A very large benchmark only lets more false positives reach the join.
    """
    target_cells = row_count(item_anchors) * _FILTER_BITS_PER_FINGERPRINT // 64
    n_cells = min(1 << target_cells.bit_length(), _MAX_FILTER_BYTES // 8)
    cell_masks = (
        item_anchors.groupBy(
            F.expr(f"shiftright(fingerprint, 6) & {n_cells - 1} AS cell")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bits = np.zeros(n_cells, np.int64)
    bits[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bits.view(np.uint64)


def _may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bits[(hashes >> 6) & (len(bits) - 1)] >> (hashes & 63)) & 1 == 1


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Count the leading words shared by two context arrays; null marks the end of a text."""
    is_equal = F.zip_with(
        left_col, right_col, lambda a, b: F.coalesce(a == b, F.lit(False))
    )
    return F.array_position(F.array_append(is_equal, False), False) - 1
