"""Compute the n-gram counts for a Kneser-Ney model, using one shuffle per order.

Each n-gram has five statistics: its ``count`` and, as a context, the ``total`` count of its
extensions and the numbers of extensions with a count of one, two, and three or more. Only the
highest order is counted from the text. Each distinct n-gram then adds one to its suffix's
continuation count and its own count to its prefix's totals. All five are additive, so tasks
pre-aggregate before every shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import hash_rows
from wakeline.llm.hash_arrays import radix_argsort, iter_value_runs, write_shard

COUNT_FIELDS = ("count", "total", "once", "twice", "more")
PACKET_SCHEMA = "shard long, packet binary"


class NgramBatch(NamedTuple):
    """Columnar n-grams: a word id array per position and an array per field in ``COUNT_FIELDS``."""

    words: list[np.ndarray]
    numbers: list[np.ndarray]

    @classmethod
    def occurring(cls, words: list[np.ndarray]) -> NgramBatch:
        """Create a batch in which each n-gram has a count of one and zeroed context statistics."""
        ones = np.ones(len(words[0]), np.uint8)
        return cls(words, [ones, *[0 * ones] * (len(COUNT_FIELDS) - 1)])

    def summed(
        self, order: np.ndarray, hashes: np.ndarray
    ) -> tuple[NgramBatch, np.ndarray]:
        """Sum the statistics of duplicate n-grams, which ``order`` must make adjacent.

        Returns the aggregated batch and the indices of the retained rows.
        """
        sorted_hashes = hashes[order]
        group_starts = np.flatnonzero(
            np.diff(sorted_hashes, prepend=~sorted_hashes[:1])
        )
        sums = [
            (
                np.add.reduceat(column[order], group_starts, dtype=np.int64)
                if column.any()
                else column[: len(group_starts)]
            )
            for column in self.numbers
        ]
        unique_indices = order[group_starts]
        return (
            NgramBatch([column[unique_indices] for column in self.words], sums),
            unique_indices,
        )


def assign_shards(
    words: Sequence[np.ndarray], hashes: np.ndarray, num_shards: int
) -> np.ndarray:
    """Assign n-grams to shards by their second-to-last word, salting frequent words to limit skew.

    This key lets most prefix and suffix counts be aggregated within a shard. Word ids are frequency
    ranks, so word r accounts for at most 1/r of all tokens. Salting it across ``num_shards / r``
    shards keeps even the most frequent word's share of a shard below the average shard size.
    """
    shard_key = words[_shard_key_position(len(words))].astype(np.uint64)
    salt = hashes % ((num_shards - 1) // np.maximum(shard_key, 1) + 1)
    return ((hash_rows([shard_key]) % num_shards + salt) % num_shards).astype(np.int64)


def build_shard_packets(ngrams: NgramBatch, num_shards: int) -> pa.RecordBatch:
    """Pre-aggregate n-grams and serialize them into one sorted, compressed packet per shard.

    This takes about four bytes per n-gram, compared with about twenty for one row per n-gram.
    """
    hashes = hash_rows(ngrams.words)
    shard_ids = assign_shards(ngrams.words, hashes, num_shards)
    other_words = list(ngrams.words)
    shard_key = other_words.pop(_shard_key_position(len(other_words)))
    ngrams, unique_indices = ngrams.summed(
        radix_argsort([shard_ids, shard_key, *other_words]), hashes
    )
    columns = [*ngrams.words, *ngrams.numbers]
    packets = {
        shard_id: _pack_columns([column[rows] for column in columns])
        for shard_id, rows in iter_value_runs(shard_ids[unique_indices])
    }
    return _to_record_batch(packets)


def write_ngram_counts(
    highest_order_packets: DataFrame, order: int, num_shards: int, folder: str
) -> None:
    """Write each order's count table from the highest-order :func:`build_shard_packets` output."""
    # Add a null packet for each shard so that every shard file is written.
    placeholders = highest_order_packets.sparkSession.range(num_shards).select(
        F.col("id").alias("shard")
    )
    packets = highest_order_packets
    for n in range(order, 0, -1):
        packets = (
            packets.unionByName(placeholders, allowMissingColumns=True)
            .groupBy("shard")
            .applyInArrow(
                _make_shard_writer(n, num_shards, get_table_dir(folder, n)),
                PACKET_SCHEMA,
            )
        )
    packets.count()


def get_table_dir(folder: str, n: int) -> str:
    return f"{folder}/{n}-grams"


def _make_shard_writer(
    n: int, num_shards: int, folder: str
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that writes one shard of order n and returns the packets for order n - 1."""

    def write_ngram_shard(packets: pa.Table) -> pa.Table:
        empty_columns = [np.empty(0, np.uint8)] * (n + len(COUNT_FIELDS))
        unpacked = map(_unpack_columns, packets["packet"].drop_null().to_pylist())
        columns = [
            np.concatenate(column)
            for column in zip(empty_columns, *unpacked, strict=True)
        ]
        hashes = hash_rows(columns[:n])
        ngrams, unique_indices = NgramBatch(columns[:n], columns[n:]).summed(
            np.argsort(hashes), hashes
        )
        write_shard(
            folder, packets["shard"][0].as_py(), hashes[unique_indices], ngrams.numbers
        )
        lower_order_packets = (
            [
                build_shard_packets(batch, num_shards)
                for batch in _derive_lower_order_counts(ngrams)
            ]
            if n > 1
            else []
        )
        return pa.Table.from_batches(lower_order_packets, _to_record_batch({}).schema)

    return write_ngram_shard


def _derive_lower_order_counts(ngrams: NgramBatch) -> Iterator[NgramBatch]:
    """Yield suffix continuation counts, then prefix context statistics, for distinct n-grams."""
    is_observed = ngrams.numbers[0] > 0
    words = [column[is_observed] for column in ngrams.words]
    count = ngrams.numbers[0][is_observed]
    yield NgramBatch.occurring(words[1:])
    indicators = [mask.view(np.uint8) for mask in (count == 1, count == 2, count > 2)]
    yield NgramBatch(words[:-1], [0 * indicators[0], count, *indicators])


def _shard_key_position(n: int) -> int:
    return max(n - 2, 0)


def _pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length columns as byte planes, with a header of their byte widths."""
    widths = [(int(column.max()).bit_length() + 7) // 8 for column in columns]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [compressor.compress(bytes([len(widths), *widths]))]
    for column, width in zip(columns, widths, strict=True):
        for shift in range(0, 8 * width, 8):
            # Flush one block per plane so the compressor can adapt its entropy coding to each.
            chunks.append(compressor.compress((column >> shift).astype(np.uint8)))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def _unpack_columns(packet: bytes) -> list[np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompressobj().decompress(packet)
    widths = raw[1 : 1 + raw[0]]
    planes = np.frombuffer(raw, np.uint8, offset=1 + len(widths)).reshape(
        sum(widths), -1
    )
    plane_iter, columns = iter(planes), []
    for width in widths:
        column = np.zeros(planes.shape[1], np.int32 if width < 4 else np.int64)
        for shift in range(0, 8 * width, 8):
            column |= next(plane_iter).astype(column.dtype) << shift
        columns.append(column)
    return columns


def _to_record_batch(packets: dict[int, bytes]) -> pa.RecordBatch:
    shard = pa.array(packets.keys(), pa.int64())
    packet = pa.array(packets.values(), pa.binary())
    return pa.record_batch({"shard": shard, "packet": packet})
