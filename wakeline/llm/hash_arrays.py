"""Lookup tables from 64-bit hashes to integer rows, stored as memory-mapped sorted arrays.

A table is a folder with one file per shard. Each file stores a 32-bit remainder per hash. The
higher bits are implied by a bucket directory with about a dozen entries per bucket, giving a false
positive rate of about three per billion lookups regardless of table size. Value rows are
dictionary-encoded, so duplicates are stored once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wakeline.llm.arrays import hash_rows
from wakeline.llm.task_files import create_file

_BUCKET_ENTRIES = 16
# Linux limits a process to about 65,000 memory mappings, shared across all open tables.
_MAX_MAPPED_SHARDS = 8192


class Shard(NamedTuple):
    """A hash table shard in which entry i maps ``remainders[i]`` to ``values[:, codes[i]]``.

    Bucket b holds the entries ``directory[b]:directory[b + 1]``. A trailing sentinel entry with
    all-zero values is returned for missing hashes.
    """

    directory: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the values for each hash using a vectorized binary search within its bucket."""
        bucket_ids, query_remainders = _split_hashes(hashes, len(self.directory) - 1)
        positions, ends = (
            self.directory[bucket_ids + offset].astype(np.int64) for offset in (0, 1)
        )
        for power in reversed(
            range(int((ends - positions).max(initial=0)).bit_length())
        ):
            probes = positions + (1 << power)
            can_advance = (probes < ends) & (
                self.remainders.take(probes, mode="clip") <= query_remainders
            )
            positions = np.where(can_advance, probes, positions)
        is_match = (positions < ends) & (self.remainders[positions] == query_remainders)
        return self.values.take(self.codes[np.where(is_match, positions, -1)], axis=1)


def write_shard(
    folder: str, shard_id: int, hashes: np.ndarray, values: Sequence[np.ndarray]
) -> None:
    """Write distinct hashes and their value columns to a shard file. Writes are idempotent."""
    sort_indices = np.argsort(hashes)
    num_buckets = 1 << (len(hashes) // _BUCKET_ENTRIES).bit_length()
    bucket_ids, remainders = _split_hashes(hashes[sort_indices], num_buckets)
    columns = [np.append(column[sort_indices], 0) for column in values]
    _, unique_indices, codes = np.unique(
        hash_rows(columns), return_index=True, return_inverse=True
    )
    shard_arrays = [
        np.searchsorted(bucket_ids, np.arange(num_buckets + 1)).astype(np.uint32),
        np.append(remainders, np.uint32(0)),
        codes.astype(np.min_scalar_type(len(unique_indices))),
        np.concatenate([column[unique_indices] for column in columns], dtype=np.int64),
    ]
    batch = pa.record_batch(
        [pa.ListArray.from_arrays([0, len(a)], a) for a in shard_arrays], Shard._fields
    )
    with create_file(_path(folder, shard_id)) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)


class MemoryMappedHashTable:
    """A hash table in a local folder, with ``width`` values per hash and lazily mapped shards.

    The operating system pages shards in on demand and shares the pages among all workers on a host.
    """

    def __init__(self, folder: str, width: int) -> None:
        self._width = width
        self.shard = lru_cache(_MAX_MAPPED_SHARDS)(partial(_mmap_shard, folder, width))

    def find(self, shard_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return a ``(width, len(hashes))`` array of values, with zeros for missing hashes."""
        values = np.empty((self._width, len(hashes)), np.int64)
        sort_indices = radix_argsort([shard_ids])
        for shard_id, shard_slice in iter_value_runs(shard_ids[sort_indices]):
            values[:, sort_indices[shard_slice]] = self.shard(shard_id).find(
                hashes[sort_indices[shard_slice]]
            )
        return values


def _mmap_shard(folder: str, width: int, number: int) -> Shard:
    with pa.memory_map(_path(folder, number)) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    *index_arrays, values = (column.values.to_numpy() for column in batch.columns)
    return Shard(*index_arrays, values.reshape(width, -1))


def radix_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that sort rows by the given non-negative integer columns.

    Values are split into 16-bit digits, which NumPy sorts in linear time.
    """
    digits = [
        (column >> shift).astype(np.uint16)
        for column in reversed(columns)
        for shift in range(0, int(column.max(initial=1)).bit_length(), 16)
    ]
    return np.lexsort(digits)


def iter_value_runs(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct value and its slice in a sorted array of non-negative integers."""
    run_starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return (
        (int(sorted_values[start]), slice(start, end))
        for start, end in pairwise([*run_starts, len(sorted_values)])
    )


def _split_hashes(
    hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    high_bits = hashes >> 33 - num_buckets.bit_length()
    return (high_bits >> 32).astype(np.int64), high_bits.astype(np.uint32)


def _path(folder: str, shard_id: int) -> str:
    return f"{folder}/{shard_id:08d}.arrow"
