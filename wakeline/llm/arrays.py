"""Helpers for processing Arrow batches of text as NumPy arrays in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.llm.documents import doc_key_columns, text
from wakeline.llm.task_files import ship_library

DOC_KEY_SCHEMA = "doc_id long, text_hash long"
WHITESPACE = b" \t\n\v\f\r"

# Limits task memory: intermediate arrays take a dozen or so times the size of the text in a slice.
_SLICE_BYTES = 2 << 20
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


class HashedWords(NamedTuple):
    """64-bit word hashes for a batch of texts. Text i has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def encode_docs_utf8(docs_df: DataFrame) -> DataFrame:
    """Prepare documents for Python tasks: key columns plus ``text`` as non-null UTF-8 bytes."""
    ship_library(docs_df.sparkSession)
    return docs_df.select(*doc_key_columns(), text().cast("binary").alias("text"))


def build_result_batch(batch: pa.RecordBatch, **columns: object) -> pa.RecordBatch:
    """Build a record batch from the document keys in ``batch`` and the given result columns."""
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], **columns}
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a few megabytes of ``text``. Oversized rows stay intact."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = binary_array_to_buffers(batch["text"])[1][:-1] // _SLICE_BYTES
            boundaries = [0, *np.flatnonzero(np.diff(slice_ids)) + 1, batch.num_rows]
            for start, end in pairwise(boundaries):
                yield batch.slice(start, end - start)
                # Arrow would otherwise retain this memory for as long as Spark reuses the worker.
                pa.default_memory_pool().release_unused()


def binary_array_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. Inverse of :func:`binary_array_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * np.uint64(_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND)
    return values ^ (values >> 31)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row across integer columns of equal length."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix_bits(
            hashes + np.uint64(_GOLDEN) + column.astype(np.uint64, copy=False)
        )
    return hashes


def sliding_windows(values: np.ndarray, window_size: int) -> list[np.ndarray]:
    """Return all sliding windows of ``window_size`` values, as one column per window position."""
    num_windows = max(len(values) - window_size + 1, 0)
    return [values[shift : shift + num_windows] for shift in range(window_size)]


def hash_words(texts: pa.Array, separators: bytes) -> HashedWords:
    """Lowercase ASCII letters, split on the ASCII ``separators`` and hash each word."""
    data, offsets = binary_array_to_buffers(texts)
    lowercased = data.tobytes().lower()
    is_word_byte = np.frombuffer(
        lowercased.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    # Read words in 8-byte chunks and hash each chunk with its distance from the end of the word.
    chunk_offsets = lengths_to_offsets((ends - starts + 7) >> 3)
    word_ids = offsets_to_segment_ids(chunk_offsets)
    chunk_starts = (starts - 8 * chunk_offsets[:-1])[word_ids] + 8 * np.arange(
        len(word_ids)
    )
    remaining_bytes = (ends[word_ids] - chunk_starts).astype(np.uint64)
    uint64_view = np.ndarray(len(data), "<u8", lowercased + bytes(8), strides=(1,))
    chunks = uint64_view[chunk_starts] << 8 * (8 - np.minimum(remaining_bytes, 8))
    hashes = np.add.reduceat(
        mix_bits(chunks + remaining_bytes * np.uint64(_GOLDEN)), chunk_offsets[:-1]
    )
    return HashedWords(hashes, np.searchsorted(starts, offsets))
