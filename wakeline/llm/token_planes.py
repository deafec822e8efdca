"""Store token ids in binary files as compressed bit or byte planes.

The high bits of token ids vary far less than the low bits. Each block of ids is therefore
transposed into planes that hold the same bit or byte of every id, and each plane is compressed as a
separate zstandard frame. A stored block is a *chunk*. The output directory contains:

- ``data/*.bin``: concatenated chunks. All blocks in a file have the same size, except the last.
- ``chunks``: a Parquet index of each chunk's ``file``, token offset in that file (``first``),
  ``n_ids``, byte ``offset``, ``plane_bits``, compressed ``plane_sizes`` and ``crc32`` of its ids.
- ``documents``: a Parquet index of each document's ``doc_id``, ``file``, token offset in that file
  (``first``), ``n_tokens`` and global token offset (``start``). It is written last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline import files
from wakeline.llm.arrays import (
    buffers_to_binary_array,
    lengths_to_offsets,
    split_batches,
)
from wakeline.llm.documents import text
from wakeline.llm.prefix_sums import with_prefix_sums
from wakeline.llm.task_files import (
    create_file,
    resolve_new_dir_uri,
    open_file,
    ship_library,
)
from wakeline.llm.tokenizer import BatchEncoder
from wakeline.workspace import materialize, scratch_scope

_CHUNK_TYPE = pa.struct(
    {
        "first": pa.int64(),
        "n_ids": pa.int64(),
        "offset": pa.int64(),
        "plane_bits": pa.int32(),
        "plane_sizes": pa.list_(pa.int32()),
        "crc32": pa.int64(),
    }
)
_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "first": pa.int64(), "n_tokens": pa.int64()}
)
_FILE_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "file_ids": pa.int64(),
        "chunks": pa.list_(_CHUNK_TYPE),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)
# A file's index entries are emitted as one row. This caps its size when documents are tiny.
_MAX_DOCS_PER_FILE = 100_000

# A batch of consecutive documents: doc_ids, concatenated token ids and per-document offsets.
type _Encoded = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class StorageLayout:
    """Storage settings for token files.

    Attributes:
        block_ids: Number of ids per block, the smallest unit a reader can decompress.
        plane_bits: 8 for byte planes or 1 for bit planes.
        level: The zstandard compression level.
        file_ids: Number of ids after which the writer starts a new file, at a document boundary.
    """

    block_ids: int = 1 << 16
    plane_bits: int = 8
    level: int = 3
    file_ids: int = 1 << 23

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError("plane_bits must be 1 or 8, and block_ids positive")


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
    order_by: Sequence[str] = (),
) -> None:
    """Tokenize each text, append ``end_id``, and write all ids in ascending ``doc_id`` order.

    The ``order_by`` columns, such as a document's position in a data mixture, take precedence over
    ``doc_id``. They also sort ascending, with nulls first.

    ``folder`` must not exist. Each task attempt writes its own files and only indexed files are
    read, so losing an executor does not affect the result.

    A null or empty text produces only ``end_id``. Null document ids sort first, ties are broken by
    a hash of the text, and duplicate rows are preserved.
    """
    spark = docs.sparkSession
    ship_library(spark)
    data_folder = f"{resolve_new_dir_uri(spark, folder)}/data"
    encoder = spark.sparkContext.broadcast(BatchEncoder(tokenizer_file))
    utf8 = F.make_valid_utf8(text()).cast("binary").alias("text")
    sort_keys = {f"order_{i}": F.col(name) for i, name in enumerate(order_by)}
    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long"),
            utf8,
            *(c.alias(n) for n, c in sort_keys.items()),
        )
        # The tiebreaker lets equal ids span partitions, which avoids skew from a hot doc_id.
        .withColumn("tie", F.struct(F.xxhash64("text"), F.spark_partition_id()))
        .repartitionByRange(*sort_keys, "doc_id", "tie")
        .sortWithinPartitions(*sort_keys, "doc_id", "tie")
        .select("doc_id", "text")
    )
    write = partial(_write_partition, encoder, end_id, data_folder, layout)
    with scratch_scope():
        file_index = materialize(
            sorted_docs.mapInArrow(write, from_arrow_schema(_FILE_INDEX_SCHEMA))
        )
        with_offsets = with_prefix_sums(
            file_index, {"file_start": F.col("file_ids")}, ["file"]
        )
        documents = with_offsets.selectExpr(
            "file", "file_start", "inline(documents)"
        ).selectExpr(
            "doc_id", "file_start + first AS start", "n_tokens", "file", "first"
        )
        file_index.selectExpr("file", "inline(chunks)").write.parquet(
            f"{folder}/chunks"
        )
        documents.write.parquet(f"{folder}/documents")
    encoder.destroy()


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, one row per document. Filter it to read a subset with :func:`read_tokens`."""
    return spark.read.parquet(f"{folder}/documents")


def read_tokens(
    spark: SparkSession, folder: str, doc_index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    If ``doc_index`` holds a subset of :func:`read_token_index`, only the chunks that overlap those
    documents are read. A checksum mismatch raises an error.
    """
    ship_library(spark)
    documents = read_token_index(spark, folder) if doc_index is None else doc_index
    chunks = spark.read.parquet(f"{folder}/chunks")
    data_folder = f"{files.uri(spark, folder)}/data"
    # Index rows are far smaller than the data they reference, so Spark must not size tasks by them.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs_by_file, chunks_by_file = (
        df.repartition(n_partitions, "file").groupBy("file")
        for df in (documents, chunks)
    )
    return docs_by_file.cogroup(chunks_by_file).applyInArrow(
        lambda documents, chunks: _read_file(data_folder, documents, chunks),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Split a block into planes, least significant first, omitting any above the highest set bit."""
    shifts = range(0, int(ids.max()).bit_length(), plane_bits)
    planes = ((ids >> shift).astype(np.uint8) for shift in shifts)
    return [
        (np.packbits(plane & 1) if plane_bits == 1 else plane).tobytes()
        for plane in planes
    ]


def from_planes(planes: Sequence[bytes], plane_bits: int, n_ids: int) -> np.ndarray:
    ids = np.zeros(n_ids, "<u4")
    for plane_index, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        values = np.unpackbits(values, count=n_ids) if plane_bits == 1 else values
        ids |= values.astype("<u4") << plane_index * plane_bits
    return ids


def _write_partition(
    encoder: Broadcast,
    end_id: int,
    folder: str,
    layout: StorageLayout,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition of documents to files whose names preserve the sort order."""

    def encode_batch(batch: pa.RecordBatch) -> _Encoded:
        ids, offsets = encoder.value.encode(batch["text"])
        return (
            batch["doc_id"],
            np.insert(ids, offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )

    encoded_batches = map(encode_batch, split_batches(batches))
    for file_number, first_batch in enumerate(encoded_batches):
        file_name = f"{TaskContext.get().partitionId():08d}-{file_number:06d}-{uuid4().hex[:12]}.bin"
        with create_file(f"{folder}/{file_name}") as stream:
            entry = _write_file(stream, chain([first_batch], encoded_batches), layout)
        yield pa.RecordBatch.from_pylist(
            [{"file": file_name, **entry}], _FILE_INDEX_SCHEMA
        )


def _write_file(
    stream: pa.NativeFile, batches: Iterator[_Encoded], layout: StorageLayout
) -> dict:
    """Consume ``batches`` until the file is full, and return its index entries."""
    compressor = zstandard.ZstdCompressor(level=layout.level)
    chunks: list[tuple] = []
    documents: list[tuple] = []

    def write_chunk(block: np.ndarray) -> None:
        frames = [
            compressor.compress(plane) for plane in to_planes(block, layout.plane_bits)
        ]
        location = (len(chunks) * layout.block_ids, len(block), stream.tell())
        chunks.append(
            (*location, layout.plane_bits, list(map(len, frames)), zlib.crc32(block))
        )
        stream.write(b"".join(frames))

    total_ids, buffer = 0, np.empty(0, "<u4")
    for doc_ids, ids, offsets in batches:
        starts_and_lengths = (total_ids + offsets[:-1]).tolist(), np.diff(
            offsets
        ).tolist()
        documents += zip(doc_ids.to_pylist(), *starts_and_lengths, strict=True)
        total_ids = total_ids + len(ids)
        buffer = np.concatenate([buffer, ids])
        while len(buffer) >= layout.block_ids:
            write_chunk(buffer[: layout.block_ids])
            buffer = buffer[layout.block_ids :]
        if total_ids >= layout.file_ids or len(documents) >= _MAX_DOCS_PER_FILE:
            break
    if len(buffer):
        write_chunk(buffer)
    return {"file_ids": total_ids, "chunks": chunks, "documents": documents}


def _read_file(folder: str, documents: pa.Table, chunks: pa.Table) -> pa.Table:
    documents = documents.sort_by("first")
    starts = documents["first"].to_numpy()
    lengths = documents["n_tokens"].to_numpy()
    ends = starts + lengths
    ids = np.empty(chunks["n_ids"].to_numpy().sum(), "<u4")
    if documents.num_rows:
        file_name = documents["file"][0].as_py()
        with open_file(f"{folder}/{file_name}") as file:
            for chunk in chunks.to_pylist():
                chunk_start, chunk_end = chunk["first"], chunk["first"] + chunk["n_ids"]
                if np.searchsorted(ends, chunk_start, "right") < np.searchsorted(
                    starts, chunk_end
                ):
                    ids[chunk_start:chunk_end] = _read_chunk(file, chunk, file_name)
    offsets = lengths_to_offsets(lengths)
    # The ids only need compacting if documents were skipped.
    if not np.array_equal(starts, offsets[:-1]):
        ids = np.concatenate(
            [ids[start:end] for start, end in zip(starts, ends, strict=True)]
        )
    metadata = documents.select(["doc_id", "start", "n_tokens"])
    return metadata.append_column("ids", buffers_to_binary_array(ids, 4 * offsets))


def _read_chunk(file: pa.NativeFile, chunk: dict, file_name: str) -> np.ndarray:
    frames = file.read_at(sum(chunk["plane_sizes"]), chunk["offset"])
    frame_ranges = pairwise(lengths_to_offsets(chunk["plane_sizes"]))
    planes = [zstandard.decompress(frames[start:end]) for start, end in frame_ranges]
    ids = from_planes(planes, chunk["plane_bits"], chunk["n_ids"])
    if zlib.crc32(ids) != chunk["crc32"]:
        raise ValueError(f"{file_name}: the chunk at byte {chunk['offset']} is damaged")
    return ids
