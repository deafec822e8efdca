"""Tests that token files round-trip the exact IDs produced by tokenizing each full text."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import Doc, documents, make_edge_case_docs, generate_text
from wakeline.llm.token_planes import (
    StorageLayout,
    from_planes,
    read_tokens,
    to_planes,
    read_token_index,
    write_tokens,
)
from wakeline.llm.tokenizer import BatchEncoder
from wakeline.session import configured

END = 2


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return str(tokenizer_dir / "byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(tokenizer_dir, name):
    rng = Random(0)
    fragments = [
        *"  \n\n\t\r\x1c\u0085\u00a0\u1680\u2003\u3000'''.,!<|aéZ7²😀—、",
        "s",
        "ll",
        "the",
    ]
    fragments += ["<|endoftext|>", "e\u0301", "\x00"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    path = str(tokenizer_dir / name)
    ids, bounds = BatchEncoder(path).encode(pa.array(texts, pa.binary()))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("cached_pieces", [0, 300, 500_000])
def test_piece_cache_does_not_change_token_ids(vocabulary, monkeypatch, cached_pieces):
    monkeypatch.setattr("wakeline.llm.tokenizer._MAX_CACHED_PIECES", cached_pieces)
    encoder = BatchEncoder(vocabulary)
    tokenizer = Tokenizer.from_file(vocabulary)
    for seed in (1, 2, 1, None, 3, 2, 4):
        text = f"{generate_text(seed, 400)} {'long' * 20}" if seed else ""
        ids, _ = encoder.encode(pa.array([text], pa.binary()))
        assert ids.tolist() == tokenizer.encode(text).ids


@pytest.mark.parametrize(
    ("texts", "bounds"), [([""], [0, 0]), (["", "a", ""], [0, 0, 1, 1])]
)
def test_encoder_handles_empty_and_single_character_texts(vocabulary, texts, bounds):
    assert (
        BatchEncoder(vocabulary).encode(pa.array(texts, pa.binary()))[1].tolist()
        == bounds
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(
    "ids", [[0], [1, 0, 1], [255, 256], [2**32 - 1, *range(0, 70_000, 99)]]
)
def test_plane_encoding_round_trips(ids, plane_bits):
    planes = to_planes(np.array(ids, "<u4"), plane_bits)
    assert from_planes(planes, plane_bits, len(ids)).tolist() == ids


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_documents_round_trip_in_doc_id_order(
    spread_out, vocabulary, tmp_path, plane_bits
):
    docs = [
        *make_edge_case_docs(),
        *(Doc(n * 7919 % 101, generate_text(n, n)) for n in range(100)),
    ]
    output_dir = f"{tmp_path}/new folder"
    layout = StorageLayout(1000, plane_bits, file_ids=3000)
    with configured(spread_out, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        write_tokens(documents(spread_out, docs), output_dir, vocabulary, END, layout)
    token_rows = read_tokens(spread_out, output_dir).orderBy("start").collect()

    encode = Tokenizer.from_file(vocabulary).encode
    expected = Counter((doc.doc_id, *encode(doc.text or "").ids, END) for doc in docs)
    assert (
        Counter((row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in token_rows)
        == expected
    )
    non_null_doc_ids = sorted(doc.doc_id for doc in docs if doc.doc_id is not None)
    assert [row.doc_id for row in token_rows] == [None, None, *non_null_doc_ids]
    assert [row.start for row in token_rows] == [
        0,
        *accumulate(row.n_tokens for row in token_rows[:-1]),
    ]
    assert (
        read_token_index(spread_out, output_dir).select("file").distinct().count() > 4
    )


def test_write_tokens_sorts_by_custom_columns(spread_out, vocabulary, tmp_path):
    docs = [Doc(n, generate_text(n, 20), [None, "b", "a"][n % 3]) for n in range(30)]
    output_dir = f"{tmp_path}/tokens"
    write_tokens(
        documents(spread_out, docs),
        output_dir,
        vocabulary,
        END,
        order_by=["tie", "source"],
    )
    token_rows = read_tokens(spread_out, output_dir).orderBy("start").collect()

    encode = Tokenizer.from_file(vocabulary).encode
    sorted_docs = sorted(docs, key=lambda doc: (doc.source or "", doc.doc_id))
    expected = [(doc.doc_id, *encode(doc.text).ids, END) for doc in sorted_docs]
    assert [
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in token_rows
    ] == expected


def test_index_supports_random_access_and_corruption_is_detected(
    spark, vocabulary, tmp_path
):
    output_dir = tmp_path / "tokens"
    docs = [Doc(n, generate_text(n, 500)) for n in range(8)]
    write_tokens(
        documents(spark, docs),
        str(output_dir),
        vocabulary,
        END,
        StorageLayout(block_ids=512),
    )
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, docs), str(output_dir), vocabulary, END)

    first_chunk, *other_chunks = (
        pq.read_table(output_dir / "chunks").sort_by("first").to_pylist()
    )
    assert {chunk["n_ids"] for chunk in [first_chunk, *other_chunks[:-1]]} == {512}
    data_file = output_dir / "data" / first_chunk["file"]
    content = bytearray(data_file.read_bytes())
    ids = Tokenizer.from_file(vocabulary).encode(docs[0].text).ids
    low_bytes = zstandard.decompress(content[: first_chunk["plane_sizes"][0]])
    assert list(low_bytes) == [token % 256 for token in ids[:512]]

    content[first_chunk["plane_sizes"][0] - 9] ^= 0x10
    data_file.write_bytes(content)
    last_doc_index_df = read_token_index(spark, str(output_dir)).filter("doc_id = 7")
    assert [
        row.doc_id
        for row in read_tokens(spark, str(output_dir), last_doc_index_df).collect()
    ] == [7]
    with pytest.raises(PythonException, match="damaged|ZstdError"):
        read_tokens(spark, str(output_dir)).collect()
