"""Tests for the built-in corpus jobs on populated and empty tables."""

from __future__ import annotations

import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_table, rows, run_jobs_concurrently
from wakeline.llm import jobs

EXPECTED_COLUMNS = {
    "host_quality_rules": "n_words word_chars n_symbols n_dup_lines n_repeat_words "
    "base_failed:bool kept:bool failed_rules:string host_rate:double host_kept:bool",
    "token_plane_files": "start n_tokens ids_crc32",
    "label_propagation_shards": "size text_crc32 law:string shard:int32 slot grown_shard:int32",
    "additive_quality_scores": "held_out:bool score:double predicted:int32",
    "simhash_components": "fingerprint:string component_id",
    "boosted_pii_spans": "n_email n_ip n_card n_phone base_sha256:string spans:string",
    "kneser_ney_scores": "held_out:bool n_tokens n_known train_tokens "
    "base_score:double score:double perplexity:double",
    "fair_queue_mix": "size source_size target:double taken copies",
    "winnowed_contamination": "n_words n_hit n_items items_sha256:string contaminated:bool",
}
TABLES = ("documents", "labels", "benchmark")


@pytest.fixture(scope="module", params=["ordinary", "empty"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "ordinary":
        return data_dir / "sf0.01"
    empty_tables_dir = tmp_path_factory.mktemp("no_documents")
    for name in TABLES:
        schema = pq.read_schema(data_dir / "sf0.01" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), empty_tables_dir / f"{name}.parquet")
    return empty_tables_dir


@pytest.fixture(scope="module")
def results(request, spark, folder):
    def run_job(job):
        return getattr(jobs, job)(spark.newSession(), str(folder)).toArrow()

    yield from run_jobs_concurrently(request, run_job)


def table(folder: Path, name: str) -> pa.Table:
    return pq.read_table(folder / f"{name}.parquet")


@pytest.mark.parametrize("job", EXPECTED_COLUMNS)
def test_returns_one_row_per_document_with_expected_schema(job, folder, results):
    result = results[job].result()
    actual_columns = [
        re.sub(":int64$", "", f"{field.name}:{field.type}") for field in result.schema
    ]
    assert actual_columns == ["doc_id", *EXPECTED_COLUMNS[job].split()]
    assert rows(result, "doc_id") == rows(table(folder, "documents"), "doc_id")


@pytest.mark.parametrize("job", ["winnowed_contamination"])
def test_contamination_matches_reference_sql(job, folder, results):
    connection = duckdb.connect()
    for name in TABLES:
        connection.register(name, table(folder, name))
    query = jobs.CONTAMINATION_SQL.read_text()
    assert_same_table(results[job].result(), pa.table(connection.sql(query)))


@pytest.mark.parametrize("job", ["additive_quality_scores"])
def test_predicts_quality_of_held_out_documents(job, folder, results):
    labeled_scores = (
        results[job].result().join(table(folder, "labels"), "doc_id", join_type="inner")
    )
    predictions = rows(labeled_scores, "doc_id", "held_out", "predicted", "quality")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in predictions
    )
    correct = [
        predicted == label for _, held_out, predicted, label in predictions if held_out
    ]
    assert sum(correct) >= 0.95 * len(correct)


@pytest.mark.parametrize("job", ["kneser_ney_scores"])
def test_language_model_is_fit_on_training_fold_only(job, results):
    columns = ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens")
    scored_rows = rows(results[job].result(), *columns)
    expected_train_tokens = sum(
        n_tokens for _, held_out, n_tokens, *_ in scored_rows if not held_out
    )
    for doc_id, held_out, n_tokens, n_known, train_tokens in scored_rows:
        assert (held_out, train_tokens) == (
            zlib.crc32(b"%d" % doc_id) % 7 == 2,
            expected_train_tokens,
        )
        assert held_out or n_known == n_tokens
