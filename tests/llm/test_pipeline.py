"""Tests that each corpus pipeline stage removes only the expected documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    Doc,
    collect_row_counts,
    collect_doc_counts,
    documents,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import create_df
from wakeline.llm.token_planes import read_tokens

BENCHMARK_QUESTION = generate_text("benchmark question", 25)
CLEAN_DOCS = [Doc(n, generate_text(n, 300), f"host{n % 3}") for n in range(90)]
LOW_QUALITY_DOCS = [
    Doc(100, "too short"),
    Doc(101, generate_text(101, 90).replace(" ", "### ")),
]
DUPLICATE_DOCS = [
    Doc(102, CLEAN_DOCS[0].text),
    Doc(103, CLEAN_DOCS[1].text.replace(" ", "  ") + " more"),
]
CONTAMINATED_DOC = Doc(104, f"{generate_text(104, 200)} {BENCHMARK_QUESTION}")


def run(spark, folder, docs):
    documents(spark, docs).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_QUESTION), (None, None)]
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    return {
        name: spark.read.parquet(f"{folder}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("pipeline")


@pytest.fixture(scope="module")
def stages(spark, folder):
    return run(
        spark,
        folder,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            *make_edge_case_docs(),
        ],
    )


def test_filters_drop_low_quality_then_duplicate_then_contaminated_docs(stages):
    valid_edge_docs = [
        doc for doc in make_edge_case_docs() if len(set(split_words(doc.text))) > 40
    ]
    assert collect_doc_counts(stages["quality_rules"]) == Counter(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, *valid_edge_docs]
    )
    assert collect_doc_counts(stages["near_dedup"]) == Counter(
        {*CLEAN_DOCS, CONTAMINATED_DOC, *valid_edge_docs}
    )
    assert collect_doc_counts(stages["decontamination"]) == Counter(
        {*CLEAN_DOCS, *valid_edge_docs}
    )


def test_mixing_upsamples_filtered_docs_and_all_rows_are_tokenized(stages):
    mixed_counts = collect_doc_counts(stages["mixing"])
    assert mixed_counts.keys() <= collect_doc_counts(stages["decontamination"]).keys()
    assert max(mixed_counts.values()) == 2
    assert collect_row_counts(stages["token_output"], "doc_id") == collect_row_counts(
        stages["mixing"], "doc_id"
    )


def test_token_files_are_written_alongside_stage_outputs(spark, folder, stages):
    stored_counts = collect_row_counts(
        read_tokens(spark, f"{folder}/out/tokens"), "doc_id", "start", "crc32(ids)"
    )
    assert stored_counts == collect_row_counts(
        stages["token_output"], "doc_id", "start", "ids_crc32"
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, folder, stages, tmp_path
):
    interrupted_dir = tmp_path / "interrupted"
    resumed_dir = tmp_path / "resumed"
    stages["decontamination"].write.parquet(f"{interrupted_dir}/decontamination")
    (interrupted_dir / "mixing" / "_temporary").mkdir(parents=True)
    result_df = corpus_pipeline.run(
        spark, str(folder), str(resumed_dir), resume_from=str(interrupted_dir)
    )
    assert collect_row_counts(result_df, "*") == collect_row_counts(
        stages["token_output"], "*"
    )
    assert {path.name for path in resumed_dir.iterdir()} == {
        "mixing",
        "token_output",
        "tokens",
    }


def test_decontamination_preserves_edge_case_rows_and_map_columns(spread_out, tmp_path):
    benchmark_df = create_df(
        spread_out, "item_id bigint, text string", [(1, BENCHMARK_QUESTION)]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs_df = documents(
        spread_out,
        [
            *make_edge_case_docs(),
            *[CONTAMINATED_DOC] * 30,
            CONTAMINATED_DOC._replace(doc_id=None),
        ],
    )
    tagged_df = docs_df.withColumn("tags", F.expr("map('made', 'up')"))
    clean_df = corpus_pipeline.remove_benchmark_leaks(
        spread_out, tagged_df, str(tmp_path)
    )
    assert collect_doc_counts(
        clean_df.filter("tags.made = 'up'").drop("tags")
    ) == Counter(make_edge_case_docs())


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert [stage_df.count() for stage_df in run(spark, tmp_path, []).values()] == [
        0
    ] * 5
