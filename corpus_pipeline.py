"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage consumes the full output of the previous one. All but the last return documents and pass
extra columns through unchanged, regardless of their names. Null text is treated as empty, and empty
input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wakeline import files
from wakeline.llm import host_rules, jobs, simhash, winnowing
from wakeline.llm.documents import read_table, exclude_docs
from wakeline.workspace import resolve_output_folder, save, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a host where most documents fail.

    Empty texts fail the minimum length rule. Documents without a source skip the host check, and
    duplicate rows get the same result.
    """
    return exclude_docs(docs, host_rules.judge(docs).documents.filter("NOT kept"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    All empty texts form one cluster. Duplicate rows are reduced to one, and a row with a null id
    is kept only if there is no other candidate.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Shorter items must match in full. Empty texts are kept, and duplicate rows get the same result.
    """
    contamination_df = winnowing.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return exclude_docs(docs, contamination_df.filter("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target.

    Null is treated as a separate source. Empty texts do not count against the budget, and
    duplicate rows are sampled together.
    """
    return jobs.build_standard_mix(docs).apply(docs)


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token ids, then read them back to return each document's position and checksum.

    Empty text is encoded as just the end token. Null ids sort first, and all duplicate rows are
    written.
    """
    return jobs.store_tokens(docs, out_dir)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to ``out_dir`` under the stage name, and the token files under
    ``tokens``. ``resume_from`` is the ``out_dir`` of an interrupted run on the same input. The
    pipeline resumes from that run's last fully written documents without modifying its directory.
    """
    output_dir = resolve_output_folder(spark, out_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    pending_stages = STAGES
    for n_completed, (name, _) in enumerate(STAGES[:-1], start=1):
        if resume_from and files.exists(spark, f"{resume_from}/{name}/_SUCCESS"):
            docs = spark.read.parquet(f"{resume_from}/{name}")
            pending_stages = STAGES[n_completed:]
    for name, stage in pending_stages:
        if stage is write_token_files:
            stage = partial(stage, out_dir=f"{output_dir}/tokens")
        with scratch_scope():
            docs = save(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
