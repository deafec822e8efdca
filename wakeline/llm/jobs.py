"""Predefined corpus jobs, each taking a Spark session and a data directory.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``conversations`` tables,
each stored as ``<name>.parquet``. A job requires only the tables it reads.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import (
    additive_model,
    chat,
    host_rules,
    kneser_ney,
    mixing,
    pii,
    pii_examples,
    sharding,
    simhash,
    token_planes,
    winnowing,
)
from wakeline.llm.documents import read_table
from wakeline.workspace import resolve_output_folder

EOS_TOKEN_ID = 2
# DuckDB query that produces the same result as winnowed_contamination.
CONTAMINATION_SQL = resources.files(__package__) / "contamination.sql"


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, then parse the output and hash its turns and loss mask.

    Matching input and output digests prove that no text can inject a turn or shift the mask.
    """
    parts = F.array(chat.part("text", text=F.col("text")))
    formatted = chat.format_chats(conversations.withColumn("parts", parts))
    parsed_segment = F.struct(
        "segment",
        chat.parse_turns(F.col("text")).alias("turns"),
        chat.extract_loss_text(F.col("text"), F.col("loss_spans")).alias("trained"),
    )
    # Partial SHA-256 digests cannot be merged, so collect each conversation's segments in one row.
    aggregated = formatted.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_segment)).alias("segments"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum(F.size("attachments")).alias("n_attachments"),
        F.sum("attachment_tokens").alias("attachment_tokens"),
    )
    turns = F.flatten("segments.turns")
    loss_text = F.array_join("segments.trained", "")
    lines = F.transform(
        turns, lambda t: F.concat(t.role, F.lit("\n"), t.content, F.lit("\n"))
    )
    return aggregated.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        _sha256(lines, "").alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_attachments",
        "attachment_tokens",
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and apply the document and host rules.

    ``base_failed`` flags documents that are too short or consist mostly of repeated text.
    """
    quality_df = host_rules.judge(read_table(spark, data_dir, "documents")).documents
    return quality_df.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failures, array('too_short', 'repeated_words')) AS base_failed",
        "kept",
        "array_join(failures, ',') AS failed_rules",
        "host_rate",
        "host_kept",
    )


def token_plane_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents as compressed planes; see :func:`store_tokens`."""
    return store_tokens(read_table(spark, data_dir, "documents"), out_dir, tokenizer)


def store_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum.

    The ``tokenizer`` file defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, out_dir, "tokens")
    tokenizer = tokenizer or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    token_planes.write_tokens(docs, folder, tokenizer, EOS_TOKEN_ID)
    tokens_df = token_planes.read_tokens(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def label_propagation_shards(
    spark: SparkSession, data_dir: str, shards: int = 24
) -> DataFrame:
    """Assign documents to byte-balanced shards, co-locating exact duplicates where they fit."""
    docs = read_table(spark, data_dir, "documents")
    assignments = sharding.assign_balanced_shards(
        docs, sharding.link_exact_duplicates(docs), shards
    ).documents
    # `law` names the balancing criterion. `grown_shard` is null because byte balancing makes no
    # guarantee about assignments when a shard is added.
    criterion_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        criterion_expr,
        "shard",
        "slot",
        grown_shard_expr,
    )


def additive_quality_scores(
    spark: SparkSession, data_dir: str, cutoff: float = 0.3
) -> DataFrame:
    """Train a model of ``labels.quality`` on four of five folds, then score all documents."""
    held_out = _assign_fold(5) == 0
    features = additive_model.extract_features(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    scored = additive_model.fit(features, labels.filter(~held_out)).score(features)
    predicted = (F.col("score") >= cutoff).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHashes of three-word shingles are within Hamming distance 3."""
    components = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), 3, 3
    )
    return components.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def boosted_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII and secrets, and list them in ``spans`` as ``kind:start:end``.

    The counts and ``base_sha256`` cover only spans matched by strict patterns.
    """
    model = pii.fit(pii_examples.generate_synthetic_examples(spark))
    detections = pii.find_spans(read_table(spark, data_dir, "documents"), model)
    strict_spans = F.filter("spans", lambda span: span.strict)

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return detections.select(
        "doc_id",
        *(
            count_strict_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        _sha256(format_spans(strict_spans), ",").alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def kneser_ney_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a trigram model on six of seven folds, then score all documents.

    ``base_score`` is the log10 probability under a baseline unigram model with add-one smoothing.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(7) == 2
    model = kneser_ney.fit(
        docs.filter(~held_out), resolve_output_folder(spark, out_dir, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def build_standard_mix(docs: DataFrame) -> mixing.MixResult:
    """Mix sources with cyclic weights 3, 1, 2, a 150% corpus budget and at most two epochs."""
    return mixing.fair_mix(
        docs, mixing.cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2
    )


def fair_queue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to :func:`build_standard_mix`."""
    mix = build_standard_mix(read_table(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def winnowed_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a ten-word match with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return winnowing.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.col("item_ids"), ",").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign folds by CRC32 of ``doc_id`` so other tools can reproduce them. Null counts as empty."""
    return F.crc32(F.concat_ws("", "doc_id").cast("binary")) % num_folds


def _sha256(strings: Column, separator: str) -> Column:
    return F.sha2(F.array_join(strings, separator), 256)
