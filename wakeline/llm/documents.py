"""Column expressions for documents, and helpers that join results back to the source rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.skew import anti_join, lookup_join
from wakeline.workspace import materialize


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text() -> Column:
    return F.coalesce("text", F.lit(""))


def words(text_col: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text_col, F.lit(r"\S+"), 0)


def doc_key_columns() -> list[Column]:
    """Return ``doc_id`` and ``text_hash``, the join key between a result and its source row."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text()).alias("text_hash"),
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse it throughout ``body``.

    An expression that is only assigned to a Python variable is re-evaluated for every array element
    when referenced in a higher-order function's lambda.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def merge_overlapping_spans(spans: Column) -> Column:
    """Merge each group of overlapping spans into its first span, extended to the largest ``end``.

    ``spans`` must be sorted by ``start``. With the ends sorted separately, a group closes wherever
    the i-th end is at or before the next start.
    """

    def merge(sorted_spans: Column, sorted_ends: Column) -> Column:
        first_spans = F.filter(
            sorted_spans,
            lambda span, i: (i == 0) | (F.get(sorted_ends, i - 1) <= span.start),
        )
        group_ends = F.filter(
            sorted_ends,
            lambda end, i: end <= F.coalesce(F.get(sorted_spans, i + 1).start, end),
        )
        return F.zip_with(
            first_spans, group_ends, lambda span, end: span.withField("end", end)
        )

    return F.zip_with(F.array(spans), F.array(F.sort_array(spans.end)), merge)[0]


def select_distinct_docs(docs_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return full rows for documents whose key is in ``selected_df``, deduplicated by key."""
    matched_df = lookup_join(
        pack_docs_with_key(docs_df),
        _materialize_doc_keys(selected_df),
        ["key"],
        "left_semi",
    )
    return matched_df.dropDuplicates(["key"]).select("row.*")


def exclude_docs(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return full rows for documents whose key is not in ``rejected_df``.

    No text is shuffled if the rejected keys are small enough to broadcast. Otherwise, only
    documents that a bitmap prefilter flags as possible matches are shuffled.
    """
    return anti_join(
        pack_docs_with_key(docs_df), _materialize_doc_keys(rejected_df)
    ).select("row.*")


def pack_docs_with_key(docs_df: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct. The join ``key`` is a struct so null ids match."""
    return docs_df.select(
        F.struct(*doc_key_columns()).alias("key"), F.struct("*").alias("row")
    )


def _materialize_doc_keys(results_df: DataFrame) -> DataFrame:
    return materialize(results_df.select(F.struct("doc_id", "text_hash").alias("key")))
