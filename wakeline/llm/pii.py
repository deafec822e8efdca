"""Detect PII and secrets with high-recall regexes and a gradient-boosted tree classifier.

The trees are trained on a bounded sample of labelled candidates and then compiled into one SQL
expression, so a corpus is scanned, scored and redacted without leaving the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm import trees
from wakeline.llm.documents import (
    doc_key_columns,
    merge_overlapping_spans,
    pack_docs_with_key,
    exclude_docs,
)
from wakeline.llm.pii_candidates import PII_KINDS, find_candidates, features
from wakeline.operators.skew import find_hot_keys, semi_join, skew_join
from wakeline.workspace import materialize

# Decision thresholds to evaluate, sorted so that ties resolve to the one closest to 0.5.
_CANDIDATE_THRESHOLDS = sorted(
    np.arange(1, 20) / 20, key=lambda threshold: abs(threshold - 0.5)
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a span model.

    Attributes:
        max_rows: Maximum number of labelled candidates to sample. A quarter of them is held out
            from tree training to calibrate probabilities and thresholds.
        miss_cost: Cost of a false negative (a missed span) relative to a false positive.
    """

    max_rows: int = 20_000
    n_trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    miss_cost: float = 3.0


@dataclass(frozen=True)
class SpanModel:
    """A boosted tree ensemble with Platt scaling parameters and per-kind decision thresholds."""

    forest: tuple[trees.Split | float, ...]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Score candidates, adding a calibrated ``probability`` and a ``selected`` flag."""
        feature_cols = features()
        margin = F.expr(
            " + ".join(trees.to_sql(tree, list(feature_cols)) for tree in self.forest)
        )
        calibrated = 1 / (1 + F.exp(-self.slope * margin - self.intercept))
        threshold_map = F.create_map(
            *(F.lit(x) for pair in self.thresholds.items() for x in pair)
        )
        return (
            candidates.withColumns(feature_cols)
            .withColumn(
                "probability", F.when(F.col("strict"), 1.0).otherwise(calibrated)
            )
            .withColumn(
                "selected", F.col("probability") >= threshold_map[F.col("kind")]
            )
            .drop(*feature_cols)
        )


def fit(examples: DataFrame, config: TrainingConfig = TrainingConfig()) -> SpanModel:
    """Train a model on documents whose ``spans`` (``kind``, ``start``, ``end``) annotate all PII.

    A candidate is labelled positive if it exactly matches an annotated span.
    """
    join_keys = ["key", "kind", "start", "end"]
    annotated = examples.select(
        F.struct(*doc_key_columns()).alias("key"), F.inline("spans")
    ).select(join_keys)
    labelled = (
        find_candidates(examples)
        .filter("NOT strict")
        .join(annotated.distinct().withColumn("label", F.lit(1)), join_keys, "left")
        .select(
            F.xxhash64(*join_keys).alias("draw"),
            F.zeroifnull("label").alias("label"),
            (F.pmod(F.xxhash64("key"), 4) == 0).cast("int").alias("held_back"),
            *(column.alias(name) for name, column in features().items()),
        )
    )
    sample = trees.sample_training_rows(
        materialize(labelled), config.max_rows
    ).T.astype(int)
    labels = sample[0]
    is_holdout = sample[1] == 1
    feature_matrix = sample[2:]

    forest = []
    margin = np.zeros(len(labels))
    train_features = feature_matrix[:, ~is_holdout]
    for _ in range(config.n_trees):
        derivatives = trees.compute_logistic_derivatives(
            labels[~is_holdout], margin[~is_holdout]
        )
        forest.append(
            trees.fit_tree(
                train_features, *derivatives, config.depth, config.learning_rate
            )
        )
        margin += trees.predict(forest[-1], feature_matrix)

    slope, intercept = _calibrate(margin[is_holdout], labels[is_holdout])
    probability = trees.sigmoid(slope * margin + intercept)
    thresholds = {}
    for kind, is_kind in zip(PII_KINDS, feature_matrix):
        mask = is_holdout & (is_kind == 1)
        thresholds[kind] = _select_min_cost_threshold(
            probability[mask], labels[mask], config.miss_cost
        )
    return SpanModel(tuple(forest), slope, intercept, thresholds)


def find_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each document's ``spans``: ``start``, ``end``, ``kind``, ``strict``, ``probability``.

    Offsets are in code points with exclusive ends. Spans are sorted by start, then in ``PII_KINDS``
    order. Strict spans are always kept. Any other span is dropped if a selected span contains it;
    for identical offsets, the one with the higher probability is kept. Null or empty text has no
    spans.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(
            "start", F.desc("end"), F.desc("strict"), F.desc("probability"), "kind"
        )
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    kind_rank = F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).alias("rank")
    span = F.struct("start", kind_rank, "end", "kind", "strict", "probability")
    doc_spans = (
        model.judge(find_candidates(docs))
        .withColumn(
            "covered",
            F.max(F.when(F.col("selected"), F.col("end"))).over(preceding_window),
        )
        .filter("selected AND (strict OR end > coalesce(covered, 0))")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    doc_keys = materialize(docs.select(F.struct(*doc_key_columns()).alias("key")))
    spans = F.transform(
        F.coalesce("spans", F.array()), lambda span: span.dropFields("rank")
    )
    return skew_join(doc_keys, doc_spans, ["key"], "left").select(
        "key.*", spans.alias("spans")
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span with a placeholder such as ``<EMAIL>``, preserving other columns.

    Overlapping spans are merged into one placeholder. Documents without spans, including those with
    null text, pass through unchanged and are not shuffled for the join with the spans.
    """
    doc_spans = materialize(find_spans(docs, model).filter("size(spans) > 0"))
    keyed_spans = doc_spans.selectExpr("struct(doc_id, text_hash) AS key", "spans")
    original_text = F.col("row.text")

    def redact_text(chars: Column, spans: Column) -> Column:
        # Index into a character array, as substring would rescan the text for every span.
        def slice_text(start: Column, end: Column) -> Column:
            slots = F.array_repeat(F.lit(0), (end - F.zeroifnull(start)).cast("int"))
            offset = F.zeroifnull(start).cast("int")
            return F.array_join(F.transform(slots, lambda _, i: chars[offset + i]), "")

        def redact_segment(span: Column, i: Column) -> Column:
            prefix = slice_text(F.get(spans, i - 1).end, span.start)
            return F.concat(prefix, F.lit("<"), F.upper(span.kind), F.lit(">"))

        suffix = slice_text(F.element_at(spans, -1).end, F.size(chars))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    chars = F.array(F.split(original_text, ""))
    spans = F.array(merge_overlapping_spans(F.col("spans")))
    redacted_row = (
        F.col("row")
        .withField("text", F.zip_with(chars, spans, redact_text)[0])
        .alias("row")
    )
    docs_with_pii = semi_join(pack_docs_with_key(docs), keyed_spans.select("key"))
    joined = find_hot_keys(keyed_spans, ["key"]).join(
        docs_with_pii, keyed_spans.distinct(), "inner"
    )
    return exclude_docs(docs, doc_spans).union(
        joined.select(redacted_row).select("row.*")
    )


def _calibrate(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept from a logistic fit to smoothed labels."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.stack([margin, np.ones_like(margin)])
    coefs = np.zeros(2)
    for _ in range(30):
        residual, weight = trees.compute_logistic_derivatives(targets, coefs @ design)
        coefs += np.linalg.solve(
            design * weight @ design.T + 1e-6 * np.eye(2), design @ residual
        )
    return float(coefs[0]), float(coefs[1])


def _select_min_cost_threshold(
    probability: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    def compute_cost(threshold: float) -> float:
        return np.where(probability >= threshold, 1 - labels, miss_cost * labels).sum()

    return float(min(_CANDIDATE_THRESHOLDS, key=compute_cost))
