"""An interpretable quality classifier: a generalised additive model with pairwise interactions.

A document's log-odds are a sum of lookup table entries, one per binned feature and one per selected
feature pair. The tables are learned by cyclic boosting: each term in turn receives a small update
from a shallow tree fitted only on that term's bins.

See Lou et al., "Accurate Intelligible Models with Pairwise Interactions", KDD 2013.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    DOC_KEY_SCHEMA,
    encode_docs_utf8,
    build_result_batch,
    split_batches,
)
from wakeline.llm.trees import (
    fit_tree,
    predict,
    sigmoid,
    compute_logistic_derivatives,
    sample_training_rows,
)
from wakeline.operators.skew import lookup_join
from wakeline.workspace import materialize

_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "stop_share": b".,;:",
    "shout_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_BYTE_CLASS_MASKS = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ]
)

FEATURES = (
    "n_words",
    "word_length",
    "line_words",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    *_BYTE_CLASSES,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_rows`` caps the number of labelled documents used."""

    max_rows: int = 100_000
    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 60
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two binned ``features``. Bins are right-inclusive."""

    features: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[str, ...], edges_by_feature: dict[str, np.ndarray]
    ) -> Term:
        term_edges = tuple(edges_by_feature[name] for name in features)
        return cls(
            features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
        )

    def cells(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each document's flat table index. ``feature_matrix`` has one row per feature."""
        bin_indices = [
            np.searchsorted(edges, feature_matrix[FEATURES.index(name)])
            for name, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)

    def correction(
        self,
        cell_indices: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        learning_rate: float,
    ) -> np.ndarray:
        """Fit a depth-2 tree to the per-cell sums and return its predictions as a flat table."""
        grid = np.indices(self.table.shape).reshape(self.table.ndim, -1)
        cell_sums = (
            np.bincount(cell_indices, weights, self.table.size)
            for weights in (residuals, hessians)
        )
        return predict(fit_tree(grid, *cell_sums, depth=2, rate=learning_rate), grid)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def margin(self, feature_matrix: np.ndarray) -> np.ndarray:
        contributions = (
            term.table.ravel()[term.cells(feature_matrix)] for term in self.terms
        )
        return sum(contributions, np.full(feature_matrix.shape[1], self.intercept))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return the probability of label 1 as ``score`` per row of :func:`extract_features`."""

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                feature_matrix = np.stack([batch[name].to_numpy() for name in FEATURES])
                yield build_result_batch(
                    batch, score=sigmoid(self.margin(feature_matrix))
                )

        return features_df.mapInArrow(score_batches, f"{DOC_KEY_SCHEMA}, score double")


def extract_features(docs_df: DataFrame) -> DataFrame:
    """Compute and materialize ``FEATURES`` for each full text. All are 0 for null or empty text."""

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            feature_rows = np.array(
                [_compute_text_features(text) for text in batch["text"].to_pylist()],
                np.float32,
            )
            yield build_result_batch(
                batch, **dict(zip(FEATURES, feature_rows.T, strict=True))
            )

    schema = ", ".join([DOC_KEY_SCHEMA, *(f"{name} float" for name in FEATURES)])
    return materialize(encode_docs_utf8(docs_df).mapInArrow(featurize_batches, schema))


def fit(
    features_df: DataFrame,
    labels_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
) -> AdditiveModel:
    """Train a model on the output of :func:`extract_features`.

    ``labels_df`` has a ``doc_id`` and a ``label`` of 0 or 1. Other labels and null ids are ignored,
    and multiple labels for a document are averaged. If there are no labels, every score is 0.5.
    """
    targets_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    training_df = lookup_join(
        features_df, materialize(targets_df), ["doc_id"], "inner"
    ).select(F.xxhash64("doc_id", "text_hash").alias("draw"), "label", *FEATURES)
    sample = sample_training_rows(materialize(training_df), config.max_rows).T
    return fit_additive_model(sample[1:], sample[0], config)


def fit_additive_model(
    feature_matrix: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> AdditiveModel:
    """Boost the main effects, then the pairwise interactions that best explain the residuals."""
    if not len(labels):
        return AdditiveModel(0.0, ())
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    main_edges = _compute_bin_edges(feature_matrix, config.bins)
    pair_edges = _compute_bin_edges(feature_matrix, config.pair_bins)
    main_terms = [Term.blank((name,), main_edges) for name in FEATURES]
    margin = _boost_terms(
        main_terms, feature_matrix, labels, np.full(len(labels), intercept), config
    )
    residuals, hessians = compute_logistic_derivatives(labels, margin)

    def compute_gain(term: Term) -> float:
        cell_indices = term.cells(feature_matrix)
        return (
            term.correction(cell_indices, residuals, hessians, 1.0)[cell_indices]
            @ residuals
        )

    candidates = [Term.blank(pair, pair_edges) for pair in combinations(FEATURES, 2)]
    pair_terms = sorted(candidates, key=compute_gain, reverse=True)[: config.pairs]
    _boost_terms(pair_terms, feature_matrix, labels, margin, config)
    return AdditiveModel(intercept, (*main_terms, *pair_terms))


def _boost_terms(
    terms: Sequence[Term],
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    margin: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Update the terms' tables in place by cyclic boosting and return the new margins."""
    term_cells = [(term, term.cells(feature_matrix)) for term in terms]
    for _ in range(config.cycles):
        for term, cell_indices in term_cells:
            update = term.correction(
                cell_indices,
                *compute_logistic_derivatives(labels, margin),
                config.learning_rate,
            )
            term.table[...] += update.reshape(term.table.shape)
            margin = margin + update[cell_indices]
    return margin


def _compute_bin_edges(
    feature_matrix: np.ndarray, num_bins: int
) -> dict[str, np.ndarray]:
    quantiles = np.quantile(feature_matrix, np.arange(1, num_bins) / num_bins, axis=1).T
    return {
        name: np.unique(edges) for name, edges in zip(FEATURES, quantiles, strict=True)
    }


def _compute_text_features(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    total_word_bytes = sum(map(len, words))
    num_trigrams = max(len(words) - 2, 0)
    return [
        len(words),
        total_word_bytes / len(words),
        len(words) / len(lines),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        (num_trigrams - len(set(zip(words, words[1:], words[2:]))))
        / max(num_trigrams, 1),
        1 - len(set(lines)) / len(lines),
        *_BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / total_word_bytes,
    ]
