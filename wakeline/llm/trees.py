"""Shallow regression trees on small integer features, for gradient boosting with logistic loss."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.workspace import row_count

# L2 penalty on leaf values, in the same units as the Hessian of the loss.
_L2_REGULARIZATION = 1.0


class Split(NamedTuple):
    """A tree node that routes rows with ``feature <= limit`` to ``low`` and the rest to ``high``."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def compute_logistic_derivatives(
    labels: np.ndarray, margin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and Hessian of the logistic loss."""
    probability = sigmoid(margin)
    return labels - probability, probability * (1 - probability)


def fit_tree(
    features: np.ndarray,
    residual: np.ndarray,
    weight: np.ndarray,
    depth: int,
    rate: float,
) -> Split | float:
    """Fit a tree greedily. Leaf values are Newton steps scaled by the learning ``rate``.

    ``features`` has shape ``(n_features, n_samples)`` and must be non-negative.
    """
    total = residual.sum()
    total_weight = weight.sum() + _L2_REGULARIZATION
    best_gain = total**2 / total_weight + 1e-9
    best_split = None
    for feature, values in enumerate(features if depth else ()):
        left, left_weight = (
            np.bincount(values, stat).cumsum()[:-1] for stat in (residual, weight)
        )
        gains = left**2 / (left_weight + _L2_REGULARIZATION) + (total - left) ** 2 / (
            total_weight - left_weight
        )
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(rate * total / total_weight)
    is_left = features[best_split[0]] <= best_split[1]
    left, right = (
        fit_tree(features[:, mask], residual[mask], weight[mask], depth - 1, rate)
        for mask in (is_left, ~is_left)
    )
    return Split(*best_split, left, right)


def predict(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(features.shape[1], tree)
    is_left = features[tree.feature] <= tree.limit
    return np.where(is_left, predict(tree.low, features), predict(tree.high, features))


def to_sql(tree: Split | float, feature_names: Sequence[str]) -> str:
    """Convert the tree to a SQL expression over the columns in ``feature_names``."""
    if not isinstance(tree, Split):
        return f"{tree:.17e}"
    left = to_sql(tree.low, feature_names)
    right = to_sql(tree.high, feature_names)
    return f"IF({feature_names[tree.feature]} <= {tree.limit}, {left}, {right})"


def sample_training_rows(df: DataFrame, max_rows: int) -> np.ndarray:
    """Sample up to ``max_rows`` materialized numeric rows into a matrix, dropping ``draw``.

    Rows with the smallest random ``draw`` are selected, so the sample does not depend on
    partitioning. Tasks first prefilter their rows to slightly more than is needed.
    """
    fraction = 1.1 * (max_rows + 100) / max(row_count(df), 1)
    candidates = df.filter(F.col("draw") <= (2 * fraction - 1) * 2.0**63)
    sample = candidates.orderBy("draw", *df.columns).limit(max_rows).drop("draw")
    return np.array(sample.collect(), float).reshape(-1, len(sample.columns))
