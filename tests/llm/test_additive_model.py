"""Tests for the additive model, evaluated on held-out rows."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import (
    Doc,
    collect_row_counts,
    documents,
    make_edge_case_docs,
    generate_text,
)
from tests.support import create_df, rows
from wakeline.llm.additive_model import (
    FEATURES,
    TrainingConfig,
    extract_features,
    fit,
    fit_additive_model,
)
from wakeline.llm.trees import fit_tree, predict, to_sql, sample_training_rows

LABELS = "doc_id bigint, label int"


def generate_clean_or_junk_text(seed):
    """Generate clean text for even seeds and one of three kinds of synthetic junk for odd seeds."""
    text = generate_text(seed, 60 + seed % 90)
    if seed % 2 == 0:
        return text
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        text[:20] * 40,
    ][seed % 3]


@pytest.fixture(scope="module")
def described(spread_out):
    docs = [
        *(Doc(n, generate_clean_or_junk_text(n)) for n in range(400)),
        *make_edge_case_docs(),
    ]
    return extract_features(documents(spread_out, docs))


def test_classifies_held_out_clean_and_junk_text(described):
    edge_case_labels = [(None, 1), (0, None), (2, 7), (4, 1), (10**6, 0)]
    labels = [*((n, 1 - n % 2) for n in range(300)), *edge_case_labels]
    model = fit(
        described,
        create_df(described.sparkSession, LABELS, labels),
        TrainingConfig(max_rows=200),
    )
    scores = rows(model.score(described), "doc_id", "score")

    assert Counter(n for n, _ in scores) == Counter(
        [*range(400), *(d.doc_id for d in make_edge_case_docs())]
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(round(score) == 1 - n % 2 for n, score in scores if n in range(300, 400))


def test_scores_default_to_one_half_without_labels(described):
    model = fit(described, create_df(described.sparkSession, LABELS, []))
    assert collect_row_counts(model.score(described), "score").keys() == {(0.5,)}


def test_features_cover_end_of_long_text_and_are_zero_for_null_text(spark):
    long_text = generate_text("long", 30_000)
    docs = [Doc(0, None), Doc(1, long_text), Doc(2, f"{long_text} ###")]
    null_row, plain_row, symbol_row = (
        extract_features(documents(spark, docs)).orderBy("doc_id").collect()
    )
    assert {null_row[name] for name in FEATURES} == {0}
    assert symbol_row.symbol_share > plain_row.symbol_share == 0


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).random((len(FEATURES), 4000))
    labels = ((features[2] > 0.25) ^ (features[5] > 0.5)).astype(float)

    def compute_accuracy(model):
        return np.mean((model.margin(features[:, 3000:]) > 0) == labels[3000:])

    pairwise_model, main_effects_model = (
        fit_additive_model(
            features[:, :3000], labels[:3000], replace(TrainingConfig(), pairs=n)
        )
        for n in (1, 0)
    )
    assert pairwise_model.terms[-1].features == (FEATURES[2], FEATURES[5])
    assert (
        compute_accuracy(pairwise_model)
        > 0.95
        > 0.8
        > compute_accuracy(main_effects_model)
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    def sample(n_partitions):
        df = spark.range(0, 5000, 1, n_partitions).selectExpr(
            "xxhash64(id) AS draw", "id"
        )
        return sample_training_rows(df, 300)

    assert sample(1).shape == (300, 1)
    np.testing.assert_array_equal(sample(1), sample(5))


def test_tree_sql_matches_numpy_predictions(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 9, (2, 200))
    tree = fit_tree(features, rng.normal(size=200), np.ones(200), depth=3, rate=0.5)
    df = create_df(
        spark, "n int, a int, b int", zip(range(200), *features.tolist(), strict=True)
    )
    assert rows(df, "n", to_sql(tree, ["a", "b"])) == list(
        enumerate(predict(tree, features))
    )
