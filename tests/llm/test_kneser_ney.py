"""Tests for the sharded Kneser-Ney model against a dictionary-based reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from tests.llm.corpus import (
    Doc,
    documents,
    lower_ascii,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import rows
from wakeline.llm import kneser_ney, task_files
from wakeline.llm.arrays import hash_rows
from wakeline.llm.hash_arrays import MemoryMappedHashTable, write_shard
from wakeline.llm.ngram_counts import assign_shards

START, END = ("start",), ("end",)
RESULT_COLUMNS = ("n_tokens", "n_known", "unigram_score", "score")


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        self.tokens = Counter(ngram[-1] for ngram in self.counts[order].elements())
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {}
        self.total = Counter()
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *kneser_ney.estimate_discounts(
                    [counts_of_counts[k] for k in (1, 2, 3, 4)]
                ),
            ]
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def grams(self, text):
        tokens = (*[START] * (self.order - 1), *split_words(lower_ascii(text)), END)
        return [tokens[i : i + self.order] for i in range(len(tokens) - self.order + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        if not self.total[ngram[:-1]]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.freed[ngram[:-1]] * lower_order_prob
        ) / self.total[ngram[:-1]]

    def results(self, text):
        ngrams = self.grams(text)
        counts = [self.tokens[ngram[-1]] for ngram in ngrams]
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        unigram_score = sum(log10((count + 1) / smoothed_total) for count in counts)
        score = sum(log10(self.probability(ngram)) for ngram in ngrams)
        return len(ngrams), sum(count > 0 for count in counts), unigram_score, score


def generate_markov_text(seed, n_words):
    """Generate text from a Markov chain in which each word has a few likely successors."""
    steps = np.random.default_rng(seed).zipf(1.6, n_words)
    return " ".join(f"W{state}" for state in steps.cumsum() % 150)


TRAINING_DOCS = [
    *make_edge_case_docs(),
    Doc(0, "</s> <s> <unk>"),
    *(Doc(n, generate_markov_text(n, 150)) for n in range(1, 60)),
]
HELD_OUT_DOCS = [
    Doc(100, generate_markov_text(100, 400)),
    Doc(101, generate_text("unseen", 50)),
    Doc(102, "never seen w3 w4"),
]


@pytest.fixture(scope="module", params=[1, 3])
def model(request, spread_out, tmp_path_factory):
    model_dir = f"{tmp_path_factory.mktemp('ngrams')}/model"
    return kneser_ney.fit(
        documents(spread_out, TRAINING_DOCS),
        model_dir,
        request.param,
        shard_tokens=4000,
    )


def test_scores_match_reference_implementation(spark, model):
    reference = ReferenceKneserNey([doc.text for doc in TRAINING_DOCS], model.order)
    assert (model.tokens, model.words) == (
        reference.tokens.total(),
        len(reference.tokens),
    )
    docs = [*TRAINING_DOCS, *HELD_OUT_DOCS]
    actual = rows(model.score(documents(spark, docs)), *RESULT_COLUMNS)
    expected = sorted(reference.results(doc.text) for doc in docs)
    np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_loaded_model_gives_same_scores_from_executor_local_copies(
    spark, model, monkeypatch
):
    docs = documents(spark, HELD_OUT_DOCS)
    expected = rows(model.score(docs))
    monkeypatch.setattr(task_files, "mounted_path", lambda _uri: None)
    assert rows(kneser_ney.NgramModel.load(spark, model.folder).score(docs)) == expected


def test_probabilities_sum_to_one_and_beat_unigram_baseline_on_held_out_text():
    reference = ReferenceKneserNey([generate_markov_text(n, 150) for n in range(60)], 3)
    for context in [
        (START, START),
        (START, "w1"),
        ("w3", "w4"),
        ("new", "w4"),
        ("new", "new"),
    ]:
        ngrams = [(*context, word) for word in [*reference.tokens, "unknown"]]
        assert sum(map(reference.probability, ngrams)) == pytest.approx(1)
    *_, unigram_score, score = reference.results(HELD_OUT_DOCS[0].text)
    assert score > 0.7 * unigram_score


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts([100, 50, 20, 10]) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    assert kneser_ney.estimate_discounts([9, 0, 0, 0]) == [0.5, 1.0, 1.5]


def test_model_fit_on_empty_corpus_returns_zero_scores(spark, tmp_path):
    model = kneser_ney.fit(documents(spark, []), f"{tmp_path}/model")
    assert rows(model.score(documents(spark, [Doc(1, "a b")])), *RESULT_COLUMNS) == [
        (3, 0, 0.0, 0.0)
    ]


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_hash_table_returns_stored_values_and_zeros_for_missing_keys(tmp_path, size):
    hashes = hash_rows([np.arange(size + 1000)])
    values = [np.arange(size) + 1, np.arange(size) % 3 + 2**40]
    write_shard(tmp_path.as_uri(), 0, hashes[:size], values)
    actual = MemoryMappedHashTable(str(tmp_path), 2).find(
        np.zeros(len(hashes), int), hashes
    )
    np.testing.assert_array_equal(actual, np.pad(values, ((0, 0), (0, 1000))))


def test_frequent_word_does_not_skew_shards():
    word_ids = np.random.default_rng(0).integers(2, 50_000, (3, 300_000))
    word_ids[1, ::3] = 1
    shard_sizes = np.bincount(assign_shards(word_ids, hash_rows(word_ids), 100))
    assert shard_sizes.max() < 1.3 * shard_sizes.mean()
