"""Tests that winnowing finds the same matches as a brute-force comparison of all windows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    Doc,
    documents,
    lower_ascii,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import create_df, rows
from wakeline.llm import winnowing
from wakeline.llm.arrays import WHITESPACE, hash_words
from wakeline.llm.winnowing import Winnower, find_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def find_contamination_brute_force(docs, items, window_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window_size]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc in docs:
        words, matched_positions, matched_ids = tokenize_words(doc.text), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = tuple(sorted(str(item_id) for item_id in matched_ids - {None}))
        yield doc.doc_id, len(words), len(matched_positions), frozenset(
            matched_positions
        ), sorted_ids


def assert_matches_brute_force(spark, docs, items, winnower):
    contamination_df = find_contamination(
        documents(spark, docs), create_df(spark, BENCHMARK_SCHEMA, items), winnower
    )
    actual = Counter()
    for row in contamination_df.collect():
        matched_positions = frozenset(
            pos for start, end in row.spans for pos in range(start, end)
        )
        actual[
            row.doc_id, row.n_words, row.n_hit, matched_positions, tuple(row.item_ids)
        ] += 1
    assert actual == Counter(
        find_contamination_brute_force(docs, items, winnower.window)
    )


def test_matches_brute_force_on_injected_passages_and_edge_cases(spark):
    passage = tokenize_words(generate_text("passage", 30))
    items = [(9, " ".join(passage)), (10, "-".join(passage[5:20])), (10, "again " * 12)]
    items += [
        (11, None),
        (12, "?!"),
        (13, "TWO, words"),
        (None, "one"),
        (14, generate_text("long", 9000)),
    ]
    injected_docs = [
        Doc(
            100 * start + size,
            f"{generate_text(start, start)} {'_'.join(passage[start:][:size])}",
        )
        for start in range(22)
        for size in (9, 10, 11)
    ]
    split_passage_docs = [
        Doc(-20, " ".join(passage[:6])),
        Doc(-21, " ".join(passage[6:12])),
    ]
    assert_matches_brute_force(
        spark,
        [*injected_docs, *split_passage_docs, *make_edge_case_docs()],
        items,
        Winnower(),
    )


@pytest.mark.parametrize(
    "winnower", [Winnower(), Winnower(7, 1), Winnower(6, 6)], ids=str
)
def test_matches_brute_force_on_repetitive_texts_with_hash_ties(
    spread_out, monkeypatch, winnower
):
    monkeypatch.setattr(winnowing, "_MAX_FILTER_BYTES", 8)
    rng = Random(0)

    def generate_repetitive_text(n_words):
        return " ".join(rng.choices(["a", "b", "b", "c"], k=n_words))

    docs = [Doc(n, generate_repetitive_text(rng.randrange(120))) for n in range(100)]
    assert_matches_brute_force(
        spread_out,
        docs,
        [(n, generate_repetitive_text(5 + n)) for n in range(30)],
        winnower,
    )


def test_empty_benchmark_yields_no_matches(spark):
    contamination_df = find_contamination(
        documents(spark, [Doc(1, generate_text(1, 40))]),
        create_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert rows(contamination_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (1, 40, 0, [])
    ]


def test_fingerprint_density_is_about_two_sevenths():
    word_hashes = hash_words(
        pa.array([generate_text(0, 20_000)], pa.binary()), WHITESPACE
    )
    assert len(Winnower().select(word_hashes, 10)[0]) / 20_000 == pytest.approx(
        2 / 7, rel=0.05
    )


def test_word_hashes_match_iff_words_are_equal():
    texts = [doc.text or "" for doc in make_edge_case_docs()] + [
        "12345678abcdefgh abcdefgh12345678 a a\0 A"
    ]
    hashes, bounds = hash_words(
        pa.array(["skipped", *texts], pa.binary())[1:], WHITESPACE
    )
    words = [split_words(lower_ascii(text)) for text in texts]
    assert (bounds[1:] - bounds[:-1]).tolist() == list(map(len, words))
    word_hash_pairs = set(zip(sum(words, []), hashes.tolist(), strict=True))
    assert (
        len(word_hash_pairs) == len(dict(word_hash_pairs)) == len(set(hashes.tolist()))
    )
