"""Tests for quality metrics against a Python reference, and shrinkage for small and large hosts."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    Doc,
    collect_row_counts,
    documents,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import create_df, rows
from wakeline.llm.host_rules import fit_prior, extract_host, judge

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spread_out):
    rng = Random(0)
    fuzz_texts = ["".join(rng.choices("aab#  \n\n\r", k=size)) for size in range(80)]
    docs = [
        *make_edge_case_docs(),
        *(Doc(*entry) for entry in enumerate([*fuzz_texts, "ab c d a bc d"])),
    ]
    metrics_df = judge(documents(spread_out, docs)).documents
    assert collect_row_counts(metrics_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (d.doc_id, *compute_reference_metrics(d.text)) for d in docs
    )


def test_each_rule_fails_only_beyond_its_threshold(spark):
    def make_unique_words(start, stop):
        return " ".join(f"w{n}" for n in range(start, stop))

    cases = {
        make_unique_words(0, 50): [],
        make_unique_words(0, 49): ["too_short"],
        "so " * 25 + make_unique_words(0, 25): [],
        "so " * 26 + make_unique_words(0, 24): ["repeated_words"],
        make_unique_words(0, 50) + "#" * 5: [],
        make_unique_words(0, 50) + "#" * 6: ["symbols"],
        "menu\n" * 3 + make_unique_words(0, 50): [],
        "menu\n" * 4 + make_unique_words(0, 50): ["duplicate_lines"],
    }
    result = judge(
        documents(spark, [Doc(n, text, None) for n, text in enumerate(cases)])
    )
    expected = [
        (n, failed_rules, not failed_rules)
        for n, failed_rules in enumerate(cases.values())
    ]
    assert rows(result.documents, "doc_id", "failures", "kept") == expected


def test_shrinkage_drops_large_failing_host_but_keeps_small_one(spread_out):
    host_counts = {f"ok{n}": (30, 2 + n % 3) for n in range(20)} | {
        "spam": (60, 50),
        "tiny": (3, 2),
    }
    host_counts[None] = (40, 39)
    texts = [
        ("junk" if n < n_failed else generate_text((host, n), 60), host)
        for host, (n_docs, n_failed) in host_counts.items()
        for n in range(n_docs)
    ]
    result = judge(
        documents(spread_out, [Doc(n, *entry) for n, entry in enumerate(texts)])
    )

    prior_failed, prior_passed = result.prior
    for host, rate in rows(result.hosts, "host", "host_rate"):
        n_docs, n_failed = host_counts[host]
        assert rate == pytest.approx(
            (n_failed + prior_failed) / (n_docs + prior_failed + prior_passed)
        )
    expected = {
        (host,): n_docs - n_failed
        for host, (n_docs, n_failed) in host_counts.items()
        if host != "spam"
    }
    assert collect_row_counts(result.documents.filter("kept"), "host") == expected


def test_fit_prior_recovers_beta_parameters(spark):
    rng = Random(1)
    sizes = [rng.choice([1, 5, 20, 400]) for _ in range(20_000)]
    counts = [(n, rng.binomialvariate(n, rng.betavariate(2, 8))) for n in sizes]
    outlier_host = (10**9, 10**9)
    prior = fit_prior(
        create_df(spark, "n_docs bigint, n_failed bigint", [*counts, outlier_host])
    )
    assert prior == pytest.approx((2, 8), rel=0.15)


@pytest.mark.parametrize("counts", [[], [(5, 5)], [(5, 0), (7, 0)], [(1, 0), (1, 1)]])
def test_insufficient_data_falls_back_to_weakest_prior(spark, counts):
    assert (
        sum(fit_prior(create_df(spark, "n_docs bigint, n_failed bigint", counts))) == 2
    )


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "https://user@WWW.Example.org:8080/a?b=c://d": "example.org",
        "http://sub.example.org": "sub.example.org",
        "www.example.org": "example.org",
        "crawl/2025": "crawl/2025",
        None: None,
    }
    origins_df = create_df(spark, "origin string", zip(expected_hosts))
    assert (
        dict(origins_df.select("origin", extract_host(F.col("origin"))).collect())
        == expected_hosts
    )
