"""Tests for PII span detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    Doc,
    collect_row_counts,
    collect_doc_counts,
    documents,
    make_edge_case_docs,
)
from wakeline.llm import pii
from wakeline.llm.pii_candidates import find_candidates
from wakeline.llm.pii_examples import generate_synthetic_examples


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


STRICT_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def strict_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(STRICT_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit(generate_synthetic_examples(spark))


def collect_spans(spark, model, texts):
    spans_df = pii.find_spans(
        documents(spark, [Doc(*entry) for entry in enumerate(texts)]), model
    )
    return [spans for _, spans in sorted(spans_df.select("doc_id", "spans").collect())]


def test_strict_spans_match_reference_regexes(spread_out, model):
    rng = Random(0)
    fragments = [
        *"..--  +@_(é😀\n",
        "a",
        "b.org",
        "x@y.z",
        "0",
        "25",
        "256",
        "1.2.3",
        "0000000255",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+1 (202) 555-0147",
        "192.0.2.1",
        "000000000000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]
    spans_per_doc = collect_spans(spread_out, model, texts)
    actual = [
        [(s.kind, s.start, s.end) for s in spans if s.strict] for spans in spans_per_doc
    ]
    assert actual == list(map(strict_spans, texts))


def test_context_disambiguates_candidates_with_same_format(spark, model):
    digest = "9f3b7c1e5a2d8f60b4c7e1a39d5f2b8c6e0a4d71"
    cases = {
        "Please call 202-555-0147 today": [("phone", "202-555-0147")],
        "Your order 202-555-0147 has shipped": [],
        f'export token = "{digest}" first': [("secret", digest)],
        f"Fixed in commit {digest}.": [],
        "My credit card 4111 1111 1111 1112 failed": [("card", "4111 1111 1111 1112")],
        "We counted 4111111111111112 stars": [],
        "Her SSN is 078-05-1120.": [("national_id", "078-05-1120")],
        "Ask jane [at] example [dot] org": [("email", "jane [at] example [dot] org")],
        "Ring +1 (202) 555-0147 now": [("phone", "+1 (202) 555-0147")],
        "At 12:30:45 on 2025-03-03, version 2.0 cost $1,000": [],
    }
    text_spans = zip(cases, collect_spans(spark, model, cases), strict=True)
    actual = {
        text: [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in text_spans
    }
    assert actual == cases


def test_recall_precision_and_calibration_on_held_out_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 2000, seed=1)
    labeled_spans = collect_row_counts(examples_df, "doc_id", "inline(spans)")
    predictions = (
        model.judge(find_candidates(examples_df)).filter("NOT strict").collect()
    )
    labels = [
        (row.key.doc_id, row.kind, row.start, row.end) in labeled_spans
        for row in predictions
    ]
    confusion = Counter(zip((row.selected for row in predictions), labels, strict=True))
    assert confusion[True, True] > 0.95 * (
        confusion[True, True] + confusion[False, True]
    )
    assert confusion[True, True] > 0.9 * (
        confusion[True, True] + confusion[True, False]
    )
    assert sum(row.probability for row in predictions) == pytest.approx(
        sum(labels), rel=0.05
    )


def test_long_repeated_sequences_do_not_overflow_or_hide_later_spans(spark, model):
    prefixes = [
        "7" * 60_000,
        "1 " * 30_000,
        "a" * 60_000,
        "a." * 30_000,
        "a@" + "b." * 30_000 + "c",
    ]
    texts = [f"{prefix}; jo@example.org" for prefix in prefixes] + ["10.0.0.1, " * 5000]
    *prefixed_doc_spans, ip_spans = collect_spans(spark, model, texts)
    assert [spans[-1].start for spans in prefixed_doc_spans] == [
        len(prefix) + 2 for prefix in prefixes
    ]
    assert [span.start for span in ip_spans] == list(range(0, 50_000, 10))


def test_redaction_replaces_only_pii_spans(spread_out, model):
    pii_doc = Doc(None, "é jo@example.org, +1 202 555 0147 192.0.2.1!")
    docs = [
        *make_edge_case_docs(),
        pii_doc,
        pii_doc,
        Doc(1, "x 192.0.2.1@example.org y"),
    ]
    redacted_doc = Doc(None, "é <EMAIL>, <PHONE> <IP>!")
    expected = Counter(
        [*make_edge_case_docs(), redacted_doc, redacted_doc, Doc(1, "x <EMAIL> y")]
    )
    assert (
        collect_doc_counts(pii.redact(documents(spread_out, docs), model)) == expected
    )
