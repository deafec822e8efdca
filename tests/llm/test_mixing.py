"""Tests that source mixing behaves like a sequential fair-queuing scheduler."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    Doc,
    collect_row_counts,
    collect_doc_counts,
    documents,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from wakeline.llm.mixing import cyclic_weights, fair_mix, named_weights
from wakeline.session import MAX_BROADCAST_ROWS, configured


def corpus():
    rng = Random(0)
    sources = ["hot"] * 5 + ["a", "B", "é", "😀", None]
    regular_docs = [
        Doc(n, generate_text(n, rng.randrange(900)), rng.choice(sources))
        for n in range(400)
    ]
    return [*regular_docs, *make_edge_case_docs(), Doc(400, "", "wordless")]


def water_fill(sizes, weights, budget, max_epochs):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: w for source, w in weights.items() if source not in capped_targets
        }
        level = (budget - sum(capped_targets.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, w in uncapped_weights.items()
            if level * w > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: level * w for source, w in uncapped_weights.items()
            }
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def mix(spread_out):
    return fair_mix(documents(spread_out, corpus()), cyclic_weights([3, 1, 2]), 1.5, 2)


@pytest.fixture(scope="module")
def targets():
    sizes = defaultdict(int)
    for doc in corpus():
        sizes[doc.source] += len(split_words(doc.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: [3, 1, 2][rank % 3] for rank, source in enumerate(sorted_sources)
    }
    return water_fill(sizes, weights, 1.5 * sum(sizes.values()), 2)


def test_targets_redistribute_shortfall_from_small_sources(mix, targets):
    assert dict(mix.sources.select("source", "target").collect()) == pytest.approx(
        targets
    )


def test_schedules_documents_by_finish_time_until_budget_is_exhausted(mix, targets):
    scheduled_words = Counter()
    virtual_time = 0.0
    epochs = Counter()
    for position, entry in enumerate(mix.schedule.orderBy("position").collect()):
        assert (entry.position, entry.words_before) == (
            position,
            scheduled_words.total(),
        )
        scheduled_words[entry.source] += entry.words
        assert entry.finish == pytest.approx(
            scheduled_words[entry.source] / targets[entry.source]
        )
        assert entry.finish >= virtual_time
        assert entry.epoch >= epochs[entry.source]
        virtual_time, epochs[entry.source] = entry.finish, entry.epoch
    assert scheduled_words.total() <= sum(targets.values())

    for source, target in targets.items():
        max_doc_words = max(
            len(split_words(doc.text)) for doc in corpus() if doc.source == source
        )
        assert (
            target - max_doc_words
            <= scheduled_words[source]
            <= virtual_time * target + 1e-6
        )


def test_every_row_is_reported_and_replicated_by_its_copy_count(mix, spread_out):
    report = mix.documents.collect()
    expected_sizes = Counter(
        (doc.doc_id, len(split_words(doc.text))) for doc in corpus()
    )
    assert Counter((row.doc_id, row.size) for row in report) == expected_sizes
    assert {row.copies for row in report} == {0, 1, 2}
    assert all(row.taken == row.copies * row.size for row in report)

    mixed_counts = collect_doc_counts(mix.apply(documents(spread_out, corpus())))
    assert mixed_counts.keys() <= set(corpus())
    expected_counts = Counter(
        (row.doc_id, row.source) for row in report for _ in range(row.copies)
    )
    assert (
        Counter((doc.doc_id, doc.source) for doc in mixed_counts.elements())
        == expected_counts
    )


def test_copy_counts_match_schedule_entries(mix):
    key_columns = ("doc_id", "text_hash", "source")
    sampled_rows = (
        mix.documents.filter("copies > 0").select(*key_columns, "copies").collect()
    )
    assert {row[:-1]: row.copies for row in sampled_rows} == collect_row_counts(
        mix.schedule, *key_columns
    )


def test_assigns_schedule_position_to_every_copy(mix, spread_out):
    docs = documents(spread_out, corpus())
    positioned_df = mix.with_positions(docs.withColumn("position", F.lit("replaced")))
    assert collect_doc_counts(positioned_df.drop("position")) == collect_doc_counts(
        mix.apply(docs)
    )
    key_columns = ("position", "doc_id", "source")
    assert (
        collect_row_counts(positioned_df, *key_columns).keys()
        == collect_row_counts(mix.schedule, *key_columns).keys()
    )
    assert mix.with_positions(documents(spread_out, [])).count() == 0


def test_apply_avoids_shuffle_when_documents_exceed_broadcast_limit(spark, capsys):
    docs = documents(spark, [Doc(n, "one word", f"source{n % 3}") for n in range(60)])
    broadcast_sources_only_conf = {
        MAX_BROADCAST_ROWS.key: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, broadcast_sources_only_conf):
        mixed_df = fair_mix(docs, cyclic_weights([1]), 1.5, 2).apply(docs)
        mixed_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert mixed_df.count() == 90


def test_schedule_is_independent_of_row_order_and_partitioning(mix, spark):
    reordered_mix = fair_mix(
        documents(spark, reversed(corpus())), cyclic_weights([3, 1, 2]), 1.5, 2
    )
    assert collect_row_counts(
        reordered_mix.schedule, "position", "doc_id"
    ) == collect_row_counts(mix.schedule, "position", "doc_id")


def test_interleaves_equal_size_documents_by_weight_and_excludes_unlisted_sources(
    spark,
):
    docs = [
        Doc(n, "one word", source)
        for n, source in enumerate(["a", None, "unlisted"] * 6)
    ]
    schedule = fair_mix(
        documents(spark, docs), named_weights({"a": 2, None: 1}), 0.5
    ).schedule
    assert [entry.source for entry in schedule.orderBy("position").collect()] == [
        "a",
        None,
        "a",
    ] * 3
