"""Tests that sketch and sample estimates stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import rows
from wakeline import INVENTORY
from wakeline.operators.reconcile import estimate_drift
from wakeline.sources.dataset import Dataset

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module", params=["awkward", "large"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def changes(tables):
    return rows(
        tables.expected("changes"), "entity", "id", "msg_time", "op", "commit_ms"
    )


def test_changed_key_estimates_are_within_five_percent(tables, changes):
    daily_keys = defaultdict(list)
    for entity, key, msg_time, *_ in changes:
        daily_keys[entity, msg_time.date()].append(key)

    actual = rows(tables.run("approx_changed_keys"))
    assert [row[:3] for row in actual] == sorted(
        (*group, len(keys)) for group, keys in daily_keys.items()
    )
    for entity, day, _, *estimates in actual:
        for estimate, window_days in zip(estimates, (1, 7), strict=True):
            dates = (day - timedelta(days=days_ago) for days_ago in range(window_days))
            exact = len(
                {key for date in dates for key in daily_keys.get((entity, date), ())}
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_lag_percentiles_are_observed_values_within_one_percent_rank_error(
    tables, changes
):
    hourly_lags = defaultdict(list)
    for entity, _, msg_time, op, commit_ms in changes:
        if op != "r" and commit_ms is not None:
            hour = msg_time.replace(minute=0, second=0, microsecond=0)
            hourly_lags[entity, hour].append(
                (msg_time - EPOCH) // timedelta(milliseconds=1) - commit_ms
            )

    actual = rows(tables.run("approx_capture_lag"))
    assert [row[:2] for row in actual] == sorted(hourly_lags)
    for entity, hour, count, *estimates, max_lag in actual:
        lags = hourly_lags[entity, hour]
        assert (count, max_lag, estimates) == (len(lags), max(lags), sorted(estimates))
        for percentile, estimate in zip((50, 95, 99), estimates, strict=True):
            assert estimate in lags
            assert (
                100 * sum(lag <= estimate for lag in lags) >= (percentile - 1) * count
            )
            assert 100 * sum(lag < estimate for lag in lags) <= (percentile + 1) * count


def test_reports_all_hot_keys_and_no_infrequent_keys(tables, changes):
    entity_totals = Counter(row[0] for row in changes)
    key_counts = Counter(row[:2] for row in changes)

    actual = rows(tables.run("approx_hot_keys"))
    hot_keys = {
        key
        for key, count in key_counts.items()
        if count >= 0.002 * entity_totals[key[0]]
    }
    assert hot_keys <= {row[:2] for row in actual}
    for entity, key, estimate, total in actual:
        assert total == entity_totals[entity]
        assert key_counts[entity, key] >= 0.001 * total
        assert abs(estimate - key_counts[entity, key]) <= 0.001 * total


def test_sampled_drift_is_within_margin_of_error(tables):
    differences = rows(tables.expected("reconcile_source_replica"), "entity", "status")
    drift_counts = Counter(
        entity for entity, status in differences if status != "extra"
    )

    actual = rows(tables.run("sampled_drift_estimate"))
    assert [row[0] for row in actual] == ["inventory", "products", "warehouses"]
    for entity, source_rows, sample_size, estimate in actual:
        assert source_rows == len(tables.sql(f"FROM source_{entity}"))
        assert sample_size == min(2000, source_rows)
        drift_rate = drift_counts[entity] / source_rows
        margin = (
            5 * math.sqrt(drift_rate * (1 - drift_rate) / sample_size) + 2 / sample_size
        )
        assert abs(estimate - drift_rate) <= (
            0 if sample_size == source_rows else margin
        )


def test_drift_sample_is_independent_of_row_order(large):
    dataset = Dataset(large.spark, large.folder)
    source_df = dataset.source(INVENTORY)
    replica_df = dataset.replica(INVENTORY)
    original_estimate, shuffled_estimate = (
        rows(estimate_drift(df, replica_df, INVENTORY, 500))
        for df in (source_df, source_df.repartition(5, "quantity"))
    )
    assert original_estimate == shuffled_estimate
