"""Tests that evaluate the models on held-out data against simple baselines."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean, median

import pytest

from tests.support import START_TIME, create_df, log, make_message, rows
from wakeline import INVENTORY, TABLES
from wakeline.models.categories import CategoryModel
from wakeline.models.demand import forecast_issues
from wakeline.models.volume import score_hourly_volume

TRAINING_DAYS = [date(2025, 3, day) for day in range(3, 24)]
HELD_OUT_DAYS = [date(2025, 3, day) for day in range(24, 31)]
FLOWS_SCHEMA = "warehouse_id bigint, stock_date date, issued bigint"


@pytest.fixture(scope="module", params=["awkward", "large"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_forecast_covers_every_issuing_warehouse_with_actuals_and_baseline(tables):
    daily_rows = rows(
        tables.expected("daily_warehouse_stock"), "warehouse_id", "stock_date", "issued"
    )
    issued = Counter(
        {(warehouse, day): units for warehouse, day, units in daily_rows if units}
    )
    warehouses = sorted(
        {warehouse for warehouse, day in issued if day in TRAINING_DAYS}
    )

    results = rows(tables.run("forecast_warehouse_issues"))
    assert [row[:2] for row in results] == [
        (warehouse, day) for warehouse in warehouses for day in HELD_OUT_DAYS
    ]
    for warehouse, day, actual, baseline, forecast in results:
        same_weekday = [
            issued[warehouse, day - timedelta(weeks=weeks)] for weeks in (1, 2, 3)
        ]
        assert (actual, baseline) == (
            issued[warehouse, day],
            pytest.approx(mean(same_weekday)),
        )
        assert 0 <= forecast < math.inf


def test_forecast_outperforms_weekday_mean_baseline(large):
    results = rows(
        large.run("forecast_warehouse_issues"), "actual", "baseline", "forecast"
    )
    error = sum(abs(forecast - actual) for actual, _, forecast in results)
    assert error < sum(abs(baseline - actual) for actual, baseline, _ in results)


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    training = [(1, day, 0 if day.weekday() == 6 else 10) for day in TRAINING_DAYS]
    held_out = [(warehouse, day, 9999) for warehouse in (1, 2) for day in HELD_OUT_DAYS]
    flows_df = create_df(spark, FLOWS_SCHEMA, training + held_out)
    forecast_df = forecast_issues(flows_df, TRAINING_DAYS[0], HELD_OUT_DAYS[0], 7)
    assert [row[-1] for row in rows(forecast_df)] == [10] * 6 + [0]


def test_forecast_extrapolates_trend_without_affecting_flat_demand_warehouse(spark):
    def compute_trending_demand(day):
        week = (day - TRAINING_DAYS[0]).days // 7
        return round((40_000 if day.weekday() >= 5 else 100_000) * 1.1**week)

    training = [
        row
        for day in TRAINING_DAYS
        for row in ((1, day, compute_trending_demand(day)), (2, day, 50))
    ]
    forecast_df = forecast_issues(
        create_df(spark, FLOWS_SCHEMA, training), TRAINING_DAYS[0], HELD_OUT_DAYS[0], 7
    )
    expected = [*map(compute_trending_demand, HELD_OUT_DAYS), *[50] * 7]
    assert [row[-1] for row in rows(forecast_df)] == pytest.approx(expected, rel=0.01)


def test_volume_model_fits_training_hours_and_outperforms_median_baseline(tables):
    messages = rows(tables.expected("messages"), "entity", "msg_time")
    counts = Counter(
        (entity, ts.replace(minute=0, second=0, microsecond=0))
        for entity, ts in messages
    )
    results = tables.run("detect_volume_anomalies").to_pylist()
    for hour in results:
        assert hour["messages"] == counts[hour["entity"], hour["hour_start"]]
        assert (
            0
            <= hour["lower_bound"]
            <= hour["expected"]
            <= hour["upper_bound"]
            < math.inf
        )
        is_within_bounds = (
            hour["lower_bound"] <= hour["messages"] <= hour["upper_bound"]
        )
        assert hour["is_anomaly"] is not is_within_bounds

    for spec in TABLES:
        hours = [hour for hour in results if hour["entity"] == spec.name]
        training = [hour for hour in hours if hour["is_training"]]
        held_out = [hour for hour in hours if not hour["is_training"]]
        assert (len(training), len(held_out)) == (20 * 24, 7 * 24)
        assert mean(hour["is_anomaly"] for hour in training) <= 0.1
        median_volume = median(hour["messages"] for hour in training)
        if median_volume >= 100:
            error = sum(abs(hour["messages"] - hour["expected"]) for hour in held_out)
            assert error < sum(
                abs(hour["messages"] - median_volume) for hour in held_out
            )


def test_only_volume_drop_and_spike_are_flagged_as_anomalies(spark):
    volumes = dict.fromkeys(range(9 * 24), 30) | {200: 0, 205: 120}
    timestamps = [
        START_TIME + timedelta(hours=hour)
        for hour, n in volumes.items()
        for _ in range(n)
    ]
    messages_df = log(
        spark,
        *(make_message(offset, None, at=ts) for offset, ts in enumerate(timestamps)),
    )
    scored_df = score_hourly_volume(
        {INVENTORY: messages_df}, *(START_TIME + timedelta(days=n) for n in (0, 8, 9))
    )
    assert rows(scored_df.filter("is_anomaly"), "messages") == [(0,), (120,)]
    assert rows(scored_df.select("expected").distinct()) == [(30,)]


def test_category_accuracy_is_comparable_to_word_voting_baseline(large):
    select_list = "product_id, name, nullif(lower(trim(category)), '')"
    products = rows(
        large.sql(f"SELECT {select_list} FROM replica_products WHERE name IS NOT NULL")
    )
    label_counts_by_word = defaultdict(Counter)
    to_predict = {}
    for key, name, label in products:
        words = set(name.lower().split(" "))
        if label is None or key % 5 == 0:
            to_predict[key, label] = words
        else:
            for word in words:
                label_counts_by_word[word][label] += 1

    def predict_baseline(words):
        votes = Counter()
        for labels in (label_counts_by_word[word] for word in words):
            votes.update(
                {label: count / labels.total() for label, count in labels.items()}
            )
        return min(votes, key=lambda label: (-votes[label], label), default=None)

    results = rows(large.run("infer_missing_categories"))
    assert [row[:2] for row in results] == list(to_predict)
    assert {row[2] for row in results} <= {
        label for labels in label_counts_by_word.values() for label in labels
    }
    accuracy = mean(label == predicted for _, label, predicted in results if label)
    assert (
        accuracy
        >= mean(
            key[1] == predict_baseline(words)
            for key, words in to_predict.items()
            if key[1]
        )
        - 0.01
    )


def test_category_model_ignores_case_and_falls_back_to_majority_class(spark):
    examples = [
        ("big rake", "garden"),
        ("big hose", "garden"),
        ("Größe drill", "tools"),
    ]
    model = CategoryModel.fit(create_df(spark, "name string, label string", examples))
    names_df = create_df(
        spark, "id int, name string", enumerate(["GRÖSSE", " RAKE ", "工具", ""])
    )
    predicted = [row[-1] for row in rows(model.predict(names_df, "id"))]
    assert predicted == ["tools", "garden", "garden", "garden"]
