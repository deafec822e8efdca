"""Tests that skew-aware operators return the same results as standard windows and joins."""

from __future__ import annotations

from bisect import bisect_right
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, rows
from wakeline.operators import ordered
from wakeline.operators.search import with_rank
from wakeline.operators.skew import find_hot_keys, skew_join
from wakeline.session import configured

SCHEMA = "key bigint, step bigint, value bigint"


@pytest.fixture(scope="module")
def skewed():
    """Return data in which key 0 has half the rows and a run of nulls longer than one slice."""
    rng = Random(0)
    return sorted(
        (
            rng.choice([0, rng.randrange(300)]),
            step,
            None if 1000 < step < 2000 else rng.choice([None, rng.randrange(-99, 99)]),
        )
        for step in range(3000)
    )


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    with configured(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = [row[0] for row in rows(df.select(F.spark_partition_id(), "*"))]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_scan_matches_sequential_per_key_computation(any_scale, skewed):
    expected = []
    for _, group in groupby(skewed, itemgetter(0)):
        key_rows = list(group)
        for index, row in enumerate(key_rows):
            before = [value for *_, value in key_rows[:index] if value is not None]
            after = [value for *_, value in key_rows[index + 1 :] if value is not None]
            preceding_aggs = (
                (before[-1], max(before), sum(before)) if before else (None,) * 3
            )
            following_aggs = (
                (after[0], min(after), sum(after)) if after else (None,) * 3
            )
            expected.append((*row, *preceding_aggs, *following_aggs))

    names = (
        "previous",
        "max_before",
        "sum_before",
        "following",
        "min_after",
        "sum_after",
    )
    aggregations = {name: getattr(ordered, name)("value") for name in names}
    scanned_df = ordered.scan(
        create_df(any_scale, SCHEMA, skewed), ["key"], ["step"], **aggregations
    )
    assert rows(scanned_df) == expected


def test_hot_key_is_distributed_across_partitions(large_scale, skewed):
    df = create_df(large_scale, SCHEMA, skewed)
    scanned_df = ordered.scan(df, ["key"], ["step"], prior=ordered.previous("value"))
    joined_df = skew_join(df, large_scale.range(300).toDF("key"), ["key"], "inner")
    assert get_max_partition_share(scanned_df) < 0.25
    assert get_max_partition_share(joined_df) < 0.25


def test_duplicate_rows_are_distributed_across_partitions(large_scale):
    duplicates_df = large_scale.range(0, 6400, 1, 64).selectExpr("0L AS key")
    joined_df = skew_join(
        duplicates_df, large_scale.range(9).toDF("key"), ["key"], "left"
    )
    assert get_max_partition_share(joined_df) < 0.3


def test_only_hot_keys_are_split(large_scale, skewed):
    hot_keys = find_hot_keys(create_df(large_scale, SCHEMA, skewed), ["key"], ["step"])
    assert rows(hot_keys.cuts, "key") == [(0,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(large_scale, skewed, how):
    left_df = create_df(large_scale, SCHEMA, [*skewed, (None, 0, 0)])
    right_df = create_df(
        large_scale, "key bigint, tag int", [(0, 1), (0, 2), (7, 3), (None, 4)]
    )
    assert rows(skew_join(left_df, right_df, ["key"], how)) == rows(
        left_df.join(right_df, "key", how)
    )


def test_with_rank_matches_bisect_right(spark):
    sorted_values = [1, 3, 3, 3, 8, 9, 12]
    array_expr = f"array({', '.join(map(str, sorted_values))})"
    ranked_df = with_rank(spark.range(14), "rank", "id", array_expr, len(sorted_values))
    assert rows(ranked_df) == [
        (value, bisect_right(sorted_values, value)) for value in range(14)
    ]
