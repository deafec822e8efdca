"""Tests for prefix sums against a sequential reference implementation."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts
from tests.support import create_df
from wakeline.llm.prefix_sums import with_prefix_sums


@pytest.mark.parametrize("within", [[], ["name"]])
def test_prefix_sums_span_range_partitions_with_skewed_and_null_keys(
    spread_out, within
):
    rng = Random(0)
    names = [None] * 4 + ["hot"] * 5 + list("abc")
    records = [(step, rng.choice(names), rng.randrange(9)) for step in range(500)]
    totals, expected = Counter(), Counter()
    for step, name, amount in records:
        group_key = name if within else "all"
        expected[step, totals[group_key]] += 1
        totals[group_key] += amount

    input_df = create_df(
        spread_out,
        "step int, name string, amount int",
        rng.sample(records, len(records)),
    )
    result_df = with_prefix_sums(
        input_df, {"before": F.col("amount")}, ["step"], within
    )
    assert result_df.columns == [*input_df.columns, "before"]
    assert collect_row_counts(result_df, "step", "before") == expected
