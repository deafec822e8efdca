"""Change log statistics from mergeable sketches, whose size is independent of data volume."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.instants import to_utc_date, truncate_to_utc_hour
from wakeline.messages import POSITION_COLUMNS
from wakeline.operators.positions import count_messages
from wakeline.workspace import materialize

# 2**16 HyperLogLog registers have a relative standard error of 0.4%.
_HLL_BITS = 16
# The percentile rank error is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2_000
# The maximum number of counters that Spark's frequent-items sketch supports.
_MAX_COUNTERS = 1_000_000


def estimate_changed_keys(headers: DataFrame) -> DataFrame:
    """Count changes per table and UTC day, and estimate the keys changed that day and week.

    The trailing week's estimate merges seven daily sketches, so changes are parsed only once.
    """
    day = to_utc_date("msg_time").alias("day")
    changes = materialize(headers.select("entity", *POSITION_COLUMNS, "id", day))
    # Sketches and bitmasks both ignore duplicate deliveries, so no change rows are shuffled.
    sketches = changes.groupBy("entity", "day").agg(
        F.hll_sketch_agg("id", _HLL_BITS).alias("keys")
    )
    daily_stats = sketches.join(
        count_messages(changes, ["entity", "day"], "changes"), ["entity", "day"]
    )
    return (
        daily_stats.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy("entity", F.expr("date_add(day, age) AS msg_date"))
        .agg(
            F.expr("max(IF(age = 0, changes, NULL)) AS changes"),
            F.expr("max(IF(age = 0, hll_sketch_estimate(keys), NULL)) AS day_keys"),
            F.expr("hll_sketch_estimate(hll_union_agg(keys)) AS week_keys"),
        )
        .filter("changes IS NOT NULL")
    )


def estimate_capture_lag(
    headers: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate hourly percentiles of commit-to-publish lag, in milliseconds."""
    lags = headers.filter("op != 'r' AND commit_ms IS NOT NULL").select(
        "entity",
        *POSITION_COLUMNS,
        truncate_to_utc_hour("msg_time").alias("hour_start"),
        F.expr("try_subtract(unix_millis(msg_time), commit_ms) AS lag"),
    )
    estimates = F.percentile_approx(
        "lag", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        lags.distinct()
        .groupBy("entity", "hour_start")
        .agg(
            F.expr("count(*) AS changes"),
            estimates.alias("lags"),
            F.expr("max(lag) AS max_ms"),
        )
        .selectExpr(
            "entity",
            "hour_start",
            "changes",
            *(f"lags[{index}] AS p{p:d}_ms" for index, p in enumerate(percentiles)),
            "max_ms",
        )
    )


def find_frequent_keys(headers: DataFrame, min_share: float) -> DataFrame:
    """Find keys with at least ``min_share`` of their table's changes, via a frequent-items sketch.

    The count error is below an eighth of ``min_share``. A threshold of ``0.75 * min_share``
    therefore includes every such key and excludes all keys below ``0.5 * min_share``.
    """
    # A sketch with m counters has an error of at most 3.5 / m of the total.
    num_counters = math.ceil(8 * 3.5 / min_share) if 0 < min_share <= 1 else 0
    if not 0 < num_counters <= _MAX_COUNTERS:
        raise ValueError(f"keys with a share of {min_share} cannot be tracked")
    top_k_sql = f"approx_top_k(id, {math.ceil(2 / min_share)}, {num_counters})"
    return (
        headers.select("entity", *POSITION_COLUMNS, "id")
        .distinct()
        .groupBy("entity")
        .agg(F.expr(f"{top_k_sql} AS candidates"), F.expr("count(*) AS total"))
        .selectExpr("entity", "inline(candidates) AS (id, changes)", "total")
        .filter(F.col("changes") >= 0.75 * min_share * F.col("total"))
    )
