"""Detect hot keys that are too large for one task and distribute them across tasks.

Sampling only determines *where* a hot key is split. Every row is still processed, and results do
not depend on the sample.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import MAX_BROADCAST_ROWS, MIN_HOT_KEY_ROWS
from wakeline.workspace import materialize, row_count

MAX_SLICES = 65_536
# A key at the hot-key threshold gets this many slices, so that slices spread evenly over tasks.
_SLICES_PER_HOT_KEY = 8
_SAMPLES_PER_SLICE = 8
_FILTER_CELLS = 1 << 21


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table.

    ``cuts`` has one row per hot key with ``_cuts``, its slice boundaries in ascending order, or is
    None when no key is hot. The total number of boundaries is capped at about ``MAX_SLICES``
    regardless of table size, so they are safe to broadcast.
    """

    keys: list[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Perform an inner, left, semi or anti join, salting the hot keys of the left side.

        A hot key's left rows are distributed across its slices, and only that key's right rows are
        replicated to each slice.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would expose the repeated rows of its right side"
            )
        if self.cuts is None:
            return left.join(right, self.keys, how)
        salt_counts = F.broadcast(
            self.cuts.selectExpr(*self.keys, "array_size(_cuts) + 1 AS _salts")
        )
        # Unlike a random salt, a hash is stable across task retries. Including the partition id
        # spreads even identical rows.
        hashable_cols = [
            name for name, dtype in left.dtypes if not re.search("map<|variant", dtype)
        ]
        hash_sql = f"xxhash64(spark_partition_id(), {', '.join(hashable_cols)})"
        salted = left.join(salt_counts, self.keys, "left").selectExpr(
            "* EXCEPT (_salts)", f"pmod({hash_sql}, coalesce(_salts, 1)) AS _salt"
        )
        replicated = right.join(salt_counts, self.keys, "left").selectExpr(
            "* EXCEPT (_salts)",
            "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt",
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    count: int | None = None,
) -> HotKeys:
    """Find keys with over half a task's share of rows, and split them at quantiles of ``order``.

    ``df`` should be materialized, since it is scanned to sample its key columns and, unless
    ``count`` is given, to count its rows.
    """
    spark = df.sparkSession
    count = row_count(df) if count is None else count
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    max_hot_keys = min(2 * num_tasks, MAX_SLICES // _SLICES_PER_HOT_KEY)
    row_threshold = max(MIN_HOT_KEY_ROWS.get(spark), count // max_hot_keys + 1)
    if count < row_threshold:
        return HotKeys(list(keys))

    # The total sample size is at most about _SAMPLES_PER_SLICE * MAX_SLICES rows.
    sample_threshold = min(row_threshold, _SLICES_PER_HOT_KEY * _SAMPLES_PER_SLICE)
    stride = math.ceil(sample_threshold / _SLICES_PER_HOT_KEY)
    boundaries = (
        df.sample(sample_threshold / row_threshold, seed=0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*(order or keys)))).alias("_sample"))
        .filter(f"array_size(_sample) >= {sample_threshold}")
        .selectExpr(
            *keys, f"filter(_sample, (row, i) -> i > 0 AND i % {stride} = 0) AS _cuts"
        )
    )
    # Materialize so that every use sees the same boundaries, even after a task retry.
    split_points = materialize(boundaries)
    if row_count(split_points) == 0:
        return HotKeys(list(keys))
    return HotKeys(
        list(keys),
        split_points,
        split_points.agg(F.max(F.array_size("_cuts"))).first()[0],
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a materialized left side that may have hot keys; see :meth:`HotKeys.join`."""
    return find_hot_keys(left, keys).join(left, right, how)


def lookup_join(
    left: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, otherwise a :func:`skew_join`.

    ``lookup`` must have narrow rows, and should be materialized since it is counted first.
    """
    if row_count(lookup) <= MAX_BROADCAST_ROWS.get(lookup.sparkSession):
        return left.join(F.broadcast(lookup), list(keys), how)
    return skew_join(left, lookup, keys, how)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys`` on all its columns, shuffling few non-matching rows.

    ``keys`` must be narrow, and should be materialized since it is counted first.
    """
    if row_count(keys) <= MAX_BROADCAST_ROWS.get(keys.sparkSession):
        return df.join(F.broadcast(keys), keys.columns, "left_semi")
    return split_by_bloom_filter(df, keys)[0].join(
        keys.distinct(), keys.columns, "left_semi"
    )


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that :func:`semi_join` excludes, shuffling as few as possible.

    ``keys`` must be narrow and should be materialized. Its frequent keys are treated as hot.
    """
    count = row_count(keys)
    if count <= MAX_BROADCAST_ROWS.get(keys.sparkSession):
        return df.join(F.broadcast(keys), keys.columns, "left_anti")
    hot_keys = find_hot_keys(keys, keys.columns, count=count)
    # With more keys than bits, the Bloom filter rules out too few rows to justify a second scan.
    if count > 64 * _FILTER_CELLS:
        return hot_keys.join(df, keys.distinct(), "left_anti")
    candidates, unmatched = split_by_bloom_filter(df, keys)
    return unmatched.unionByName(
        hot_keys.join(candidates, keys.distinct(), "left_anti")
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible ``keys`` matches and definite non-matches.

    Every key sets one bit in a table of at most ``_FILTER_CELLS`` rows, which is broadcast.
    """
    dtypes = dict(df.dtypes)
    hash_sql = f"xxhash64({', '.join(f'CAST({name} AS {dtypes[name]})' for name in keys.columns)})"
    cell = F.expr(f"shiftright({hash_sql}, 6) & {_FILTER_CELLS - 1} AS _cell")
    bit_sql = f"shiftleft(1L, int({hash_sql} & 63))"
    bloom_filter = keys.groupBy(cell).agg(F.expr(f"bit_or({bit_sql}) AS _bits"))
    joined = df.select("*", cell).join(F.broadcast(bloom_filter), "_cell", "left")
    is_set = F.expr(f"(coalesce(_bits, 0) & {bit_sql}) != 0")
    return joined.filter(is_set).select(df.columns), joined.filter(~is_set).select(
        df.columns
    )
