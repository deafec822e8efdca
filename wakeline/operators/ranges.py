"""Literal range filters that let scans of sorted Parquet files skip pages."""

from __future__ import annotations

import heapq
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.session import MAX_BROADCAST_ROWS
from wakeline.workspace import row_count

# Kept small because every row that is read is checked against all ranges.
_MAX_RANGES = 32


def build_key_range_filter(keys: DataFrame) -> Column:
    """Build a range filter that covers all non-null ``keys`` and excludes their widest gaps.

    ``keys`` must have one integer column, and should be materialized since it is counted first.
    If there are too many keys to broadcast, the filter matches all rows.
    """
    if row_count(keys) > MAX_BROADCAST_ROWS.get(keys.sparkSession):
        return F.lit(True)
    (key,) = keys.columns
    values = keys.agg(F.sort_array(F.collect_set(key))).first()[0]
    gaps = heapq.nlargest(
        _MAX_RANGES - 1, pairwise(values), key=lambda gap: gap[1] - gap[0]
    )
    bounds = chain(values[:1], *sorted(gaps), values[-1:])
    predicates = (
        f"{key} BETWEEN {low:d}L AND {high:d}L" for low, high in batched(bounds, 2)
    )
    return F.expr(" OR ".join(["false", *predicates]))
