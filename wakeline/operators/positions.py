"""Represent sets of log positions as bitmasks.

Offsets are mostly dense, so 64 of them fit into one integer. Masks are combined with a bitwise
OR, which ignores duplicate deliveries and shrinks the data before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.messages import POSITION_COLUMNS
from wakeline.operators.skew import split_by_bloom_filter

# The block of 64 offsets that contains a message, and the message's bit in that block's mask.
OFFSET_BLOCK_SQL = "shiftright(msg_offset, 6)"
_OFFSET_BIT_SQL = "shiftleft(1L, CAST(msg_offset & 63 AS int))"


def build_offset_bitmasks(
    df: DataFrame, group_cols: Sequence[str | Column], *aggs: Column
) -> DataFrame:
    """Return one row per group, ``msg_partition`` and ``block``, with a ``mask`` of its offsets."""
    return df.groupBy(
        *group_cols, "msg_partition", F.expr(f"{OFFSET_BLOCK_SQL} AS block")
    ).agg(F.expr(f"bit_or({_OFFSET_BIT_SQL}) AS mask"), *aggs)


def bitmask_count() -> Column:
    """Aggregate :func:`build_offset_bitmasks` output into an exact distinct message count."""
    return F.expr("coalesce(sum(bit_count(mask)), 0)")


def count_messages(
    df: DataFrame, group_cols: Sequence[str], output_col: str = "messages"
) -> DataFrame:
    """Count distinct messages per group. ``group_cols`` must distinguish different logs."""
    return (
        build_offset_bitmasks(df, group_cols)
        .groupBy(*group_cols)
        .agg(bitmask_count().alias(output_col))
    )


def build_partition_range_filter(df: DataFrame, column: str) -> Column:
    """Build a filter for the min-max range of ``column`` in each ``entity`` and partition.

    The bounds are literals, one pair per partition, so a Parquet scan can use them to skip data.
    """
    bounds = (
        df.groupBy("entity", "msg_partition")
        .agg(F.min(column), F.max(column))
        .collect()
    )
    predicates = (
        f"(entity = '{entity}' AND msg_partition = {partition} AND {column} BETWEEN {low} AND {high})"
        for entity, partition, low, high in bounds
    )
    return F.expr(" OR ".join(["false", *predicates]))


def deduplicate_messages(log: DataFrame) -> DataFrame:
    """Deduplicate a materialized log, shuffling only the payloads of possible duplicates."""
    duplicate_positions = (
        log.groupBy(*POSITION_COLUMNS).count().filter("count > 1").drop("count")
    )
    possible_duplicates, unique_messages = split_by_bloom_filter(
        log, duplicate_positions
    )
    return unique_messages.unionByName(possible_duplicates.distinct())
