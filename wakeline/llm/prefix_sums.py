"""Distributed prefix sums (running totals) over a sorted table of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.workspace import materialize


def with_prefix_sums(
    df: DataFrame,
    sums: Mapping[str, Column],
    order: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in ``sums``, grouped by ``within``.

    Rows are range-partitioned on the sort order, so a large group is spread over many tasks. Each
    partition is summed independently and then offset by its group's total in preceding partitions.
    The relative order of rows that tie in ``order`` is unspecified.
    """
    # Range boundaries are sampled. Materialize so that both passes see the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*within, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumn("_run", F.struct("_range", *within))

    preceding_ranges = (
        Window.partitionBy(F.struct(*(F.col("_run")[key] for key in within)))
        .orderBy("_run._range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so at most one row per partition.
    offsets = (
        partitioned.groupBy("_run")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            "_run",
            F.count("*").over(preceding_ranges).alias("_earlier"),
            F.struct(
                *(F.sum(name).over(preceding_ranges).alias(name) for name in sums)
            ).alias("_in"),
        )
        .filter("_earlier > 0")
    )
    preceding_rows = (
        Window.partitionBy("_run")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        name: F.zeroifnull(F.sum(value).over(preceding_rows))
        + F.zeroifnull(F.col("_in")[name])
        for name, value in sums.items()
    }
    joined = partitioned.join(F.broadcast(offsets), "_run", "left")
    return joined.withColumns(totals).drop("_range", "_run", "_earlier", "_in")
