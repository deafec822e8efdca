"""Skew-aware window aggregates over each key's preceding or following rows.

A plain window partitioned by key sorts all of a hot key's rows on one core. :func:`scan` splits hot
keys into consecutive slices, runs the window within each slice, and combines the result with a
one-row summary of the preceding or following slices. Other keys use a single slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.search import with_rank
from wakeline.operators.skew import find_hot_keys
from wakeline.workspace import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a key's strictly preceding or strictly following rows.

    ``combine`` merges the result within a slice with the result from the other slices. Nulls are
    ignored, and the result is null if there are no non-null values.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False

    def along(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        # A growing window frame takes linear time and a shrinking one quadratic, so look ahead
        # by reversing the sort order and aggregating the preceding rows.
        direction = F.desc if self.ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, value: Column, order: Sequence[str]) -> Column:
        """Return the partial aggregate of a whole slice, for use by the key's other slices."""
        if self.aggregate is not _last_non_null:
            return self.aggregate(value)
        boundary_agg = F.min_by if self.ahead else F.max_by
        return boundary_agg(value, F.when(value.isNotNull(), F.struct(*order)))


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _add(near: Column, far: Column) -> Column:
    return F.coalesce(near + far, near, far)


def previous(value: str) -> RunningAggregate:
    """Build an aggregate for the previous non-null value of a SQL expression."""
    return RunningAggregate(F.expr(value), _last_non_null, F.coalesce)


def following(value: str) -> RunningAggregate:
    """Build an aggregate for the next non-null value of a SQL expression."""
    return RunningAggregate(F.expr(value), _last_non_null, F.coalesce, ahead=True)


def max_before(value: str) -> RunningAggregate:
    return RunningAggregate(F.expr(value), F.max, F.greatest)


def min_after(value: str) -> RunningAggregate:
    return RunningAggregate(F.expr(value), F.min, F.least, ahead=True)


def sum_before(value: str) -> RunningAggregate:
    return RunningAggregate(F.expr(value), F.sum, _add)


def sum_after(value: str) -> RunningAggregate:
    return RunningAggregate(F.expr(value), F.sum, _add, ahead=True)


def scan(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate, partitioned by ``keys`` and sorted by ``order``.

    Rows are materialized once and shuffled once. The slice summaries of hot keys are broadcast;
    there is one per slice, so their number is bounded by ``MAX_SLICES``.
    """
    df = materialize(df)
    hot_keys = find_hot_keys(df, keys, order)
    if hot_keys.cuts is None:
        return df.withColumns(
            {name: agg.along(agg.value, keys, order) for name, agg in aggs.items()}
        )

    with_boundaries = df.join(F.broadcast(hot_keys.cuts), list(keys), "left")
    sliced = with_rank(
        with_boundaries,
        "_slice",
        f"struct({', '.join(order)})",
        "_cuts",
        hot_keys.most_cuts,
    )
    slice_keys = [*keys, "_slice"]
    has_value = reduce(or_, (agg.value.isNotNull() for agg in aggs.values()))
    # Every slice needs a row to receive the other slices' aggregates, even if it has no values.
    all_slices = hot_keys.cuts.selectExpr(
        *keys, "explode(sequence(0, array_size(_cuts))) AS _slice"
    )
    cross_slice_aggs = (
        sliced.filter(F.col("_cuts").isNotNull() & has_value)
        .select(
            *slice_keys, *order, *(agg.value.alias(name) for name, agg in aggs.items())
        )
        .unionByName(all_slices, allowMissingColumns=True)
        .groupBy(*slice_keys)
        .agg(
            *(agg.summary(F.col(name), order).alias(name) for name, agg in aggs.items())
        )
        .select(
            *slice_keys,
            *(
                agg.along(F.col(name), keys, ["_slice"]).alias(f"_far_{name}")
                for name, agg in aggs.items()
            ),
        )
    )
    return (
        sliced.drop("_cuts")
        .withColumns(
            {
                name: agg.along(agg.value, slice_keys, order)
                for name, agg in aggs.items()
            }
        )
        .join(F.broadcast(cross_slice_aggs), slice_keys, "left")
        .select(
            *df.columns,
            *(
                agg.combine(F.col(name), F.col(f"_far_{name}")).alias(name)
                for name, agg in aggs.items()
            ),
        )
    )
