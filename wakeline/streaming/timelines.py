"""Streaming views that depend on the order of each inventory row's changes.

A late-arriving change may fall between two that were processed long ago. These views therefore
store all changes and, for each batch, recompute only the affected tail of each updated key's
timeline.

Each change is stored with a high-water mark (``reach``): the position of the next barrier, a change
that can isolate it from later ones. A late batch reads only the changes whose high-water mark is at
or beyond its own changes, regardless of the length of the history.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wakeline.catalog import INVENTORY
from wakeline.messages import (
    BROKER_ORDER,
    GENERATION_ORDER,
    IS_UPSERT,
    POSITION_COLUMNS,
)
from wakeline.operators.changes import read_changes
from wakeline.operators.ordered import (
    RunningAggregate,
    following,
    min_after,
    previous,
    scan,
)
from wakeline.operators.skew import lookup_join, skew_join
from wakeline.session import run_concurrently
from wakeline.sinks.store import Table, Transaction
from wakeline.spec import TableSpec
from wakeline.streaming.view import StreamingView, revise, versioned_table
from wakeline.workspace import materialize

_KEY = "inventory_id"
_MESSAGE_ID_COLUMNS = ("generation", *POSITION_COLUMNS)
_MESSAGE_ID_SCHEMA = "generation int, msg_partition int, msg_offset bigint"
_ROW_SCHEMA = "inventory_id bigint, product_id bigint, warehouse_id bigint"
_CHANGE_SCHEMA = (
    f"{_MESSAGE_ID_SCHEMA}, {_ROW_SCHEMA}, quantity int, op string, msg_time timestamp"
)
_CHANGE_COLUMNS = [column.split()[0] for column in _CHANGE_SCHEMA.split(", ")]
_SORT_KEY_SQL = f"struct({', '.join(GENERATION_ORDER)})"
_IS_OUT_OF_STOCK = f"({IS_UPSERT} AND quantity = 0)"

# A change is appended again each time it is recomputed; its stale entries are harmless.
_HIGH_WATER_MARKS = Table(
    "reaches",
    f"{_CHANGE_SCHEMA}, reach_generation int, reach_offset bigint, reach_micros bigint",
    sorted_by=("msg_partition", "reach_generation", "reach_offset"),
)
# Per-key state, sufficient to process in-order changes: the latest change, the first two changes
# not yet followed by a barrier, and the partitions to search when a change arrives late.
_HEADS = versioned_table(
    "heads",
    f"inventory_id bigint, last struct<{_CHANGE_SCHEMA}>, "
    f"exposed array<struct<{_CHANGE_SCHEMA}>>, partitions array<int>",
    (_KEY,),
    sorted_by=(_KEY,),
)


class _InventoryTimeline(StreamingView):
    """Base view that finds the timeline tails affected by a batch for subclasses to recompute.

    A key's tail starts at its *barrier*: the last stored change that precedes all of its incoming
    changes and satisfies ``_SHIELDS``. Without a barrier, the entire timeline is recomputed.
    """

    follows = (INVENTORY,)

    _RESULT: Table
    # SQL predicate for barriers: results before a barrier do not depend on changes after it.
    _SHIELDS: str
    # Whether a barrier's message time must also be no later than that of the incoming changes.
    _DEPENDS_ON_TIME: bool

    def __init__(
        self, spark: SparkSession, folder: str, *, follows: Sequence[TableSpec] = ()
    ) -> None:
        super().__init__(spark, folder, follows=follows)
        if any(spec.order != BROKER_ORDER for spec in self.follows):
            raise ValueError(
                "a timeline runs in the order of offsets, so its table must too"
            )

    @abstractmethod
    def _folds(self) -> dict[str, RunningAggregate]:
        """Return the running aggregates over neighbouring changes that :meth:`_derive` requires."""

    @abstractmethod
    def _derive(self, timeline_df: DataFrame) -> DataFrame:
        """Compute result rows from the timeline tails and their running aggregates."""

    def extract(self, logs: Mapping[TableSpec, DataFrame]) -> DataFrame:
        (spec,) = self.follows
        changes_df = read_changes(logs[spec], spec)
        generation = F.lit(self.generations.of(spec))
        return changes_df.withColumn("generation", generation).select(_CHANGE_COLUMNS)

    def update(self, tables: Transaction, batch: DataFrame) -> None:
        tails_df = batch.distinct()
        state_df = tables.scan(_HEADS)
        if tables.has(_HEADS):
            tails_df = materialize(tails_df)
            state_df = self._touched_heads(tables, tails_df)
            tails_df = (
                self._stored_tails(tables, state_df).unionByName(tails_df).distinct()
            )
        barrier_sql = (
            f"IF({self._SHIELDS}, struct(generation, msg_offset, msg_time), NULL)"
        )
        aggregates = {
            **self._folds(),
            "reach": following(barrier_sql),
            "follows_shield": previous(self._SHIELDS),
        }
        timeline_df = materialize(
            scan(tails_df, [_KEY], GENERATION_ORDER, **aggregates)
        )
        high_water_marks_df = timeline_df.selectExpr(
            *_CHANGE_COLUMNS,
            "coalesce(reach.generation, generation) AS reach_generation",
            "coalesce(reach.msg_offset, msg_offset) AS reach_offset",
            "unix_micros(reach.msg_time) AS reach_micros",
        )
        writes = [
            partial(revise, tables, self._RESULT, self._derive(timeline_df)),
            partial(revise, tables, _HEADS, self._new_heads(timeline_df, state_df)),
            partial(tables.merge, _HIGH_WATER_MARKS, high_water_marks_df),
        ]
        run_concurrently(self.spark, writes)

    def _touched_heads(self, tables: Transaction, batch: DataFrame) -> DataFrame:
        """Return each batch key's state with its ``lowest`` new sort key and ``earliest`` time."""
        bounds_df = batch.groupBy(_KEY).agg(
            F.expr(f"min({_SORT_KEY_SQL}) AS lowest"),
            F.expr("min(msg_time) AS earliest"),
        )
        bounds_df = materialize(bounds_df)
        return materialize(
            tables.read(_HEADS, among=bounds_df.select(_KEY)).join(bounds_df, _KEY)
        )

    def _stored_tails(self, tables: Transaction, state_df: DataFrame) -> DataFrame:
        """Return each tail's stored changes. Only keys with late changes require a history scan."""
        precedes_batch = (
            f"{_SORT_KEY_SQL} < lowest"
            + " AND msg_time <= earliest" * self._DEPENDS_ON_TIME
        )
        open_changes_df = state_df.selectExpr("inline(exposed)")
        late_df = state_df.select("last.*", "partitions", "lowest", "earliest").filter(
            f"NOT ({precedes_batch})"
        )
        bounds = (
            late_df.withColumn("number", F.explode("partitions"))
            .groupBy("number")
            .agg(F.min("lowest"), F.unix_micros(F.min("earliest")))
            .collect()
        )
        if not bounds:
            return open_changes_df

        history_df = tables.scan(_HIGH_WATER_MARKS).filter(
            " OR ".join(self._reaches(*b) for b in bounds)
        )
        matched_df = lookup_join(
            history_df.select(_CHANGE_COLUMNS),
            late_df.select(_KEY),
            [_KEY],
            "left_semi",
        )
        key_bounds_df = state_df.select(_KEY, "lowest", "earliest")
        candidates_df = materialize(
            lookup_join(
                matched_df.unionByName(open_changes_df), key_bounds_df, [_KEY], "inner"
            )
        )
        barrier = F.expr(
            f"max(IF({precedes_batch} AND {self._SHIELDS}, {_SORT_KEY_SQL}, NULL)) AS barrier"
        )
        with_barrier_df = skew_join(
            candidates_df, candidates_df.groupBy(_KEY).agg(barrier), [_KEY], "inner"
        )
        return with_barrier_df.filter(
            f"barrier IS NULL OR {_SORT_KEY_SQL} >= barrier"
        ).select(_CHANGE_COLUMNS)

    def _reaches(self, partition: int, min_position: Row, earliest_micros: int) -> str:
        """Build a predicate for changes a batch may affect, using literals for data skipping."""
        position_filter = (
            f"reach_generation > {min_position.generation} OR "
            f"reach_generation = {min_position.generation} AND reach_offset >= {min_position.msg_offset}"
        )
        time_filter = f" OR reach_micros > {earliest_micros}" * self._DEPENDS_ON_TIME
        return f"(msg_partition = {partition} AND ({position_filter}{time_filter}))"

    def _new_heads(self, timeline_df: DataFrame, state_df: DataFrame) -> DataFrame:
        change_sql = f"struct({', '.join(_CHANGE_COLUMNS)})"
        is_open_change = (
            f"reach IS NULL AND ({self._SHIELDS} OR follows_shield IS NOT false)"
        )
        known_partitions_df = state_df.selectExpr(_KEY, "partitions AS known")
        return (
            timeline_df.groupBy(_KEY)
            .agg(
                F.expr(f"max_by({change_sql}, {_SORT_KEY_SQL}) AS last"),
                F.expr(
                    f"collect_list({change_sql}) FILTER (WHERE {is_open_change}) AS exposed"
                ),
                F.expr("collect_set(msg_partition) AS partitions"),
            )
            .join(known_partitions_df, _KEY, "left")
            .withColumn(
                "partitions",
                F.expr("array_union(partitions, coalesce(known, array()))"),
            )
        )


class InventoryHistory(_InventoryTimeline):
    """SCD Type 2 history: every version of an inventory row with its validity interval.

    Message times are not monotonic, so a change takes effect at the minimum time across itself and
    the row's later changes. Intervals therefore never overlap, though they may be empty.
    """

    _RESULT = versioned_table(
        "inventory_history",
        f"{_MESSAGE_ID_SCHEMA}, {_ROW_SCHEMA}, quantity int, "
        "valid_from timestamp, valid_to timestamp, ended_by_delete boolean",
        _MESSAGE_ID_COLUMNS,
    )
    _SHIELDS = "true"
    _DEPENDS_ON_TIME = True

    def _folds(self) -> dict[str, RunningAggregate]:
        return {"valid_to": min_after("msg_time"), "next_op": following("op")}

    def _derive(self, timeline_df: DataFrame) -> DataFrame:
        return timeline_df.filter(IS_UPSERT).selectExpr(
            "*",
            "least(msg_time, valid_to) AS valid_from",
            "next_op <=> 'd' AS ended_by_delete",
        )

    def read(self) -> DataFrame:
        return self.store.snapshot().read(self._RESULT).drop("revision")


class Stockouts(_InventoryTimeline):
    """Out-of-stock intervals per inventory row, with the outcome of each."""

    # Late changes can split or merge intervals, so any out-of-stock row's start flag may change.
    _RESULT = versioned_table(
        "stockouts",
        f"{_MESSAGE_ID_SCHEMA}, {_ROW_SCHEMA}, "
        "started_at timestamp, ended_at timestamp, outcome string, starts_spell boolean",
        _MESSAGE_ID_COLUMNS,
        visible="starts_spell",
    )
    _SHIELDS = f"NOT {_IS_OUT_OF_STOCK}"
    _DEPENDS_ON_TIME = False

    def _folds(self) -> dict[str, RunningAggregate]:
        return {"relief": following(f"IF({_IS_OUT_OF_STOCK}, NULL, op)")}

    def _derive(self, timeline_df: DataFrame) -> DataFrame:
        return timeline_df.filter(_IS_OUT_OF_STOCK).selectExpr(
            "*",
            "msg_time AS started_at",
            "reach.msg_time AS ended_at",
            "decode(relief, NULL, 'open', 'd', 'deleted', 'restocked') AS outcome",
            "follows_shield IS NOT false AS starts_spell",
        )

    def read(self) -> DataFrame:
        return self.store.snapshot().read(self._RESULT).drop("starts_spell", "revision")
