"""The replica interface used by replication, and its Parquet implementation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.messages import IS_UPSERT, ORDER_TYPES, POSITION_COLUMNS, SEED_GENERATION
from wakeline.operators.changes import latest, seed_versions, version_columns
from wakeline.operators.envelope import payload
from wakeline.session import run_concurrently
from wakeline.sinks.store import Store, Table
from wakeline.spec import Rule, TableSpec
from wakeline.workspace import materialize

BELOW_PURGE_FLOOR = "BELOW_PURGE_FLOOR"

_NEXT_OFFSETS = Table("next_offsets", "msg_partition int, next_offset bigint")
# One row per generation and partition, so the watermark table is always small enough to broadcast.
_FEED_PARTITION_COLUMNS = ["generation", "msg_partition"]
_PURGE_WATERMARKS = Table(
    "purge_floors",
    "generation int, msg_partition int, _floor bigint",
    tuple(_FEED_PARTITION_COLUMNS),
    partial(latest, keys=_FEED_PARTITION_COLUMNS, order=["_floor"]),
)


class Replica(ABC):
    """A target table where replayed, duplicate and late changes never overwrite newer rows."""

    # Rules for valid values that this replica cannot store. Matching messages are quarantined.
    limits: tuple[Rule, ...] = ()

    @abstractmethod
    def merge(self, versions: DataFrame) -> int:
        """Merge one row version per key, skipping stale ones. Return the number of retries."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows."""

    @abstractmethod
    def has_changes(self) -> bool:
        """Return whether any change has ever been merged."""

    def screen(self, labelled_df: DataFrame, generation: int) -> DataFrame:
        """Quarantine the labelled changes that cannot be safely applied to the stored state."""
        return labelled_df


def replica_table(spec: TableSpec) -> Table:
    """Build the table definition for a replica, which stores the latest version of each key.

    Deleted keys are kept as hidden tombstones so that a late, older change cannot reinsert them.
    """
    order_schema = ", ".join(f"{name} {ORDER_TYPES[name]}" for name in spec.order)
    return Table(
        name=spec.name,
        schema=f"{spec.schema}, is_deleted boolean, generation int, {order_schema}",
        keys=(spec.key,),
        combine=partial(latest, keys=[spec.key], order=version_columns(spec)),
        visible="NOT is_deleted",
    )


class ParquetReplica(Replica):
    """A Parquet-backed replica. Replayed, duplicate and late changes never overwrite newer rows.

    An existing directory can be reopened with a spec that adds columns. The new columns are null
    for previously stored rows.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        self.spec = spec
        self.store = Store(spark, folder)
        self._table = replica_table(spec)

    def seed(self, df: DataFrame) -> None:
        """Initialize from an existing table with one row per key. No-op if already initialized."""
        with self.store.transaction() as txn:
            if not txn.has(self._table):
                txn.replace(self._table, seed_versions(df, self.spec))

    def merge(self, versions: DataFrame) -> int:
        """Atomically merge one row version per key. Return 0, since nothing is retried."""
        with self.store.transaction() as txn:
            txn.merge(self._table, versions, one_per_key=True)
        return 0

    def has_changes(self) -> bool:
        snapshot = self.store.snapshot()
        changes_df = snapshot.scan(self._table).filter(
            F.col("generation") > SEED_GENERATION
        )
        return snapshot.has(_PURGE_WATERMARKS) or not changes_df.isEmpty()

    def purge(self, keep_offsets: int) -> None:
        """Compact the replica into one directory and drop old tombstones.

        Each partition gets a purge watermark ``keep_offsets`` below its end offset in this
        replica, and tombstones below the watermark are removed. See :meth:`screen` for how late
        changes below it are handled. Like offset ordering, this assumes that a key stays in one
        partition.
        """
        if not set(POSITION_COLUMNS) <= set(self.spec.order):
            raise ValueError(
                f"the order of {self.spec.name} stores no positions to purge by"
            )
        watermark = (F.max("msg_offset") - (keep_offsets - 1)).alias("_floor")
        with self.store.transaction() as txn:
            with_offsets_df = txn.scan(self._table).filter("msg_offset IS NOT NULL")
            txn.merge(
                _PURGE_WATERMARKS,
                with_offsets_df.groupBy(_FEED_PARTITION_COLUMNS).agg(watermark),
            )
            state_df = txn.state(self._table).join(
                F.broadcast(txn.read(_PURGE_WATERMARKS)),
                _FEED_PARTITION_COLUMNS,
                "left",
            )
            txn.replace(
                self._table, state_df.filter("NOT is_deleted OR msg_offset >= _floor")
            )

    def screen(self, labelled_df: DataFrame, generation: int) -> DataFrame:
        """Quarantine upserts that could reinsert a row whose tombstone was purged.

        An upsert is quarantined if its key is not stored and it is either below its partition's
        purge watermark or from a generation before a purged one. Its payload is rebuilt from its
        column values.
        """
        snapshot = self.store.snapshot()
        key = self.spec.key
        if not snapshot.has(_PURGE_WATERMARKS):
            return labelled_df
        predicates = [
            (
                f"(msg_partition = {partition} AND msg_offset < {watermark})"
                if purged_generation == generation
                else "true"
            )
            for purged_generation, partition, watermark in snapshot.read(
                _PURGE_WATERMARKS
            ).collect()
            if purged_generation >= generation
        ]
        is_late_upsert = F.expr(
            f"is_change AND {IS_UPSERT} AND ({' OR '.join(['false', *predicates])})"
        )
        late_df = labelled_df.filter(is_late_upsert)
        stored_keys = materialize(
            snapshot.state(self._table, among=late_df.select(key)).select(key)
        )
        quarantine_columns = {
            "is_change": F.lit(False),
            "quarantine_type": F.lit(BELOW_PURGE_FLOOR),
            "raw_value": payload(self.spec, F.lit(None), F.struct(*self.spec.columns)),
        }
        return (
            labelled_df.filter(~is_late_upsert)
            .unionByName(late_df.join(stored_keys, key, "left_semi"))
            .unionByName(
                late_df.join(stored_keys, key, "left_anti").withColumns(
                    quarantine_columns
                )
            )
        )

    def rebuild(self, versions: DataFrame, next_offsets: DataFrame) -> None:
        """Overwrite the replica with one version per key and record the stream's resume offsets."""
        dfs_by_table = {self._table: versions, _NEXT_OFFSETS: next_offsets}
        with self.store.transaction() as txn:
            writes = [
                partial(txn.replace, table, df) for table, df in dfs_by_table.items()
            ]
            run_concurrently(self.store.spark, writes)

    def next_offsets(self) -> dict[int, int]:
        """Return the first offset not covered by the last rebuild, for each broker partition."""
        return dict(self.store.snapshot().read(_NEXT_OFFSETS).collect())

    def read(self, *extra_columns: str) -> DataFrame:
        """Return the current rows, with any extra version columns such as ``msg_offset``."""
        return (
            self.store.snapshot()
            .read(self._table)
            .selectExpr(*self.spec.columns, *extra_columns)
        )

    def delete_markers(self) -> DataFrame:
        """Return the keys and ordering columns of the retained tombstones."""
        state_df = self.store.snapshot().state(self._table)
        return state_df.filter("is_deleted").select(self.spec.key, *self.spec.order)
