"""Streaming views of the current inventory state."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.catalog import INVENTORY, PARENT_TABLES, PRODUCTS, TABLES, WAREHOUSES
from wakeline.messages import BROKER_ORDER, IS_DELETE, IS_UPSERT, ORDER_TYPES
from wakeline.operators.changes import (
    to_row_versions,
    union_by_entity,
    latest,
    read_changes,
    seed_versions,
    union_all,
    version_columns,
)
from wakeline.operators.skew import find_hot_keys, semi_join
from wakeline.session import run_concurrently
from wakeline.sinks.replica import replica_table
from wakeline.sinks.store import Table, Transaction
from wakeline.spec import TableSpec
from wakeline.streaming.view import (
    StreamingView,
    make_combiner,
    revise,
    versioned_table,
)
from wakeline.workspace import materialize


class SoftDeleteReplica(StreamingView):
    """A replica that soft-deletes rows, retaining the values from their latest upsert."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        super().__init__(spark, folder)
        self.spec = spec
        self.follows = (spec,)
        # Both structs start with the ordering columns, so max() selects the latest.
        order_ddl = ", ".join(
            ["generation: int", *(f"{c}: {ORDER_TYPES[c]}" for c in spec.order)]
        )
        row_ddl = ", ".join(f"{field.name}: {field.type}" for field in spec.fields)
        self._table = Table(
            spec.name,
            f"{spec.key} {spec.fields[0].type}, "
            f"last_change struct<{order_ddl}, is_deleted: boolean, msg_time: timestamp>, "
            f"last_upsert struct<{order_ddl}, {row_ddl}>",
            (spec.key,),
            make_combiner("max", [spec.key], ["last_change", "last_upsert"]),
        )

    def extract(self, logs: Mapping[TableSpec, DataFrame]) -> DataFrame:
        order_sql = ", ".join(
            [f"{self.generations.of(self.spec):d} AS generation", *self.spec.order]
        )
        row_sql = ", ".join(self.spec.columns)
        return read_changes(logs[self.spec], self.spec).selectExpr(
            self.spec.key,
            f"struct({order_sql}, {IS_DELETE} AS is_deleted, msg_time) AS last_change",
            f"IF({IS_UPSERT}, struct({order_sql}, {row_sql}), NULL) AS last_upsert",
        )

    def update(self, tables: Transaction, batch: DataFrame) -> None:
        tables.merge(self._table, batch)

    def read(self) -> DataFrame:
        state_df = self.store.snapshot().read(self._table)
        return state_df.selectExpr(
            self.spec.key,
            *(f"last_upsert.{name}" for name in self.spec.value_columns),
            "last_change.is_deleted",
            "IF(last_change.is_deleted, last_change.msg_time, NULL) AS deleted_at",
            *(f"last_change.{name}" for name in reversed(self.spec.order)),
        )


class _ReplicatingView(StreamingView):
    """Base view that replicates each table's built-in columns, versioned by its own ordering."""

    @cached_property
    def _stored(self) -> dict[TableSpec, TableSpec]:
        """Map each built-in table to its storage spec, with broker position as the tiebreaker."""
        return {
            base_spec: replace(
                base_spec, order=tuple(dict.fromkeys(spec.order + BROKER_ORDER))
            )
            for base_spec, spec in zip(type(self).follows, self.follows, strict=True)
        }

    def _replica(self, base_spec: TableSpec) -> Table:
        return replace(
            replica_table(self._stored[base_spec]), sorted_by=(base_spec.key,)
        )

    def _versions(
        self, logs: Mapping[TableSpec, DataFrame]
    ) -> dict[TableSpec, DataFrame]:
        """Return the row versions from each built-in table's change log."""
        return {
            base_spec: to_row_versions(
                read_changes(logs[spec], spec), storage_spec, self.generations.of(spec)
            )
            for spec, (base_spec, storage_spec) in zip(
                self.follows, self._stored.items(), strict=True
            )
        }


class StockTotals(_ReplicatingView):
    """Stock totals per product. Each batch adds new row values and retracts the previous ones."""

    follows = (INVENTORY,)

    _TOTALS = Table(
        "stock_totals",
        "product_id bigint, stock_rows bigint, units bigint, empty_rows bigint",
        ("product_id",),
        make_combiner("sum", ["product_id"], ["stock_rows", "units", "empty_rows"]),
        visible="stock_rows > 0",
    )

    def seed(self, inventory_df: DataFrame) -> None:
        """Initialize from an existing inventory table. No-op if already initialized."""
        with self.store.transaction() as tables:
            if not tables.has(self._TOTALS):
                versions_df = seed_versions(inventory_df, self._stored[INVENTORY])
                self._merge(tables, versions_df, self._contributions(versions_df, +1))

    def extract(self, logs: Mapping[TableSpec, DataFrame]) -> DataFrame:
        return self._versions(logs)[INVENTORY]

    def update(self, tables: Transaction, batch: DataFrame) -> None:
        replica = self._replica(INVENTORY)
        incoming_df = materialize(replica.combine(batch))
        before_df = materialize(
            tables.state(replica, among=incoming_df.select("inventory_id"))
        )
        after_df = replica.combine(before_df.unionByName(incoming_df))
        delta_df = self._contributions(after_df, +1).unionByName(
            self._contributions(before_df, -1)
        )
        self._merge(tables, incoming_df, delta_df)

    def read(self) -> DataFrame:
        return self.store.snapshot().read(self._TOTALS)

    def _merge(
        self, tables: Transaction, inventory_df: DataFrame, totals_df: DataFrame
    ) -> None:
        updates = {self._replica(INVENTORY): inventory_df, self._TOTALS: totals_df}
        run_concurrently(
            self.spark, [partial(tables.merge, *args) for args in updates.items()]
        )

    @staticmethod
    def _contributions(inventory_df: DataFrame, sign: int) -> DataFrame:
        return inventory_df.filter("NOT is_deleted").selectExpr(
            "product_id",
            f"{sign}L AS stock_rows",
            f"{sign}L * quantity AS units",
            f"IF(quantity = 0, {sign}L, 0L) AS empty_rows",
        )


class EnrichedInventory(_ReplicatingView):
    """Inventory joined with products and warehouses, updated when any of the three changes.

    Each batch rewrites only changed rows and rows with a changed parent. Every row carries the
    ``rank`` of its inventory change, so stale writes are harmless. Inventory changes therefore
    require no lookup of stored rows, and parent changes require a single scan.
    """

    follows = TABLES

    _VIEW = versioned_table(
        "enriched_inventory",
        "inventory_id bigint, product_id bigint, warehouse_id bigint, quantity int, "
        "product_name string, category string, price decimal(10,2), "
        "warehouse_name string, location string, "
        "has_product boolean, has_warehouse boolean, is_deleted boolean, rank array<bigint>",
        ("inventory_id",),
        visible="NOT is_deleted",
        ranked_by=("rank",),
    )
    _OWN = (
        "inventory_id",
        "product_id",
        "warehouse_id",
        "quantity",
        "is_deleted",
        "rank",
    )
    _INHERITED = {
        PRODUCTS: ("name AS product_name", "category", "price", "true AS has_product"),
        WAREHOUSES: ("name AS warehouse_name", "location", "true AS has_warehouse"),
    }

    def seed(self, snapshots: Mapping[TableSpec, DataFrame]) -> None:
        """Initialize from snapshots of the three source tables. No-op if already initialized."""
        with self.store.transaction() as tables:
            if not tables.has(self._VIEW):
                seeds = {
                    spec: seed_versions(snapshots[spec], self._stored[spec])
                    for spec in TABLES
                }
                self._merge_parents(
                    tables, {spec: seeds[spec] for spec in PARENT_TABLES}
                )
                self._refresh(
                    tables, materialize(self._ranked(INVENTORY, seeds[INVENTORY]))
                )

    def extract(self, logs: Mapping[TableSpec, DataFrame]) -> DataFrame:
        return union_by_entity(
            {s: self._ranked(s, df) for s, df in self._versions(logs).items()}
        )

    def update(self, tables: Transaction, batch: DataFrame) -> None:
        latest_df = materialize(latest(batch, ["id", "entity"], ["rank"]))
        changed_entities = {
            row.entity for row in latest_df.select("entity").distinct().collect()
        }
        if not changed_entities:
            return
        updates = {
            spec: latest_df.filter(F.col("entity") == spec.name) for spec in TABLES
        }
        parent_updates = {
            spec: updates[spec]
            for spec in PARENT_TABLES
            if spec.name in changed_entities
        }
        self._merge_parents(tables, parent_updates)
        inventory_df = updates[INVENTORY].select(*self._OWN)
        if parent_updates and tables.has(self._VIEW):
            affected_df = inventory_df.unionByName(self._children(tables, latest_df))
            inventory_df = materialize(latest(affected_df, ["inventory_id"], ["rank"]))
        self._refresh(tables, inventory_df)

    def read(self) -> DataFrame:
        return (
            self.store.snapshot()
            .read(self._VIEW)
            .drop("is_deleted", "rank", "revision")
        )

    def _ranked(self, spec: TableSpec, versions_df: DataFrame) -> DataFrame:
        # Use an array so the rank has the same type regardless of a table's ordering columns.
        rank_sql = ", ".join(
            f"bigint({name})" for name in version_columns(self._stored[spec])
        )
        return versions_df.selectExpr(
            "*", f"{spec.key} AS id", f"array({rank_sql}) AS rank"
        )

    def _merge_parents(
        self, tables: Transaction, versions: Mapping[TableSpec, DataFrame]
    ) -> None:
        merges = [
            partial(tables.merge, self._replica(s), df) for s, df in versions.items()
        ]
        run_concurrently(self.spark, merges)

    def _children(self, tables: Transaction, latest_df: DataFrame) -> DataFrame:
        """Return stored rows whose product or warehouse changed, including superseded versions."""
        parent_keys_df = latest_df.filter(F.col("entity") != INVENTORY.name).select(
            "entity", "id"
        )
        foreign_keys_sql = ", ".join(
            f"struct('{s.name}' AS entity, {s.key} AS id)" for s in PARENT_TABLES
        )
        active_df = tables.scan(self._VIEW).filter("NOT is_deleted")
        children_df = active_df.selectExpr(
            *self._OWN, f"inline(array({foreign_keys_sql}))"
        )
        return semi_join(children_df, parent_keys_df).select(*self._OWN)

    def _refresh(self, tables: Transaction, inventory_df: DataFrame) -> None:
        base_df = inventory_df.select(*self._OWN)
        enriched_df = active_df = base_df.filter("NOT is_deleted")
        for spec in PARENT_TABLES:
            parents_df = tables.read(
                self._replica(spec), among=active_df.select(spec.key).distinct()
            )
            lookup_df = parents_df.selectExpr(spec.key, *self._INHERITED[spec])
            enriched_df = find_hot_keys(active_df, [spec.key]).join(
                enriched_df, lookup_df, "left"
            )
        enriched_df = enriched_df.fillna(False, ["has_product", "has_warehouse"])
        revise(
            tables, self._VIEW, union_all([enriched_df, base_df.filter("is_deleted")])
        )
