"""Streaming views of message traffic: reject rates, update bursts and arrival order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.catalog import INVENTORY, PRODUCTS, TABLES
from wakeline.functions.instants import to_micros, micros_between, period_index
from wakeline.messages import IS_DELETE, IS_UPSERT, POSITION_COLUMNS
from wakeline.operators.changes import (
    union_by_entity,
    extract_headers,
    read_changes,
    union_all,
)
from wakeline.operators.envelope import prefilter_by_json_string
from wakeline.operators.skew import skew_join
from wakeline.operators.validation import MALFORMED_PAYLOAD
from wakeline.session import run_concurrently
from wakeline.sinks.store import Table, Transaction
from wakeline.spec import TableSpec
from wakeline.streaming.view import (
    StreamingView,
    count_new_messages,
    make_combiner,
    revise,
    versioned_table,
)
from wakeline.workspace import materialize


class RejectRates(StreamingView):
    """Throughput and reject rate over one-hour windows that slide every 15 minutes.

    A window raises an alert when it has at least ``alert_messages`` messages and its reject rate
    exceeds ``alert_rate``.
    """

    follows = TABLES

    _KEYS = ("entity", "window_start")
    _WINDOWS = Table(
        "reject_rates",
        "entity string, window_start timestamp, messages bigint, rejected bigint, malformed bigint",
        _KEYS,
        make_combiner("sum", _KEYS, ["messages", "rejected", "malformed"]),
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        alert_messages: int = 20,
        alert_rate: float = 0.1,
        *,
        follows: Sequence[TableSpec] = (),
    ) -> None:
        super().__init__(spark, folder, follows=follows)
        self.alert_messages = alert_messages
        self.alert_rate = alert_rate

    def extract(self, logs: Mapping[TableSpec, DataFrame]) -> DataFrame:
        generation = self.generations.column()
        return extract_headers(logs).select(
            "entity", generation, *POSITION_COLUMNS, "msg_time", "error_type"
        )

    def update(self, tables: Transaction, batch: DataFrame) -> None:
        # Pre-aggregate into 15-minute buckets so counts, not messages, fan out to four windows.
        bucket_start = F.window("msg_time", "15 minutes").start.alias("quarter")
        is_malformed = f"error_type = '{MALFORMED_PAYLOAD.label}'"
        counts_df = (
            count_new_messages(tables, batch, [bucket_start, "error_type"])
            .groupBy("entity", "quarter")
            .agg(
                F.expr("sum(messages) AS messages"),
                F.expr("sum(IF(error_type IS NULL, 0, messages)) AS rejected"),
                F.expr(f"sum(IF({is_malformed}, messages, 0)) AS malformed"),
            )
        )
        window_start = F.window("quarter", "1 hour", "15 minutes").start
        tables.merge(self._WINDOWS, counts_df.withColumn("window_start", window_start))

    def read(self) -> DataFrame:
        reject_rate = F.col("rejected") / F.col("messages")
        should_alert = (F.col("messages") >= self.alert_messages) & (
            reject_rate > self.alert_rate
        )
        windows_df = self.store.snapshot().read(self._WINDOWS)
        return windows_df.withColumns(
            {"reject_rate": reject_rate, "alert": should_alert}
        )


class UpdateBursts(StreamingView):
    """Sessions of two or more changes to an inventory row, each within ``gap`` of the previous one.

    Changes are pre-aggregated by key and time bucket of length ``gap``, as a bucket cannot span two
    sessions. Even for a hot key, a task therefore sees only a few partial aggregates per bucket.
    """

    follows = (INVENTORY,)

    _MEASURES = {
        "last_time": F.max,
        "changes": F.sum,
        "deletes": F.sum,
        "min_quantity": F.min,
        "max_quantity": F.max,
    }
    # Single-change sessions are stored too, since a late-arriving change can turn one into a burst.
    _RUNS = versioned_table(
        "update_bursts",
        "inventory_id bigint, first_time timestamp, last_time timestamp, changes bigint, "
        "deletes bigint, min_quantity int, max_quantity int, is_absorbed boolean",
        ("inventory_id", "first_time"),
        visible="NOT is_absorbed",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=30),
        *,
        follows: Sequence[TableSpec] = (),
    ) -> None:
        super().__init__(spark, folder, follows=follows)
        self.gap = gap

    def extract(self, logs: Mapping[TableSpec, DataFrame]) -> DataFrame:
        changes_df = union_by_entity(
            {spec: read_changes(logs[spec], spec) for spec in self.follows}
        )
        return changes_df.selectExpr(
            "entity",
            f"{self.generations.of(INVENTORY):d} AS generation",
            *POSITION_COLUMNS,
            "msg_time",
            "inventory_id",
            f"{IS_DELETE} AS is_delete",
            f"IF({IS_UPSERT}, quantity, NULL) AS quantity",
        )

    def update(self, tables: Transaction, batch: DataFrame) -> None:
        new_counts_df = count_new_messages(
            tables,
            batch,
            [
                "inventory_id",
                period_index("msg_time", self.gap).alias("slot"),
                "is_delete",
            ],
            F.expr("min(msg_time) AS first_time"),
            F.expr("max(msg_time) AS last_time"),
            F.expr("min(quantity) AS min_quantity"),
            F.expr("max(quantity) AS max_quantity"),
        )
        partial_sessions_df = (
            new_counts_df.selectExpr(
                "*", "messages AS changes", "IF(is_delete, messages, 0) AS deletes"
            )
            .groupBy("inventory_id", "slot")
            .agg(
                F.min("first_time").alias("first_time"),
                *(agg_fn(name).alias(name) for name, agg_fn in self._MEASURES.items()),
            )
            .selectExpr("* EXCEPT (slot)", "false AS is_stored")
        )
        if tables.has(self._RUNS):
            partial_sessions_df = partial_sessions_df.unionByName(
                self._within_reach(tables, new_counts_df)
            )
        revise(tables, self._RUNS, self._join_up(partial_sessions_df))

    def read(self) -> DataFrame:
        sessions_df = self.store.snapshot().read(self._RUNS)
        return sessions_df.filter("changes >= 2").drop("is_absorbed", "revision")

    def _within_reach(self, tables: Transaction, new_counts_df: DataFrame) -> DataFrame:
        """Return the stored sessions that new changes may extend."""
        bounds_df = materialize(
            new_counts_df.groupBy("inventory_id").agg(
                F.min("first_time").alias("earliest")
            )
        )
        earliest_micros = (
            bounds_df.agg(F.unix_micros(F.min("earliest"))).first()[0] or 0
        )
        # A session's end time never decreases, so it is safe to filter before combining revisions.
        # The literal bound lets the scan skip old files.
        revisions_df = (
            tables.scan(self._RUNS)
            .filter(
                F.col("last_time")
                >= F.timestamp_micros(F.lit(earliest_micros - to_micros(self.gap)))
            )
            .join(bounds_df, "inventory_id")
            .filter(micros_between("last_time", "earliest") <= to_micros(self.gap))
        )
        return (
            self._RUNS.combine(revisions_df)
            .filter(self._RUNS.visible)
            .selectExpr(
                "* EXCEPT (earliest, is_absorbed, revision)", "true AS is_stored"
            )
        )

    def _join_up(self, partial_sessions_df: DataFrame) -> DataFrame:
        """Merge each session's aggregates into its first row and tombstone its other stored rows."""
        time_window = Window.partitionBy("inventory_id").orderBy(
            "first_time", F.desc("is_stored")
        )
        previous_end = F.max("last_time").over(
            time_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = micros_between(previous_end, "first_time") <= to_micros(
            self.gap
        )
        session_window = Window.partitionBy("inventory_id", "run")
        return (
            partial_sessions_df.withColumn(
                "is_absorbed", F.coalesce(is_within_gap, F.lit(False))
            )
            .withColumn("run", F.count_if(~F.col("is_absorbed")).over(time_window))
            .withColumns(
                {
                    name: agg_fn(name).over(session_window)
                    for name, agg_fn in self._MEASURES.items()
                }
            )
            .filter("is_stored OR NOT is_absorbed")
        )


class ParentChildArrivals(StreamingView):
    """Product inserts joined with their inventory inserts sent within ``tolerance`` of them."""

    follows = (PRODUCTS, INVENTORY)

    _PARENT = (
        "msg_partition int, msg_offset bigint, product_id bigint, parent_time timestamp"
    )
    _CHILD = "child_partition int, child_offset bigint, inventory_id bigint, child_time timestamp"
    _PARENTS = Table("parents", f"{_PARENT}, period bigint")
    _CHILDREN = Table("children", f"product_id bigint, {_CHILD}, period bigint")
    _MATCHES = Table("matches", f"{_PARENT}, {_CHILD}")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: timedelta = timedelta(hours=24),
        *,
        follows: Sequence[TableSpec] = (),
    ) -> None:
        super().__init__(spark, folder, follows=follows)
        self.tolerance = tolerance

    def extract(self, logs: Mapping[TableSpec, DataFrame]) -> DataFrame:
        filtered_logs = {
            spec: prefilter_by_json_string(logs[spec], "c") for spec in self.follows
        }
        changes_df = union_by_entity(
            {spec: read_changes(df, spec) for spec, df in filtered_logs.items()}
        )
        time_bucket = period_index("msg_time", self.tolerance).alias("period")
        generation = self.generations.column()
        return changes_df.filter("op = 'c'").select(
            "entity",
            generation,
            *POSITION_COLUMNS,
            "msg_time",
            "product_id",
            "inventory_id",
            time_bucket,
        )

    def update(self, tables: Transaction, batch: DataFrame) -> None:
        group_columns = [
            "msg_offset",
            "msg_time",
            "product_id",
            "inventory_id",
            "period",
        ]
        new_messages_df = count_new_messages(tables, batch, group_columns)
        min_bucket, max_bucket = new_messages_df.selectExpr(
            "min(period)", "max(period)"
        ).first()
        if min_bucket is None:
            return
        parents_df = new_messages_df.filter(
            F.col("entity") == PRODUCTS.name
        ).selectExpr(
            *POSITION_COLUMNS, "product_id", "msg_time AS parent_time", "period"
        )
        children_df = new_messages_df.filter(
            F.col("entity") == INVENTORY.name
        ).selectExpr(
            "product_id",
            "msg_partition AS child_partition",
            "msg_offset AS child_offset",
            "inventory_id",
            "msg_time AS child_time",
            "period",
        )
        bucket_filter = F.col("period").between(min_bucket - 1, max_bucket + 1)
        all_parents_df = (
            tables.read(self._PARENTS).filter(bucket_filter).unionByName(parents_df)
        )
        matches_df = self._match(all_parents_df, children_df)
        if tables.has(self._CHILDREN):
            stored_children_df = tables.read(self._CHILDREN).filter(bucket_filter)
            matches_df = matches_df.unionByName(
                self._match(parents_df, stored_children_df)
            )
        updates = {
            self._PARENTS: parents_df,
            self._CHILDREN: children_df,
            self._MATCHES: matches_df,
        }
        run_concurrently(
            self.spark, [partial(tables.merge, *args) for args in updates.items()]
        )

    def read(self) -> DataFrame:
        snapshot = self.store.snapshot()
        matches_df = snapshot.read(self._MATCHES)
        # Partition and offset alone are not a unique join key, as a recreated topic may reuse them.
        matched_keys_df = matches_df.select(
            *POSITION_COLUMNS, "product_id", "parent_time"
        ).distinct()
        unmatched_df = snapshot.read(self._PARENTS).join(
            matched_keys_df, matched_keys_df.columns, "left_anti"
        )
        result_df = union_all([matches_df, unmatched_df.drop("period")])
        return result_df.selectExpr("*", "child_time < parent_time AS child_first")

    def _match(self, parents_df: DataFrame, children_df: DataFrame) -> DataFrame:
        """Run a range join as an equi-join: matches fall in the same or an adjacent time bucket."""
        exploded_df = parents_df.withColumn(
            "period", F.expr("explode(sequence(period - 1, period + 1))")
        )
        time_diff_micros = F.abs(micros_between("parent_time", "child_time"))
        candidates_df = skew_join(
            children_df, exploded_df, ["product_id", "period"], "inner"
        )
        return candidates_df.filter(time_diff_micros <= to_micros(self.tolerance))
