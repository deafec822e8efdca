"""Reconstruct source transactions that span multiple change logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.instants import truncate_to_utc_hour
from wakeline.messages import IS_DELETE, IS_UPSERT, POSITION_COLUMNS
from wakeline.operators.changes import union_by_entity, get_latest_changes
from wakeline.operators.graph import connected_components
from wakeline.operators.skew import skew_join
from wakeline.spec import TableSpec
from wakeline.workspace import materialize

# Snapshot reads are not part of any transaction, even if they have a tx_id.
_IN_TRANSACTION = "op != 'r' AND tx_id IS NOT NULL"


def summarize_transactions(
    headers: DataFrame, tables: tuple[TableSpec, ...]
) -> DataFrame:
    """Summarize each transaction's changed keys per table, partition count and time range."""
    changes = headers.filter(_IN_TRANSACTION).select(
        "tx_id", "entity", "id", *POSITION_COLUMNS, "op", "msg_time"
    )
    # Two distinct counts in one aggregation would triple the rows, so use collect_set for broker
    # partitions. That set stays small regardless of transaction size.
    table_stats = (
        changes.distinct()
        .groupBy("tx_id", "entity")
        .agg(
            F.expr("count(DISTINCT id) AS keys"),
            F.expr("array_size(collect_set(msg_partition)) AS partitions"),
            F.expr("count(*) AS changes"),
            F.expr(f"count_if({IS_DELETE}) AS deletes"),
            F.expr("min(msg_time) AS first_time"),
            F.expr("max(msg_time) AS last_time"),
        )
    )
    row_count_exprs = (
        f"sum(IF(entity = '{spec.name}', keys, 0)) AS {spec.key.removesuffix('_id')}_rows"
        for spec in tables
    )
    return table_stats.groupBy("tx_id").agg(
        *map(F.expr, row_count_exprs),
        F.expr("sum(changes) AS changes"),
        F.expr("sum(deletes) AS deletes"),
        F.expr("sum(partitions) AS partition_count"),
        F.expr("min(first_time) AS first_time"),
        F.expr("max(last_time) AS last_time"),
    )


def assign_apply_groups(headers: DataFrame) -> DataFrame:
    """Split each hour's transactions into groups that share no rows and can be applied in parallel.

    A transaction belongs to the hour of its first message, and a group's id is its minimum
    ``tx_id``. Each transaction gets an edge only to the lowest ``tx_id`` that changes the same row,
    which connects a hot key's transactions without generating every pair.
    """
    tx_keys = materialize(
        headers.filter(_IN_TRANSACTION)
        .groupBy("tx_id", "entity", "id")
        .agg(F.min("msg_time").alias("first_time"))
    )
    tx_hours = tx_keys.groupBy("tx_id").agg(
        truncate_to_utc_hour(F.min("first_time")).alias("hour_start")
    )
    tx_keys = materialize(
        skew_join(tx_keys.drop("first_time"), tx_hours, ["tx_id"], "inner")
    )

    join_keys = ["hour_start", "entity", "id"]
    shared_keys = (
        tx_keys.groupBy(*join_keys)
        .agg(F.min("tx_id").alias("least_tx_id"), F.count("*").alias("transactions"))
        .filter("transactions > 1")
    )
    conflicts = skew_join(tx_keys, shared_keys, join_keys, "inner")
    edges = conflicts.selectExpr("tx_id AS a", "least_tx_id AS b")
    non_root_members = connected_components(edges).selectExpr(
        "node AS tx_id", "root AS group_id"
    )

    group_sizes = non_root_members.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    assignments = skew_join(
        non_root_members, group_sizes, ["group_id"], "inner"
    ).unionByName(group_sizes.selectExpr("*", "group_id AS tx_id"))
    return tx_hours.join(assignments, "tx_id", "left").selectExpr(
        "tx_id",
        "hour_start",
        "coalesce(group_id, tx_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def get_common_commit_time(changes: Mapping[TableSpec, DataFrame]) -> int | None:
    """Return the latest ``commit_ms`` reached by every log partition, or None if none has one."""
    commit_times = union_by_entity(
        {spec: df.select("msg_partition", "commit_ms") for spec, df in changes.items()}
    )
    latest_commits = commit_times.groupBy("entity", "msg_partition").agg(
        F.max("commit_ms").alias("reached")
    )
    return latest_commits.agg(F.min("reached")).first()[0]


def build_table_before_commit(
    changes: DataFrame, spec: TableSpec, commit_ms: int | None
) -> DataFrame:
    """Rebuild a table, with log positions, from changes committed strictly before ``commit_ms``."""
    committed = changes.filter(F.col("commit_ms") < F.lit(commit_ms).cast("bigint"))
    return (
        get_latest_changes(committed, spec)
        .filter(IS_UPSERT)
        .select(*spec.columns, *POSITION_COLUMNS)
    )
