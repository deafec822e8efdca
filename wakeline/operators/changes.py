"""Extract changes from validated messages, keep the latest per key, and apply them to tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.messages import (
    IS_DELETE,
    IS_UPSERT,
    LOG_GENERATION,
    ORDER_TYPES,
    POSITION_COLUMNS,
    SEED_GENERATION,
)
from wakeline.operators.validation import validate
from wakeline.spec import TableSpec


def flatten(validated: DataFrame, spec: TableSpec, *extra_columns: str) -> DataFrame:
    """Filter to changes and select their position, time, op, typed columns and ``extra_columns``."""
    columns = dict.fromkeys(
        [
            *POSITION_COLUMNS,
            "msg_time",
            "op",
            *spec.columns,
            *spec.order,
            *extra_columns,
        ]
    )
    return validated.filter("is_change").selectExpr(*columns)


def read_changes(
    messages: DataFrame, spec: TableSpec, *extra_columns: str
) -> DataFrame:
    """Extract the changes from a batch or stream of raw messages, without deduplicating them."""
    return flatten(validate(messages, spec, *extra_columns), spec, *extra_columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_by_entity(dfs: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Union one DataFrame per table, adding the table name as a leading ``entity`` column."""
    return union_all(
        df.selectExpr(f"'{spec.name}' AS entity", "*") for spec, df in dfs.items()
    )


def extract_headers(
    logs: Mapping[TableSpec, DataFrame], *extra_columns: str
) -> DataFrame:
    """Return the message columns common to all tables, with the primary key as ``id``.

    ``extra_columns`` may include ``lsn``, ``tx_id`` and ``commit_ms``.
    """
    common_columns = (
        "topic",
        *POSITION_COLUMNS,
        "msg_time",
        "op",
        "error_type",
        "is_change",
        *extra_columns,
    )
    return union_by_entity(
        {
            spec: validate(log, spec, *extra_columns).selectExpr(
                f"bigint({spec.key}) AS id", *common_columns
            )
            for spec, log in logs.items()
        }
    )


def extract_change_headers(
    logs: Mapping[TableSpec, DataFrame], *extra_columns: str
) -> DataFrame:
    """Return the output of :func:`extract_headers`, filtered to changes."""
    return (
        extract_headers(logs, *extra_columns)
        .filter("is_change")
        .drop("error_type", "is_change")
    )


def latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, with any per-key ``aggregates`` appended.

    Each task partially aggregates its rows before the shuffle, so hot keys do not cause skew.
    """
    value_columns_sql = ", ".join(name for name in rows.columns if name not in keys)
    latest_row = F.expr(
        f"max_by(struct({value_columns_sql}), struct({', '.join(order)})) AS _winner"
    )
    aggregated = rows.groupBy(*keys).agg(latest_row, *aggregates)
    return aggregated.selectExpr(
        *(name if name in keys else f"_winner.{name}" for name in rows.columns),
        *aggregated.columns[len(keys) + 1 :],
    )


def get_latest_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest change per key regardless of op, so a later update restores a deleted row."""
    return latest(changes, [spec.key], spec.order)


def compact_messages(validated: DataFrame, spec: TableSpec) -> DataFrame:
    """Compact validated messages for replication in a single shuffle.

    Keeps each key's latest change and one copy of each non-change message. ``deliveries`` counts
    the input rows in each group, and ``newest`` is their maximum ``msg_time``.
    """
    non_change_key_sql = (
        f"IF(is_change, NULL, struct({', '.join(POSITION_COLUMNS)})) AS _refused"
    )
    aggregates = (F.expr("count(*) AS deliveries"), F.expr("max(msg_time) AS newest"))
    grouped = latest(
        validated.selectExpr("*", non_change_key_sql),
        [spec.key, "_refused"],
        spec.order,
        *aggregates,
    )
    return grouped.drop("_refused")


def upserts(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows to upsert, with table columns only."""
    return changes.filter(IS_UPSERT).selectExpr(*spec.columns)


def deletes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the primary keys to delete."""
    return changes.filter(IS_DELETE).select(spec.key)


def version_columns(spec: TableSpec) -> tuple[str, ...]:
    """Return the columns that order the versions of a row."""
    return ("generation", *spec.order)


def to_row_versions(
    changes: DataFrame, spec: TableSpec, generation: int = LOG_GENERATION
) -> DataFrame:
    """Convert changes to row versions: table columns, ``is_deleted`` and :func:`version_columns`.

    A table's state is the latest version of each key, which makes applying changes idempotent and
    independent of their arrival order.
    """
    return changes.selectExpr(
        *spec.columns,
        f"{IS_DELETE} AS is_deleted",
        f"{generation:d} AS generation",
        *spec.order,
    )


def seed_versions(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert existing rows to seed versions, which any change supersedes."""
    return table.selectExpr(
        *spec.columns,
        "false AS is_deleted",
        f"{SEED_GENERATION} AS generation",
        *(f"CAST(NULL AS {ORDER_TYPES[name]}) AS {name}" for name in spec.order),
    )


def apply_changes(table: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the table with the changes applied, compacting and merging in a single shuffle."""
    versions = seed_versions(table, spec).unionByName(to_row_versions(changes, spec))
    latest_versions = latest(versions, [spec.key], version_columns(spec))
    return latest_versions.filter("NOT is_deleted").selectExpr(*spec.columns)
