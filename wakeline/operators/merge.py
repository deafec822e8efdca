"""Merge a compacted batch into a plain table, and compact a log into such a batch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.instants import to_micros
from wakeline.messages import IS_DELETE, IS_UPSERT, LOG_COLUMNS
from wakeline.operators.changes import latest, get_latest_changes, upserts
from wakeline.operators.validation import validate
from wakeline.spec import TableSpec


def compact_batch(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest change per key, with the number of distinct changes it ``superseded``."""
    return latest(
        changes.distinct(), [spec.key], spec.order, F.expr("count(*) - 1 AS superseded")
    )


def delete_keys(table: DataFrame, keys: DataFrame, spec: TableSpec) -> DataFrame:
    """Remove the rows with the given keys. Keys that are not in the table are ignored."""
    return table.join(keys.select(spec.key), spec.key, "left_anti")


def merge_latest(
    table: DataFrame, latest_changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Apply one change per key: deletes remove rows, and upserts insert or fully replace them."""
    return delete_keys(table, latest_changes, spec).unionByName(
        upserts(latest_changes, spec)
    )


def classify_merge_actions(
    table: DataFrame, latest_changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Classify the action that :func:`merge_latest` takes for each changed key.

    Returns the key, its ``old`` and ``new`` rows (null where absent) and an ``action``: insert,
    update, unchanged, delete, or skip when the row to delete does not exist.
    """
    row_sql = f"struct({', '.join(spec.columns)})"
    incoming = latest_changes.selectExpr(
        spec.key, f"IF({IS_UPSERT}, {row_sql}, NULL) AS new"
    )
    action_sql = """CASE
        WHEN new IS NULL THEN IF(old IS NULL, 'skip', 'delete')
        WHEN old IS NULL THEN 'insert'
        ELSE IF(old <=> new, 'unchanged', 'update')
    END"""
    joined = incoming.join(
        table.selectExpr(spec.key, f"{row_sql} AS old"), spec.key, "left"
    )
    return joined.selectExpr(spec.key, f"{action_sql} AS action", "old", "new")


def compact_log(
    messages: DataFrame, spec: TableSpec, delete_retention: timedelta
) -> DataFrame:
    """Return the messages needed to rebuild a table, unchanged, with their primary key prepended.

    A key's final delete is retained until it is more than ``delete_retention`` older than the log's
    newest message, so consumers with less lag than that still see it.
    """
    max_micros = messages.agg(F.unix_micros(F.max("msg_time"))).first()[0] or 0
    columns = dict.fromkeys([spec.key, *LOG_COLUMNS, *spec.order, "op"])
    latest_changes = get_latest_changes(
        validate(messages, spec).filter("is_change").select(*columns), spec
    )
    is_expired = f"{IS_DELETE} AND unix_micros(msg_time) < {max_micros - to_micros(delete_retention)}"
    return latest_changes.filter(f"NOT ({is_expired})").select(spec.key, *LOG_COLUMNS)
