"""Check replicas against the integrity constraints of the source database.

Replicas cannot enforce foreign keys, because their streams advance independently. These checks
are meant for tables whose streams have caught up.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.messages import IS_DELETE
from wakeline.operators.changes import get_latest_changes
from wakeline.operators.envelope import with_id_from_message_key
from wakeline.operators.merge import delete_keys
from wakeline.operators.skew import find_hot_keys, skew_join
from wakeline.operators.validation import validate
from wakeline.spec import Field, TableSpec


class IntegrityError(RuntimeError):
    """Raised when a table violates a constraint that replication should guarantee."""


def _parent_name(foreign_key: Field) -> str:
    """Return the parent name used in reports, e.g. ``product`` for ``product_id``."""
    return foreign_key.name.removesuffix("_id")


def _join_parents(
    children: DataFrame,
    spec: TableSpec,
    parents: Mapping[TableSpec, DataFrame],
    value_sql: str,
) -> DataFrame:
    """Left join each foreign key's parent, adding ``value_sql`` as ``_<parent>`` (null if unmatched)."""
    parents_by_name = {
        parent_spec.name: (parent_spec, parent_df)
        for parent_spec, parent_df in parents.items()
    }
    child_count = children.count()
    joined = children
    for field in spec.foreign_keys:
        parent_spec, parent_df = parents_by_name[field.parent]
        lookup = parent_df.selectExpr(
            f"{parent_spec.key} AS {field.name}",
            f"{value_sql} AS _{_parent_name(field)}",
        )
        joined = find_hot_keys(children, [field.name], count=child_count).join(
            joined, lookup, "left"
        )
    return joined


def find_orphans(
    children: DataFrame, spec: TableSpec, parents: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return a materialized table's orphan rows, with a ``missing_<parent>`` flag per foreign key."""
    flags = {
        f"missing_{_parent_name(f)}": f"_{_parent_name(f)} IS NULL"
        for f in spec.foreign_keys
    }
    return (
        _join_parents(children, spec, parents, "true")
        .selectExpr(*spec.columns, *(f"{sql} AS {name}" for name, sql in flags.items()))
        .filter(" OR ".join(flags))
    )


def build_cascade_deletes(
    children: DataFrame, spec: TableSpec, parent_changes: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Build a delete event for each materialized child row whose parent's latest change is a delete.

    This is for feeds that contain only the parent's delete. ``cause`` is the parent's name, or
    ``both`` if more than one was deleted; ``deleted_at`` is the time of the earliest parent delete.
    """
    parent_deletes = {
        parent_spec: get_latest_changes(changes, parent_spec).filter(IS_DELETE)
        for parent_spec, changes in parent_changes.items()
    }
    parent_names = [_parent_name(field) for field in spec.foreign_keys]
    causes_sql = ", ".join(
        f"IF(_{name} IS NULL, NULL, '{name}')" for name in parent_names
    )
    return (
        _join_parents(children, spec, parent_deletes, "msg_time")
        .selectExpr("*", f"array_compact(array({causes_sql})) AS _causes")
        .filter("array_size(_causes) > 0")
        .selectExpr(
            *spec.columns,
            "'d' AS op",
            "IF(array_size(_causes) > 1, 'both', get(_causes, 0)) AS cause",
            f"array_min(array({', '.join(f'_{name}' for name in parent_names)})) AS deleted_at",
        )
    )


def find_duplicates(
    table: DataFrame, columns: Sequence[str], count_as: str
) -> DataFrame:
    """Return a materialized table's rows that are duplicates on ``columns``, with their count."""
    duplicate_keys = (
        table.groupBy(*columns)
        .agg(F.count("*").alias(count_as))
        .filter(F.col(count_as) > 1)
    )
    return skew_join(table, duplicate_keys, columns, "inner").select(
        *table.columns, count_as
    )


def require_primary_key(table: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`IntegrityError` if a primary key is null or duplicated."""
    counts = table.groupBy(spec.key).count()
    if violation := counts.filter(f"{spec.key} IS NULL OR count > 1").first():
        raise IntegrityError(
            f"{spec.name} has {violation[1]} rows with {spec.key} {violation[0]}"
        )


def find_rows_missing_from_log(
    table: DataFrame, messages: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the rows whose primary key appears in no payload or message key in the log.

    If the log begins with a snapshot, these rows were deleted during a gap in change capture.
    Invalid messages count too, so a row is not reported just because its snapshot read was rejected.
    """
    keyed_messages = with_id_from_message_key(validate(messages, spec), spec)
    logged_keys = keyed_messages.selectExpr(
        f"explode(array({spec.key}, keyed_id)) AS {spec.key}"
    )
    return delete_keys(table, logged_keys.distinct(), spec)
