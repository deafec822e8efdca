"""Reconstruct a table's history from its change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.messages import IS_UPSERT, POSITION_COLUMNS
from wakeline.operators.changes import latest
from wakeline.operators.ordered import following, min_after, previous, scan, sum_before
from wakeline.spec import TableSpec

# Derives an event's op from its ``before`` and ``after`` row images.
_OP_FROM_IMAGES_SQL = (
    "CASE WHEN after IS NULL THEN 'd' WHEN before IS NULL THEN 'c' ELSE 'u' END"
)


def _get_change_states(
    changes: DataFrame, spec: TableSpec, columns: Sequence[str], predicate: str
) -> DataFrame:
    """Return distinct changes with a ``state`` struct of ``columns``, null unless ``predicate`` holds."""
    header_columns = dict.fromkeys(
        [*POSITION_COLUMNS, *spec.order, spec.key, "msg_time"]
    )
    state_sql = f"IF({predicate}, struct({', '.join(columns)}), NULL) AS state"
    return changes.selectExpr(*header_columns, state_sql).distinct()


def build_scd2_history(
    changes: DataFrame, spec: TableSpec, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, with a new numbered version whenever ``tracked_columns`` change.

    Message timestamps may be out of order, so ``valid_from`` is the earliest time among a version's
    first change and the key's later changes. A delete closes a version without opening a new one.
    """
    scanned = scan(
        _get_change_states(changes, spec, tracked_columns, IS_UPSERT),
        [spec.key],
        spec.order,
        prior=previous("struct(state)"),
        earliest_later=min_after("msg_time"),
    )
    transitions = scanned.filter("NOT state <=> prior.state").selectExpr(
        spec.key, *spec.order, "state", "least(msg_time, earliest_later) AS valid_from"
    )
    versions = scan(
        transitions,
        [spec.key],
        spec.order,
        earlier=sum_before("IF(state IS NULL, 0, 1)"),
        valid_to=following("valid_from"),
    )
    return versions.filter("state IS NOT NULL").selectExpr(
        spec.key,
        "coalesce(earlier, 0) + 1 AS version_no",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def as_of(
    changes: DataFrame, spec: TableSpec, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return a point-in-time snapshot for each timestamp, using the changes sent at or before it."""
    if not timestamps or any(timestamp.tzinfo is None for timestamp in timestamps):
        raise ValueError("give at least one instant, each with a time zone")
    as_of_column = F.explode(F.array(*map(F.lit, timestamps))).alias("as_of")
    eligible_changes = changes.select(as_of_column, "*").filter("msg_time <= as_of")
    latest_changes = latest(eligible_changes, [spec.key, "as_of"], spec.order)
    return latest_changes.filter(IS_UPSERT).select("as_of", *spec.columns)


def build_rollback_events(
    seed: DataFrame, changes: DataFrame, spec: TableSpec, cutoff: datetime
) -> DataFrame:
    """Build the events, ready to be encoded, that roll a table back to its state at ``cutoff``.

    That state is the initial ``seed`` with all changes sent at or before ``cutoff`` applied.
    """
    row = F.when(F.expr(IS_UPSERT), F.struct(*spec.columns))
    sort_key = F.struct(*spec.order)
    is_within_cutoff = F.col("msg_time") <= cutoff
    return (
        changes.groupBy(spec.key)
        .agg(
            F.max_by(row, sort_key).alias("before"),
            F.max_by(row, F.when(is_within_cutoff, sort_key)).alias("_logged"),
            F.bool_or(is_within_cutoff).alias("_was_logged"),
        )
        .join(
            seed.select(spec.key, F.struct(*spec.columns).alias("_seeded")),
            spec.key,
            "left",
        )
        .selectExpr(spec.key, "before", "IF(_was_logged, _logged, _seeded) AS after")
        .filter("NOT before <=> after")
        .withColumn("op", F.expr(_OP_FROM_IMAGES_SQL))
    )


def get_field_changes(
    changes: DataFrame, spec: TableSpec, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one row per tracked column changed by an upsert, with old and new values as strings."""
    field_diffs_sql = ", ".join(
        f"""IF(prior.state.{name} <=> state.{name}, NULL, struct(
            '{name}' AS field_name,
            CAST(prior.state.{name} AS string) AS old_value,
            CAST(state.{name} AS string) AS new_value
        ))""" for name in tracked_columns
    )
    states = _get_change_states(changes, spec, tracked_columns, IS_UPSERT)
    return (
        scan(states, [spec.key], spec.order, prior=previous("struct(state)"))
        .filter("state IS NOT NULL AND prior.state IS NOT NULL")
        .selectExpr("*", f"inline(array_compact(array({field_diffs_sql})))")
        .select(
            *POSITION_COLUMNS,
            "field_name",
            spec.key,
            "msg_time",
            "old_value",
            "new_value",
        )
    )


def build_filtered_feed(
    changes: DataFrame, spec: TableSpec, predicate: str
) -> DataFrame:
    """Build the events, ready to be encoded, for a replica of the rows that match a SQL predicate.

    Simply filtering the changes would leave stale rows in the replica. Instead, emit a create when
    a row starts matching and a delete when it stops.
    """
    states = _get_change_states(
        changes, spec, spec.columns, f"{IS_UPSERT} AND ({predicate})"
    )
    return (
        scan(states, [spec.key], spec.order, prior=previous("struct(state)"))
        .filter("state IS NOT NULL OR prior.state IS NOT NULL")
        .selectExpr(
            *POSITION_COLUMNS,
            "msg_time",
            spec.key,
            "prior.state AS before",
            "state AS after",
        )
        .withColumn("op", F.expr(_OP_FROM_IMAGES_SQL))
    )
