"""Assign partitions and offsets so that every consumer applies messages in the intended order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.messages import BROKER_ORDER, LOG_COLUMNS, POSITION_COLUMNS, SOURCE_ORDER
from wakeline.operators.changes import latest, read_changes
from wakeline.operators.envelope import encode, with_id_from_message_key
from wakeline.operators.ordered import scan, sum_before
from wakeline.operators.positions import deduplicate_messages
from wakeline.operators.validation import validate
from wakeline.spec import TableSpec
from wakeline.workspace import materialize


def to_appended_messages(
    events: DataFrame, log: DataFrame, spec: TableSpec
) -> DataFrame:
    """Encode one event per key as messages to append to a log.

    Each message goes to the partition of its key's latest change, or partition 0 if there is none.
    It therefore supersedes the key's existing changes, and is superseded by any later ones.
    """
    changes = read_changes(log, spec).select(spec.key, *POSITION_COLUMNS)
    latest_positions = latest(changes, [spec.key], BROKER_ORDER).withColumnRenamed(
        "msg_offset", "_passed"
    )
    partitioned = (
        events.drop(*POSITION_COLUMNS)
        .join(latest_positions, spec.key, "left")
        .fillna(0, "msg_partition")
    )
    return encode(_assign_next_offsets(partitioned, log, spec), spec)


def republish_overwritten_changes(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Republish each key's latest source change if an older change overwrote it in the log.

    Returns the new messages with their primary key, ``op``, ``lsn`` and ``old_offset``.
    """
    changes = validate(log, spec, "lsn").filter("is_change")
    latest_changes = latest(
        changes.select(spec.key, "op", "lsn", *POSITION_COLUMNS, "topic", "msg_value"),
        [spec.key],
        SOURCE_ORDER,
        F.max_by("lsn", F.struct(*BROKER_ORDER)).alias("_applied_lsn"),
        F.max("msg_offset").alias("_passed"),
    )
    overwritten = latest_changes.filter("lsn > _applied_lsn").withColumnRenamed(
        "msg_offset", "old_offset"
    )
    metadata = {
        "msg_key": F.to_json(F.struct(spec.key)),
        "msg_time": F.current_timestamp(),
    }
    return _assign_next_offsets(
        overwritten.drop("_applied_lsn"), log, spec
    ).withColumns(metadata)


def repartitioned(log: DataFrame, spec: TableSpec, num_partitions: int) -> DataFrame:
    """Deduplicate messages and add their primary key, ``new_partition`` and gapless ``new_offset``.

    Messages with the same key share a partition and keep their order. Messages without a key are
    distributed by a hash of their position.
    """
    if num_partitions < 1:
        raise ValueError("a log needs at least one partition")
    key_sql = f"coalesce(bigint({spec.key}), keyed_id)"
    hash_sql = f"IF({key_sql} IS NULL, xxhash64({', '.join(POSITION_COLUMNS)}), xxhash64({key_sql}))"
    partitioned = with_id_from_message_key(
        validate(deduplicate_messages(log), spec), spec
    ).selectExpr(
        *LOG_COLUMNS,
        f"{key_sql} AS {spec.key}",
        f"int(pmod({hash_sql}, {num_partitions:d})) AS new_partition",
    )
    with_offsets = scan(
        partitioned, ["new_partition"], BROKER_ORDER, new_offset=sum_before("1L")
    )
    return with_offsets.fillna(0, "new_offset")


def _assign_next_offsets(
    events: DataFrame, log: DataFrame, spec: TableSpec
) -> DataFrame:
    """Assign offsets in key order, after each partition's highest log or ``_passed`` offset."""
    events = materialize(events)
    used_offsets = log.select(*POSITION_COLUMNS).union(
        events.select("msg_partition", "_passed")
    )
    # One row per partition, so this is small enough to broadcast.
    end_offsets = used_offsets.groupBy("msg_partition").agg(
        F.expr("coalesce(max(msg_offset) + 1, 0) AS _next")
    )
    return (
        scan(events, ["msg_partition"], [spec.key], _earlier=sum_before("1L"))
        .join(F.broadcast(end_offsets), "msg_partition")
        .withColumn("msg_offset", F.expr("_next + coalesce(_earlier, 0)"))
        .drop("_passed", "_next", "_earlier")
    )
