"""Checks of what replication assumes about a log: complete, ordered and one partition per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.rows import differing_columns
from wakeline.messages import BROKER_ORDER, IS_UPSERT, POSITION_COLUMNS
from wakeline.operators.changes import latest, union_all
from wakeline.operators.envelope import typed_image
from wakeline.operators.graph import follow_links
from wakeline.operators.ordered import following, max_before, previous, scan
from wakeline.operators.positions import OFFSET_BLOCK_SQL, build_offset_bitmasks
from wakeline.operators.skew import lookup_join
from wakeline.spec import TableSpec
from wakeline.workspace import materialize


def next_offsets(messages: DataFrame) -> DataFrame:
    """Return the offset after the last message in each partition of a single log."""
    return messages.groupBy("msg_partition").agg(
        F.expr("max(msg_offset) + 1 AS next_offset")
    )


def find_gaps(messages: DataFrame) -> DataFrame:
    """Find the offset ranges missing between messages, per ``entity`` and partition.

    Messages are first reduced to runs of consecutive offsets: one run per gap-free block of 64
    offsets, and one run per message in the few blocks that contain a gap.
    """
    boundary_aggs = (
        F.expr("min(msg_offset) AS first_offset"),
        F.expr("max(msg_offset) AS last_offset"),
        F.expr("min_by(msg_time, msg_offset) AS first_time"),
        F.expr("max_by(msg_time, msg_offset) AS last_time"),
    )
    partition_cols = ["entity", "msg_partition"]
    blocks = materialize(build_offset_bitmasks(messages, ["entity"], *boundary_aggs))
    is_contiguous = F.expr("bit_count(mask) = last_offset - first_offset + 1")
    offsets = messages.selectExpr(
        *partition_cols, "msg_offset", "msg_time", f"{OFFSET_BLOCK_SQL} AS block"
    )
    single_message_runs = (
        lookup_join(
            offsets,
            blocks.filter(~is_contiguous),
            [*partition_cols, "block"],
            "left_semi",
        )
        .groupBy(*partition_cols, "msg_offset")
        .agg(*boundary_aggs)
    )
    runs = union_all([blocks.filter(is_contiguous), single_message_runs]).drop(
        "block", "mask", "msg_offset"
    )
    return (
        scan(
            runs,
            partition_cols,
            ["first_offset"],
            below=previous("struct(last_offset, last_time)"),
        )
        .filter("below.last_offset + 1 < first_offset")
        .selectExpr(
            *partition_cols,
            "below.last_offset + 1 AS first_missing",
            "first_offset - 1 AS last_missing",
            "first_offset - below.last_offset - 1 AS missing",
            "below.last_time AS time_before",
            "first_time AS time_after",
        )
    )


def find_multi_partition_keys(headers: DataFrame) -> DataFrame:
    """Find keys with changes in multiple partitions, where offsets are not comparable.

    Reports the position of the change that wins by offset, and whether it overrides a change that
    was sent later.
    """
    partition_stats = (
        headers.select("entity", "id", *POSITION_COLUMNS, "msg_time")
        .distinct()
        .groupBy("entity", "id", "msg_partition")
        .agg(
            F.expr("count(*) AS changes"),
            F.expr("max(msg_offset) AS msg_offset"),
            F.expr("max_by(msg_time, msg_offset) AS msg_time"),
            F.expr("max(msg_time) AS newest"),
        )
    )
    return (
        partition_stats.groupBy("entity", "id")
        .agg(
            F.expr("count(*) AS partition_count"),
            F.expr("sum(changes) AS changes"),
            F.expr(f"max(struct({', '.join(BROKER_ORDER)}, msg_time)) AS winner"),
            F.expr("max(newest) AS newest"),
        )
        .filter("partition_count > 1")
        .selectExpr(
            "* EXCEPT (winner, newest)",
            "winner.msg_partition AS winner_partition",
            "winner.msg_offset AS winner_offset",
            "newest > winner.msg_time AS newer_change_loses",
        )
    )


def find_out_of_order_upserts(
    changes: DataFrame, spec: TableSpec, time_col: str = "updated_at"
) -> DataFrame:
    """Find upserts whose ``time_col`` is older than that of an earlier upsert for the same key.

    ``is_final`` flags those that are a key's last change and so leave the older state in place.
    """
    events = changes.select(
        *dict.fromkeys([*POSITION_COLUMNS, *spec.order, spec.key, "op", time_col])
    )
    windowed = scan(
        events.distinct(),
        [spec.key],
        spec.order,
        newest_before=max_before(f"IF({IS_UPSERT}, {time_col}, NULL)"),
        next_op=following("op"),
    )
    return windowed.filter(f"{IS_UPSERT} AND {time_col} < newest_before").selectExpr(
        *POSITION_COLUMNS,
        spec.key,
        time_col,
        "newest_before",
        "next_op IS NULL AS is_final",
    )


def find_before_image_mismatches(
    changes: DataFrame, spec: TableSpec, time_col: str = "updated_at"
) -> DataFrame:
    """Find updates and deletes whose ``before`` image differs from the key's previous state.

    A mismatch means that an intermediate change was lost or rejected. Only images with a parseable
    ``time_col`` are considered complete and compared.
    """
    events = changes.select(
        *dict.fromkeys([*POSITION_COLUMNS, *spec.order, spec.key, "op"]),
        F.expr(f"IF({IS_UPSERT}, struct({', '.join(spec.columns)}), NULL) AS state"),
        typed_image("before", spec).alias("claimed"),
    )
    return (
        scan(
            events.distinct(),
            [spec.key],
            spec.order,
            prior=previous("struct(msg_offset, state)"),
        )
        .filter(
            f"op IN ('u', 'd') AND prior.state IS NOT NULL AND claimed.{time_col} IS NOT NULL"
        )
        .select(
            *POSITION_COLUMNS,
            spec.key,
            F.col("prior.msg_offset").alias("previous_offset"),
            differing_columns("claimed", "prior.state", spec.value_columns).alias(
                "differing_columns"
            ),
        )
        .filter("differing_columns != ''")
    )


def find_invalid_op_sequences(headers: DataFrame) -> DataFrame:
    """Find changes whose op is not a valid transition from the key's previous op."""
    anomaly_sql = f"""CASE
        WHEN previous_op IS NULL THEN decode(op, 'u', 'update_unknown', 'd', 'delete_unknown')
        WHEN previous_op = 'd' THEN IF({IS_UPSERT}, 'revived', 'deleted_twice')
        WHEN op = 'c' THEN 'created_twice'
    END"""
    events = headers.select("entity", *POSITION_COLUMNS, "id", "op").distinct()
    return (
        scan(events, ["entity", "id"], BROKER_ORDER, previous_op=previous("op"))
        .selectExpr("*", f"{anomaly_sql} AS anomaly")
        .filter("anomaly IS NOT NULL")
    )


def _is_key_change_sql(spec: TableSpec) -> str:
    return f"op = 'u' AND before.{spec.key} != after.{spec.key}"


def find_stale_keys(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Find keys whose latest change moved the row to another primary key, ``renumbered_to``.

    Includes that change's position. Keys that were later reused or deleted are excluded.
    ``changes`` must include the ``before`` and ``after`` images.
    """
    key = spec.key
    current_key = f"struct({key}, NULL AS renumbered_to)"
    old_key = f"struct(before.{key} AS {key}, {key} AS renumbered_to)"
    events = changes.selectExpr(
        f"inline(IF({_is_key_change_sql(spec)}, array({current_key}, {old_key}), array({current_key})))",
        *dict.fromkeys([*POSITION_COLUMNS, *spec.order, "msg_time"]),
    )
    return latest(events, [key], spec.order).filter("renumbered_to IS NOT NULL")


def resolve_key_change_chains(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Resolve chains of primary key updates, mapping each old id to its final id.

    Replication writes the new id without removing the old row. ``changes`` must include the
    ``before`` and ``after`` images. Ids whose chain does not terminate are flagged ``in_cycle``.
    """
    key_changes = changes.filter(_is_key_change_sql(spec)).selectExpr(
        f"before.{spec.key} AS node", f"after.{spec.key} AS target", *spec.order
    )
    edges = materialize(
        latest(key_changes, ["node"], spec.order).select("node", "target")
    )
    return edges.join(follow_links(edges), "node").selectExpr(
        "node AS old_id",
        "target AS next_id",
        "end AS final_id",
        "hops",
        "end IS NULL AS in_cycle",
    )
