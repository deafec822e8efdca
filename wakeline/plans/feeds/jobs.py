"""Jobs that produce, merge, compact and archive change feeds."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.catalog import INVENTORY, PARENT_TABLES, PRODUCTS, TABLES
from wakeline.functions.parsing import decode_utf8
from wakeline.messages import IS_DELETE, LOG_COLUMNS, POSITION_COLUMNS
from wakeline.operators import history, integrity, merge
from wakeline.operators.changes import (
    deletes,
    get_latest_changes,
    read_changes,
    union_all,
    upserts,
)
from wakeline.operators.envelope import decode, encode, to_snapshot_messages
from wakeline.operators.publishing import to_appended_messages, repartitioned
from wakeline.session import run_concurrently
from wakeline.sources.dataset import Dataset
from wakeline.spec import TableSpec
from wakeline.streaming.archive import DeduplicatedFeed, LogArchive
from wakeline.streaming.runner import supervise_queries
from wakeline.workspace import materialize, resolve_output_folder, save, save_all


def snapshot_source_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every source row as a snapshot message, with one output per topic.

    This is the initial load of a change log. Returns the written messages, with the op, price and
    timestamp decoded from each payload.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "snapshot")

    def publish_snapshot(spec: TableSpec) -> DataFrame:
        written = save(
            to_snapshot_messages(data.source(spec), spec), f"{folder}/{spec.topic}"
        )
        return decode(written, spec).selectExpr(
            "topic",
            f"after.{spec.key} AS id",
            "msg_key",
            "raw_value AS msg_value",
            "op",
            *(f"after.{f.name} AS {f.name}_raw" for f in spec.fields if f.sent_as_text),
        )

    return union_all(
        run_concurrently(spark, [partial(publish_snapshot, spec) for spec in TABLES])
    )


def route_latest_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TableSpec = INVENTORY,
) -> DataFrame:
    """Compact a log to the latest change per key, and write upserts and deletes separately.

    Intended for targets that accept one write per key. Returns a row per key with its ``route``,
    the position of its latest change and the number of ``superseded`` changes.
    """
    latest_changes = materialize(
        merge.compact_batch(Dataset(spark, data_dir).changes(spec), spec)
    )
    routes = {
        "upserts": upserts(latest_changes, spec),
        "deletes": deletes(latest_changes, spec),
    }
    save_all(spark, resolve_output_folder(spark, out_dir, "routed"), routes)
    return latest_changes.selectExpr(
        spec.key,
        *(f"IF({IS_DELETE}, NULL, {name}) AS {name}" for name in spec.value_columns),
        f"IF({IS_DELETE}, 'delete', 'upsert') AS route",
        *POSITION_COLUMNS,
        "superseded",
    )


def merge_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the inventory log into its replica as one batch, and report the action for each key.

    Writes the merged table and the merge actions. Returns a row per changed id with its old and
    new values and an ``action``: insert, update, unchanged, delete, or skip (a delete for an
    unknown id).
    """
    data = Dataset(spark, data_dir)
    replica = data.replica(INVENTORY)
    latest_changes = materialize(get_latest_changes(data.changes(INVENTORY), INVENTORY))
    outputs = {
        "merged": merge.merge_latest(replica, latest_changes, INVENTORY),
        "actions": merge.classify_merge_actions(replica, latest_changes, INVENTORY),
    }
    written = save_all(spark, resolve_output_folder(spark, out_dir, "merge"), outputs)
    return written["actions"].selectExpr(
        "inventory_id",
        "action",
        "old.quantity AS old_quantity",
        "new.quantity AS new_quantity",
        "old.updated_at AS old_updated_at",
        "new.updated_at AS new_updated_at",
    )


def compact_change_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TableSpec = INVENTORY,
    keep_deletes_days: float = 7,
) -> DataFrame:
    """Write a compacted log with only the messages needed to rebuild its table, plus recent deletes.

    Reduces the cost of later backfills. Returns each key's latest change as the original message,
    unless it is a delete more than ``keep_deletes_days`` older than the end of the log.
    """
    log = Dataset(spark, data_dir).log(spec)
    compacted = materialize(
        merge.compact_log(log, spec, timedelta(days=keep_deletes_days))
    )
    save(
        compacted.drop(spec.key),
        f"{resolve_output_folder(spark, out_dir, 'compacted')}/{spec.topic}",
    )
    raw_value = decode_utf8("msg_value").alias("raw_value")
    return compacted.select(
        spec.key, *POSITION_COLUMNS, "topic", "msg_key", raw_value, "msg_time"
    )


def repartition_change_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TableSpec = INVENTORY,
    num_partitions: int = 12,
) -> DataFrame:
    """Write a copy of a log with a new partition count, assigning each key to a single partition.

    Also writes ``positions``, a mapping that consumers can use to translate their offsets. Returns
    every message with its old position, its id, and its ``new_partition`` and ``new_offset``.
    """
    reassigned = materialize(
        repartitioned(Dataset(spark, data_dir).log(spec), spec, num_partitions)
    )
    new_position = {
        "msg_partition": reassigned.new_partition,
        "msg_offset": reassigned.new_offset,
    }
    mapping_columns = (*POSITION_COLUMNS, spec.key, "new_partition", "new_offset")
    outputs = {
        spec.topic: reassigned.withColumns(new_position).select(*LOG_COLUMNS),
        "positions": reassigned.select(*mapping_columns),
    }
    save_all(spark, resolve_output_folder(spark, out_dir, "repartitioned"), outputs)
    raw_value = decode_utf8("msg_value").alias("raw_value")
    return reassigned.select(
        *mapping_columns, "topic", "msg_key", raw_value, "msg_time"
    )


def cascade_parent_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish cascading inventory deletes for deleted products and warehouses.

    Intended for feeds that contain only the parent delete. Returns each ``replica_inventory`` row
    whose parent's latest change is a delete, with the ``cause`` and ``deleted_at``.
    """
    data = Dataset(spark, data_dir)
    parent_changes = {spec: data.changes(spec) for spec in PARENT_TABLES}
    cascade_deletes = integrity.build_cascade_deletes(
        data.replica(INVENTORY), INVENTORY, parent_changes
    )
    cascade_deletes = materialize(cascade_deletes)
    events = cascade_deletes.withColumns(
        {"before": F.struct(*INVENTORY.columns), "msg_time": F.col("deleted_at")}
    )
    messages = to_appended_messages(events, data.log_if_any(INVENTORY), INVENTORY)
    save(
        messages,
        f"{resolve_output_folder(spark, out_dir, 'cascade')}/{INVENTORY.topic}",
    )
    return cascade_deletes


def filtered_change_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    row_filter: str = "is_active",
) -> DataFrame:
    """Publish the change feed for a filtered product replica, by default active products only.

    ``row_filter`` is the SQL predicate that selects products. Returns the written changes: a create
    when a product starts matching, updates while it matches, and a delete when it stops matching.
    """
    events = history.build_filtered_feed(
        Dataset(spark, data_dir).changes(PRODUCTS), PRODUCTS, row_filter
    )
    folder = f"{resolve_output_folder(spark, out_dir, 'filtered')}/{PRODUCTS.topic}"
    written = save(encode(events, PRODUCTS), folder)
    return read_changes(written, PRODUCTS).drop("msg_time", "is_active")


def stream_archive_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive each raw stream message once, partitioned by date, and summarize the archive.

    Preserves history beyond the broker's retention period. Returns a row per ``entity``,
    ``msg_date`` and broker partition with its message count, byte count and offset range.
    """
    archive = LogArchive(spark, resolve_output_folder(spark, out_dir, "archive"))
    supervise_queries([archive.start(Dataset(spark, data_dir).stream)])
    return (
        archive.read()
        .groupBy("entity", "msg_date", "msg_partition")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count_if(msg_value IS NULL) AS null_values"),
            F.expr("coalesce(sum(octet_length(msg_value)), 0) AS value_bytes"),
            F.expr("min(msg_offset) AS first_offset"),
            F.expr("max(msg_offset) AS last_offset"),
        )
    )


def stream_dedup_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TableSpec = INVENTORY,
) -> DataFrame:
    """Deduplicate a change stream, regardless of how often or how late a change is redelivered.

    After an outage, a connector replays changes at new offsets, which would inflate downstream
    counts. Returns the written feed: the distinct combinations of column values, ``lsn`` and op.
    """
    feed = DeduplicatedFeed(
        spark, resolve_output_folder(spark, out_dir, "deduplicated"), spec
    )
    supervise_queries([feed.start(Dataset(spark, data_dir).stream)])
    return feed.read()
