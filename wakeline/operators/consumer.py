"""Compute a consumer's batch counts, backlog and latency from its recorded offsets.

*Batch offsets* have one row per topic, batch and partition, with the batch's exclusive
``end_offset`` and its ``committed_at`` time, which is null if the batch has not committed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.instants import micros_between, to_utc_date
from wakeline.functions.numbers import floor_divide, total
from wakeline.messages import BROKER_ORDER, IS_DELETE, POSITION_COLUMNS
from wakeline.operators.changes import union_all
from wakeline.operators.ordered import min_after, scan, sum_after, sum_before
from wakeline.operators.search import with_rank
from wakeline.operators.skew import lookup_join, skew_join
from wakeline.session import MAX_BROADCAST_ROWS
from wakeline.spec import TableSpec
from wakeline.workspace import materialize

_PARTITION_COLUMNS = ["topic", "msg_partition"]


def assign_batches(messages: DataFrame, batch_offsets: DataFrame) -> DataFrame:
    """Add the ``batch_id`` and ``committed_at`` of the first batch that read past each message.

    Both are null for messages that no batch reached. The search and merge strategies both avoid a
    range join that would pair each message with every later batch offset.
    """
    offset_count = batch_offsets.count()
    if offset_count <= MAX_BROADCAST_ROWS.get(batch_offsets.sparkSession):
        return _assign_by_search(messages, batch_offsets, offset_count)
    return _assign_by_merge(messages, batch_offsets)


def _assign_by_search(
    messages: DataFrame, batch_offsets: DataFrame, offset_count: int
) -> DataFrame:
    """Broadcast and search each partition's sorted batch offsets to avoid shuffling messages."""
    descending_window = Window.partitionBy(*_PARTITION_COLUMNS).orderBy(
        F.desc("end_offset")
    )
    sorted_offsets = (
        batch_offsets.withColumn(
            "batch", F.min(F.struct("batch_id", "committed_at")).over(descending_window)
        )
        .groupBy(*_PARTITION_COLUMNS)
        .agg(F.expr("sort_array(collect_list(struct(end_offset, batch))) AS marks"))
        .selectExpr(
            *_PARTITION_COLUMNS, "marks.end_offset AS ends", "marks.batch AS batches"
        )
    )
    joined = messages.join(F.broadcast(sorted_offsets), _PARTITION_COLUMNS, "left")
    return (
        with_rank(joined, "passed", "msg_offset", "ends", offset_count)
        .withColumn("batch", F.get("batches", "passed"))
        .select(*messages.columns, "batch.*")
    )


def _assign_by_merge(messages: DataFrame, batch_offsets: DataFrame) -> DataFrame:
    """Sort batch boundaries and messages together per partition, then look ahead for the batch."""
    boundaries = batch_offsets.selectExpr(
        *_PARTITION_COLUMNS,
        "end_offset AS msg_offset",
        "false AS is_message",
        "struct(batch_id, committed_at) AS mark",
    )
    # End offsets are exclusive, so a boundary sorts before the message at the same offset.
    combined = union_all([messages.selectExpr("*", "true AS is_message"), boundaries])
    assigned = scan(
        combined,
        _PARTITION_COLUMNS,
        ["msg_offset", "is_message"],
        batch=min_after("mark"),
    )
    return assigned.filter("is_message").select(*messages.columns, "batch.*")


def compute_batch_counts(headers: DataFrame, batch_offsets: DataFrame) -> DataFrame:
    """Count the messages, changes, upserted keys and deleted keys in each recorded batch."""
    messages = headers.selectExpr(
        "entity",
        "topic",
        *POSITION_COLUMNS,
        "IF(is_change, id, NULL) AS id",
        f"{IS_DELETE} AS is_delete",
    )
    key_stats = (
        assign_batches(messages.distinct(), batch_offsets)
        .groupBy("topic", "batch_id", "entity", "id")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr(
                f"max_by(is_delete, struct({', '.join(BROKER_ORDER)})) AS ends_deleted"
            ),
        )
    )
    batch_counts = key_stats.groupBy("topic", "batch_id").agg(
        F.expr("sum(messages) AS messages"),
        F.expr("sum(IF(id IS NULL, 0, messages)) AS changes"),
        F.expr("count_if(id IS NOT NULL AND NOT ends_deleted) AS upserts"),
        F.expr("count_if(id IS NOT NULL AND ends_deleted) AS deletes"),
    )
    recorded_batches = batch_offsets.select("topic", "batch_id").distinct()
    return recorded_batches.join(batch_counts, ["topic", "batch_id"], "left").fillna(0)


def get_committed_offsets(batch_offsets: DataFrame) -> DataFrame:
    """Return each recorded partition's committed offset (exclusive), or 0 if it has no commits."""
    offset_sql = "coalesce(max(IF(committed_at IS NULL, NULL, end_offset)), 0) AS committed_offset"
    return batch_offsets.groupBy(*_PARTITION_COLUMNS).agg(F.expr(offset_sql))


def compute_backlog(messages: DataFrame, batch_offsets: DataFrame) -> DataFrame:
    """Summarize each partition's uncommitted messages. ``messages`` needs an ``entity`` column."""
    committed_offsets = get_committed_offsets(batch_offsets)
    message_sizes = messages.selectExpr(
        "entity",
        "topic",
        *POSITION_COLUMNS,
        "msg_time",
        "octet_length(msg_value) AS size",
    )
    pending = (
        lookup_join(message_sizes, committed_offsets, _PARTITION_COLUMNS, "left")
        .filter("msg_offset >= coalesce(committed_offset, 0)")
        .distinct()
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.expr("count(*) AS pending"),
            F.expr("sum(size) AS pending_bytes"),
            F.expr("min(msg_time) AS oldest_pending"),
        )
    )
    return (
        messages.groupBy(*_PARTITION_COLUMNS)
        .agg(F.max("msg_offset").alias("latest_offset"))
        .join(committed_offsets, _PARTITION_COLUMNS, "left")
        .select(*_PARTITION_COLUMNS, "committed_offset", "latest_offset")
        .join(pending, _PARTITION_COLUMNS, "left")
        .fillna(0, ["committed_offset", "pending", "pending_bytes"])
    )


def compute_daily_latency(
    headers: DataFrame,
    batch_offsets: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute exact daily percentiles of the latency from source commit to batch commit, in ms.

    Percentiles come from a cumulative histogram, so no task holds all of a day's latencies.
    """
    changes = headers.filter("op != 'r' AND commit_ms IS NOT NULL").select(
        "entity",
        "topic",
        *POSITION_COLUMNS,
        "commit_ms",
        to_utc_date("msg_time").alias("msg_date"),
    )
    latency = F.expr("try_subtract(unix_millis(committed_at), commit_ms) AS latency")
    histogram = (
        assign_batches(changes.distinct(), batch_offsets)
        .groupBy("entity", "msg_date", latency)
        .agg(
            F.expr("count(committed_at) AS applied"),
            F.expr("count_if(committed_at IS NULL) AS unapplied"),
        )
    )
    cumulative = scan(
        histogram,
        ["entity", "msg_date"],
        ["latency"],
        faster=sum_before("applied"),
        slower=sum_after("applied"),
    ).fillna(0, ["faster", "slower"])

    def build_percentile_sql(percentile: int) -> str:
        condition = (
            f"100 * (faster + applied) >= {percentile:d} * (faster + applied + slower)"
        )
        return f"min(IF({condition}, latency, NULL)) AS p{percentile}_ms"

    return cumulative.groupBy("entity", "msg_date").agg(
        total("applied").alias("applied"),
        total("unapplied").alias("unapplied"),
        *(F.expr(build_percentile_sql(percentile)) for percentile in percentiles),
        F.max("latency").alias("max_ms"),
    )


def compute_cascade_delays(
    headers: DataFrame, batch_offsets: DataFrame, child_spec: TableSpec
) -> DataFrame:
    """Compute the delay between applying a parent delete and the child deletes in its transaction.

    The delay, ``orphan_ms``, is null if any of the deletes is unapplied or no child was deleted.
    """
    deletes = headers.filter(IS_DELETE).select(
        "entity", "topic", *POSITION_COLUMNS, "id", "tx_id"
    )
    batched_deletes = materialize(assign_batches(deletes.distinct(), batch_offsets))
    all_applied_at_sql = "IF(every(applied_at IS NOT NULL), max(applied_at), NULL)"
    cascades = (
        batched_deletes.filter(
            (F.col("entity") == child_spec.name) & F.col("tx_id").isNotNull()
        )
        .groupBy("tx_id", "id")
        .agg(F.expr("min(committed_at) AS applied_at"))
        .groupBy("tx_id")
        .agg(
            F.expr("count(*) AS child_deletes"),
            F.expr(f"{all_applied_at_sql} AS children_applied_at"),
        )
    )
    parent_deletes = batched_deletes.filter(
        F.col("entity").isin([key.parent for key in child_spec.foreign_keys])
    )
    joined = skew_join(
        parent_deletes.filter("tx_id IS NOT NULL"), cascades, ["tx_id"], "left"
    )
    delay_micros = micros_between("committed_at", "children_applied_at")
    return union_all([joined, parent_deletes.filter("tx_id IS NULL")]).select(
        "entity",
        *POSITION_COLUMNS,
        "id",
        F.expr("coalesce(child_deletes, 0) AS child_deletes"),
        F.col("committed_at").alias("parent_applied_at"),
        "children_applied_at",
        F.when(delay_micros < 0, 0)
        .otherwise(floor_divide(delay_micros, 1000))
        .alias("orphan_ms"),
    )
