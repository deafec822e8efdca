"""Jobs that monitor change log health and consumer progress."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.catalog import INVENTORY, PRODUCTS
from wakeline.models.volume import score_hourly_volume
from wakeline.operators import consumer, log_health, sketches
from wakeline.operators.changes import (
    union_by_entity,
    extract_change_headers,
    extract_headers,
)
from wakeline.sources.dataset import Dataset
from wakeline.spec import TableSpec
from wakeline.streaming.traffic import UpdateBursts
from wakeline.workspace import resolve_output_folder


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are missing from the archived logs.

    A gap may indicate lost changes. Returns a row per gap in each ``entity`` and partition, with
    its size and the timestamps of the messages on either side.
    """
    return log_health.find_gaps(union_by_entity(Dataset(spark, data_dir).logs()))


def key_partition_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple partitions, where ordering by offset may select the wrong change.

    Returns a row per affected ``entity`` and ``id`` with the position of the selected change.
    ``newer_change_loses`` flags keys for which a change that was sent later is ignored.
    """
    return log_health.find_multi_partition_keys(
        extract_change_headers(Dataset(spark, data_dir).logs())
    )


def out_of_order_updates(
    spark: SparkSession, data_dir: str, spec: TableSpec = INVENTORY
) -> DataFrame:
    """Find late or redelivered changes that revert a row to an older state.

    Returns each upsert whose ``updated_at`` is earlier than ``newest_before``, the maximum over its
    key's preceding upserts. If ``is_final`` is true, the replica is left with the stale state.
    """
    return log_health.find_out_of_order_upserts(
        Dataset(spark, data_dir).changes(spec), spec
    )


def before_image_mismatches(
    spark: SparkSession, data_dir: str, spec: TableSpec = PRODUCTS
) -> DataFrame:
    """Detect lost changes by comparing each before image with the replica's previous state.

    Returns each update or delete whose before image does not match the key's previous change, with
    that change's offset and the ``differing_columns``.
    """
    return log_health.find_before_image_mismatches(
        Dataset(spark, data_dir).changes(spec, "before"), spec
    )


def lifecycle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid op sequences, such as an update to a deleted row.

    Returns each such change with its ``previous_op`` and an ``anomaly``: update_unknown,
    delete_unknown, revived, deleted_twice or created_twice.
    """
    return log_health.find_invalid_op_sequences(
        extract_change_headers(Dataset(spark, data_dir).logs())
    )


def batch_delete_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages, upserted keys and deleted keys in each recorded batch.

    Helps trace a mass delete to its batch. Returns a row per topic and batch in ``batch_marks``,
    including empty batches. Each key is classified by its latest change in the batch.
    """
    data = Dataset(spark, data_dir)
    return consumer.compute_batch_counts(
        extract_headers(data.logs()), data.batch_marks()
    )


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag for each partition.

    Offsets may have gaps, so this counts messages instead of subtracting offsets. Returns a row per
    topic and partition with the count, total bytes and oldest timestamp of ``pending`` messages.
    """
    data = Dataset(spark, data_dir)
    return consumer.compute_backlog(union_by_entity(data.logs()), data.batch_marks())


def replication_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of the latency from source commit to replica.

    Returns a row per ``entity`` and ``msg_date`` with ``applied`` and ``unapplied`` change counts,
    and latency percentiles of applied changes in milliseconds. Snapshot reads are excluded.
    """
    data = Dataset(spark, data_dir)
    return consumer.compute_daily_latency(
        extract_change_headers(data.logs(), "commit_ms"), data.batch_marks()
    )


def stream_update_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find bursts of rapid changes to one inventory row, which batch compaction collapses.

    Bursts may indicate a client stuck in a loop. Returns a row per session of two or more changes
    with no gap over 30 minutes, with its time range, counts and quantity range.
    """
    view = UpdateBursts(spark, resolve_output_folder(spark, out_dir, "bursts"))
    return view.catch_up(Dataset(spark, data_dir).stream)


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys changed per day and trailing week, for sizing merges.

    Returns a row per ``entity`` and ``msg_date`` with an exact count of ``changes`` and the
    estimates ``day_keys`` and ``week_keys``.
    """
    return sketches.estimate_changed_keys(
        extract_change_headers(Dataset(spark, data_dir).logs())
    )


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of capture lag to detect connector outages.

    Capture lag is the time from source commit to publication; snapshot reads are excluded. Returns
    a row per ``entity`` and ``hour_start``, in which ``changes`` and ``max_ms`` are exact.
    """
    return sketches.estimate_capture_lag(
        extract_change_headers(Dataset(spark, data_dir).logs(), "commit_ms")
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the hot keys that cause data skew in each log.

    Returns every ``entity`` and ``id`` with at least ``min_share`` of the log's ``total`` changes,
    and none below half that threshold, each with an estimated count of its ``changes``.
    """
    return sketches.find_frequent_keys(
        extract_change_headers(Dataset(spark, data_dir).logs()), min_share
    )


def detect_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    train_start: datetime = datetime(2025, 3, 4, tzinfo=UTC),
    monitor_start: datetime = datetime(2025, 3, 24, tzinfo=UTC),
    monitor_end: datetime = datetime(2025, 3, 31, tzinfo=UTC),
) -> DataFrame:
    """Model each log's hourly message volume, and flag anomalous drops and spikes.

    Trains on the hours before ``monitor_start``. Returns a row per ``entity`` and hour with its
    count of ``messages``, the ``expected`` count, its bounds and ``is_anomaly``.
    """
    return score_hourly_volume(
        Dataset(spark, data_dir).logs(), train_start, monitor_start, monitor_end
    )
