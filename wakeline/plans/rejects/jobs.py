"""Jobs that write, monitor, analyse and redrive rejected messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.catalog import INVENTORY, PRODUCTS, WAREHOUSES
from wakeline.operators import dead_letters, quality
from wakeline.operators.root_causes import cluster_letters
from wakeline.sinks.topics import FolderTopics
from wakeline.sources.dataset import Dataset
from wakeline.spec import TableSpec
from wakeline.streaming.replication import start_dead_letters
from wakeline.streaming.runner import supervise_queries
from wakeline.streaming.traffic import RejectRates
from wakeline.workspace import resolve_output_folder, save


def _run_dead_letter_job(
    spark: SparkSession, data_dir: str, out_dir: str | None, spec: TableSpec
) -> DataFrame:
    folder = resolve_output_folder(spark, out_dir, "dead-letters")
    topics = FolderTopics(f"{folder}/topics")
    checkpoint = f"{folder}/checkpoints/{spec.dead_letter_topic}"
    supervise_queries(
        [
            start_dead_letters(
                Dataset(spark, data_dir).stream(spec), spec, topics, checkpoint
            )
        ]
    )
    return dead_letters.from_records(topics.read(spark, spec.dead_letter_topic))


def dead_letter_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream invalid product messages to their dead-letter topic and read the topic back.

    Each dead letter stores the original payload and position with the rejection reason, so it can
    be repaired and redriven. Returns one row per rejected message.
    """
    return _run_dead_letter_job(spark, data_dir, out_dir, PRODUCTS)


def dead_letter_warehouses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream invalid warehouse messages to their dead-letter topic and read the topic back.

    Each dead letter stores the original payload and position with the rejection reason, so it can
    be repaired and redriven. Returns one row per rejected message.
    """
    return _run_dead_letter_job(spark, data_dir, out_dir, WAREHOUSES)


def dead_letter_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream invalid inventory messages to their dead-letter topic and read the topic back.

    Each dead letter stores the original payload and position with the rejection reason, so it can
    be repaired and redriven. Returns one row per rejected message.
    """
    return _run_dead_letter_job(spark, data_dir, out_dir, INVENTORY)


def stream_reject_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each log's reject rate over sliding windows and flag incidents.

    Returns one row per ``entity`` and one-hour window, sliding every 15 minutes. ``alert`` marks
    windows with at least 20 messages and a reject rate above 10%.
    """
    view = RejectRates(spark, resolve_output_folder(spark, out_dir, "reject-rates"))
    return view.catch_up(Dataset(spark, data_dir).stream)


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the archived dead letters by topic, reason and day.

    Helps prioritise fixes. ``letters`` counts rejected messages and ``deliveries`` counts their
    dead-letter records; corrupt records are reported as ``UNREADABLE``.
    """
    return dead_letters.summarize_dead_letters(Dataset(spark, data_dir).letters())


def cluster_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the archived dead letters by root cause, with an example of each.

    One error type may have several causes that need different fixes. Returns one row per topic,
    error type, ``payload_form`` and ``detail``, such as "quantity is a number in quotes".
    """
    return cluster_letters(Dataset(spark, data_dir).letters())


def redrive_dead_letters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TableSpec = INVENTORY,
) -> DataFrame:
    """Merge recoverable dead letters into a copy of the replica and republish the rest.

    Recovers double-encoded or double-wrapped envelopes without overwriting newer rows.
    Returns the full repaired table, with ``redriven`` marking the rows written.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "redrive")
    result = dead_letters.redrive(data.letters(), data.replica(spec), spec)
    repaired_df = save(result.table, f"{folder}/{spec.name}")
    FolderTopics(f"{folder}/topics").publish(
        spec.dead_letter_topic, result.still_failing
    )
    return repaired_df


def stale_rows_from_rejects(
    spark: SparkSession, data_dir: str, spec: TableSpec = INVENTORY
) -> DataFrame:
    """Find rows that are stale because their latest message was rejected.

    This cannot be detected from the replica alone. Returns one row per stale id, with the last
    ``applied_offset`` and the count (``refused``), start time and reason of later rejections.
    """
    return quality.find_stale_rows(Dataset(spark, data_dir).log(spec), spec)
