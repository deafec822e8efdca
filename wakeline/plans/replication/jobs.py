"""Jobs that replicate the archived logs, and drills that use them to test recovery.

Streaming jobs resume from their checkpoints when rerun with the same ``out_dir``.
Drills write the log to an input folder in stages, so each run needs a new ``out_dir``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.catalog import INVENTORY, PRODUCTS, TABLES, WAREHOUSES
from wakeline.jdbc import Database
from wakeline.messages import POSITION_COLUMNS, SNAPSHOT_GENERATION, SOURCE_ORDER
from wakeline.operators import accounting
from wakeline.operators.changes import union_by_entity, read_changes, union_all
from wakeline.operators.dead_letters import from_records
from wakeline.operators.skew import semi_join, skew_join
from wakeline.session import run_concurrently
from wakeline.sinks.database import DatabaseReplica
from wakeline.sinks.replica import ParquetReplica, Replica
from wakeline.sinks.unique import UniqueReplica
from wakeline.sources.dataset import Dataset
from wakeline.sources.streams import FolderSource
from wakeline.spec import Field, TableSpec
from wakeline.streaming.current_state import SoftDeleteReplica
from wakeline.streaming.pacing import in_batches
from wakeline.streaming.progress import ProgressLog
from wakeline.streaming.replication import (
    Replication,
    backfill_folder,
    bootstrap,
    replicate,
)
from wakeline.workspace import materialize, resolve_output_folder, save

# Drill defaults: the interruption time, the schema change time and the column to add.
DEFAULT_INTERRUPTION_TIME = datetime(2025, 3, 17, tzinfo=UTC)
DEFAULT_SCHEMA_CHANGE_TIME = datetime(2025, 3, 24, tzinfo=UTC)
BARCODE_FIELD = Field("barcode", "string")

type _FolderJob = Replication[FolderSource, ParquetReplica]


def _seeded(
    data: Dataset, spec: TableSpec, source: FolderSource, folder: str
) -> _FolderJob:
    """Create a Parquet replication job seeded from the table's existing replica."""
    replication = Replication.in_folder(data.spark, spec, source, folder)
    replication.replica.seed(data.replica(spec))
    return replication


def _run_replications(
    spark: SparkSession, data_dir: str, out_dir: str | None, specs: Sequence[TableSpec]
) -> list[_FolderJob]:
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "replication")
    job_factories = [
        partial(_seeded, data, spec, data.log_source(spec), folder) for spec in specs
    ]
    replications = run_concurrently(spark, job_factories)
    replicate(spark, replications)
    return replications


def replicate_all_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replicate the three tables as independent streams and return all their stored rows.

    Runs the full service on archived logs: each table has its own replica, dead-letter topic and
    checkpoint. The streams are not synchronised, so an inventory row is kept even if its parent is
    missing. Returns one row per ``entity`` and ``id``, with nulls in the other tables' columns.
    """
    replicas = {
        job.spec: job.replica.read(f"{job.spec.key} AS id")
        for job in _run_replications(spark, data_dir, out_dir, TABLES)
    }
    id_columns = ("id", "inventory_id", "product_id", "warehouse_id")
    value_columns = (
        "name",
        "category",
        "location",
        "price",
        "is_active",
        "quantity",
        "updated_at",
    )
    return union_by_entity(replicas).select("entity", *id_columns, *value_columns)


def account_for_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Audit a replication run for silent data loss by reconciling every message with its outputs.

    ``run_dir`` is the ``out_dir`` of an earlier ``replicate_all_tables``; if omitted, that job runs
    first. Returns one row per ``entity`` and partition with a count of each outcome.
    ``unaccounted`` is 0 after a correct run; any unaccounted messages are written out in full.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "account")
    if run_dir is None:
        run_dir = f"{folder}/run"
        _run_replications(spark, data_dir, run_dir, TABLES)

    def audit_table(spec: TableSpec) -> DataFrame:
        job = Replication.in_folder(spark, spec, data.log_source(spec), run_dir)
        log = data.log(spec)
        topics = (spec.dead_letter_topic, spec.quarantine_topic)
        rejected_dfs = (
            from_records(job.rejects.read(spark, topic)) for topic in topics
        )
        outcomes_df = materialize(
            accounting.classify_message_outcomes(
                log, spec, job.replica.read(), *rejected_dfs
            )
        )
        unaccounted_df = outcomes_df.filter(
            F.col("fate") == accounting.UNACCOUNTED
        ).select(*POSITION_COLUMNS)
        save(
            semi_join(log, unaccounted_df).distinct(),
            f"{folder}/unaccounted/{spec.name}",
        )
        return accounting.count_outcomes(outcomes_df)

    outcome_counts = run_concurrently(
        spark, [partial(audit_table, spec) for spec in TABLES]
    )
    return union_by_entity(dict(zip(TABLES, outcome_counts, strict=True)))


def replicate_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bring the products replica up to date from its change stream.

    Starts from ``replica_products``. Each product's latest change deletes it or overwrites all its
    columns, including with nulls. Returns the stored replica.
    """
    (job,) = _run_replications(spark, data_dir, out_dir, [PRODUCTS])
    return job.replica.read()


def replicate_warehouses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bring the warehouses replica up to date from its change stream.

    Starts from ``replica_warehouses``. Each warehouse's latest change deletes it or overwrites all
    its columns, including with nulls. Returns the stored replica.
    """
    (job,) = _run_replications(spark, data_dir, out_dir, [WAREHOUSES])
    return job.replica.read()


def replicate_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bring the inventory replica up to date from its change stream.

    Starts from ``replica_inventory``. Each id's latest change deletes or overwrites its row;
    foreign keys are not checked. Returns the stored replica.
    """
    (job,) = _run_replications(spark, data_dir, out_dir, [INVENTORY])
    return job.replica.read()


def replicate_by_source_position(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replicate the inventory in source log order, which is unaffected by resent messages.

    With offset ordering, resending an old update would restore a deleted row. Here the highest
    ``lsn`` takes precedence. Returns the stored replica with that ``lsn``, null for unchanged rows.
    """
    (job,) = _run_replications(
        spark, data_dir, out_dir, [replace(INVENTORY, order=SOURCE_ORDER)]
    )
    return job.replica.read("lsn")


def replicate_recreated_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replicate the inventory, then continue into the same replica after its topic is recreated.

    Offsets reset in ``recreated_inventory_log``, so it is a new generation with its own checkpoint
    and rejects. Returns the replica with the ``generation`` that last wrote each row: 1 or 2, or 0
    if neither changed it.
    """
    folder = resolve_output_folder(spark, out_dir, "recreated")
    (job,) = _run_replications(spark, data_dir, folder, [INVENTORY])
    source = Dataset(spark, data_dir).recreated_log_source(INVENTORY)
    next_job = Replication.in_folder(spark, INVENTORY, source, f"{folder}/recreated")
    replicate(
        spark, [replace(next_job, replica=job.replica, generation=job.generation + 1)]
    )
    return job.replica.read(
        f"greatest(generation - {job.generation} + 1, 0) AS generation"
    )


def replicate_soft_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replicate the inventory with soft deletes, retaining the last values of deleted rows.

    For consumers that still need to resolve deleted ids. Returns one row per id that ever changed,
    with ``is_deleted``, ``deleted_at`` and the position of its latest change.
    """
    view = SoftDeleteReplica(
        spark, resolve_output_folder(spark, out_dir, "soft-deletes"), INVENTORY
    )
    return view.catch_up(Dataset(spark, data_dir).stream)


def _resolve_database(
    spark: SparkSession,
    url: str | None,
    properties: Mapping[str, str] | None,
    out_dir: str | None,
) -> Database:
    """Return the database at ``url``, or an embedded one with the job checkpoint's lifetime."""
    if url:
        return Database(spark, url, properties or {})
    return Database.embedded(spark, out_dir and f"{out_dir}/database")


def _replicate_in_batches(
    data: Dataset, spec: TableSpec, target: Replica, batches: int, folder: str
) -> None:
    throttled_source = in_batches(
        data.spark, data.log_source(spec), batches, f"{folder}/pacing/{spec.name}"
    )
    job = Replication.in_folder(data.spark, spec, throttled_source, folder)
    replicate(data.spark, [replace(job, replica=target)])


def replicate_to_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    batches: int = 2,
    spec: TableSpec = PRODUCTS,
) -> DataFrame:
    """Replicate a change stream into a relational table and return the table's contents.

    The log is read in about ``batches`` micro-batches, each staged by the executors and merged in
    one transaction. Without a JDBC ``url`` the target is an embedded database, which works only in
    local mode.
    """
    target = DatabaseReplica(_resolve_database(spark, url, properties, out_dir), spec)
    folder = resolve_output_folder(spark, out_dir, "database")
    _replicate_in_batches(Dataset(spark, data_dir), spec, target, batches, folder)
    return target.read()


def enforce_target_constraints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    batches: int = 2,
) -> DataFrame:
    """Replicate the inventory into a table with a unique constraint on product and warehouse.

    When live rows conflict, the most recently updated is stored and the others are held until the
    unique key is free. The database is chosen as in ``replicate_to_database``. Returns every live
    row with its ``status``, stored or held, and the ``stored_id`` for its unique key.
    """
    database = _resolve_database(spark, url, properties, out_dir)
    folder = resolve_output_folder(spark, out_dir, "constrained")
    target = UniqueReplica(database, INVENTORY, f"{folder}/held")
    _replicate_in_batches(Dataset(spark, data_dir), INVENTORY, target, batches, folder)

    (unique_key,) = INVENTORY.unique
    stored_df = materialize(target.read()).withColumn("stored_id", F.col(INVENTORY.key))
    held_df = skew_join(
        target.held(), stored_df.select(*unique_key, "stored_id"), unique_key, "left"
    )
    return union_all(
        df.select(*INVENTORY.columns, F.lit(status).alias("status"), "stored_id")
        for status, df in {"stored": stored_df, "held": held_df}.items()
    )


def stream_progress_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Process the three logs under a rate limit and report metrics and lag per micro-batch.

    Shows whether a rate limit lets the streams catch up. Returns one row per ``entity`` and
    ``batch_id`` with its counts, retries, duration, and remaining lag in rows and message time.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "catch-up")
    progress = ProgressLog(spark, f"{folder}/progress")

    def create_job(spec: TableSpec) -> _FolderJob:
        throttled_source = in_batches(
            spark, data.log_source(spec), batches, f"{folder}/pacing/{spec.name}"
        )
        job = Replication.in_folder(spark, spec, throttled_source, folder)
        return replace(job, on_batch=progress.catching_up(throttled_source.read(spark)))

    replicate(
        spark, run_concurrently(spark, [partial(create_job, spec) for spec in TABLES])
    )
    return progress.read().drop(
        "generation", "query_id", "newest_message_ms", "finished_ms"
    )


def bootstrap_from_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bootstrap a new inventory replica from a source snapshot, then apply its change stream.

    For logs that do not cover the table's full history. Logged changes take precedence over the
    snapshot, so the two may overlap. Returns the replica with each row's ``origin``.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "bootstrap")
    job = Replication.in_folder(spark, INVENTORY, data.log_source(INVENTORY), folder)
    bootstrap(spark, job, data.source, f"{folder}/snapshots/{INVENTORY.name}")
    replicate(spark, [job])
    return job.replica.read(
        f"IF(generation = {SNAPSHOT_GENERATION}, 'snapshot', 'log') AS origin"
    )


def backfill_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the inventory from its full log in one batch run that a stream can resume from.

    Fully replaces any existing replica, dead-letters invalid messages and records each
    partition's next offset. ``replicate_inventory`` on the same ``out_dir`` then reads only new
    files. Returns the new replica.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "backfill")
    job = Replication.in_folder(spark, INVENTORY, data.log_source(INVENTORY), folder)
    backfill_folder(spark, job)
    return job.replica.read()


def purge_delete_markers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TableSpec = INVENTORY,
    keep_offsets: int = 500,
) -> DataFrame:
    """Update a replica, then purge delete markers no longer needed to guard against late changes.

    A marker expires once it is at least ``keep_offsets`` behind the replica's latest change from
    the same partition. Returns all markers present before the purge, with a ``purged`` flag.
    """
    (job,) = _run_replications(spark, data_dir, out_dir, [spec])
    markers_df = job.replica.delete_markers()
    job.replica.purge(keep_offsets)
    retained_df = job.replica.delete_markers().selectExpr(spec.key, "false AS purged")
    return markers_df.join(retained_df, spec.key, "left").fillna(True, "purged")


def _create_drill_job(data: Dataset, spec: TableSpec, folder: str) -> _FolderJob:
    """Create a seeded replication job whose input folder a drill populates in stages."""
    return _seeded(data, spec, FolderSource(f"{folder}/inbox"), folder)


def _deliver_and_run(job: _FolderJob, messages: DataFrame) -> None:
    job.source.deliver(messages)
    replicate(messages.sparkSession, [job])


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_at: datetime = DEFAULT_INTERRUPTION_TIME,
) -> DataFrame:
    """Drill: stop the inventory job, restart it from its checkpoint and return both replica states.

    The first run processes messages sent before ``stop_at`` and the second the rest. Returns the
    replica for each ``phase``, stopped and resumed; the latter matches an uninterrupted run.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "resume")
    is_before_stop = F.col("msg_time") < stop_at

    def run_phase(phase: str, messages: DataFrame) -> DataFrame:
        job = _create_drill_job(data, INVENTORY, folder)
        _deliver_and_run(job, messages)
        return job.replica.read().select(F.lit(phase).alias("phase"), "*")

    log = data.log(INVENTORY)
    return run_phase("stopped", log.filter(is_before_stop)).unionByName(
        run_phase("resumed", log.filter(~is_before_stop))
    )


def replay_after_lost_checkpoint(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rewind_to: datetime = DEFAULT_INTERRUPTION_TIME,
) -> DataFrame:
    """Drill: replay recent product messages onto an up-to-date replica using a new checkpoint.

    Shows that replaying from ``rewind_to`` is idempotent. Returns the resulting replica, with the
    number of ``replayed_changes`` for each row.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "replay")
    (job,) = _run_replications(spark, data_dir, folder, [PRODUCTS])
    replay_source = FolderSource(f"{folder}/replay/inbox")
    replay_job = replace(
        job, source=replay_source, checkpoint=f"{folder}/replay/checkpoint"
    )
    _deliver_and_run(
        replay_job, data.log(PRODUCTS).filter(F.col("msg_time") >= rewind_to)
    )

    replayed_df = (
        read_changes(replay_source.read(spark), PRODUCTS)
        .select(PRODUCTS.key, *POSITION_COLUMNS)
        .distinct()
    )
    counts_df = replayed_df.groupBy(PRODUCTS.key).agg(
        F.count("*").alias("replayed_changes")
    )
    return (
        job.replica.read()
        .join(counts_df, PRODUCTS.key, "left")
        .fillna(0, "replayed_changes")
    )


def replicate_added_column(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_field: Field = BARCODE_FIELD,
    added_at: datetime = DEFAULT_SCHEMA_CHANGE_TIME,
) -> DataFrame:
    """Drill: stop the products job, add a column to its table spec and resume it.

    Shows that adding a column requires no rebuild. Returns the replica, in which the column is null
    for rows last changed before ``added_at``.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "added-column")
    log = data.log(PRODUCTS)
    is_before_schema_change = F.col("msg_time") < added_at
    _deliver_and_run(
        _create_drill_job(data, PRODUCTS, folder), log.filter(is_before_schema_change)
    )
    new_schema_job = _create_drill_job(data, PRODUCTS.with_fields(new_field), folder)
    _deliver_and_run(new_schema_job, log.filter(~is_before_schema_change))
    return new_schema_job.replica.read()
