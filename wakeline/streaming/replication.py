"""CDC replication jobs that keep replicas in sync with their change streams."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline import files
from wakeline.messages import (
    IS_DELETE,
    IS_UPSERT,
    LOG_GENERATION,
    LOG_SCHEMA,
    SNAPSHOT_GENERATION,
)
from wakeline.operators import validation
from wakeline.operators.changes import to_row_versions, compact_messages, flatten
from wakeline.operators.dead_letters import to_records
from wakeline.operators.envelope import to_snapshot_messages
from wakeline.operators.log_health import next_offsets
from wakeline.session import run_concurrently
from wakeline.sinks.replica import ParquetReplica, Replica
from wakeline.sinks.store import Store, Table
from wakeline.sinks.topics import FolderTopics, Topics
from wakeline.sources.streams import FolderSource, MessageSource
from wakeline.spec import TableSpec
from wakeline.streaming.progress import BatchReport
from wakeline.streaming.runner import start_foreach_batch, supervise_queries
from wakeline.workspace import cached, materialize, scratch_scope

log = logging.getLogger(__name__)

_SNAPSHOT = Table("snapshot", LOG_SCHEMA)


class LostReplicaError(RuntimeError):
    """Raised when the checkpoint records applied changes but the replica contains none."""


@dataclass(frozen=True)
class Replication[S: MessageSource, R: Replica]:
    """A replication job for a single table.

    A single query writes to the replica, the dead-letter topic and the quarantine topic, so each
    message is fetched and parsed once. The checkpoint advances only after all three are written.
    Replaying a batch after a crash is idempotent for the replica but may duplicate dead letters.
    """

    spec: TableSpec
    source: S
    replica: R
    rejects: Topics
    checkpoint: str
    generation: int = LOG_GENERATION
    on_batch: Callable[[BatchReport], None] | None = None

    @classmethod
    def in_folder(
        cls, spark: SparkSession, spec: TableSpec, source: S, folder: str
    ) -> Replication[S, ParquetReplica]:
        """Create a Parquet replication job with all outputs in a folder that tables can share."""
        return cls(
            spec=spec,
            source=source,
            replica=ParquetReplica(spark, f"{folder}/replicas/{spec.name}", spec),
            rejects=FolderTopics(f"{folder}/topics"),
            checkpoint=f"{folder}/checkpoints/{spec.name}",
        )

    def start(self, spark: SparkSession, every: str | None = None) -> StreamingQuery:
        if files.exists(spark, self._merged_mark) and not self.replica.has_changes():
            raise LostReplicaError(
                f"{self.checkpoint} belongs to a replica that is gone"
            )
        limits = (*self.spec.target_limits, *self.replica.limits)
        labelled = _label_messages(
            self.source.stream(spark), replace(self.spec, target_limits=limits)
        )
        return start_foreach_batch(labelled, self._apply, self.checkpoint, every)

    @property
    def _merged_mark(self) -> str:
        return f"{self.checkpoint}/merged"

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        spark, spec = batch.sparkSession, self.spec
        with cached(compact_messages(batch, spec)) as compacted_df:
            validated_df = self.replica.screen(compacted_df, self.generation)
            metrics = _compute_batch_metrics(validated_df)
            versions_df = to_row_versions(
                flatten(validated_df, spec), spec, self.generation
            )

            def merge_changes() -> int:
                if metrics["upserts"] + metrics["deletes"] == 0:
                    return 0
                retries = self.replica.merge(versions_df)
                if not files.exists(spark, self._merged_mark):
                    files.publish_text(spark, self._merged_mark, "")
                return retries

            writes = [merge_changes]
            if metrics["dead_letters"]:
                writes.append(
                    partial(_publish_invalid, validated_df, spec, self.rejects)
                )
            if metrics["quarantined"]:
                writes.append(
                    partial(_publish_quarantined, validated_df, spec, self.rejects)
                )
            retries = run_concurrently(spark, writes)[0]

        finished_ms = int(1000 * time.time())
        newest_ms = metrics["newest_message_ms"]
        report = BatchReport(
            entity=spec.name,
            generation=self.generation,
            query_id=spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id=batch_id,
            retries=retries,
            duration_ms=int(1000 * (time.monotonic() - start_time)),
            finished_ms=finished_ms,
            lag_ms=None if newest_ms is None else finished_ms - newest_ms,
            **metrics,
        )
        log.info("%s", report)
        if self.on_batch:
            self.on_batch(report)


def replicate(
    spark: SparkSession, jobs: Iterable[Replication], every: str | None = None
) -> None:
    """Run replication jobs as independent streaming queries, stopping all of them if one fails.

    With a trigger interval ``every``, such as ``"30 seconds"``, the queries run indefinitely.
    Otherwise they process all available data and stop.
    """
    supervise_queries(job.start(spark, every) for job in jobs)


def take_snapshot(
    spark: SparkSession,
    spec: TableSpec,
    read_table: Callable[[TableSpec], DataFrame],
    folder: str,
) -> FolderSource:
    """Persist a source table as snapshot messages in ``folder``, reusing any existing snapshot."""
    with Store(spark, f"{folder}/messages").transaction() as tables:
        if not tables.has(_SNAPSHOT):
            tables.replace(_SNAPSHOT, to_snapshot_messages(read_table(spec), spec))
    (path,) = tables.paths(_SNAPSHOT)
    return FolderSource(path)


def bootstrap(
    spark: SparkSession,
    job: Replication,
    read_table: Callable[[TableSpec], DataFrame],
    folder: str,
) -> None:
    """Load an initial snapshot from ``read_table`` into a replica before streaming its changes.

    Snapshot rows are validated like any other message, and logged changes always take precedence.
    Calling this again resumes an interrupted load from the same snapshot.
    """
    snapshot = take_snapshot(spark, job.spec, read_table, folder)
    checkpoint = f"{folder}/checkpoint"
    snapshot_job = replace(
        job, source=snapshot, checkpoint=checkpoint, generation=SNAPSHOT_GENERATION
    )
    replicate(spark, [snapshot_job])


def backfill(messages_df: DataFrame, replica: ParquetReplica, rejects: Topics) -> None:
    """Rebuild a replica from the full change log in a single batch job.

    A Kafka stream can then resume with ``start_offsets=replica.next_offsets()``. For a folder that
    is still receiving log files, see :func:`backfill_folder`.
    """
    spec = replica.spec
    with scratch_scope():
        compacted_df = materialize(
            compact_messages(_label_messages(messages_df, spec), spec)
        )
        writes = [
            partial(_publish_invalid, compacted_df, spec, rejects),
            partial(_publish_quarantined, compacted_df, spec, rejects),
        ]
        run_concurrently(messages_df.sparkSession, writes)
        replica.rebuild(
            to_row_versions(flatten(compacted_df, spec), spec),
            next_offsets(messages_df),
        )


def backfill_folder(
    spark: SparkSession, job: Replication[FolderSource, ParquetReplica]
) -> None:
    """Backfill from a job's source folder and advance its checkpoint past the processed files.

    Offsets cannot mark the cutover, since a later file may contain lower offsets. The stream lists
    its files before the backfill does and commits them afterwards, so no file is skipped.
    """

    @cache
    def rebuild_once() -> None:
        backfill(job.source.read(spark), job.replica, job.rejects)

    supervise_queries(
        [
            start_foreach_batch(
                job.source.stream(spark), lambda *_: rebuild_once(), job.checkpoint
            )
        ]
    )
    rebuild_once()


def start_dead_letters(
    messages_df: DataFrame,
    spec: TableSpec,
    rejects: Topics,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Route a stream's invalid messages to its dead-letter topic without maintaining a replica."""

    def publish_batch(batch: DataFrame, _batch_id: int) -> None:
        rejects.publish(spec.dead_letter_topic, batch.distinct())

    dead_letters_df = to_records(
        validation.filter_invalid(validation.validate(messages_df, spec))
    )
    return start_foreach_batch(dead_letters_df, publish_batch, checkpoint, every)


def _label_messages(messages_df: DataFrame, spec: TableSpec) -> DataFrame:
    return validation.prune_payloads(validation.validate(messages_df, spec), spec)


def _publish_invalid(labelled: DataFrame, spec: TableSpec, rejects: Topics) -> None:
    rejects.publish(
        spec.dead_letter_topic, to_records(validation.filter_invalid(labelled))
    )


def _publish_quarantined(labelled: DataFrame, spec: TableSpec, rejects: Topics) -> None:
    rejects.publish(spec.quarantine_topic, to_records(validation.held_back(labelled)))


def _compute_batch_metrics(compacted_df: DataFrame) -> dict[str, int]:
    metrics_df = compacted_df.selectExpr(
        "coalesce(sum(deliveries), 0) AS input_rows",
        f"count_if(is_change AND {IS_UPSERT}) AS upserts",
        f"count_if(is_change AND {IS_DELETE}) AS deletes",
        "count(error_type) AS dead_letters",
        "count_if(error_type IS NULL AND NOT is_change) AS quarantined",
        "unix_millis(max(newest)) AS newest_message_ms",
    )
    return metrics_df.first().asDict()
