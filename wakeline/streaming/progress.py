"""Per-batch replication metrics, persisted for monitoring."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import files
from wakeline.operators.changes import latest

_REPORT_SCHEMA = (
    "entity string, generation int, query_id string, batch_id bigint, input_rows bigint, "
    "upserts bigint, deletes bigint, dead_letters bigint, quarantined bigint, retries int, "
    "duration_ms bigint, newest_message_ms bigint, finished_ms bigint, lag_ms bigint, "
    "lag_rows bigint"
)


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one applied micro-batch.

    ``upserts`` and ``deletes`` count keys by their latest change in the batch, whether or not the
    row existed. Only ``input_rows`` includes redeliveries. Timestamps are epoch milliseconds.

    Batch IDs restart for each new checkpoint, identified by ``query_id``. ``lag_ms`` is the time
    from the batch's latest message to the end of the log (the current time for a live stream).
    """

    entity: str
    generation: int
    query_id: str
    batch_id: int
    input_rows: int
    upserts: int
    deletes: int
    dead_letters: int
    quarantined: int
    retries: int
    duration_ms: int
    newest_message_ms: int | None
    finished_ms: int
    lag_ms: int | None
    lag_rows: int | None = None

    def __str__(self) -> str:
        return " ".join(f"{name}={value}" for name, value in asdict(self).items())


@dataclass(frozen=True)
class ProgressLog:
    """A folder with a small JSON file per batch. Pass :meth:`record` as a job's ``on_batch``."""

    spark: SparkSession
    folder: str

    def record(self, report: BatchReport) -> None:
        path = f"{self.folder}/{report.entity}-{report.batch_id}-{uuid4().hex}.json"
        files.publish_text(self.spark, path, json.dumps(asdict(report)))

    def catching_up(self, log_df: DataFrame) -> Callable[[BatchReport], None]:
        """Wrap :meth:`record` to report time and row lag relative to the end of an archived log."""
        total_rows, end_ms = log_df.agg(
            F.count("*"), F.unix_millis(F.max("msg_time"))
        ).first()
        reports_df, remaining_rows = self.read(), None

        def record_with_lag(report: BatchReport) -> None:
            nonlocal remaining_rows
            if remaining_rows is None:
                remaining_rows = total_rows - _count_rows_before(reports_df, report)
            remaining_rows = max(remaining_rows - report.input_rows, 0)
            lag_ms = (
                None
                if report.newest_message_ms is None
                else end_ms - report.newest_message_ms
            )
            self.record(
                replace(
                    report,
                    lag_rows=remaining_rows,
                    lag_ms=lag_ms if remaining_rows else 0,
                )
            )

        return record_with_lag

    def read(self) -> DataFrame:
        """Return one report per stream and batch, keeping the latest run of a replayed batch."""
        paths = files.filter_existing_paths(self.spark, self.folder)
        reports_df = self.spark.read.schema(_REPORT_SCHEMA).json(paths)
        return latest(
            reports_df,
            ["entity", "generation", "query_id", "batch_id"],
            ["finished_ms"],
        )


def _count_rows_before(reports_df: DataFrame, report: BatchReport) -> int:
    """Sum the input rows reported by earlier batches of the same streaming query."""
    if report.batch_id == 0:
        return 0
    query_reports_df = reports_df.filter(F.col("query_id") == report.query_id)
    return (
        query_reports_df.filter(F.col("batch_id") < report.batch_id)
        .agg(F.sum("input_rows"))
        .first()[0]
        or 0
    )
