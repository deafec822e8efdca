"""Helpers for starting and supervising streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakeline.messages import LOG_GENERATION
from wakeline.spec import TableSpec
from wakeline.workspace import scratch_scope

# Returns a streaming DataFrame of a table's raw messages.
type OpenStream = Callable[[TableSpec], DataFrame]

_RESIZE_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@dataclass(frozen=True)
class Generations:
    """The change feed generation a stream reads for each table, defaulting to the first log's."""

    by_table: Mapping[str, int] = field(default_factory=dict)

    def of(self, spec: TableSpec) -> int:
        return self.by_table.get(spec.name, LOG_GENERATION)

    def column(self) -> Column:
        """Return a column that maps each row's ``entity`` to its generation."""
        overrides = (
            F.when(F.col("entity") == name, gen) for name, gen in self.by_table.items()
        )
        return F.coalesce(*overrides, F.lit(LOG_GENERATION)).alias("generation")

    def checkpoint(self, folder: str, specs: Iterable[TableSpec]) -> str:
        """Return a per-generation checkpoint path, as offsets are not valid across generations."""
        return f"{folder}/checkpoints/generation-{'-'.join(str(self.of(spec)) for spec in specs)}"


def create_checkpointed_writer(
    stream_df: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that resumes from ``checkpoint``.

    With a trigger interval ``every``, such as ``"30 seconds"``, the query runs indefinitely.
    Otherwise it processes all available data and stops.
    """
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID. A batch may be replayed after a crash."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Let Spark coalesce the partitions of small cached batches so they write fewer files.
        # Each stream has its own session, so this setting does not affect the caller's.
        batch.sparkSession.conf.set(_RESIZE_CACHED_PARTITIONS, "true")
        with scratch_scope():
            handler(batch, batch_id)

    return (
        create_checkpointed_writer(stream_df, checkpoint, every)
        .foreachBatch(process_batch)
        .start()
    )


def supervise_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or cannot start, stop all and raise."""
    with ExitStack() as stack:
        active_queries = []
        for query in queries:
            stack.callback(query.stop)
            active_queries.append(query)
        pool = ThreadPoolExecutor(max(len(active_queries), 1))
        stack.callback(pool.shutdown, wait=False)
        for future in as_completed(
            [pool.submit(query.awaitTermination) for query in active_queries]
        ):
            future.result()
