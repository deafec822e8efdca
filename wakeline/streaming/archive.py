"""Exactly-once streaming jobs that archive raw messages and publish deduplicated changes."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline import files
from wakeline.catalog import INVENTORY, TABLES
from wakeline.functions.instants import to_utc_date
from wakeline.messages import LOG_SCHEMA, LOG_WRITE_OPTIONS, POSITION_COLUMNS
from wakeline.operators.changes import union_by_entity, read_changes
from wakeline.operators.positions import build_partition_range_filter
from wakeline.operators.skew import find_hot_keys, split_by_bloom_filter
from wakeline.session import ARCHIVE_TASK_BYTES, configured
from wakeline.spec import TableSpec
from wakeline.streaming.runner import (
    Generations,
    OpenStream,
    create_checkpointed_writer,
    start_foreach_batch,
)
from wakeline.workspace import materialize, row_count, scratch_scope

_PARTITION_COLUMNS = ["entity", "msg_date"]
_DEDUP_KEYS = [*_PARTITION_COLUMNS, "generation", *POSITION_COLUMNS]
_ARCHIVE_SCHEMA = f"{LOG_SCHEMA}, generation int, entity string, msg_date date"
_MIN_FILE_ROWS = 10_000
# Estimated in-memory size of a message. The constant accounts for the small metadata columns.
_MESSAGE_BYTES_SQL = (
    "128L + coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0)"
)

# Keep streaming state on executor disks and checkpoint only the changes from each batch.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LogArchive:
    """Archives raw messages exactly once as Parquet in ``messages/entity=.../msg_date=...``.

    Batches are deduplicated against the archive itself, so no separate state is needed. Duplicates
    share a date, so only the partitions and offset ranges that a batch touches are checked. Writes
    are idempotent: a batch replayed after a crash appends only the missing messages.

    Each batch is read twice, first for its positions and sizes, because caching it would store all
    payloads uncompressed. Payloads are shuffled once, with the task count based on their size.
    """

    spark: SparkSession
    folder: str
    follows: tuple[TableSpec, ...] = TABLES

    @property
    def path(self) -> str:
        return f"{self.folder}/messages"

    def start(
        self,
        open_stream: OpenStream,
        trigger_interval: str | None = None,
        generations: Generations = Generations(),
    ) -> StreamingQuery:
        messages = union_by_entity({spec: open_stream(spec) for spec in self.follows})
        checkpoint = generations.checkpoint(self.folder, self.follows)
        return start_foreach_batch(
            messages,
            lambda batch_df, _: self.add(batch_df, generations),
            checkpoint,
            trigger_interval,
        )

    def add(
        self, messages: DataFrame, generations: Generations = Generations()
    ) -> None:
        """Append the messages that are not yet archived. Requires an ``entity`` column."""
        batch_df = messages.select(
            "*", generations.column(), to_utc_date("msg_time").alias("msg_date")
        )
        with scratch_scope():
            self._add(batch_df)

    def _add(self, batch_df: DataFrame) -> None:
        sizes_df = materialize(
            batch_df.selectExpr(*_DEDUP_KEYS, f"{_MESSAGE_BYTES_SQL} AS _bytes")
        )
        totals_df = sizes_df.groupBy(*_PARTITION_COLUMNS).agg(
            F.sum("_bytes").alias("_bytes")
        )
        renamed_df = totals_df.selectExpr(
            "entity AS _entity", "string(msg_date) AS _day", "_bytes"
        )
        partition_sizes = renamed_df.toArrow().sort_by(
            [("_entity", "ascending"), ("_day", "ascending")]
        )
        partition_paths = [
            f"{self.path}/entity={partition['_entity']}/msg_date={partition['_day']}"
            for partition in partition_sizes.to_pylist()
        ]

        flagged_df = _deduplicate_hot_messages(batch_df, sizes_df).withColumn(
            "_stored", F.lit(False)
        )
        if existing_paths := files.filter_existing_paths(self.spark, *partition_paths):
            reader = self.spark.read.schema(_ARCHIVE_SCHEMA).option(
                "basePath", self.path
            )
            in_range_df = reader.parquet(*existing_paths).filter(
                build_partition_range_filter(sizes_df, "msg_offset")
            )
            candidate_keys, _ = split_by_bloom_filter(
                in_range_df.select(_DEDUP_KEYS), sizes_df.select(_DEDUP_KEYS)
            )
            # Union the archived keys with the batch; a join would shuffle the payloads again.
            archived_keys = candidate_keys.withColumn("_stored", F.lit(True))
            flagged_df = flagged_df.unionByName(archived_keys, allowMissingColumns=True)

        value_aggs = (
            F.first(name).alias(name)
            for name in batch_df.columns
            if name not in _DEDUP_KEYS
        )
        new_messages = (
            _repartition_by_bytes(flagged_df, partition_sizes, row_count(sizes_df))
            .groupBy(*_DEDUP_KEYS, "_task")
            .agg(F.bool_or("_stored").alias("_stored"), *value_aggs)
            .filter("NOT _stored")
            .select(batch_df.columns)
        )
        new_messages.write.options(**LOG_WRITE_OPTIONS).parquet(
            self.path, "append", _PARTITION_COLUMNS
        )

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(_ARCHIVE_SCHEMA)
        return reader.parquet(*files.filter_existing_paths(self.spark, self.path))


def _deduplicate_hot_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Deduplicate messages with too many copies for one task, mostly on the map side."""
    hot_keys = find_hot_keys(positions, _DEDUP_KEYS)
    if hot_keys.cuts is None:
        return messages
    hot_keys_df = F.broadcast(hot_keys.cuts.select(_DEDUP_KEYS))
    deduplicated_df = messages.join(
        hot_keys_df, _DEDUP_KEYS, "left_semi"
    ).dropDuplicates(_DEDUP_KEYS)
    return messages.join(hot_keys_df, _DEDUP_KEYS, "left_anti").unionByName(
        deduplicated_df
    )


def _repartition_by_bytes(
    messages: DataFrame, partition_sizes: pa.Table, num_rows: int
) -> DataFrame:
    """Repartition a batch of ``num_rows`` rows by ``_task``, colocating duplicate messages.

    Each archive partition in ``partition_sizes`` gets a byte range from the cumulative sum of
    ``_bytes``, and the total range is split evenly across tasks. Messages are hashed by position
    into their partition's range. This spreads large partitions over many tasks without splitting
    small partitions into small files.
    """
    spark = messages.sparkSession
    total_bytes = pc.sum(partition_sizes["_bytes"]).as_py() or 1
    num_tasks = max(
        math.ceil(total_bytes / ARCHIVE_TASK_BYTES.get(spark)),
        min(spark.sparkContext.defaultParallelism, num_rows // _MIN_FILE_ROWS),
    )
    ranges_df = spark.createDataFrame(
        partition_sizes.append_column(
            "_end", pc.cumulative_sum(partition_sizes["_bytes"])
        )
    )
    join_condition = F.expr("entity <=> _entity AND msg_date <=> date(_day)")
    byte_offset_sql = (
        f"_end - 1 - pmod(xxhash64({', '.join(POSITION_COLUMNS)}), _bytes)"
    )
    return (
        messages.join(F.broadcast(ranges_df), join_condition, "left")
        .withColumn(
            "_task",
            F.expr(
                f"int(({byte_offset_sql}) DIV {math.ceil(total_bytes / num_tasks)})"
            ),
        )
        .drop(*ranges_df.columns)
        .repartitionById(num_tasks, "_task")
    )


@dataclass(frozen=True)
class DeduplicatedFeed:
    """Emits each source change once, even if the connector redelivers it at a new offset.

    Changes are deduplicated on their column values, ``op`` and ``lsn``. Duplicates can arrive at
    any time, so the state never expires. It is stored in RocksDB and partitioned by the full
    deduplication key, so no row ID becomes a hot key. The first occurrence of each change is
    appended to ``changes/generation=.../batch_id=...``.
    """

    spark: SparkSession
    folder: str
    spec: TableSpec = INVENTORY

    @property
    def follows(self) -> tuple[TableSpec, ...]:
        return (self.spec,)

    @property
    def path(self) -> str:
        return f"{self.folder}/changes"

    def start(
        self,
        open_stream: OpenStream,
        trigger_interval: str | None = None,
        generations: Generations = Generations(),
    ) -> StreamingQuery:
        # A streaming dropDuplicates would shuffle all duplicates of a change to one task, whereas
        # an aggregation combines them on the map side. The timestamp is constant within a batch.
        flagged_df = (
            read_changes(open_stream(self.spec), self.spec, "lsn")
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(*self.spec.columns, "lsn", "op")
            .agg(F.expr("min(batch_time) = max(batch_time) AS is_first"))
        )
        writer = create_checkpointed_writer(
            flagged_df,
            generations.checkpoint(self.folder, self.follows),
            trigger_interval,
        )
        append_batch = partial(self._append, generations.of(self.spec))
        with configured(self.spark, _ROCKSDB_STATE_CONF):
            return writer.outputMode("update").foreachBatch(append_batch).start()

    def read(self) -> DataFrame:
        return self._read(self.path).drop("generation", "batch_id")

    def _append(self, generation: int, batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{self.path}/generation={generation}/batch_id={batch_id}"
        new_changes = batch_df.filter("is_first").drop("is_first")
        if files.exists(self.spark, batch_path):
            new_changes = new_changes.subtract(self._read(batch_path))
        new_changes.write.mode("append").parquet(batch_path)

    def _read(self, path: str) -> DataFrame:
        reader = self.spark.read.schema(f"{self.spec.schema}, lsn bigint, op string")
        return reader.parquet(*files.filter_existing_paths(self.spark, path))
