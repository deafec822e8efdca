"""Change streams with a common schema, read from Kafka topics or archived message files."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from wakeline import files
from wakeline.messages import LOG_SCHEMA, LOG_WRITE_OPTIONS

# By default Spark ignores files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


class MessageSource(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the messages as a streaming DataFrame with the log schema."""


@dataclass(frozen=True)
class KafkaSource:
    """A source for a Kafka topic. Requires Spark's Kafka connector on the classpath.

    Attributes:
        start_offsets: The starting offset for every partition. Defaults to the earliest. Like any
            starting position, it is ignored once a checkpoint exists.
        max_offsets_per_batch: The maximum number of offsets per micro-batch.
        min_partitions: The minimum number of Spark partitions to read with. Mitigates skew when
            one broker partition holds much of a topic.
        options: Additional connector options, such as authentication settings.
    """

    servers: str
    topic: str
    start_offsets: Mapping[int, int] = field(default_factory=dict)
    max_offsets_per_batch: int | None = None
    min_partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, spark: SparkSession) -> dict[str, str]:
        offsets_json = json.dumps({self.topic: dict(self.start_offsets)})
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": offsets_json if self.start_offsets else "earliest",
            "minPartitions": self.min_partitions
            or spark.sparkContext.defaultParallelism,
            "maxOffsetsPerTrigger": self.max_offsets_per_batch,
            **self.options,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.reader_options(spark))
        return from_kafka_records(reader.load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the log schema."""
    return records.selectExpr(
        "offset AS msg_offset",
        "partition AS msg_partition",
        "topic",
        "CAST(key AS string) AS msg_key",
        "value AS msg_value",
        "timestamp AS msg_time",
    )


@dataclass(frozen=True)
class FolderSource:
    """A Parquet source with the log schema: one file, or a directory that may receive new files.

    Attributes:
        max_files_per_batch: The file limit per micro-batch. Overrides ``max_bytes_per_batch``.
        max_bytes_per_batch: The byte limit per micro-batch. Defaults to 1 GiB per core.
    """

    path: str
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""
        return spark.read.schema(LOG_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", _MAX_FILE_AGE)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        else:
            default_max_bytes = spark.sparkContext.defaultParallelism << 30
            max_bytes = self.max_bytes_per_batch or default_max_bytes
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.parquet(self._stream_path(spark))

    def deliver(self, messages: DataFrame) -> None:
        """Append messages to the directory for streaming queries to consume."""
        messages.write.options(**LOG_WRITE_OPTIONS).mode("append").parquet(self.path)

    def _stream_path(self, spark: SparkSession) -> str:
        """Convert a single-file path to a glob, as file streams require a directory or glob."""
        if not files.is_file(spark, self.path):
            return self.path
        return re.sub(r"[^/]+$", r"{\g<0>}", self.path)
