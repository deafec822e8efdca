"""Sinks for unkeyed JSON records, such as dead letters, with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from wakeline import files


class Topics(Protocol):
    def publish(self, topic: str, records: DataFrame) -> None:
        """Append the ``value`` column of a batch to a topic."""


@dataclass(frozen=True)
class KafkaTopics:
    """A sink for Kafka topics. Requires Spark's Kafka connector on the classpath."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def writer_options(self, topic: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": topic, **self.options}

    def publish(self, topic: str, records: DataFrame) -> None:
        records.select("value").write.format("kafka").options(
            **self.writer_options(topic)
        ).save()

    def produce(self, topic: str, messages: DataFrame) -> None:
        """Send log messages, one per key, to their partitions. The broker assigns the offsets."""
        writer = to_kafka_records(messages).write.format("kafka")
        writer.options(**self.writer_options(topic)).save()


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        "msg_key AS key", "msg_value AS value", "msg_partition AS partition"
    )


@dataclass(frozen=True)
class FolderTopics:
    """A file sink with one directory of JSON Lines files per topic."""

    root: str

    def publish(self, topic: str, records: DataFrame) -> None:
        # Each task has only a few rejected records, so rebalance to avoid writing many small files.
        records.select("value").hint("rebalance").write.mode("append").text(
            f"{self.root}/{topic}"
        )

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all records published to the topic into a ``value`` column."""
        return spark.read.text(
            files.filter_existing_paths(spark, f"{self.root}/{topic}")
        )
