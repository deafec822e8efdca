"""Tests for sources and topics. Kafka coverage is limited to connector options and columns."""

from __future__ import annotations

import json

import pytest

from tests.support import START_TIME, deliver, create_df, rows
from wakeline.messages import LOG_COLUMNS
from wakeline.sinks.topics import KafkaTopics, to_kafka_records
from wakeline.sources.streams import KafkaSource, from_kafka_records


def test_kafka_source_starts_at_earliest_offset_unless_overridden(spark):
    assert KafkaSource("broker:9092", "bins", min_partitions=4).reader_options(
        spark
    ) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "bins",
        "startingOffsets": "earliest",
        "minPartitions": "4",
    }
    options = KafkaSource("broker:9092", "bins", {0: 7}, 500).reader_options(spark)
    assert json.loads(options["startingOffsets"]) == {"bins": {"0": 7}}
    assert options["maxOffsetsPerTrigger"] == "500"


def test_converts_between_kafka_records_and_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint"
    records_df = create_df(
        spark,
        f"{schema}, timestamp timestamp",
        [(b"k", b"v", "bins", 1, 7, START_TIME)],
    )
    messages_df = from_kafka_records(records_df)
    assert tuple(messages_df.columns) == LOG_COLUMNS
    assert rows(messages_df) == [(7, 1, "bins", "k", b"v", START_TIME)]
    assert rows(to_kafka_records(messages_df), "key", "value", "partition") == [
        ("k", b"v", 1)
    ]


def test_kafka_topics_forward_writer_options():
    assert KafkaTopics("broker:9092", {"kafka.acks": "all"}).writer_options(
        "bins.dlq"
    ) == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "bins.dlq",
        "kafka.acks": "all",
    }
