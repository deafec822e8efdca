"""Tests that the archive stores each message once and keeps task size bounded as batches grow."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import START_TIME, log, make_message, rows
from wakeline import INVENTORY
from wakeline.messages import LOG_COLUMNS
from wakeline.operators.changes import union_by_entity
from wakeline.streaming.archive import LogArchive

TASK_BYTES = 200_000


@pytest.fixture
def archive(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.wakeline.archiveTaskBytes", TASK_BYTES)
    return LogArchive(session, str(tmp_path))


def make_filler_messages(offsets, day=0):
    """Build a synthetic message with a 1 KB payload for each offset."""
    return [
        make_message(n, f"{n:01000d}", at=START_TIME + timedelta(days=day))
        for n in offsets
    ]


def add(archive, messages):
    archive.add(union_by_entity({INVENTORY: log(archive.spark, *messages)}))


def assert_stored_once(archive, messages):
    assert rows(archive.read(), *LOG_COLUMNS) == rows(
        log(archive.spark, *set(messages))
    )


@pytest.mark.parametrize("busy", [1000, 4000])
def test_task_size_stays_bounded_as_batch_grows(archive, tmp_path, busy):
    low_volume_messages = [
        m
        for day in range(1, 6)
        for m in make_filler_messages(range(day * 5000, day * 5000 + 20), day)
    ]
    messages = make_filler_messages(range(busy)) + low_volume_messages
    add(archive, messages + messages[::50])

    part_files = list(tmp_path.rglob("part-*.parquet"))
    bytes_by_task = Counter()
    for file in part_files:
        payloads = pq.read_table(file)["msg_value"].to_pylist()
        bytes_by_task[file.name.split("-")[1]] += sum(map(len, payloads))
    assert max(bytes_by_task.values()) < 1.2 * TASK_BYTES
    assert len(part_files) < len(bytes_by_task) + len(
        {file.parent for file in part_files}
    )
    assert_stored_once(archive, messages)


def test_payloads_are_shuffled_once_and_never_cached(archive, monkeypatch, capsys):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain("formatted")
        original_write(writer, *args)

    add(archive, make_filler_messages(range(0, 900, 3)))
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    add(archive, make_filler_messages(range(1000)))

    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert not any("InMemoryRelation" in node for node in plan_nodes)
    assert sum(") Exchange" in node and "msg_value" in node for node in plan_nodes) == 1
    assert_stored_once(archive, make_filler_messages(range(1000)))


def test_skewed_batch_is_deduplicated_and_replay_is_idempotent(large_scale, tmp_path):
    archive = LogArchive(large_scale, str(tmp_path))
    messages = (
        make_filler_messages(range(100))
        + make_filler_messages([7] * 2000)
        + [make_message(100, None)] * 2000
    )
    for _ in range(2):
        add(archive, messages)
        assert_stored_once(archive, messages)


def test_empty_batch_and_null_timestamp_cause_no_data_loss(archive):
    messages = (
        make_filler_messages(range(500))
        + [make_message(500, None)._replace(msg_time=None)] * 2
    )
    add(archive, [])
    add(archive, messages)
    assert_stored_once(archive, messages)
