"""Tests for replication across batches, restarts and failures. Invalid payloads are synthetic."""

from __future__ import annotations

import json
import logging
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    UPDATED_AT,
    delete,
    deliver,
    create_df,
    make_message,
    make_product,
    rows,
    stock,
    make_upsert,
)
from wakeline import INVENTORY, PRODUCTS, Field
from wakeline.messages import LOG_GENERATION, SOURCE_ORDER
from wakeline.operators.dead_letters import from_records
from wakeline.sinks.replica import BELOW_PURGE_FLOOR, ParquetReplica, Replica
from wakeline.sources.streams import FolderSource
from wakeline.streaming.replication import (
    LostReplicaError,
    Replication,
    backfill_folder,
    bootstrap,
    replicate,
)


class ReplicationHarness:
    """Runs inventory replication, rebuilding the job from its on-disk state for each run."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.inbox = folder / "inbox"
        self.inbox.mkdir(parents=True)
        self.reports = []

    def job(self, spec=INVENTORY, **overrides):
        source = FolderSource(str(self.inbox))
        job = Replication.in_folder(self.spark, spec, source, str(self.folder))
        return replace(job, **{"on_batch": self.reports.append, **overrides})

    def run(self, *messages, **overrides):
        if messages:
            deliver(self.inbox, *messages)
        replicate(self.spark, [self.job(**overrides)])

    def quantities(self):
        return rows(self.job().replica.read(), "inventory_id", "quantity")

    def records(self, topic=INVENTORY.dead_letter_topic):
        return self.job().rejects.read(self.spark, topic)

    def letters(self, topic=INVENTORY.dead_letter_topic):
        return rows(from_records(self.records(topic)), "msg_offset", "error_type")


class FailingSink(Replica):
    """Stub that simulates an unavailable sink."""

    def fail(self, *_args):
        raise ConnectionError("unreachable")

    merge = read = has_changes = publish = __call__ = fail


@pytest.fixture
def service(spark, tmp_path):
    return ReplicationHarness(spark, tmp_path)


def make_inventory_upsert(offset, key, quantity, **kwargs):
    return make_message(offset, make_upsert(stock(key, quantity=quantity), **kwargs))


def remove(offset, key, **kwargs):
    return make_message(offset, delete(stock(key), **kwargs))


def test_rejected_messages_go_to_reject_topics_without_masking_valid_changes(
    service, caplog
):
    messages = [
        make_inventory_upsert(0, 1, 5),
        make_inventory_upsert(1, 1, -5),
        make_inventory_upsert(2, 1, 6, op=None),
        make_inventory_upsert(3, 2, 1),
        remove(4, 2),
    ]
    with caplog.at_level(logging.INFO, "wakeline"):
        service.run(*messages, *messages, remove(5, 99))

    assert service.quantities() == [(1, 5)]
    assert service.letters() == [(1, "NEGATIVE_QUANTITY")]
    assert service.letters(INVENTORY.quarantine_topic) == [(2, "MISSING_OPERATION")]
    expected_metrics = (
        "batch_id=0 input_rows=11 upserts=1 deletes=2 dead_letters=1 quarantined=1"
    )
    assert expected_metrics in caplog.text


def test_dead_letter_includes_payload_position_and_error(service):
    sent_at = UPDATED_AT.replace(microsecond=123999)
    service.run(make_message(3, "", partition=2, at=sent_at), make_message(4, None))
    null_record, empty_record = sorted(
        (json.loads(value) for (value,) in rows(service.records())), key=len
    )
    assert empty_record == {
        "raw_payload": "",
        "source_topic": "inventory.public.inventory",
        "partition": 2,
        "offset": 3,
        "timestamp": "2025-03-01T10:00:00.123Z",
        "error_type": "MALFORMED_PAYLOAD",
        "error_message": "Record failed validation",
    }
    assert empty_record.keys() - null_record.keys() == {"raw_payload"}


def test_extreme_or_malformed_prices_do_not_fail_stream(service):
    prices = {
        "1e-999999999": "0.00",
        "-1E-10000000": "0.00",
        "0e50": "0.00",
        "1e-" + "9" * 400: "0.00",
        " .5e-2 ": "0.01",
        "0." + "0" * 60 + "25e62": "25.00",
    }
    invalid = ["1e2147483647", "1e" + "9" * 400, "1e8", "e5", "1e-٩٩٩٩٩٩٩٩٩"]
    messages = [
        make_message(n, make_upsert(make_product(n, price=p)))
        for n, p in enumerate([*prices, *invalid])
    ]
    service.run(*messages, spec=PRODUCTS)
    stored_prices = rows(
        service.job(PRODUCTS).replica.read(), "product_id", "string(price)"
    )
    assert stored_prices == list(enumerate(prices.values()))
    assert [
        error_type for _, error_type in service.letters(PRODUCTS.dead_letter_topic)
    ] == ["INVALID_PRICE"] * len(invalid)


def test_restart_reads_only_new_input_and_ignores_stale_changes(any_scale, tmp_path):
    service = ReplicationHarness(any_scale, tmp_path)
    service.run(make_inventory_upsert(7, 1, 70), remove(9, 2), remove(10, 3))
    service.run(
        make_inventory_upsert(4, 1, 40),
        make_inventory_upsert(5, 2, 50),
        make_inventory_upsert(11, 3, 110),
        make_inventory_upsert(6, 4, 60),
    )
    service.run()
    assert service.quantities() == [(1, 70), (3, 110), (4, 60)]
    assert [(report.batch_id, report.input_rows) for report in service.reports] == [
        (0, 3),
        (1, 4),
    ]


@pytest.mark.parametrize("broken", ["replica", "rejects", "on_batch"])
def test_partially_failed_batch_is_retried_without_data_loss(service, broken):
    with pytest.raises(StreamingQueryException, match="unreachable"):
        service.run(
            make_inventory_upsert(0, 1, 5),
            make_inventory_upsert(1, 2, -5),
            **{broken: FailingSink()},
        )
    service.run()
    assert service.quantities() == [(1, 5)]
    assert service.letters() == [(1, "NEGATIVE_QUANTITY")]


def test_stream_failure_stops_other_streams(spark, tmp_path):
    healthy = ReplicationHarness(spark, tmp_path / "healthy")
    failing = ReplicationHarness(spark, tmp_path / "failing")
    deliver(failing.inbox, make_inventory_upsert(0, 1, 5))
    with pytest.raises(StreamingQueryException, match="unreachable"):
        replicate(
            spark, [healthy.job(), failing.job(replica=FailingSink())], every="1 second"
        )
    assert spark.streams.active == []


def test_source_order_ignores_upsert_redelivered_after_delete(service):
    source_order_spec = replace(INVENTORY, order=SOURCE_ORDER)
    service.run(
        make_inventory_upsert(0, 1, 5, source={"lsn": 10}),
        remove(1, 1, source={"lsn": 20}),
        spec=source_order_spec,
    )
    service.run(
        make_inventory_upsert(2, 1, 5, source={"lsn": 10}),
        make_inventory_upsert(3, 1, 6),
        make_inventory_upsert(4, 2, 7),
        spec=source_order_spec,
    )
    assert rows(service.job(source_order_spec).replica.read(), "inventory_id") == [(2,)]


def test_recreated_topic_takes_precedence_over_old_offsets(service):
    service.run(make_inventory_upsert(900, 1, 5))
    service.run(make_inventory_upsert(0, 1, 6), generation=LOG_GENERATION + 1)
    assert service.quantities() == [(1, 6)]


def test_added_column_is_null_for_existing_rows(any_scale, tmp_path):
    service = ReplicationHarness(any_scale, tmp_path)
    extended_spec = INVENTORY.with_fields(Field("held", "int"))
    service.run(make_message(0, make_upsert(stock(1, held=3))))
    service.run(make_message(1, make_upsert(stock(2, held=4))), spec=extended_spec)
    assert rows(service.job(extended_spec).replica.read(), "inventory_id", "held") == [
        (1, None),
        (2, 4),
    ]


def test_replica_is_seeded_only_once(service):
    for quantity in (1, 2):
        seed_df = create_df(
            service.spark, INVENTORY.schema, [(1, 2, 3, quantity, UPDATED_AT)]
        )
        service.job().replica.seed(seed_df)
    assert service.quantities() == [(1, 1)]


def test_snapshot_is_validated_loaded_once_and_superseded_by_log(service):
    def load_snapshot(quantities):
        source_rows = [
            (key, 2, 3, quantity, UPDATED_AT) for key, quantity in quantities.items()
        ]
        snapshot_df = create_df(service.spark, INVENTORY.schema, source_rows)
        bootstrap(
            service.spark,
            service.job(),
            lambda _: snapshot_df,
            str(service.folder / "snapshot"),
        )

    load_snapshot({500: 1, 600: 2, 700: -3})
    service.run(make_inventory_upsert(0, 500, 10))
    load_snapshot({500: 8, 600: 8, 800: 8})
    assert service.quantities() == [(500, 10), (600, 2)]
    assert service.letters() == [(700, "NEGATIVE_QUANTITY")]


def test_backfill_overwrites_table_and_stream_resumes_after_it(service):
    job = service.job()
    job.replica.seed(
        create_df(service.spark, INVENTORY.schema, [(99, 2, 3, 1, UPDATED_AT)])
    )
    deliver(
        service.inbox,
        make_inventory_upsert(0, 1, 5),
        make_inventory_upsert(1, 2, 6),
        make_inventory_upsert(3, 3, -1),
    )
    backfill_folder(service.spark, job)
    assert service.quantities() == [(1, 5), (2, 6)]
    assert service.letters() == [(3, "NEGATIVE_QUANTITY")]
    assert job.replica.next_offsets() == {0: 4}

    late_message = make_inventory_upsert(2, 5, 7)
    service.run(
        remove(4, 1), make_message(0, make_upsert(stock(4)), partition=1), late_message
    )
    assert service.quantities() == [(2, 6), (4, 50), (5, 7)]
    assert [report.input_rows for report in service.reports] == [3]


def test_partial_backfill_then_streaming_matches_full_backfill(service, awkward):
    log_rows = awkward.sql("FROM inventory_log").to_pylist()
    messages = [tuple(row.values()) for row in log_rows]
    deliver(service.inbox, *messages[: len(messages) // 2])
    backfill_folder(service.spark, service.job())
    service.run(*messages[len(messages) // 2 :])
    assert rows(service.job().replica.read()) == rows(
        awkward.expected("backfill_inventory")
    )


def test_replay_does_not_restore_purged_row(any_scale, tmp_path):
    service = ReplicationHarness(any_scale, tmp_path)
    service.run(
        make_inventory_upsert(0, 1, 5),
        make_inventory_upsert(1, 2, 6),
        remove(2, 1),
        remove(5, 3),
    )
    replica = service.job().replica
    replica.purge(keep_offsets=1)
    replica.purge(keep_offsets=100)
    assert rows(replica.delete_markers(), "inventory_id") == [(3,)]

    service.run(make_inventory_upsert(0, 1, 5), make_inventory_upsert(6, 4, 7))
    assert service.quantities() == [(2, 6), (4, 7)]
    assert service.letters(INVENTORY.quarantine_topic) == [(0, BELOW_PURGE_FLOOR)]
    assert (service.reports[-1].upserts, service.reports[-1].quarantined) == (1, 1)


def test_purge_allows_new_partitions_and_late_changes_to_existing_rows(service):
    service.run(
        make_inventory_upsert(1, 1, 5),
        make_inventory_upsert(2, 2, 5),
        make_inventory_upsert(900, 3, 5),
    )
    service.job().replica.purge(keep_offsets=0)
    service.run(
        make_message(0, make_upsert(stock(4)), partition=7),
        make_inventory_upsert(3, 1, 6),
        remove(4, 2),
    )
    assert service.quantities() == [(1, 6), (3, 5), (4, 50)]
    assert service.reports[-1].quarantined == 0


def test_rejects_checkpoint_when_replica_is_lost(service):
    service.run(make_inventory_upsert(0, 1, 5))
    reseeded_replica = ParquetReplica(
        service.spark, str(service.folder / "elsewhere"), INVENTORY
    )
    reseeded_replica.seed(
        create_df(service.spark, INVENTORY.schema, [(99, 2, 3, 1, UPDATED_AT)])
    )
    with pytest.raises(LostReplicaError):
        service.run(replica=reseeded_replica)
