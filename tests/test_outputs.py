"""Tests that the outputs jobs write to storage are complete and usable downstream."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import timedelta
from itertools import groupby, pairwise
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.support import (
    UPDATED_AT,
    JobHarness,
    delete,
    create_df,
    log,
    make_message,
    rows,
    stock,
    make_upsert,
    write_tables,
)
from wakeline import INVENTORY, PRODUCTS, TABLES, WAREHOUSES
from wakeline.messages import BROKER_ORDER, LOG_COLUMNS, POSITION_COLUMNS, SOURCE_ORDER
from wakeline.operators.changes import apply_changes, union_by_entity, read_changes
from wakeline.operators.dead_letters import from_records
from wakeline.operators.publishing import republish_overwritten_changes
from wakeline.operators.reconcile import compute_range_digests
from wakeline.plans.history.jobs import DEFAULT_SNAPSHOT_TIMES
from wakeline.sinks.store import Store
from wakeline.sinks.topics import FolderTopics
from wakeline.sources.dataset import LOG_NAMES, Dataset
from wakeline.sources.streams import FolderSource
from wakeline.streaming.archive import LogArchive
from wakeline.streaming.replication import Replication, replicate


@pytest.fixture
def data(awkward):
    return Dataset(awkward.spark, awkward.folder)


@pytest.fixture
def written(awkward, tmp_path):
    """Return a function that runs a job and reads the requested Parquet outputs."""

    def run_and_read(job, *outputs):
        awkward.run(job, out_dir=str(tmp_path))
        return [
            awkward.spark.read.parquet(str(tmp_path / output)) for output in outputs
        ]

    return run_and_read


def replay_messages(messages_df, spec, initial_df=None):
    target_df = (
        create_df(messages_df.sparkSession, spec.schema, [])
        if initial_df is None
        else initial_df
    )
    return apply_changes(target_df, read_changes(messages_df, spec), spec)


def test_validation_splits_entire_log_into_valid_and_invalid(awkward, written):
    outputs = written(
        "validate_products", "products/is_valid=true", "products/is_valid=false"
    )
    expected = rows(
        awkward.expected("validate_products"), *POSITION_COLUMNS, "error_type"
    )
    assert [rows(output, *POSITION_COLUMNS, "error_type") for output in outputs] == [
        [row for row in expected if row[-1] is None],
        [row for row in expected if row[-1] is not None],
    ]


def test_upsert_and_delete_outputs_have_only_required_columns(awkward, written):
    upserts_df, deletes_df = written("route_latest_changes", "upserts", "deletes")
    routes = rows(awkward.expected("route_latest_changes"), "inventory_id", "route")
    assert rows(upserts_df) == rows(awkward.expected("backfill_inventory"))
    assert rows(deletes_df) == [(key,) for key, route in routes if route == "delete"]


def test_merged_table_matches_streamed_replica(awkward, written):
    (merged_df,) = written("merge_change_feed", "merged")
    assert rows(merged_df) == rows(awkward.expected("replicate_inventory"))


def test_compacted_log_is_subset_of_original_and_rebuilds_table(awkward, data, written):
    (compacted_df,) = written("compact_change_log", INVENTORY.topic)
    assert set(rows(compacted_df)) <= set(rows(data.log(INVENTORY)))
    assert rows(replay_messages(compacted_df, INVENTORY)) == rows(
        awkward.expected("backfill_inventory")
    )


def test_repair_messages_sync_replica_with_source(data, written):
    (repairs_df,) = written("repair_events_from_diff", PRODUCTS.topic)
    assert rows(replay_messages(repairs_df, PRODUCTS, data.replica(PRODUCTS))) == rows(
        data.source(PRODUCTS)
    )


def test_replaying_filtered_feed_yields_active_products(data, written):
    (feed_df,) = written("filtered_change_feed", PRODUCTS.topic)
    active_df = replay_messages(data.log(PRODUCTS), PRODUCTS).filter("is_active")
    assert rows(replay_messages(feed_df, PRODUCTS)) == rows(active_df)


def test_cascading_deletes_remove_only_orphaned_rows(awkward, data, written):
    (deletes_df,) = written("cascade_parent_deletes", INVENTORY.topic)
    orphaned_rows = set(
        rows(awkward.expected("cascade_parent_deletes"), *INVENTORY.columns)
    )
    replica_df = data.replica(INVENTORY)
    assert orphaned_rows
    assert (
        set(rows(replay_messages(deletes_df, INVENTORY, replica_df)))
        == set(rows(replica_df)) - orphaned_rows
    )


def test_undo_messages_roll_back_replica_without_blocking_later_changes(
    awkward, data, written, tmp_path
):
    written("replicate_inventory")
    (undo_df,) = written("undo_changes_since", INVENTORY.topic)
    source = FolderSource(f"{tmp_path}/{INVENTORY.topic}")
    job = Replication.in_folder(awkward.spark, INVENTORY, source, str(tmp_path))
    job = replace(job, checkpoint=f"{tmp_path}/undo-checkpoint")
    replicate(awkward.spark, [job])
    as_of_log_df = data.log(INVENTORY).filter(
        F.col("msg_time") <= DEFAULT_SNAPSHOT_TIMES[-1]
    )
    snapshot_df = replay_messages(as_of_log_df, INVENTORY, data.replica(INVENTORY))
    assert rows(job.replica.read()) == rows(snapshot_df)

    partition, offset, key = rows(
        read_changes(undo_df, INVENTORY), *POSITION_COLUMNS, "inventory_id"
    )[-1]
    later_update = make_message(
        offset + 1, make_upsert(stock(key, quantity=12345)), partition
    )
    source.deliver(log(awkward.spark, later_update))
    replicate(awkward.spark, [job])
    assert (key, 12345) in rows(job.replica.read(), "inventory_id", "quantity")


def test_undo_restores_seed_row_first_changed_after_cutoff(spark, tmp_path):
    update = make_message(
        7, make_upsert(stock(1)), at=DEFAULT_SNAPSHOT_TIMES[-1] + timedelta(hours=1)
    )
    seed_row = (1, 2, 3, 4, UPDATED_AT)
    harness = JobHarness(
        spark,
        write_tables(tmp_path, inventory_log=[update], replica_inventory=[seed_row]),
    )
    assert rows(harness.run("undo_changes_since")) == [("u", *seed_row)]


def test_republishing_repairs_out_of_order_rows_and_is_idempotent(
    awkward, data, written
):
    (republished_df,) = written("republish_overtaken_changes", INVENTORY.topic)
    repaired_log_df = data.log(INVENTORY).unionByName(republished_df)
    ids_df = read_changes(republished_df, INVENTORY).select("inventory_id")
    by_offset, by_source = (
        rows(replay_messages(repaired_log_df, spec).join(ids_df, "inventory_id"))
        for spec in (INVENTORY, replace(INVENTORY, order=SOURCE_ORDER))
    )
    assert by_offset == by_source != []
    assert republish_overwritten_changes(repaired_log_df, INVENTORY).isEmpty()


def test_repartitioned_log_has_contiguous_offsets_and_preserves_per_key_order(
    awkward, written
):
    repartitioned_df, positions_df = written(
        "repartition_change_log", INVENTORY.topic, "positions"
    )
    assert rows(replay_messages(repartitioned_df, INVENTORY)) == rows(
        awkward.expected("backfill_inventory")
    )
    assert rows(repartitioned_df, *POSITION_COLUMNS) == rows(
        positions_df, "new_partition", "new_offset"
    )
    for _, partition_rows in groupby(
        rows(repartitioned_df, *POSITION_COLUMNS), key=itemgetter(0)
    ):
        assert all(offset == index for index, (_, offset) in enumerate(partition_rows))

    keyed_df = positions_df.filter("inventory_id IS NOT NULL")
    mapping = rows(
        keyed_df, "inventory_id", *BROKER_ORDER, "new_partition", "new_offset"
    )
    for _, key_rows in groupby(mapping, key=itemgetter(0)):
        assert all(
            prev[3] == curr[3] and prev[4] < curr[4]
            for prev, curr in pairwise(key_rows)
        )


def test_deletes_after_primary_key_changes_skip_reused_ids(spark, tmp_path):
    key_changes = [
        make_upsert(stock(new), before=stock(old))
        for old, new in [(1, 2), (2, 3), (3, 4)]
    ]
    payloads = [make_upsert(stock(1)), *key_changes, make_upsert(stock(2), op="c")]
    messages = [make_message(*entry) for entry in enumerate(payloads)]
    harness = JobHarness(spark, write_tables(tmp_path / "data", inventory_log=messages))
    harness.run("delete_renumbered_rows", out_dir=str(tmp_path))

    repaired_log_df = log(spark, *messages).union(
        spark.read.parquet(f"{tmp_path}/{INVENTORY.topic}")
    )
    assert rows(replay_messages(repaired_log_df, INVENTORY), "inventory_id") == [
        (2,),
        (4,),
    ]

    archive = LogArchive(spark, f"{tmp_path}/archive")
    for batch_df in (log(spark, *messages), repaired_log_df):
        archive.add(union_by_entity({INVENTORY: batch_df}))
    assert rows(archive.read(), "msg_offset") == [(offset,) for offset in range(7)]


def test_retained_and_swept_rows_add_up_to_original_replica(data, written):
    retained_df, swept_df = written(
        "sweep_after_snapshot", "replicas/products", "swept/products"
    )
    assert rows(retained_df.unionByName(swept_df)) == rows(data.replica(PRODUCTS))


def test_consistent_cut_publishes_all_tables_in_one_version(awkward, written, tmp_path):
    written("consistent_cut")
    snapshot = Store(awkward.spark, str(tmp_path)).snapshot()
    assert (snapshot.version, set(snapshot.parts)) == (
        1,
        {spec.name for spec in TABLES},
    )


@pytest.mark.parametrize(
    "job", ["replicate_all_tables", "resume_after_stop", "backfill_inventory"]
)
def test_replication_writes_all_dead_letters(awkward, written, tmp_path, job):
    written(job)
    records_df = FolderTopics(f"{tmp_path}/topics").read(
        awkward.spark, INVENTORY.dead_letter_topic
    )
    assert rows(from_records(records_df)) == rows(
        awkward.expected("dead_letter_inventory")
    )


def test_audit_detects_messages_missing_from_previous_run(spark, tmp_path):
    processed = [make_upsert(stock(1)), make_upsert(stock(2)), "made-up junk"]
    missing = [
        make_upsert(stock(1, quantity=6)),
        delete(stock(2)),
        None,
        make_upsert(stock(updated_at=None)),
    ]
    messages = [make_message(*entry) for entry in enumerate([*processed, *missing])]
    previous_harness = JobHarness(
        spark, write_tables(tmp_path / "earlier", inventory_log=messages[:3])
    )
    previous_harness.run("replicate_all_tables", out_dir=f"{tmp_path}/run")

    current_harness = JobHarness(
        spark, write_tables(tmp_path / "now", inventory_log=2 * messages)
    )
    audit = current_harness.run(
        "account_for_messages", out_dir=str(tmp_path), run_dir=f"{tmp_path}/run"
    )
    assert rows(audit) == [("inventory", 0, 7, 0, 0, 2, 1, 0, 0, 4)]
    unaccounted_df = spark.read.parquet(f"{tmp_path}/unaccounted/inventory")
    assert rows(unaccounted_df, *LOG_COLUMNS) == messages[3:]


def test_recreated_topic_takes_precedence_and_preserves_unaffected_rows(
    spark, awkward, tmp_path
):
    (unchanged_id, *_), (updated_id, *_), (deleted_id, *_), *_ = old_rows = rows(
        awkward.expected("replicate_inventory")
    )
    payloads = [
        make_upsert(stock(updated_id)),
        delete(stock(deleted_id)),
        make_upsert(stock(unchanged_id, quantity=-1)),
    ]
    recreated_log = [make_message(*entry) for entry in enumerate(payloads)]
    data_dir = write_tables(
        tmp_path / "data",
        **generate_edge_case_tables(),
        recreated_inventory_log=recreated_log,
    )
    first_run, second_run = (
        JobHarness(spark, data_dir).run(
            "replicate_recreated_topic", out_dir=str(tmp_path)
        )
        for _ in "12"
    )
    assert rows(first_run) == rows(second_run)
    assert rows(first_run, *INVENTORY.columns) == [
        old_rows[0],
        (updated_id, 2, 3, 50, UPDATED_AT),
        *old_rows[3:],
    ]
    generations = dict(rows(first_run, "inventory_id", "generation"))
    logged_ids = {
        key for (key,) in rows(awkward.expected("flatten_inventory"), "inventory_id")
    }
    assert generations == {key: int(key in logged_ids) for key in generations} | {
        updated_id: 2
    }
    dead_letters_df = FolderTopics(f"{tmp_path}/recreated/topics").read(
        spark, INVENTORY.dead_letter_topic
    )
    assert dead_letters_df.count() == 1


def test_progress_reports_account_for_every_row_and_persist_across_restart(
    awkward, tmp_path
):
    columns = ("entity", "batch_id", "input_rows", "lag_rows", "lag_ms")
    reports = rows(
        awkward.run("stream_progress_report", out_dir=str(tmp_path)), *columns
    )
    assert (
        rows(awkward.run("stream_progress_report", out_dir=str(tmp_path)), *columns)
        == reports
    )
    backlog = {
        entity: len(awkward.sql(f"FROM {name}")) for entity, name in LOG_NAMES.items()
    }
    for entity, _, input_rows, lag_rows, lag_ms in reports:
        backlog[entity] -= input_rows
        assert lag_rows == backlog[entity]
        assert lag_ms >= 0 if lag_rows else lag_ms == 0
    assert set(backlog.values()) == {0}
    assert min(Counter(report[0] for report in reports).values()) > 1


def test_digests_ignore_row_order_but_detect_value_changes(spark):
    def compute_digest(*warehouses):
        df = create_df(
            spark,
            WAREHOUSES.schema,
            [(*warehouse, True, None) for warehouse in warehouses],
        )
        return rows(compute_range_digests(df, WAREHOUSES, 16), "digest")

    original = compute_digest((1, "ab", None), (2, "c", "d"))
    assert compute_digest((2, "c", "d"), (1, "ab", None)) == original
    assert compute_digest((1, "c", "d"), (2, "ab", None)) != original
    for modified_row in [(1, None, "ab"), (1, "ab", ""), (1, "a", "b")]:
        assert compute_digest(modified_row, (2, "c", "d")) != original
