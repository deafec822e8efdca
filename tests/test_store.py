"""Tests that a store commits atomically, compacts tables and deletes only data it wrote."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import create_df, rows
from wakeline import workspace
from wakeline.session import MAX_BROADCAST_ROWS, REWRITE_BELOW_BYTES, configured
from wakeline.sinks.store import Store, Table
from wakeline.streaming.view import make_combiner
from wakeline.workspace import materialize, scratch_scope, get_shared_root

COUNTS_TABLE = Table(
    "counts", "key bigint, n bigint", ("key",), make_combiner("sum", ["key"], ["n"])
)


def add(store, *keys):
    with store.transaction() as txn:
        txn.merge(
            COUNTS_TABLE,
            create_df(store.spark, COUNTS_TABLE.schema, [(key, 1) for key in keys]),
        )


def list_data_dirs(store):
    return {path.name for path in Path(store.data).iterdir()}


def test_new_store_is_empty(spark, tmp_path):
    assert rows(Store(spark, str(tmp_path)).snapshot().read(COUNTS_TABLE)) == []


def test_failed_transaction_is_rolled_back(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    add(store, 1)
    with pytest.raises(ConnectionError), store.transaction() as txn:
        txn.replace(COUNTS_TABLE, create_df(spark, COUNTS_TABLE.schema, [(2, 2)]))
        raise ConnectionError
    assert rows(store.snapshot().read(COUNTS_TABLE)) == [(1, 1)]


def test_snapshot_is_isolated_from_later_commits(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    add(store, 1)
    snapshot_df = store.snapshot().read(COUNTS_TABLE)
    add(store, 1, 2)
    assert rows(snapshot_df) == [(1, 1)]
    assert rows(store.snapshot().read(COUNTS_TABLE)) == [(1, 2), (2, 1)]


def test_second_of_two_concurrent_commits_fails(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.transaction() as txn:
        add(Store(spark, str(tmp_path)), 1)
        txn.merge(COUNTS_TABLE, create_df(spark, COUNTS_TABLE.schema, [(2, 1)]))
    assert rows(store.snapshot().read(COUNTS_TABLE)) == [(1, 1)]


def test_small_batches_are_compacted_without_rewriting_large_table(
    large_scale, tmp_path
):
    store = Store(large_scale, str(tmp_path))
    add(store, *range(20_000))
    (base_path,) = store.snapshot().paths(COUNTS_TABLE)
    for key in range(1, 10):
        add(store, 0, -key)

    snapshot = store.snapshot()
    assert snapshot.version == 10
    assert snapshot.paths(COUNTS_TABLE)[0] == base_path
    assert len(snapshot.paths(COUNTS_TABLE)) <= 5
    expected = dict.fromkeys(range(-9, 20_000), 1) | {0: 10}
    assert rows(snapshot.read(COUNTS_TABLE)) == list(expected.items())
    lookup_keys_df = create_df(large_scale, "key bigint", [(0,), (5,)])
    assert rows(snapshot.read(COUNTS_TABLE, among=lookup_keys_df)) == [(0, 10), (5, 1)]


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_data_skipping_returns_all_matching_keys(spark, tmp_path, broadcast_rows):
    table = replace(COUNTS_TABLE, sorted_by=("key",))
    store = Store(spark, str(tmp_path))
    stored_keys = {-(2**63), *range(-500, 5000), 2**63 - 1}
    sparse_keys = [None, -(2**63), 7, 7, *(n * n - 600 for n in range(90)), 2**63 - 1]
    with configured(
        spark, {REWRITE_BELOW_BYTES.key: "0", MAX_BROADCAST_ROWS.key: broadcast_rows}
    ):
        with store.transaction() as txn:
            txn.merge(
                table, create_df(spark, table.schema, [(key, 1) for key in stored_keys])
            )
        for lookup_keys in ([], [None], [3], sparse_keys):
            result_df = store.snapshot().read(
                table, among=create_df(spark, "key bigint", zip(lookup_keys))
            )
            assert sorted(row.key for row in result_df.collect()) == sorted(
                stored_keys & set(lookup_keys)
            )


def test_cleanup_deletes_only_superseded_dirs_from_current_run(spark, tmp_path):
    previous_store = Store(spark, str(tmp_path), retention=timedelta(0))
    add(previous_store, 1)
    previous_dirs = list_data_dirs(previous_store)

    store = Store(spark, str(tmp_path), retention=timedelta(0))
    add(store, 2)
    add(store, 3)
    assert list_data_dirs(store) == previous_dirs | store.snapshot().folders()
    assert {Path(path).name for path in store.unused_folders()} == previous_dirs


def test_materialized_data_stays_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope():
        materialized_df = materialize(spark.range(3))
        assert materialize(materialized_df) is materialized_df
        data_file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert data_file.exists()
    assert data_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not data_file.parent.exists()


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(session.conf, "get", lambda _key, default: default)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(workspace, "is_single_process", lambda _spark: False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(session)
