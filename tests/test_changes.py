"""Tests for CDC compaction and merging against a sequential replay of changes into a dictionary."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest

from tests.support import (
    START_TIME,
    delete,
    create_df,
    log,
    make_message,
    rows,
    stock,
    make_upsert,
)
from wakeline import INVENTORY, Field, TableSpec
from wakeline.operators.changes import (
    apply_changes,
    deletes,
    get_latest_changes,
    upserts,
)
from wakeline.operators.integrity import IntegrityError, require_primary_key
from wakeline.operators.merge import compact_log, classify_merge_actions, merge_latest

BINS_SPEC = TableSpec(
    "bins", (Field("id", "bigint"), Field("load", "int")), "bins", "bins.dlq"
)
CHANGES_SCHEMA = "msg_offset bigint, msg_partition int, op string, id bigint, load int"


def test_latest_change_is_selected_by_offset_then_partition_regardless_of_op(spark):
    superseded = [
        (1, 9, "u", 1, 5),
        (2, 0, "u", 1, 6),
        (4, 0, "d", 2, None),
        (7, 0, "d", 3, None),
    ]
    latest = [(3, 0, "d", 1, None), (5, 0, "u", 2, 7), (7, 1, "c", 3, 8)]
    latest_df = get_latest_changes(
        create_df(spark, CHANGES_SCHEMA, [*latest, *superseded, *latest]), BINS_SPEC
    )
    assert rows(latest_df) == latest
    assert rows(upserts(latest_df, BINS_SPEC)) == [(2, 7), (3, 8)]
    assert rows(deletes(latest_df, BINS_SPEC)) == [(1,)]


@pytest.mark.parametrize("seed", range(3))
def test_apply_changes_and_merge_latest_match_sequential_replay(spark, seed):
    rng = Random(seed)
    state = {key: key for key in range(0, 60, 2)}
    target_df = create_df(spark, BINS_SPEC.schema, state.items())
    events = [
        (offset, 0, rng.choice("rcuud"), rng.randrange(50), rng.choice([None, offset]))
        for offset in range(150)
    ]
    for _, _, op, key, load in events:
        if op == "d":
            state.pop(key, None)
        else:
            state[key] = load

    changes_df = create_df(spark, CHANGES_SCHEMA, rng.sample(events * 2, 300))
    assert rows(apply_changes(target_df, changes_df, BINS_SPEC)) == sorted(
        state.items()
    )
    assert rows(
        merge_latest(target_df, get_latest_changes(changes_df, BINS_SPEC), BINS_SPEC)
    ) == sorted(state.items())


def test_classifies_merge_action_for_each_key(spark):
    target_df = create_df(spark, BINS_SPEC.schema, [(1, None), (2, 5), (3, 5), (9, 5)])
    events = [
        ("c", 1, None),
        ("r", 2, None),
        ("d", 3, None),
        ("u", 4, 1),
        ("d", 5, None),
    ]
    changes_df = create_df(spark, CHANGES_SCHEMA, [(0, 0, *event) for event in events])
    actions = dict(
        rows(classify_merge_actions(target_df, changes_df, BINS_SPEC), "id", "action")
    )
    assert actions == {1: "unchanged", 2: "update", 3: "delete", 4: "insert", 5: "skip"}


def test_log_compaction_keeps_deletes_for_exact_retention_period(spark):
    retention = timedelta(days=7)
    log_df = log(
        spark,
        make_message(0, make_upsert(stock(1)), at=START_TIME - retention),
        make_message(1, delete(stock(2)), at=START_TIME - timedelta(microseconds=1)),
        make_message(2, delete(stock(3)), at=START_TIME),
        make_message(3, make_upsert(stock(1, quantity=-1)), at=START_TIME + retention),
    )
    assert rows(compact_log(log_df, INVENTORY, retention), "msg_offset") == [(0,), (2,)]


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_duplicate_or_null_primary_key_raises_integrity_error(spark, keys):
    with pytest.raises(IntegrityError):
        require_primary_key(
            create_df(spark, BINS_SPEC.schema, [(key, 0) for key in keys]), BINS_SPEC
        )
