"""Tests for how individual late or in-order changes update a streaming view's published output."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import (
    START_TIME,
    delete,
    log,
    make_message,
    make_product,
    rows,
    stock,
    make_upsert,
)
from wakeline.streaming import timelines
from wakeline.streaming.current_state import EnrichedInventory, StockTotals
from wakeline.streaming.timelines import InventoryHistory, Stockouts
from wakeline.streaming.traffic import UpdateBursts


def timestamp_at_minute(minute):
    return START_TIME + timedelta(minutes=minute)


def make_inventory_upsert(offset, quantity):
    """Build an upsert for the default inventory row, ``offset`` minutes after ``START_TIME``."""
    return make_message(
        offset, make_upsert(stock(quantity=quantity)), at=timestamp_at_minute(offset)
    )


def apply_view_batch(view, *inventory, products=()):
    """Apply one batch and return the view's contents."""
    messages_by_table = {"inventory": inventory, "products": products, "warehouses": ()}
    view.apply(
        view.extract(
            {
                spec: log(view.spark, *messages_by_table[spec.name])
                for spec in view.follows
            }
        )
    )
    return view.read()


@pytest.fixture
def new(spark, tmp_path):
    return lambda view_cls: view_cls(spark, str(tmp_path))


def test_in_order_changes_extend_history_without_lookup_join(new, monkeypatch):
    monkeypatch.delattr(timelines, "lookup_join")
    history = new(InventoryHistory)
    apply_view_batch(
        history, make_inventory_upsert(1, 10), make_inventory_upsert(2, 20)
    )
    periods = rows(
        apply_view_batch(history, make_inventory_upsert(3, 30)), "quantity", "valid_to"
    )
    assert periods == [
        (10, timestamp_at_minute(2)),
        (20, timestamp_at_minute(3)),
        (30, None),
    ]


def test_late_delete_closes_preceding_history_period(new):
    history = new(InventoryHistory)
    apply_view_batch(
        history, make_inventory_upsert(1, 10), make_inventory_upsert(3, 30)
    )
    corrected_df = apply_view_batch(
        history, make_message(2, delete(stock()), at=timestamp_at_minute(2))
    )
    periods = rows(corrected_df, "quantity", "valid_to", "ended_by_delete")
    assert periods == [(10, timestamp_at_minute(2), True), (30, None, False)]


def test_late_restock_splits_stockout(new):
    stockouts = new(Stockouts)
    assert rows(
        apply_view_batch(
            stockouts, make_inventory_upsert(2, 0), make_inventory_upsert(4, 0)
        ),
        "msg_offset",
        "outcome",
    ) == [(2, "open")]
    periods = rows(
        apply_view_batch(
            stockouts, make_inventory_upsert(1, 0), make_inventory_upsert(3, 9)
        ),
        "msg_offset",
        "outcome",
    )
    assert periods == [(1, "restocked"), (4, "open")]


def test_late_change_merges_bursts_at_exact_max_gap(new):
    bursts = new(UpdateBursts)
    unmerged_df = apply_view_batch(
        bursts,
        make_inventory_upsert(0, 1),
        make_inventory_upsert(1, 2),
        make_inventory_upsert(61, 3),
        make_inventory_upsert(62, 4),
    )
    assert rows(unmerged_df, "changes") == [(2,), (2,)]
    expected = [(10, timestamp_at_minute(0), timestamp_at_minute(62), 5, 0, 1, 9)]
    assert rows(apply_view_batch(bursts, make_inventory_upsert(31, 9))) == expected
    assert (
        rows(
            apply_view_batch(
                bursts, make_inventory_upsert(31, 9), make_inventory_upsert(0, 1)
            )
        )
        == expected
    )


def test_totals_retract_reassigned_rows_and_ignore_stale_changes(new):
    totals = new(StockTotals)
    assert rows(apply_view_batch(totals, make_inventory_upsert(1, 0))) == [(2, 1, 0, 1)]
    assert rows(
        apply_view_batch(totals, make_message(5, make_upsert(stock(product_id=7))))
    ) == [(7, 1, 50, 0)]
    assert rows(apply_view_batch(totals, make_inventory_upsert(3, 99))) == [
        (7, 1, 50, 0)
    ]


def test_parent_changes_propagate_to_unchanged_child_row(new):
    enriched = new(EnrichedInventory)
    columns = ("product_name", "has_product")
    assert rows(apply_view_batch(enriched, make_inventory_upsert(0, 5)), *columns) == [
        (None, False)
    ]
    upsert_message = make_message(0, make_upsert(make_product()))
    delete_message = make_message(1, delete(make_product()))
    assert rows(apply_view_batch(enriched, products=[upsert_message]), *columns) == [
        ("Rake", True)
    ]
    assert rows(apply_view_batch(enriched, products=[delete_message]), *columns) == [
        (None, False)
    ]


def test_former_parent_update_or_late_change_does_not_revert_row(large_scale, tmp_path):
    enriched = EnrichedInventory(large_scale, str(tmp_path))
    apply_view_batch(
        enriched, *(make_message(key, make_upsert(stock(key))) for key in range(1, 200))
    )
    apply_view_batch(
        enriched,
        make_message(300, make_upsert(stock(1, product_id=7))),
        make_message(301, delete(stock(2))),
    )
    late_message = make_message(250, make_upsert(stock(1, quantity=99)))
    enriched_df = apply_view_batch(
        enriched, late_message, products=[make_message(0, make_upsert(make_product()))]
    )
    actual = rows(
        enriched_df.filter("inventory_id < 4"),
        "inventory_id",
        "quantity",
        "product_name",
    )
    assert actual == [(1, 50, None), (3, 50, "Rake")]
