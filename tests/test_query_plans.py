"""Tests for physical plan properties that only matter at scale and could regress unnoticed."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import create_df, log, make_message, make_product, stock, make_upsert
from wakeline import INVENTORY, PRODUCTS
from wakeline.operators.changes import union_by_entity
from wakeline.operators.skew import anti_join, semi_join, split_by_bloom_filter
from wakeline.plans.registry import jobs
from wakeline.session import REWRITE_BELOW_BYTES
from wakeline.streaming.archive import LogArchive
from wakeline.streaming.current_state import EnrichedInventory, StockTotals
from wakeline.streaming.timelines import InventoryHistory, Stockouts
from wakeline.streaming.traffic import RejectRates


@pytest.fixture
def plan_of(awkward, capsys):
    def explain(job):
        jobs()[job](awkward.spark, awkward.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "logs"),
    [("flatten_inventory", 1), ("inventory_as_of", 1), ("rule_violation_counts", 3)],
)
def test_each_payload_is_parsed_once(plan_of, job, logs):
    assert plan_of(job).count("from_json(") == logs


def test_latest_change_is_partially_aggregated_before_single_shuffle(plan_of):
    plan = plan_of("inventory_as_of")
    assert plan.count("hashpartitioning(") == 1
    assert plan.index("partial_max_by(") < plan.index("hashpartitioning(")


@pytest.mark.parametrize(
    ("job", "unused"),
    [("detect_volume_anomalies", "msg_value"), ("flatten_products", "msg_key")],
)
def test_unused_columns_are_pruned(plan_of, job, unused):
    read_schemas = re.findall(r"ReadSchema: (.+)", plan_of(job))
    assert read_schemas
    assert not any(unused in schema for schema in read_schemas)


@pytest.fixture
def second_batch_plans(spark, tmp_path, monkeypatch, capsys):
    """Return a function that captures the physical plan of each write in a view's second batch.

    The batch contains one late and one in-order message for each table that receives input.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain()
        write_parquet(writer, *args)

    def apply_batch(view, after_images, *offsets):
        def build_log(spec):
            table_offsets = offsets if spec in after_images else ()
            return log(
                session,
                *(
                    make_message(offset, make_upsert(after_images[spec]))
                    for offset in table_offsets
                ),
            )

        logs = {spec: build_log(spec) for spec in view.follows}
        if isinstance(view, LogArchive):
            view.add(union_by_entity(logs))
        else:
            view.apply(view.extract(logs))

    def capture_plans(view_type, parents=(), large=False):
        if large:
            session.conf.set(REWRITE_BELOW_BYTES.key, 0)
        view = view_type(session, str(tmp_path))
        after_images = {INVENTORY: stock(), **dict(parents)}
        apply_batch(view, after_images, 1, 700)
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        apply_batch(view, after_images, 640, 800)
        return capsys.readouterr().out.split("== Physical Plan ==")

    return capture_plans


@pytest.mark.parametrize(
    ("view_type", "bound"),
    [
        (InventoryHistory, "GreaterThanOrEqual(reach_offset,640)"),
        (Stockouts, "GreaterThanOrEqual(reach_offset,640)"),
        (RejectRates, "GreaterThanOrEqual(block,10)"),
        (LogArchive, "GreaterThanOrEqual(msg_offset,640)"),
    ],
)
def test_batch_offset_range_is_pushed_down_to_one_history_scan(
    second_batch_plans, view_type, bound
):
    pushed_filters = re.findall(
        "PushedFilters: (.+)", "".join(second_batch_plans(view_type))
    )
    assert sum(bound in filters for filters in pushed_filters) == 1


def test_batch_lookup_does_not_shuffle_stored_inventory(second_batch_plans):
    (lookup_plan,) = (
        plan for plan in second_batch_plans(StockTotals) if "LeftSemi" in plan
    )
    assert "/data/inventory-" in lookup_plan
    assert "hashpartitioning" not in lookup_plan


@pytest.mark.parametrize(
    ("view_type", "key"),
    [(StockTotals, "inventory_id"), (EnrichedInventory, "product_id")],
)
def test_batch_keys_are_pushed_down_to_large_table_scan(
    second_batch_plans, view_type, key
):
    plans = second_batch_plans(view_type, {PRODUCTS: make_product(1)}, large=True)
    pushed_filters = re.findall("PushedFilters: (.+)", "".join(plans))
    assert any(f"GreaterThanOrEqual({key}," in filters for filters in pushed_filters)


@pytest.mark.parametrize(
    ("parents", "scans"), [({}, 0), ({PRODUCTS: make_product(1)}, 1)]
)
def test_enriched_rows_are_scanned_only_when_a_parent_changes(
    second_batch_plans, parents, scans
):
    *lookup_plans, _merge_plan = second_batch_plans(EnrichedInventory, parents)
    assert (
        len(re.findall("/data/(?:enriched_)?inventory-", "".join(lookup_plans)))
        == scans
    )


def test_bloom_filter_prunes_rows_before_shuffle_when_keys_exceed_broadcast_limit(
    large_scale,
):
    stored_df = large_scale.range(200_000)
    keys_df = create_df(large_scale, "id int", zip(range(0, 200_000, 100)))
    assert 2000 <= split_by_bloom_filter(stored_df, keys_df)[0].count() < 2020
    assert semi_join(stored_df, keys_df).count() == 2000


@pytest.mark.parametrize("filter_cells", [1 << 21, 64, 1])
def test_anti_join_is_exact_regardless_of_bloom_filter_saturation(
    any_scale, monkeypatch, filter_cells
):
    monkeypatch.setattr("wakeline.operators.skew._FILTER_CELLS", filter_cells)
    excluded_ids = [*range(0, 3000, 3), *[7] * 1500]
    stored_df = create_df(
        any_scale, "id bigint", zip([None, *range(3000), *[7] * 1500])
    )
    unmatched_df = anti_join(
        stored_df, create_df(any_scale, "id bigint", zip(excluded_ids))
    ).orderBy("id")
    assert [row.id for row in unmatched_df.collect()] == [
        None,
        *sorted({*range(3000)} - {*excluded_ids}),
    ]
