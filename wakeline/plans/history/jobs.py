"""Jobs that reconstruct historical table states."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.catalog import INVENTORY, PRODUCTS
from wakeline.messages import IS_UPSERT
from wakeline.operators import history
from wakeline.operators.changes import read_changes
from wakeline.operators.publishing import to_appended_messages
from wakeline.sources.dataset import Dataset
from wakeline.spec import TableSpec
from wakeline.streaming.timelines import InventoryHistory
from wakeline.workspace import resolve_output_folder, save

# Track business columns only; updated_at is excluded because it changes on every write.
TRACKED_PRODUCT_COLUMNS = ("name", "category", "price", "is_active")
DEFAULT_SNAPSHOT_TIMES = tuple(
    datetime(2025, 3, day, 12, tzinfo=UTC) for day in (10, 17, 24)
)


def product_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 product table with validity periods.

    Supports point-in-time joins in reports. Returns a row per ``product_id`` and ``version_no``;
    a new version begins whenever name, category, price or active status changes.
    """
    changes = Dataset(spark, data_dir).changes(PRODUCTS)
    versions = history.build_scd2_history(changes, PRODUCTS, TRACKED_PRODUCT_COLUMNS)
    return save(
        versions, f"{resolve_output_folder(spark, out_dir, 'history')}/product_history"
    )


def product_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level audit trail for products without relying on before images.

    Returns a row per upsert and ``field_name`` that differs from the immediately preceding upsert,
    with ``old_value`` and ``new_value`` as strings.
    """
    changes = Dataset(spark, data_dir).changes(PRODUCTS)
    return history.get_field_changes(changes, PRODUCTS, TRACKED_PRODUCT_COLUMNS)


def inventory_as_of(
    spark: SparkSession,
    data_dir: str,
    snapshot_times: Sequence[datetime] = DEFAULT_SNAPSHOT_TIMES,
) -> DataFrame:
    """Reconstruct point-in-time snapshots of the inventory.

    Useful for audits and for rolling back a bad load. Returns one snapshot per ``as_of`` timestamp,
    built from the changes sent up to that time.
    """
    return history.as_of(
        Dataset(spark, data_dir).changes(INVENTORY), INVENTORY, snapshot_times
    )


def undo_changes_since(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restore_time: datetime = DEFAULT_SNAPSHOT_TIMES[-1],
    spec: TableSpec = INVENTORY,
) -> DataFrame:
    """Publish compensating changes that roll a table back to its state at ``restore_time``.

    Reverts a bad load with one message per affected key, regardless of how often the key changed.
    Offsets continue from the end of the log. Returns each message's op and restored values.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "undo")
    events = history.build_rollback_events(
        data.replica(spec), data.changes(spec), spec, restore_time
    )
    written = save(
        to_appended_messages(events, data.log(spec), spec), f"{folder}/{spec.topic}"
    )
    restored_columns = (
        f"IF({IS_UPSERT}, {name}, NULL) AS {name}" for name in spec.value_columns
    )
    return read_changes(written, spec).selectExpr("op", spec.key, *restored_columns)


def stream_inventory_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 inventory history from the stream, including late-arriving changes.

    Returns a row per upsert with ``valid_from``, ``valid_to`` and ``ended_by_delete``. Rows with
    an open validity period make up the current table.
    """
    view = InventoryHistory(
        spark, resolve_output_folder(spark, out_dir, "inventory-history")
    )
    return view.catch_up(Dataset(spark, data_dir).stream).drop("generation")
