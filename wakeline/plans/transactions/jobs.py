"""Cross-table consistency jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.catalog import INVENTORY, TABLES
from wakeline.messages import POSITION_COLUMNS
from wakeline.operators import transactions
from wakeline.operators.changes import union_by_entity, extract_change_headers
from wakeline.operators.consumer import compute_cascade_delays
from wakeline.operators.envelope import prefilter_by_json_string
from wakeline.session import run_concurrently
from wakeline.sinks.store import Store, Table
from wakeline.sources.dataset import Dataset
from wakeline.spec import TableSpec
from wakeline.streaming.traffic import ParentChildArrivals
from wakeline.workspace import materialize, resolve_output_folder, scratch_scope


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct source transactions, with their size and their span across partitions and time.

    A transaction that spans partitions is not applied atomically. Returns one row per ``tx_id``
    with per-table row counts, change, delete and partition counts, and first and last timestamps.
    """
    return transactions.summarize_transactions(
        extract_change_headers(Dataset(spark, data_dir).logs(), "tx_id"), TABLES
    )


def transaction_apply_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each hour's transactions into independent sets that can be applied in parallel.

    Transactions linked by changes to the same row, directly or transitively, share a group. Returns
    one row per ``tx_id`` with its hour, ``group_id`` and ``group_size``.
    """
    return transactions.assign_apply_groups(
        extract_change_headers(Dataset(spark, data_dir).logs(), "tx_id")
    )


def cascade_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between a parent delete and its cascaded inventory deletes.

    Readers may see orphaned rows during this lag. Returns one row per product or warehouse delete
    with its ``child_deletes``, when both were applied, and the ``orphan_ms`` in between.
    """
    data = Dataset(spark, data_dir)
    logs = {
        spec: prefilter_by_json_string(log, "d") for spec, log in data.logs().items()
    }
    return compute_cascade_delays(
        extract_change_headers(logs, "tx_id"), data.batch_marks(), INVENTORY
    )


def _consistent_snapshot_table(spec: TableSpec) -> Table:
    return Table(
        spec.name, f"{spec.schema}, msg_partition int, msg_offset bigint, cut_ms bigint"
    )


def consistent_cut(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a snapshot of all three tables as of a commit time that every partition has reached.

    For consumers that need a consistent view across tables. Returns one row per published
    ``entity`` and ``id`` with its position and the cutoff time, ``cut_ms``.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, resolve_output_folder(spark, out_dir, "cut"))
    with scratch_scope(), store.transaction() as txn:
        parse_actions = [
            partial(materialize, data.changes(spec, "commit_ms")) for spec in TABLES
        ]
        changes = dict(zip(TABLES, run_concurrently(spark, parse_actions), strict=True))
        cutoff_ms = transactions.get_common_commit_time(changes)

        def write_snapshot(spec: TableSpec) -> None:
            snapshot_df = transactions.build_table_before_commit(
                changes[spec], spec, cutoff_ms
            )
            txn.replace(
                _consistent_snapshot_table(spec),
                snapshot_df.withColumn("cut_ms", F.lit(cutoff_ms)),
            )

        run_concurrently(spark, [partial(write_snapshot, spec) for spec in TABLES])

    output_columns = (*POSITION_COLUMNS, "updated_at", "cut_ms")
    return union_by_entity(
        {
            s: txn.read(_consistent_snapshot_table(s)).selectExpr(
                f"{s.key} AS id", *output_columns
            )
            for s in TABLES
        }
    )


def stream_parent_child_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join new products to their new inventory rows and flag child rows that arrive first.

    Returns one row per pair of create events sent within a day of each other, with ``child_first``,
    plus one row with nulls for each unmatched new product.
    """
    view = ParentChildArrivals(spark, resolve_output_folder(spark, out_dir, "arrivals"))
    return view.catch_up(Dataset(spark, data_dir).stream)
