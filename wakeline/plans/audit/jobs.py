"""Jobs that check replicas against their source and its constraints, and repair them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wakeline.catalog import INVENTORY, PARENT_TABLES, PRODUCTS, TABLES
from wakeline.functions.parsing import decode_utf8
from wakeline.messages import LOG_COLUMNS
from wakeline.operators import integrity, reconcile
from wakeline.operators.changes import union_by_entity, read_changes
from wakeline.operators.dead_letters import summarize_dead_letters_by_key
from wakeline.operators.envelope import (
    decode,
    prefilter_by_json_string,
    with_typed_columns,
)
from wakeline.operators.log_health import find_stale_keys, resolve_key_change_chains
from wakeline.operators.merge import delete_keys
from wakeline.operators.publishing import (
    to_appended_messages,
    republish_overwritten_changes,
)
from wakeline.session import run_concurrently
from wakeline.sources.dataset import Dataset
from wakeline.spec import TableSpec
from wakeline.workspace import materialize, resolve_output_folder, save


def orphan_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inventory rows with no matching product or warehouse after all logs are applied.

    Replicas have no foreign keys, and an orphan that remains once the streams catch up indicates a
    lost change. ``missing_product`` and ``missing_warehouse`` flag which parent is missing.
    """
    data = Dataset(spark, data_dir)
    parents = {spec: data.current(spec) for spec in PARENT_TABLES}
    inventory = materialize(data.current(INVENTORY))
    return integrity.find_orphans(inventory, INVENTORY, parents).drop("updated_at")


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inventory rows that violate the unique constraint on product and warehouse.

    Raises ``IntegrityError`` if the primary key constraint is violated.
    """
    data = Dataset(spark, data_dir)
    # Check the initial replica too: merging deduplicates by key and would hide its violations.
    integrity.require_primary_key(data.replica(INVENTORY), INVENTORY)
    inventory = materialize(data.current(INVENTORY))
    integrity.require_primary_key(inventory, INVENTORY)
    (unique_columns,) = INVENTORY.unique
    return integrity.find_duplicates(inventory, unique_columns, count_as="pair_rows")


def key_change_chains(
    spark: SparkSession, data_dir: str, spec: TableSpec = INVENTORY
) -> DataFrame:
    """Resolve chains of primary key changes to find the stale rows that replication leaves behind.

    Returns a row per ``old_id`` with its ``next_id``, its ``final_id`` and the number of ``hops``,
    or ``in_cycle`` if the chain never terminates.
    """
    candidate_messages = prefilter_by_json_string(
        Dataset(spark, data_dir).log(spec), spec.key, times=2
    )
    return resolve_key_change_chains(
        read_changes(candidate_messages, spec, "before", "after"), spec
    )


def delete_renumbered_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TableSpec = INVENTORY,
) -> DataFrame:
    """Publish a delete for each stale row left by a primary key change.

    Stale rows would double-count stock. Offsets continue from the end of the log, and reused ids
    are skipped. Returns each old id, the id it was ``renumbered_to`` and that change's position.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "renumbered")
    stale_keys = materialize(
        find_stale_keys(data.changes(spec, "before", "after"), spec)
    )
    key_only_sql = ", ".join(
        [spec.key, *(f"NULL AS {name}" for name in spec.value_columns)]
    )
    events = stale_keys.selectExpr(
        spec.key, "'d' AS op", f"struct({key_only_sql}) AS before"
    )
    save(to_appended_messages(events, data.log(spec), spec), f"{folder}/{spec.topic}")
    return stale_keys


def republish_overtaken_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TableSpec = INVENTORY,
) -> DataFrame:
    """Republish the latest source change for each row overwritten by a redelivered older change.

    This corrects every consumer that orders by offset. Returns a row per affected id with the
    change, its ``old_offset`` and its ``new_offset``, which continues from the end of the log.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "republished")
    republished = materialize(republish_overwritten_changes(data.log(spec), spec))
    save(republished.select(*LOG_COLUMNS), f"{folder}/{spec.topic}")
    position_columns = (
        "msg_partition",
        "old_offset",
        republished.msg_offset.alias("new_offset"),
    )
    raw_value = decode_utf8("msg_value").alias("raw_value")
    return republished.select(
        spec.key, "op", "lsn", *position_columns, "msg_key", raw_value
    )


def sweep_after_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the replicas without the rows missing from a new snapshot, and return the removed rows.

    Rows deleted while change capture was down never get a delete message. A row is removed only if
    its id appears in no message, including rejected ones.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "sweep")

    def remove_stale_rows(spec: TableSpec) -> DataFrame:
        replica = data.replica(spec)
        stale_rows = integrity.find_rows_missing_from_log(replica, data.log(spec), spec)
        stale_rows = save(stale_rows, f"{folder}/swept/{spec.name}")
        save(delete_keys(replica, stale_rows, spec), f"{folder}/replicas/{spec.name}")
        return stale_rows.selectExpr(f"{spec.key} AS id", "updated_at")

    removed_rows = run_concurrently(
        spark, [partial(remove_stale_rows, spec) for spec in TABLES]
    )
    return union_by_entity(dict(zip(TABLES, removed_rows, strict=True)))


def reconcile_source_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each replica with its source table row by row, using null-safe equality.

    Returns a row per mismatched ``entity`` and ``id``. Its ``status`` is missing, extra or
    different, and ``differing_columns`` lists the columns that do not match.
    """
    data = Dataset(spark, data_dir)

    def compare_rows(spec: TableSpec) -> DataFrame:
        return reconcile.diff_tables(
            data.source(spec), data.replica(spec), spec
        ).selectExpr(
            f"{spec.key} AS id",
            "status",
            "differing_columns",
            "source.updated_at AS source_updated_at",
            "replica.updated_at AS replica_updated_at",
        )

    return union_by_entity({spec: compare_rows(spec) for spec in TABLES})


def reconcile_checksums(
    spark: SparkSession, data_dir: str, range_width: int = 16
) -> DataFrame:
    """Find the key ranges in which source and replica differ, using only checksums.

    Cheaper than a full comparison when the two sides are not co-located. Returns a row per
    ``entity`` and ``id_range`` with each side's row count and digest, and an ``in_sync`` flag.
    """
    data = Dataset(spark, data_dir)

    def compare_checksums(spec: TableSpec) -> DataFrame:
        return reconcile.compare_digests(
            reconcile.compute_range_digests(data.source(spec), spec, range_width),
            reconcile.compute_range_digests(data.replica(spec), spec, range_width),
        )

    return union_by_entity({spec: compare_checksums(spec) for spec in TABLES})


def sampled_drift_estimate(
    spark: SparkSession, data_dir: str, sample_rows: int = 2000, seed: int = 0
) -> DataFrame:
    """Estimate each replica's drift from a deterministic sample of source rows.

    A quick check of whether a full reconciliation is needed. Returns a row per ``entity`` with
    ``drift_share``, the fraction of sampled rows that are missing or different in the replica.
    """
    data = Dataset(spark, data_dir)

    def estimate_table_drift(spec: TableSpec) -> DataFrame:
        source = data.source(spec)
        replica = data.replica(spec)
        return reconcile.estimate_drift(source, replica, spec, sample_rows, seed)

    return union_by_entity({spec: estimate_table_drift(spec) for spec in TABLES})


def repair_events_from_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: TableSpec = PRODUCTS,
) -> DataFrame:
    """Publish the change messages that bring a replica in sync with its source.

    Repairs go through the normal pipeline and reach all consumers. Returns a create, update or
    delete per mismatched id, with the source values and the message payload.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "repair")
    events = reconcile.build_repair_events(data.source(spec), data.replica(spec), spec)
    written = save(
        to_appended_messages(events, data.log_if_any(spec), spec),
        f"{folder}/{spec.topic}",
    )
    typed = with_typed_columns(decode(written, spec), spec)
    return typed.selectExpr("op", *spec.columns, "raw_value AS msg_value")


def explain_drift(
    spark: SparkSession, data_dir: str, spec: TableSpec = INVENTORY
) -> DataFrame:
    """Join each drifted row to the dead letters that may have caused the drift.

    Returns a row per id that differs between source and replica, with its dead letter count
    (``letters``) and the error label and offset of the latest one.
    """
    data = Dataset(spark, data_dir)
    drifted = reconcile.diff_tables(data.source(spec), data.replica(spec), spec)
    dead_letter_summary = summarize_dead_letters_by_key(data.letters(), spec)
    return (
        drifted.select(spec.key, "status")
        .join(dead_letter_summary, spec.key, "left")
        .fillna(0, "letters")
    )
