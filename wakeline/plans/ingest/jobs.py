"""Jobs that decode, parse and validate the change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.catalog import INVENTORY, PRODUCTS, WAREHOUSES
from wakeline.messages import POSITION_COLUMNS
from wakeline.operators import quality
from wakeline.operators.changes import union_by_entity
from wakeline.operators.envelope import decode, with_typed_columns
from wakeline.operators.positions import deduplicate_messages
from wakeline.operators.validation import prune_payloads, validate
from wakeline.sources.dataset import Dataset
from wakeline.spec import TableSpec
from wakeline.workspace import resolve_output_folder, save


def decode_envelopes(
    spark: SparkSession, data_dir: str, spec: TableSpec = PRODUCTS
) -> DataFrame:
    """Return every message in a log with its raw payload, op, and before and after images.

    Useful for inspecting source data before validation. Returns one row per message with
    ``before_<column>`` and ``after_<column>``; values that cannot be decoded are null.
    """
    # Deduplicate before decoding, because decoded rows are wider than raw messages.
    messages = deduplicate_messages(Dataset(spark, data_dir).log(spec).drop("msg_key"))
    return decode(messages, spec).selectExpr(
        *POSITION_COLUMNS,
        "topic",
        "msg_time",
        "raw_value",
        "op",
        "before IS NOT NULL AS has_before",
        "after IS NOT NULL AS has_after",
        *(
            f"{image}.{c} AS {image}_{c}"
            for image in ("before", "after")
            for c in spec.columns
        ),
    )


def parse_typed_fields(
    spark: SparkSession, data_dir: str, spec: TableSpec = PRODUCTS
) -> DataFrame:
    """Return each message's key with the raw and parsed values of its prices and timestamps.

    A null value with a non-null ``<column>_raw`` indicates a parse failure; if both are null, the
    field was missing. Returns one row per message, valid or not.
    """
    typed_df = with_typed_columns(
        decode(Dataset(spark, data_dir).log(spec), spec), spec
    )
    parsed_fields = [field.name for field in spec.fields if field.sent_as_text]
    select_exprs = (
        expr for name in parsed_fields for expr in (f"after.{name} AS {name}_raw", name)
    )
    return typed_df.selectExpr(*POSITION_COLUMNS, spec.key, *select_exprs).distinct()


def _split_by_validity(
    spark: SparkSession, data_dir: str, out_dir: str | None, spec: TableSpec
) -> DataFrame:
    """Validate a log's messages and write them partitioned by ``is_valid`` in a single pass."""
    validated_df = prune_payloads(
        validate(Dataset(spark, data_dir).log(spec), spec), spec
    ).distinct()
    folder = f"{resolve_output_folder(spark, out_dir, 'validated')}/{spec.name}"
    saved_df = save(
        validated_df.selectExpr("*", "error_type IS NULL AS is_valid"),
        folder,
        ["is_valid"],
    )
    return saved_df.select(*POSITION_COLUMNS, "op", *spec.id_columns, "error_type")


def validate_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split product messages into valid and invalid outputs and return the validation results.

    A product requires an id, and an upsert's price and timestamp must parse if present. Returns one
    row per message, with the first failed rule as ``error_type``.
    """
    return _split_by_validity(spark, data_dir, out_dir, PRODUCTS)


def validate_warehouses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split warehouse messages into valid and invalid outputs and return the validation results.

    A warehouse requires an id, and an upsert's timestamp must parse if present. Returns one row per
    message, with the first failed rule as ``error_type``.
    """
    return _split_by_validity(spark, data_dir, out_dir, WAREHOUSES)


def validate_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split inventory messages into valid and invalid outputs and return the validation results.

    In addition to its id, an upsert requires both foreign keys and a non-negative quantity, and its
    timestamp must parse if present. Returns one row per message, with the first failed rule as
    ``error_type``.
    """
    return _split_by_validity(spark, data_dir, out_dir, INVENTORY)


def validate_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine valid messages that would fail in the target, null out a row or never be applied.

    Otherwise a single oversized name would fail an entire database batch on every restart. Writes
    these messages with their payloads, and returns their position, ``id`` and ``error_type``.
    """
    quarantined_by_table = {
        spec: validate(log, spec)
        .filter("quarantine_type IS NOT NULL")
        .selectExpr(
            *POSITION_COLUMNS,
            f"{spec.key} AS id",
            "quarantine_type AS error_type",
            "raw_value",
        )
        for spec, log in Dataset(spark, data_dir).logs().items()
    }
    folder = f"{resolve_output_folder(spark, out_dir, 'strict')}/quarantine"
    return save(union_by_entity(quarantined_by_table).distinct(), folder).drop(
        "raw_value"
    )


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened, typed and deduplicated product changes.

    These are exactly the messages that replication applies: position, timestamp, op and columns.
    """
    return Dataset(spark, data_dir).changes(PRODUCTS).distinct()


def flatten_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened, typed and deduplicated warehouse changes.

    These are exactly the messages that replication applies: position, timestamp, op and columns.
    """
    return Dataset(spark, data_dir).changes(WAREHOUSES).distinct()


def flatten_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened, typed and deduplicated inventory changes.

    These are exactly the messages that replication applies: position, timestamp, op and columns.
    Deletes take their foreign keys from the before image.
    """
    return Dataset(spark, data_dir).changes(INVENTORY).distinct()


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each validation rule is the first to fail, and how often it fails overall.

    Shows what would still be rejected once an earlier error is fixed. Returns one row per
    ``entity`` and rule, with the number of messages it ``labelled`` and its total ``violations``.
    """
    logs = Dataset(spark, data_dir).logs()
    return union_by_entity(
        {spec: quality.count_violations(log, spec) for spec, log in logs.items()}
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by profiling the source's fields, their types and when each first appeared.

    Decoding ignores undeclared fields, so a new source column would go unnoticed. Returns one row
    per ``entity``, ``field_name`` and ``json_type`` found in after images, with a ``declared``
    flag.
    """
    return quality.profile_fields(Dataset(spark, data_dir).logs())
