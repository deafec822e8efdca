"""Serialize, read and redrive dead letters.

A *record* is one message in a dead-letter topic. Since delivery is at least once, several records
may describe the same rejected message; they are deduplicated into one *dead letter*.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.instants import to_utc_date
from wakeline.functions.parsing import json_object_to_map, json_type, with_parsed_json
from wakeline.messages import IS_DELETE
from wakeline.operators import validation
from wakeline.operators.changes import flatten, get_latest_changes, upserts
from wakeline.operators.merge import delete_keys
from wakeline.spec import TableSpec
from wakeline.workspace import materialize

# Fixed error message written to every record alongside its error type.
ERROR_MESSAGE = "Record failed validation"
UNREADABLE = "UNREADABLE"

_RECORD_SCHEMA = (
    "raw_payload string, source_topic variant, partition bigint, offset bigint, "
    "timestamp string, error_type string, error_message string"
)


def to_records(rejected: DataFrame) -> DataFrame:
    """Serialize each rejected message as a JSON record in ``value``, omitting null fields."""
    record_sql = f"""struct(
        raw_value AS raw_payload,
        topic AS source_topic,
        msg_partition AS partition,
        msg_offset AS offset,
        msg_time AS timestamp,
        error_type,
        '{ERROR_MESSAGE}' AS error_message
    )"""
    return rejected.selectExpr(
        f"to_json({record_sql}, map('timeZone', 'UTC')) AS value"
    )


def from_records(records: DataFrame) -> DataFrame:
    """Parse the output of :func:`to_records`, deduplicating to one row per dead letter."""
    parsed = with_parsed_json(records, "record", F.col("value"), _RECORD_SCHEMA)
    return parsed.selectExpr(
        "CAST(record.source_topic AS string) AS source_topic",
        "try_cast(record.partition AS int) AS msg_partition",
        "record.offset AS msg_offset",
        "try_cast(record.timestamp AS timestamp) AS msg_time",
        "record.raw_payload",
        "record.error_type",
        "record.error_message",
    ).distinct()


def read_dead_letters(archive: DataFrame) -> DataFrame:
    """Read dead letters from archived topics, whose records may be duplicated or malformed.

    Each dead letter has the ``source_topic``, ``partition``, ``offset``, ``error_type`` and
    ``raw_payload`` stored in its earliest record, that record's ``msg_time``, and its number of
    ``deliveries``. A record that does not identify its source message becomes a separate dead
    letter, with ``UNREADABLE`` as its source topic and error type.
    """
    text = F.col("msg_value").cast("string")
    has_topic = json_type(F.col("record.source_topic")).eqNullSafe("string")
    has_position = F.expr("record.partition IS NOT NULL AND record.offset IS NOT NULL")
    records = (
        with_parsed_json(archive, "record", text, _RECORD_SCHEMA)
        .withColumn("record", F.when(has_topic & has_position, F.col("record")))
        .selectExpr(
            "struct(msg_time, topic, msg_partition, msg_offset) AS delivery",
            f"IF(record IS NULL, '{UNREADABLE}', record.source_topic::string) AS source_topic",
            "record.partition",
            "record.offset",
            f"IF(record IS NULL, '{UNREADABLE}', record.error_type) AS error_type",
            "record.raw_payload",
        )
        .distinct()
    )
    unreadable_delivery = F.expr("IF(offset IS NULL, delivery, NULL)")
    return (
        records.groupBy("source_topic", "partition", "offset", unreadable_delivery)
        .agg(
            F.expr(
                "min_by(struct(error_type, raw_payload, delivery.msg_time), delivery) AS first"
            ),
            F.expr("count(*) AS deliveries"),
        )
        .select("source_topic", "partition", "offset", "first.*", "deliveries")
    )


def summarize_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Aggregate dead letters by source topic, error type and UTC date."""
    error_type = F.expr("coalesce(error_type, 'UNKNOWN') AS error_type")
    return dead_letters.groupBy(
        "source_topic", error_type, to_utc_date("msg_time").alias("letter_date")
    ).agg(
        F.expr("count(*) AS letters"),
        F.expr("sum(deliveries) AS deliveries"),
        F.expr("count_if(raw_payload IS NULL) AS without_payload"),
        F.expr("min(offset) AS first_offset"),
        F.expr("max(offset) AS last_offset"),
    )


def unwrap_payload(payload: Column) -> Column:
    """Remove one extra layer from an envelope: double JSON encoding or a ``payload`` wrapper."""
    document = F.try_parse_json(payload)
    # Serializing a variant would turn 5.0 into 5, letting a floating-point id pass as an integer.
    inner_payload = F.get_json_object(payload, "$.payload")
    return (
        F.when(json_type(document) == "string", document.cast("string"))
        .when(json_object_to_map(document, "$.payload").isNotNull(), inner_payload)
        .otherwise(payload)
    )


class RedriveResult(NamedTuple):
    """The repaired table, with a ``redriven`` flag, and the dead-letter records that still fail."""

    table: DataFrame
    still_failing: DataFrame


def redrive(
    dead_letters: DataFrame,
    table: DataFrame,
    spec: TableSpec,
    timestamp_column: str = "updated_at",
) -> RedriveResult:
    """Unwrap and revalidate a table's dead letters, then merge each key's latest change.

    Dead letters may be stale, so an upsert replaces a row only if its ``timestamp_column`` is
    strictly later. This also makes a redrive safe to rerun.
    """
    messages = dead_letters.filter(F.col("source_topic") == spec.topic).select(
        F.col("source_topic").alias("topic"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        "msg_time",
        unwrap_payload(F.col("raw_payload")).alias("msg_value"),
    )
    validated = materialize(
        validation.prune_payloads(validation.validate(messages, spec), spec)
    )
    stored_timestamps = table.selectExpr(
        spec.key, f"struct({timestamp_column}) AS stored"
    )
    changes_to_apply = materialize(
        get_latest_changes(flatten(validated, spec), spec)
        .join(stored_timestamps, spec.key, "left")
        .filter(
            f"{IS_DELETE} OR stored IS NULL OR {timestamp_column} > stored.{timestamp_column}"
        )
    )
    unchanged = delete_keys(table, changes_to_apply, spec).withColumn(
        "redriven", F.lit(False)
    )
    repaired = unchanged.unionByName(
        upserts(changes_to_apply, spec).withColumn("redriven", F.lit(True))
    )
    return RedriveResult(repaired, to_records(validation.filter_rejected(validated)))


def summarize_dead_letters_by_key(
    dead_letters: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each primary key's dead-letter count (``letters``) and latest error type and offset.

    Payloads may be malformed JSON, so a regex extracts the key from the digits that follow the
    first occurrence of its column name.
    """
    key_digits = F.regexp_extract("raw_payload", rf'{spec.key}["\\: ]*([0-9]*)', 1)
    latest_error_sql = "max_by(struct(error_type, offset AS rejected_offset), struct(offset, partition))"
    return (
        dead_letters.filter(F.col("source_topic") == spec.topic)
        .groupBy(key_digits.try_cast("bigint").alias(spec.key))
        .agg(F.expr("count(*) AS letters"), F.expr(f"{latest_error_sql} AS last"))
        .filter(f"{spec.key} IS NOT NULL")
        .select(spec.key, "letters", "last.*")
    )
