"""Profile source payloads and measure the impact of rejected messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.parsing import json_object_to_map, json_type_name
from wakeline.messages import BROKER_ORDER, POSITION_COLUMNS
from wakeline.operators.changes import union_by_entity
from wakeline.operators.envelope import with_id_from_message_key
from wakeline.operators.positions import (
    count_messages,
    bitmask_count,
    build_offset_bitmasks,
)
from wakeline.operators.skew import skew_join
from wakeline.operators.validation import violation_sql, validate, validation_rules
from wakeline.spec import TableSpec
from wakeline.workspace import materialize


def count_violations(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """For each validation rule, count the messages that get its label and those that violate it.

    The second count includes violations masked by an earlier rule's label.
    """
    rules = dict(enumerate(validation_rules(spec), start=1))
    flags = {
        f"breaks_{rule_order}": violation_sql(rule)
        for rule_order, rule in rules.items()
    }
    flagged = validate(messages, spec).selectExpr(
        *POSITION_COLUMNS,
        "error_type",
        *(f"{sql} AS {name}" for name, sql in flags.items()),
    )

    def count_if_sql(condition: str) -> str:
        return f"coalesce(sum(IF({condition}, messages, 0)), 0)"

    rule_structs = ", ".join(f"""struct(
            '{rule.label}' AS error_type,
            {rule_order} AS rule_order,
            {count_if_sql("true")} AS messages,
            {count_if_sql(f"error_type = '{rule.label}'")} AS labelled,
            {count_if_sql(f"breaks_{rule_order}")} AS violations
        )""" for rule_order, rule in rules.items())
    counts = count_messages(flagged, ["error_type", *flags])
    return counts.selectExpr(f"array({rule_structs}) AS rules").selectExpr(
        "inline(rules)"
    )


def profile_fields(logs: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """List each after-image field and JSON type, when it was seen, and whether it is declared."""
    after = json_object_to_map(
        F.try_parse_json(F.col("msg_value").cast("string")), "$.after"
    )
    variant_types = F.transform_values(
        after, lambda _, value: F.schema_of_variant(value)
    )
    messages = union_by_entity(logs).withColumn("layout", F.map_entries(variant_types))

    # There are few distinct schemas, so count messages per schema before exploding into fields.
    time_aggs = (
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    timestamped = messages.withColumns(
        {"first_seen": F.col("msg_time"), "last_seen": F.col("msg_time")}
    )
    schema_counts = (
        build_offset_bitmasks(timestamped, ["entity", "layout"], *time_aggs)
        .groupBy("entity", "layout")
        .agg(bitmask_count().alias("messages"), *time_aggs)
    )
    declared_fields = [
        f"{spec.name}.{column}" for spec in logs for column in spec.columns
    ]
    return (
        # A non-outer generator would make Spark push a second parse into the scan as a filter.
        schema_counts.selectExpr("*", "inline_outer(layout) AS (field_name, stored_as)")
        .filter("field_name IS NOT NULL")
        .groupBy(
            "entity",
            "field_name",
            json_type_name(F.col("stored_as")).alias("json_type"),
            F.concat_ws(".", "entity", "field_name")
            .isin(declared_fields)
            .alias("declared"),
        )
        .agg(F.sum("messages").alias("messages"), *time_aggs)
    )


def find_stale_rows(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Find keys whose last message was rejected, leaving the replica silently out of date.

    Returns the offset of the last applied change and, for the messages rejected since then, their
    count, earliest timestamp and latest error label.
    """
    key = spec.key
    rank_sql = f"struct({', '.join(BROKER_ORDER)})"
    rejection_sql = f"struct({rank_sql} AS rank, msg_time, coalesce(error_type, quarantine_type) AS label)"
    keyed_messages = with_id_from_message_key(
        validate(messages, spec), spec
    ).selectExpr(
        f"coalesce({key}, keyed_id) AS {key}",
        f"IF(is_change, {rank_sql}, NULL) AS applied",
        f"IF(is_change, NULL, {rejection_sql}) AS refusal",
    )
    # A single aggregation deduplicates rejections and keeps only each key's last applied change.
    deduplicated = materialize(
        keyed_messages.filter(f"{key} IS NOT NULL")
        .groupBy(key, "refusal")
        .agg(F.max("applied").alias("applied"))
    )
    rejections = deduplicated.filter("refusal IS NOT NULL").select(key, "refusal.*")
    last_applied = deduplicated.filter("refusal IS NULL").select(key, "applied")
    return (
        skew_join(rejections, last_applied, [key], "left")
        .filter("applied IS NULL OR rank > applied")
        .groupBy(key, F.col("applied.msg_offset").alias("applied_offset"))
        .agg(
            F.expr("count(*) AS refused"),
            F.expr("min(msg_time) AS stale_since"),
            F.expr("max_by(label, rank) AS error_type"),
        )
    )
