"""Group dead letters by the error signature of their payloads.

A label identifies the rule that failed; the signature explains why. For example,
``MISSING_QUANTITY`` covers a quantity that is absent, quoted, fractional or too large, and each
needs a different fix. Signatures capture structure and types but not values, so their cardinality
stays low regardless of the number of dead letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.parsing import json_object_to_map, json_type
from wakeline.operators.dead_letters import UNREADABLE


def _classify_text(text: Column) -> Column:
    """Classify a string into one of a fixed set of formats."""
    patterns = {
        r"^\s*$": "blank text",
        r"^\s*[+-]?\d+(\.\d+)?\s*$": "a number in quotes",
        r"^\s*[+-]?[\d.]+,\d+\s*$": "a number with a decimal comma",
        r"\p{Sc}": "an amount with a currency sign",
        r"^\s*\d{4}-\d{2}-\d{2}": "text like an ISO date",
        r"^\s*\d+[/.]\d+[/.]\d+": "a date in a local format",
        r"^[A-Za-z0-9+/]+=+$": "Base64 text",
    }
    matches = (
        F.when(text.rlike(pattern), category) for pattern, category in patterns.items()
    )
    return F.coalesce(*matches, F.lit("other text"))


def _classify_json_value(value: Column) -> Column:
    """Classify a JSON value by its type and its string format or numeric range."""
    value_type = json_type(value)
    variant_type = F.schema_of_variant(value)
    number = value.try_cast("double")
    return (
        F.when(value_type.isNull(), "absent")
        .when(value_type == "string", _classify_text(value.cast("string")))
        .when(value_type != "number", F.concat(F.lit("a JSON "), value_type))
        .when(F.abs(number) >= 2.0**63, "a number beyond 64 bits")
        .when(variant_type != "BIGINT", "a fraction")
        .when(number < 0, "a negative integer")
        .when(number >= 2.0**31, "an integer beyond 32 bits")
        .otherwise("an integer")
    )


def _with_error_signature(dead_letters: DataFrame) -> DataFrame:
    """Add each dead letter's ``payload_form`` and, for envelopes, the error ``detail``."""
    payload = F.col("raw_payload")
    document = F.col("document")
    payload_form = (
        F.when(F.col("offset").isNull(), f"{UNREADABLE.lower()} record")
        .when(payload.isNull(), "no payload")
        .when(payload.rlike(r"^\s*$"), "blank payload")
        .when(
            document.isNull() & payload.rlike(r'^\s*[{\["]'), "cut-off or broken JSON"
        )
        .when(document.isNull(), "not JSON")
        .when(json_type(document) == "string", "JSON quoted as one string")
        .when(json_type(document) != "object", "JSON that is no object")
        .when(
            json_object_to_map(document, "$.payload").isNotNull(),
            "wrapped in schema and payload",
        )
        .otherwise("envelope")
    )

    # The label names the invalid field, as in MISSING_QUANTITY or INVALID_OPERATION.
    field_name = F.lower(
        F.regexp_extract("error_type", "^(?:MISSING|INVALID|NEGATIVE)_(.+)", 1)
    )
    image = F.coalesce(
        json_object_to_map(document, "$.after"),
        json_object_to_map(document, "$.before"),
    )
    is_op = F.col("subject") == "operation"
    field_value = F.when(
        is_op, F.try_variant_get(document, "$.op", "variant")
    ).otherwise(F.try_element_at("image", "subject"))
    detail = (
        F.when((F.col("payload_form") != "envelope") | ~F.col("is_labelled"), None)
        .when(~is_op & F.col("image").isNull(), "no row image")
        .otherwise(
            F.concat("subject", F.lit(" is "), _classify_json_value(F.col("member")))
        )
    )
    return (
        dead_letters.withColumn("document", F.try_parse_json(payload))
        .withColumns(
            {"payload_form": payload_form, "subject": field_name, "image": image}
        )
        .withColumns(
            {
                "member": field_value,
                "is_labelled": F.expr("coalesce(subject != '', false)"),
            }
        )
        .withColumn("detail", detail)
    )


def cluster_letters(dead_letters: DataFrame) -> DataFrame:
    """Return the count, time range and earliest example per topic, label and error signature."""
    example_sql = """min_by(
        struct(partition AS example_partition, offset AS example_offset, raw_payload AS example),
        struct(msg_time, partition, offset)
    )"""
    return (
        _with_error_signature(dead_letters)
        .groupBy("source_topic", "error_type", "payload_form", "detail")
        .agg(
            F.expr("count(*) AS letters"),
            F.expr("min(msg_time) AS first_seen"),
            F.expr("max(msg_time) AS last_seen"),
            F.expr(f"{example_sql} AS earliest"),
        )
        .selectExpr("* EXCEPT (earliest)", "earliest.*")
    )
