"""Encode and decode the JSON change envelope: ``op``, ``before``/``after`` images and ``source``.

All transformations here are stateless, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.parsing import (
    decode_utf8,
    build_try_cast_sql,
    with_columns_evaluated_once,
    with_parsed_json,
)
from wakeline.messages import LOG_COLUMNS
from wakeline.spec import Field, TableSpec

# Maps each optional output column to the integer field of ``source`` that it is read from.
_SOURCE_FIELDS = {"lsn": "lsn", "tx_id": "txId", "commit_ms": "ts_ms"}
_JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def envelope_schema(spec: TableSpec) -> str:
    """Return a table's envelope schema as a DDL string.

    Decimals and timestamps stay strings to distinguish missing values from unparseable ones.
    """
    image_fields = ", ".join(
        f"{f.name}: {'string' if f.sent_as_text else f.type}" for f in spec.fields
    )
    return f"op string, before struct<{image_fields}>, after struct<{image_fields}>"


def decode(messages: DataFrame, spec: TableSpec, *extra_columns: str) -> DataFrame:
    """Parse the envelope in ``msg_value`` without dropping any rows.

    Adds ``raw_value``, ``op``, ``before`` and ``after``. The source's log position ``lsn``,
    transaction ``tx_id`` and commit time ``commit_ms`` cost parsing time, so they are added only
    if listed in ``extra_columns`` or ``spec.order``.
    """
    source_fields = {
        c: f for c, f in _SOURCE_FIELDS.items() if c in (*extra_columns, *spec.order)
    }
    schema = envelope_schema(spec)
    if source_fields:
        schema += f", source struct<{', '.join(f'{f}: bigint' for f in source_fields.values())}>"
    return (
        with_parsed_json(
            messages, "_envelope", F.col("msg_value").cast("string"), schema
        )
        .withColumn("raw_value", decode_utf8("msg_value"))
        .selectExpr(
            "* EXCEPT (_envelope)",
            "_envelope.op",
            "_envelope.before",
            "_envelope.after",
            *(
                f"_envelope.source.{field} AS {name}"
                for name, field in source_fields.items()
            ),
        )
    )


def prefilter_by_json_string(
    messages: DataFrame, value: str, times: int = 1
) -> DataFrame:
    """Drop messages that cannot contain ``times`` occurrences of the JSON string ``value``.

    A substring search is far cheaper than JSON parsing, which helps jobs that look for rare
    messages. To avoid false negatives, payloads with Unicode escapes are always kept.
    """
    text = F.col("msg_value").cast("string")
    token = f'"{value}"'
    has_enough_matches = F.octet_length(
        F.substring_index(text, token, times)
    ) < F.octet_length(text)
    return messages.filter(has_enough_matches | text.contains("\\u"))


def _typed_sql(image: str, field: Field) -> str:
    field_path = f"{image}.{field.name}"
    return (
        build_try_cast_sql(field_path, field.type) if field.sent_as_text else field_path
    )


def with_typed_columns(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the table's columns from the after image, falling back to the before image for ids."""
    cast_columns = {
        f.name: _typed_sql("after", f) for f in spec.fields if f.sent_as_text
    }
    passthrough_columns = {
        name: f"after.{name}" for name in spec.columns if name not in cast_columns
    }
    passthrough_columns |= {
        name: f"coalesce(after.{name}, before.{name})" for name in spec.id_columns
    }
    select_exprs = (f"{sql} AS {name}" for name, sql in passthrough_columns.items())
    return with_columns_evaluated_once(decoded, cast_columns).selectExpr(
        "*", *select_exprs
    )


def typed_image(image: str, spec: TableSpec) -> Column:
    """Cast a decoded row image to a struct with the table's column types."""
    fields = ", ".join(
        f"{_typed_sql(image, field)} AS {field.name}" for field in spec.fields
    )
    return F.expr(f"struct({fields})")


def with_id_from_message_key(typed_messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``keyed_id``, the primary key in ``msg_key``, available even if the payload is malformed."""
    # Nearly every message key is the canonical JSON form of the payload's id and needs no parsing.
    is_canonical_sql = f"""msg_key = '{{"{spec.key}":' || {spec.key} || '}}'"""
    key_to_parse = F.expr(f"IF({is_canonical_sql}, NULL, msg_key)")
    return with_parsed_json(
        typed_messages, "_key", key_to_parse, f"{spec.key} bigint"
    ).selectExpr(
        "* EXCEPT (_key)",
        f"IF({is_canonical_sql}, {spec.key}, _key.{spec.key}) AS keyed_id",
    )


def payload(spec: TableSpec, before: Column, after: Column) -> Column:
    """Serialize the ``op`` column and two typed row images as a JSON envelope."""
    fields = ", ".join(
        f"{f.name}: {'string' if f.is_decimal else f.type}" for f in spec.fields
    )
    image_schema = f"struct<{fields}>"
    envelope = F.struct(
        before.cast(image_schema).alias("before"),
        after.cast(image_schema).alias("after"),
        "op",
    )
    return F.to_json(envelope, _JSON_WRITE_OPTIONS)


def encode(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Encode events as log messages that round-trip losslessly through :func:`decode`.

    Events need the primary key, ``op`` and one or both typed images. The position defaults to
    partition 0 with the key as offset, which is suitable only for a standalone feed such as a
    snapshot. ``msg_time`` defaults to the current timestamp.
    """
    defaults = {
        "before": F.lit(None),
        "after": F.lit(None),
        "msg_partition": F.lit(0),
        "msg_offset": F.col(spec.key).cast("bigint"),
        "msg_time": F.current_timestamp(),
    }
    missing_columns = {
        name: value for name, value in defaults.items() if name not in events.columns
    }
    encoded_columns = {
        "topic": F.lit(spec.topic),
        "msg_key": F.to_json(F.struct(spec.key)),
        "msg_value": payload(spec, F.col("before"), F.col("after")).cast("binary"),
    }
    return (
        events.withColumns(missing_columns)
        .withColumns(encoded_columns)
        .select(*LOG_COLUMNS)
    )


def to_snapshot_messages(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Encode each row of a source table as a snapshot-read message."""
    row = F.struct(*spec.columns)
    return encode(
        table.select(spec.key, F.lit("r").alias("op"), row.alias("after")), spec
    )
