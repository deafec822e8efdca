"""Tests for envelope decoding, type casting and encoding. All corrupted payloads are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.support import (
    delete,
    create_df,
    log,
    create_log_df,
    make_message,
    make_product,
    rows,
    stock,
    make_upsert,
)
from wakeline import INVENTORY, PRODUCTS, TABLES
from wakeline.operators.envelope import (
    decode,
    prefilter_by_json_string,
    to_snapshot_messages,
    with_id_from_message_key,
    with_typed_columns,
)
from wakeline.sources.dataset import Dataset

PRICE_CASES = {
    "12.345": Decimal("12.35"),
    "-0.005": Decimal("-0.01"),
    "1e2": Decimal("100.00"),
    "+3": Decimal("3.00"),
    "  7.1 ": Decimal("7.10"),
    "99999999.99": Decimal("99999999.99"),
    **dict.fromkeys(
        ["99999999.995", "100000000", "1e400", "NaN", "1,5", "$3", "", None]
    ),
}
TIMESTAMP_CASES = {
    "2024-03-01T10:00:00.123456Z": datetime(2024, 3, 1, 10, 0, 0, 123456, UTC),
    "2024-03-01T10:00:00.123456999Z": datetime(2024, 3, 1, 10, 0, 0, 123456, UTC),
    "2024-03-01T10:00:00+02:00": datetime(2024, 3, 1, 8, tzinfo=UTC),
    " 2024-03-01T10:00:00-03:30 ": datetime(2024, 3, 1, 13, 30, tzinfo=UTC),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    "2024-03-01": datetime(2024, 3, 1, tzinfo=UTC),
    **dict.fromkeys(
        ["2024-02-30", "1709287200000000", "123456", "01/03/2024", "10:00:00"]
    ),
    **dict.fromkeys(["epoch", "now", "infinity", "", None]),
}


def decode_with_typed_columns(messages_df, spec):
    return with_typed_columns(decode(messages_df, spec), spec)


@pytest.mark.parametrize(
    ("column", "expected"), [("price", PRICE_CASES), ("updated_at", TIMESTAMP_CASES)]
)
def test_strings_are_parsed_or_become_null(any_scale, column, expected):
    messages_df = create_log_df(
        any_scale, [make_upsert(make_product(**{column: text})) for text in expected]
    )
    assert (
        dict(
            rows(
                decode_with_typed_columns(messages_df, PRODUCTS),
                f"after.{column}",
                column,
            )
        )
        == expected
    )


def test_truncated_or_non_object_payload_has_null_op_and_images(spark):
    valid_json = json.dumps(make_upsert(stock()))
    truncated = [valid_json[:length] for length in range(len(valid_json))]
    payloads = [
        None,
        "42",
        "null",
        "words",
        f"[{valid_json}]",
        json.dumps(valid_json),
        *truncated,
    ]
    decoded_df = decode(create_log_df(spark, payloads), INVENTORY)
    assert rows(decoded_df, "msg_offset", "raw_value", "op", "before", "after") == [
        (offset, payload, None, None, None) for offset, payload in enumerate(payloads)
    ]


def test_invalid_utf8_does_not_fail_the_job(spark):
    assert rows(decode(create_log_df(spark, [b"a\xff"]), INVENTORY), "raw_value") == [
        ("a\ufffd",)
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    invalid_values = ["7", "", 1.5, 2.0, 2**31, True, [1], {"n": 1}]
    messages_df = create_log_df(
        spark,
        [make_upsert(stock(2**63 - 1, quantity=value)) for value in invalid_values],
    )
    actual = rows(
        decode_with_typed_columns(messages_df, INVENTORY),
        "inventory_id",
        "quantity",
        "updated_at IS NOT NULL",
    )
    assert actual == [(2**63 - 1, None, True)] * len(invalid_values)


def test_string_field_preserves_non_string_values_as_json(spark):
    messages_df = create_log_df(
        spark,
        [make_upsert(make_product(name={"a": [1]}, category=True, price=9.25), op=5)],
    )
    actual = rows(
        decode_with_typed_columns(messages_df, PRODUCTS),
        "op",
        "name",
        "category",
        "price",
    )
    assert actual == [("5", '{"a":[1]}', "true", Decimal("9.25"))]


def test_field_names_are_case_sensitive(spark):
    messages_df = create_log_df(
        spark, [{"OP": "u", "after": {"Inventory_Id": 1, "quantity": 4}}]
    )
    assert rows(
        decode_with_typed_columns(messages_df, INVENTORY),
        "op",
        "inventory_id",
        "quantity",
    ) == [(None, None, 4)]


def test_ids_fall_back_to_the_before_image_but_values_do_not(spark):
    payloads = [
        delete(stock()),
        make_upsert({"inventory_id": 11, "warehouse_id": 4}, before=stock()),
    ]
    actual = rows(
        decode_with_typed_columns(create_log_df(spark, payloads), INVENTORY),
        *INVENTORY.columns,
    )
    assert actual == [(10, 2, 3, None, None), (11, 2, 4, None, None)]


def test_source_metadata_fields_must_be_integers(spark):
    sources = [
        {"lsn": 5, "txId": 6, "ts_ms": 7},
        {"lsn": "5", "txId": 6.5, "ts_ms": 7},
        None,
    ]
    messages_df = create_log_df(
        spark, [make_upsert(stock(), source=source) for source in sources]
    )
    source_columns = ("lsn", "tx_id", "commit_ms")
    actual = rows(decode(messages_df, INVENTORY, *source_columns), *source_columns)
    assert actual == [(None, None, None), (None, None, 7), (5, 6, 7)]


def test_message_key_id_must_be_a_json_integer(spark):
    expected = {
        '{"inventory_id":10}': 10,
        '{ "inventory_id" : 8 }': 8,
        **dict.fromkeys(
            ['{"inventory_id":"8"}', '{"inventory_id":8', '{"id":8}', "8", None]
        ),
    }
    messages_df = log(
        spark, *(make_message(0, make_upsert(stock()), key=key) for key in expected)
    )
    keyed_df = with_id_from_message_key(
        decode_with_typed_columns(messages_df, INVENTORY), INVENTORY
    )
    assert dict(rows(keyed_df, "msg_key", "keyed_id")) == expected


def test_prefilter_keeps_unicode_escaped_matches(spark):
    messages_df = create_log_df(
        spark, ['{"op":"u"}', '{"op":"d"}', '{"op":"\\u0064"}', None]
    )
    assert rows(prefilter_by_json_string(messages_df, "d"), "msg_offset") == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("spec", TABLES, ids=lambda spec: spec.name)
def test_snapshot_messages_round_trip(awkward, spec):
    source_df = Dataset(awkward.spark, awkward.folder).source(spec)
    assert rows(
        decode_with_typed_columns(to_snapshot_messages(source_df, spec), spec),
        *spec.columns,
    ) == rows(source_df)


def test_snapshot_message_matches_connector_wire_format(any_scale):
    row = (
        7,
        "Rake",
        None,
        Decimal("3.50"),
        True,
        datetime(2025, 1, 31, 8, 5, tzinfo=UTC),
    )
    messages_df = to_snapshot_messages(
        create_df(any_scale, PRODUCTS.schema, [row]), PRODUCTS
    )
    ((topic, key, value),) = rows(messages_df, "topic", "msg_key", "msg_value")
    after_image = make_product(
        7, category=None, price="3.50", updated_at="2025-01-31T08:05:00.000000Z"
    )
    assert (topic, key) == ("inventory.public.products", '{"product_id":7}')
    assert json.loads(value) == {"before": None, "after": after_image, "op": "r"}
