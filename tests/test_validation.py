"""Tests for validation labels and rule precedence. Corrupted payloads are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.support import (
    delete,
    create_log_df,
    make_product,
    rows,
    stock,
    make_upsert,
    make_warehouse,
)
from wakeline import INVENTORY, PRODUCTS, WAREHOUSES, Rule
from wakeline.operators.changes import flatten
from wakeline.operators.validation import held_back, filter_invalid, validate

APPLIED_OUTCOME = (None, None, True)


def make_dead_letter_outcome(error_type):
    return (error_type, None, False)


def quarantined(quarantine_type, applied=False):
    return (None, quarantine_type, applied)


INVENTORY_CASES = [
    (make_upsert(stock()), APPLIED_OUTCOME),
    (make_upsert(stock(quantity=0), op="r"), APPLIED_OUTCOME),
    (make_upsert(stock(product_id=None), op="c", before=stock()), APPLIED_OUTCOME),
    (delete(stock()), APPLIED_OUTCOME),
    (delete({"inventory_id": 10}), APPLIED_OUTCOME),
    (delete(stock(), after=stock(quantity=-1, updated_at="soon")), APPLIED_OUTCOME),
    (None, make_dead_letter_outcome("MALFORMED_PAYLOAD")),
    ("{}", make_dead_letter_outcome("MALFORMED_PAYLOAD")),
    (
        '{"op": "u", "after": {"inventory_id": 1',
        make_dead_letter_outcome("MALFORMED_PAYLOAD"),
    ),
    (
        {"schema": {}, "payload": make_upsert(stock())},
        make_dead_letter_outcome("MALFORMED_PAYLOAD"),
    ),
    *(
        (make_upsert(stock(), op=op), make_dead_letter_outcome("INVALID_OPERATION"))
        for op in ("x", "t", "U", " u", "", 5)
    ),
    (make_upsert(stock(None), op="x"), make_dead_letter_outcome("INVALID_OPERATION")),
    *(
        (make_upsert(stock(key)), make_dead_letter_outcome("MISSING_INVENTORY_ID"))
        for key in (None, "10", 2**63)
    ),
    (delete({}), make_dead_letter_outcome("MISSING_INVENTORY_ID")),
    (
        make_upsert(stock(product_id=None, warehouse_id=None)),
        make_dead_letter_outcome("MISSING_PRODUCT_ID"),
    ),
    (
        make_upsert(stock(warehouse_id=None, quantity=None)),
        make_dead_letter_outcome("MISSING_WAREHOUSE_ID"),
    ),
    *(
        (
            make_upsert(stock(quantity=quantity)),
            make_dead_letter_outcome("MISSING_QUANTITY"),
        )
        for quantity in (None, "x", 1.5)
    ),
    (make_upsert(None, before=stock()), make_dead_letter_outcome("MISSING_QUANTITY")),
    (make_upsert(stock(quantity=-5)), make_dead_letter_outcome("NEGATIVE_QUANTITY")),
    (
        make_upsert(stock(quantity=-1, updated_at="soon")),
        make_dead_letter_outcome("NEGATIVE_QUANTITY"),
    ),
    (
        make_upsert(stock(updated_at="soon")),
        make_dead_letter_outcome("INVALID_UPDATED_AT"),
    ),
    (make_upsert(stock(quantity=-5), op=None), quarantined("MISSING_OPERATION")),
    (make_upsert(stock(updated_at=None)), quarantined("MISSING_UPDATED_AT")),
]
PRODUCT_CASES = [
    (make_upsert(make_product()), APPLIED_OUTCOME),
    (
        make_upsert(make_product(price=None, updated_at=None, is_active="yes")),
        APPLIED_OUTCOME,
    ),
    (
        make_upsert(make_product(price="-1.5", name="🔧" * 200, category="x" * 100)),
        APPLIED_OUTCOME,
    ),
    (delete(make_product()), APPLIED_OUTCOME),
    (delete(make_product(price="free", name="x" * 201)), APPLIED_OUTCOME),
    (
        make_upsert(make_product(None, price="free")),
        make_dead_letter_outcome("MISSING_PRODUCT_ID"),
    ),
    (
        make_upsert(make_product(price="free", updated_at="soon")),
        make_dead_letter_outcome("INVALID_PRICE"),
    ),
    (
        make_upsert(make_product(updated_at="", name="x" * 201)),
        make_dead_letter_outcome("INVALID_UPDATED_AT"),
    ),
    (make_upsert(make_product(name="x" * 200 + " ")), quarantined("VALUE_TOO_LONG")),
    (
        make_upsert(make_product(name=None, category="x" * 101)),
        quarantined("VALUE_TOO_LONG"),
    ),
    (
        make_upsert(None, before=make_product()),
        quarantined("MISSING_AFTER_IMAGE", applied=True),
    ),
]
WAREHOUSE_CASES = [
    (make_upsert(make_warehouse()), APPLIED_OUTCOME),
    (make_upsert(make_warehouse(name="x" * 150, location="x" * 200)), APPLIED_OUTCOME),
    (
        make_upsert(make_warehouse(None)),
        make_dead_letter_outcome("MISSING_WAREHOUSE_ID"),
    ),
    (
        make_upsert(make_warehouse(updated_at="soon")),
        make_dead_letter_outcome("INVALID_UPDATED_AT"),
    ),
    (make_upsert(make_warehouse(name="x" * 151)), quarantined("VALUE_TOO_LONG")),
    (make_upsert(make_warehouse(location="x" * 201)), quarantined("VALUE_TOO_LONG")),
]


def assert_validation_outcomes(spark, spec, cases):
    payloads = [payload for payload, _ in cases]
    validated_df = validate(create_log_df(spark, payloads), spec)
    outcomes = rows(
        validated_df, "msg_offset", "error_type", "quarantine_type", "is_change"
    )
    assert [(payloads[row[0]], row[1:]) for row in outcomes] == cases


@pytest.mark.parametrize(
    ("spec", "cases"),
    [
        (INVENTORY, INVENTORY_CASES),
        (PRODUCTS, PRODUCT_CASES),
        (WAREHOUSES, WAREHOUSE_CASES),
    ],
    ids=["inventory", "products", "warehouses"],
)
def test_message_is_labelled_with_first_failing_rule(spark, spec, cases):
    assert_validation_outcomes(spark, spec, cases)


def test_every_message_is_applied_dead_lettered_or_quarantined(spark):
    validated_df = validate(
        create_log_df(spark, (payload for payload, _ in PRODUCT_CASES)), PRODUCTS
    )
    output_dfs = (
        flatten(validated_df, PRODUCTS),
        filter_invalid(validated_df),
        held_back(validated_df),
    )
    offsets = sorted(
        offset for df in output_dfs for (offset,) in rows(df, "msg_offset")
    )
    assert offsets == list(range(len(PRODUCT_CASES)))


def test_extra_rules_run_after_built_in_rules_and_ignore_nulls(spark):
    spec = replace(PRODUCTS, extra_rules=(Rule("NEGATIVE_PRICE", "price < 0"),))
    cases = [
        (
            make_upsert(make_product(price="-1")),
            make_dead_letter_outcome("NEGATIVE_PRICE"),
        ),
        (
            make_upsert(make_product(price="-1", updated_at="soon")),
            make_dead_letter_outcome("INVALID_UPDATED_AT"),
        ),
        (make_upsert(make_product(price=None)), APPLIED_OUTCOME),
    ]
    assert_validation_outcomes(spark, spec, cases)


def test_require_after_image_rejects_upserts_without_after_image(spark):
    spec = replace(PRODUCTS, require_after_image=True)
    payload = make_upsert(None, before=make_product())
    assert_validation_outcomes(
        spark, spec, [(payload, quarantined("MISSING_AFTER_IMAGE"))]
    )
