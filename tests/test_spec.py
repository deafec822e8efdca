"""Tests that table specs reject definitions that would produce unsafe SQL or ambiguous columns."""

from __future__ import annotations

from dataclasses import replace

import pytest

from wakeline import PRODUCTS, Field, Rule


@pytest.mark.parametrize(
    ("name", "kind", "complaint"),
    [
        ("a; DROP TABLE b", "string", "plain identifier"),
        ("OP", "string", "reserved"),
        ("weight", "double", "unsupported type"),
    ],
)
def test_rejects_invalid_fields(name, kind, complaint):
    with pytest.raises(ValueError, match=complaint):
        Field(name, kind)


@pytest.mark.parametrize(
    ("changed", "complaint"),
    [
        ({"fields": ()}, "integer primary key"),
        ({"fields": (Field("code", "string"),)}, "integer primary key"),
        ({"fields": (*PRODUCTS.fields, Field("NAME", "string"))}, "twice"),
        ({"order": ("price",)}, "order"),
        ({"unique": (("colour",),)}, "unknown column"),
    ],
)
def test_rejects_inconsistent_table_specs(changed, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(PRODUCTS, **changed)


def test_rejects_rule_label_containing_quote():
    with pytest.raises(ValueError, match="plain identifier"):
        Rule("IT'S_BAD", "true")


def test_with_fields_appends_after_existing_fields():
    extended_spec = PRODUCTS.with_fields(Field("barcode", "string"))
    assert extended_spec.columns == (*PRODUCTS.columns, "barcode")
    assert extended_spec.key == "product_id"
