"""Tests for dead-letter redrive and clustering. All corrupted payloads are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from tests.support import (
    UPDATED_AT,
    JobHarness,
    delete,
    create_df,
    create_log_df,
    make_message,
    make_product,
    rows,
    stock,
    make_upsert,
    write_tables,
)
from wakeline import INVENTORY
from wakeline.operators.dead_letters import (
    from_records,
    summarize_dead_letters_by_key,
    read_dead_letters,
    redrive,
)
from wakeline.operators.root_causes import cluster_letters

LATER_UPDATED_AT_ISO = (UPDATED_AT + timedelta(microseconds=1)).isoformat()


def create_dead_letters_df(spark, payloads, error_type="MALFORMED_PAYLOAD"):
    raw_payloads = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    metadata = {
        "source_topic": INVENTORY.topic,
        "partition": 0,
        "error_type": error_type,
    }
    records = (
        {"raw_payload": raw, "offset": offset, **metadata}
        for offset, raw in enumerate(raw_payloads)
    )
    return read_dead_letters(create_log_df(spark, records))


def double_encode_json(envelope):
    return json.dumps(json.dumps(envelope))


def test_redrive_applies_recoverable_changes_without_overwriting_newer_rows(spark):
    replica_df = create_df(
        spark, INVENTORY.schema, [(key, 2, 3, 0, UPDATED_AT) for key in (1, 2, 3, 4)]
    )
    payloads = [
        double_encode_json(make_upsert(stock(1, updated_at=LATER_UPDATED_AT_ISO))),
        {"schema": {}, "payload": make_upsert(stock(2))},
        {"payload": delete(stock(3))},
        make_upsert(stock(5, quantity=1)),
        make_upsert(stock(5, quantity=2)),
        {"payload": make_upsert(stock(5, quantity=-1))},
        {"payload": make_upsert(stock(6.0))},
        double_encode_json({"payload": make_upsert(stock(7))}),
        make_upsert(stock(8, updated_at=None)),
    ]
    dead_letters_df = create_dead_letters_df(spark, payloads)

    repaired_df, still_failing_df = redrive(dead_letters_df, replica_df, INVENTORY)
    actual = rows(repaired_df, "inventory_id", "quantity", "redriven")
    assert actual == [(1, 50, True), (2, 0, False), (4, 0, False), (5, 2, True)]
    assert rows(from_records(still_failing_df), "msg_offset", "error_type") == [
        (5, "NEGATIVE_QUANTITY"),
        (6, "MISSING_INVENTORY_ID"),
        (7, "MALFORMED_PAYLOAD"),
        (8, "MISSING_UPDATED_AT"),
    ]
    rerun_df = redrive(dead_letters_df, repaired_df.drop("redriven"), INVENTORY).table
    assert rows(rerun_df, *INVENTORY.columns) == rows(repaired_df, *INVENTORY.columns)


def unwrap_double_encoded_json(payload):
    try:
        document = json.loads(payload)
    except (TypeError, ValueError):
        return payload
    if isinstance(document, dict) and isinstance(document.get("payload"), dict):
        return document["payload"]
    return document if isinstance(document, str) else payload


@pytest.mark.parametrize("name", ["awkward", "large"])
def test_redrive_job_matches_row_by_row_merge(request, name, tmp_path):
    harness = request.getfixturevalue(name)
    messages = [
        make_message(
            row["source_offset"],
            unwrap_double_encoded_json(row["raw_payload"]),
            row["source_partition"],
            at=UPDATED_AT,
        )
        for row in harness.expected("letters").to_pylist()
        if row["source_topic"] == INVENTORY.topic
    ]
    recovered_harness = JobHarness(
        harness.spark, write_tables(tmp_path, inventory_log=messages)
    )
    expected = {
        row[0]: (*row, False) for row in rows(harness.sql("FROM replica_inventory"))
    }
    latest_changes = recovered_harness.expected("route_latest_changes")
    for route, *row in rows(latest_changes, "route", *INVENTORY.columns):
        key, updated_at = row[0], row[-1]
        if route == "delete":
            expected.pop(key, None)
        elif key not in expected or updated_at > expected[key][-2]:
            expected[key] = (*row, True)

    assert any(redriven for *_, redriven in expected.values())
    assert rows(harness.run("redrive_dead_letters")) == sorted(expected.values())


def test_malformed_payload_id_is_extracted_from_first_key_occurrence(spark):
    payloads = [
        '{"after":{"inventory_id": 12,"prod',
        double_encode_json(make_upsert(stock(12))),
        '{"inventory_id":null,"inventory_id":13}',
        '{"inventory_id":-14}',
        f'{{"inventory_id":{2**63}}}',
        None,
    ]
    summary_df = summarize_dead_letters_by_key(
        create_dead_letters_df(spark, payloads), INVENTORY
    )
    assert rows(summary_df, "inventory_id", "letters", "rejected_offset") == [
        (12, 2, 1)
    ]


def test_malformed_payloads_are_grouped_by_form(spark):
    envelope = make_upsert(make_product())
    form_by_payload = {
        None: "no payload",
        " ": "blank payload",
        '{"op":': "cut-off or broken JSON",
        "words": "not JSON",
        "[1]": "JSON that is no object",
        double_encode_json(envelope): "JSON quoted as one string",
        json.dumps({"payload": envelope}): "wrapped in schema and payload",
    }
    clusters_df = cluster_letters(create_dead_letters_df(spark, form_by_payload))
    assert dict(rows(clusters_df, "example", "payload_form")) == form_by_payload


def test_error_type_is_clustered_by_root_cause_not_by_value(spark):
    quantities = ["5", "17", 1.5, 2.25, 0.5, 2**31, None]
    payloads = [
        make_upsert(stock(key, quantity=quantity))
        for key, quantity in enumerate(quantities)
    ]
    clusters_df = cluster_letters(
        create_dead_letters_df(spark, payloads, "MISSING_QUANTITY")
    )
    assert rows(clusters_df, "example_offset", "detail", "letters") == [
        (0, "quantity is a number in quotes", 2),
        (2, "quantity is a fraction", 3),
        (5, "quantity is an integer beyond 32 bits", 1),
        (6, "quantity is a JSON null", 1),
    ]


def test_cluster_sizes_sum_to_dead_letter_count(awkward):
    sizes = awkward.run("cluster_dead_letters")["letters"].to_pylist()
    assert sum(sizes) == len(awkward.expected("letters"))
