"""Generators for a small edge-case dataset that conforms to the schemas but guarantees little else.

All data, including the corrupted payloads, is synthetic. In each log, one hot key accounts for a
third of the messages and one duplicated message for a third of the rows. Keys move between
partitions, timestamps are tied or out of order, ids take boundary values, and checkpointed offsets
are not monotonic.
"""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from random import Random
from typing import Any

from tests.support import START_TIME, Message, make_message
from wakeline import INVENTORY, PRODUCTS, WAREHOUSES, Field, TableSpec
from wakeline.sources.dataset import LOG_NAMES

_MESSAGE_COUNTS = {PRODUCTS: 500, WAREHOUSES: 200, INVENTORY: 1200}
_IDS = [*range(-3, 30), 2**31, 2**53 + 1, 2**63 - 1, -(2**63)]
_TEXTS = [
    "Rake",
    "rake",
    " Rake ",
    "",
    'it\'s "new"',
    "a\nb",
    "é",
    "e\u0301",
    "工具 🔧",
    "(none)",
]
_VALID_VALUES = {
    "int": [0, 0, 0, 1, 7, 7, 50, 2**31 - 1],
    "boolean": [True, True, False],
    "string": _TEXTS,
    "decimal(10,2)": ["1.5", "1.50", "12.345", "-0.005", " 7.1 ", "1e2", "99999999.99"],
    "timestamp": [
        "2025-03-01T10:00:00.123456Z",
        "2025-03-01T12:00:00+02:00",
        "2025-03-09 02:30:00",
        "2025-03-05T00:00:00.5Z",
        " 2025-02-27 ",
        "1969-12-31T23:59:59.999999Z",
    ],
}
_INVALID_VALUES = {
    "bigint": [None, "7", 1.5, 2**63, [1]],
    "int": [None, -1, "3", 2.5, 2**31, {"n": 1}],
    "boolean": [None, "true", 1],
    "string": [None, 5, True, "x" * 100, "🔧" * 150, "x" * 151, "🔧" * 200, "x" * 201],
    "decimal(10,2)": [None, "", "NaN", "1,5", "$3", "99999999.995", 12],
    "timestamp": [None, "", "soon", "2025-02-30", "03/01/2025", 1740823200000],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[Any]]:
    rng = Random(seed)
    tables: dict[str, list[Any]] = {"dead_letter_log": [], "batch_marks": []}
    for spec in _MESSAGE_COUNTS:
        messages = _generate_messages(rng, spec)
        tables[LOG_NAMES[spec.name]] = _with_duplicates(rng, messages)
        tables["dead_letter_log"] += _with_duplicates(
            rng, _generate_dead_letters(rng, spec)
        )
        tables["batch_marks"] += _generate_offset_checkpoints(
            rng, spec, max(m.msg_offset for m in messages)
        )
        source = {
            key: _row(rng, spec, key) for key in rng.sample([*_IDS, 77, 78, 79], 34)
        }
        replica = [
            (
                source[key]
                if key in source and rng.random() < 0.7
                else _row(rng, spec, key)
            )
            for key in rng.sample([*_IDS, 77, 78, 79], 34)
        ]
        tables[f"source_{spec.name}"], tables[f"replica_{spec.name}"] = [
            *source.values()
        ], replica
    return tables


def _id(rng: Random) -> int:
    return 1 if rng.random() < 1 / 3 else rng.choice(_IDS)


def _generate_row_image(rng: Random, spec: TableSpec, key: int) -> dict[str, Any]:
    def generate_value(field: Field) -> Any:
        if rng.random() < 0.04:
            return rng.choice(_INVALID_VALUES[field.type])
        if field.type == "bigint":
            return key if field.name == spec.key or rng.random() < 0.8 else _id(rng)
        choices = _VALID_VALUES[field.type]
        return (
            choices[key % len(choices)] if rng.random() < 0.6 else rng.choice(choices)
        )

    extra_fields = [{}] * 8 + [
        {"barcode": f"{rng.randrange(99)}"},
        {"Name": [1], "a.b": {}},
    ]
    return {field.name: generate_value(field) for field in spec.fields} | rng.choice(
        extra_fields
    )


def _generate_payload(
    rng: Random, spec: TableSpec, key: int, minute: int
) -> str | None:
    op = rng.choice([*"uuuuuuuuuuuuccccdddrr", rng.choice(["x", "U", None, 5])])
    before = None
    after = _generate_row_image(rng, spec, key)
    if op == "d":
        before = rng.choice([after, {spec.key: key}])
        after = rng.choice([None] * 9 + [after])
    elif rng.random() < 0.3:
        before = _generate_row_image(rng, spec, _id(rng) if rng.random() < 0.2 else key)
        after = rng.choice([after] * 14 + [None, "text"])
    source = {
        "ts_ms": int(START_TIME.timestamp()) * 1000
        + 60_000 * minute
        - rng.randrange(-50, 900),
        "txId": 10 * (minute // 45) + rng.randrange(6),
        "lsn": minute - rng.randrange(2000),
    }
    source = rng.choice(
        [source] * 18 + [None, {name: str(n) for name, n in source.items()}]
    )
    envelope = {"before": before, "after": after, "source": source, "op": op}
    payload = json.dumps(envelope, ensure_ascii=rng.random() < 0.5)
    variants = [
        *(
            None,
            "",
            "{}",
            "42",
            "not json",
            f"[{payload}]",
            payload[:-1],
            payload[: len(payload) // 2],
        ),
        json.dumps(payload),
        json.dumps({"schema": {}, "payload": envelope}),
        json.dumps(envelope, indent=2),
        payload.replace('"c"', r'"\u0063"').replace('d"', r'\u0064"'),
    ]
    return rng.choice(variants) if rng.random() < 0.1 else payload


def _generate_messages(rng: Random, spec: TableSpec) -> list[Message]:
    # Cluster the timestamps so that transactions and bursts overlap.
    minutes = sorted(
        1440 * rng.randrange(28) + 720 * rng.randrange(2) + 15 * rng.randrange(7)
        for _ in range(_MESSAGE_COUNTS[spec])
    )
    offsets, messages = [0, 0, 0], []
    for minute in minutes:
        key = _id(rng)
        partition = key % 3 if rng.random() < 0.97 else rng.randrange(3)
        offsets[partition] += rng.choice([1] * 60 + [2, 70])
        message_keys = [f'{{"{spec.key}":{key}}}'] * 9 + [
            None,
            "7",
            f'{{ "{spec.key}" : 77 }}',
        ]
        jitter = rng.choice([0] * 8 + [1, -1, 999_999, -(10**10)])
        messages.append(
            make_message(
                offsets[partition],
                _generate_payload(rng, spec, key, minute),
                partition,
                rng.choice(message_keys),
                START_TIME + timedelta(minutes=minute, microseconds=jitter),
                rng.choice([spec.topic] * 60 + [spec.topic.upper(), INVENTORY.topic]),
            )
        )
    return messages


def _with_duplicates(rng: Random, messages: list[Message]) -> list[Message]:
    hot_message_copies = [messages[len(messages) // 2]] * (len(messages) // 2)
    all_messages = [
        *messages,
        *rng.choices(messages, k=len(messages) // 10),
        *hot_message_copies,
    ]
    return rng.sample(all_messages, len(all_messages))


def _generate_dead_letters(rng: Random, spec: TableSpec) -> list[Message]:
    messages = []
    for offset in range(_MESSAGE_COUNTS[spec] // 8):
        payload = _generate_payload(rng, spec, _id(rng), offset)
        payload_variants = [payload, json.dumps(payload), f'{{"payload":{payload}}}']
        record = {
            "raw_payload": rng.choice(payload_variants),
            "source_topic": rng.choice([spec.topic] * 20 + [None, 5]),
            "partition": rng.randrange(2),
            "offset": rng.choice([rng.randrange(100)] * 20 + [None, "3"]),
            "error_type": rng.choice(
                ["MALFORMED_PAYLOAD", "MISSING_QUANTITY", "?", None]
            ),
        }
        record_json = json.dumps(
            {name: value for name, value in record.items() if value is not None}
        )
        value = rng.choice([record_json] * 20 + [None, record_json[:-3]])
        timestamp = START_TIME - timedelta(hours=12 * rng.randrange(8))
        messages.append(
            make_message(offset, value, at=timestamp, topic=spec.dead_letter_topic)
        )
    return messages


def _generate_offset_checkpoints(
    rng: Random, spec: TableSpec, last_offset: int
) -> list[tuple[Any, ...]]:
    return [
        (
            batch,
            spec.topic,
            partition,
            batch * last_offset // 30 + rng.choice([0, 0, 0, 3, -90]),
            rng.choice(
                [START_TIME + timedelta(days=batch, seconds=rng.random())] * 5 + [None]
            ),
        )
        for batch in range(25)
        for partition in (0, 1, 5)
        if rng.random() < 0.9
    ]


def _row(rng: Random, spec: TableSpec, key: int) -> tuple[Any, ...]:
    values_by_type = {
        "bigint": [1, 2, 77, _id(rng)],
        "int": [0, 5, 2**31 - 1, -4],
        "boolean": [True, False],
        "string": _TEXTS,
        "decimal(10,2)": [Decimal("0.00"), Decimal("-1.50"), Decimal("99999999.99")],
        "timestamp": [
            START_TIME,
            START_TIME - timedelta(days=3),
            START_TIME - timedelta(microseconds=1),
        ],
    }
    non_key_fields = spec.fields[1:]
    return (
        key,
        *(
            rng.choice(values_by_type[f.type] + [None] * (not f.required))
            for f in non_key_fields
        ),
    )
