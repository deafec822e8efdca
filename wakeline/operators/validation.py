"""Label messages with the first rule they violate.

There are two tiers. A message that violates a *validation rule* is invalid and becomes a dead
letter. A valid message may still violate a *target rule*: it would fail a target constraint,
overwrite a row with nulls or never be applied. Such a message should be quarantined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from wakeline.messages import IS_DELETE, IS_UPSERT, POSITION_COLUMNS
from wakeline.operators.envelope import decode, with_typed_columns
from wakeline.spec import Field, Rule, TableSpec

MALFORMED_PAYLOAD = Rule(
    "MALFORMED_PAYLOAD",
    "op IS NULL AND before IS NULL AND after IS NULL",
    upserts_only=False,
)
INVALID_OPERATION = Rule(
    "INVALID_OPERATION", f"NOT ({IS_UPSERT} OR {IS_DELETE})", upserts_only=False
)
MISSING_OPERATION = Rule("MISSING_OPERATION", "op IS NULL", upserts_only=False)
MISSING_AFTER_IMAGE = Rule("MISSING_AFTER_IMAGE", "after IS NULL")


def _not_null_rule(name: str, upserts_only: bool = True) -> Rule:
    return Rule(f"MISSING_{name.upper()}", f"{name} IS NULL", upserts_only)


def _field_rules(field: Field) -> Iterator[Rule]:
    name = field.name
    if field.sent_as_text:
        yield Rule(
            f"INVALID_{name.upper()}", f"after.{name} IS NOT NULL AND {name} IS NULL"
        )
    elif field.required:
        yield _not_null_rule(name)
    if field.non_negative:
        yield Rule(f"NEGATIVE_{name.upper()}", f"{name} < 0")


def validation_rules(spec: TableSpec) -> list[Rule]:
    """Return the rules that a message must pass to be valid, in evaluation order."""
    return [
        MALFORMED_PAYLOAD,
        INVALID_OPERATION,
        _not_null_rule(spec.key, upserts_only=False),
        *(rule for field in spec.fields[1:] for rule in _field_rules(field)),
        *spec.extra_rules,
    ]


def target_rules(spec: TableSpec) -> list[Rule]:
    """Return the rules that a valid message must also pass to be safely applied to the target."""
    not_null_rules = [
        _not_null_rule(f.name) for f in spec.fields if f.required and f.sent_as_text
    ]
    length_predicates = [
        f"char_length({f.name}) > {f.max_length:d}" for f in spec.fields if f.max_length
    ]
    length_rules = (
        [Rule("VALUE_TOO_LONG", " OR ".join(length_predicates))]
        if length_predicates
        else []
    )
    return [
        MISSING_OPERATION,
        MISSING_AFTER_IMAGE,
        *not_null_rules,
        *length_rules,
        *spec.target_limits,
    ]


def violation_sql(rule: Rule) -> str:
    """Build the SQL predicate that matches violations of a rule, respecting ``upserts_only``."""
    condition = f"({rule.broken_when})"
    return f"({IS_UPSERT} AND {condition})" if rule.upserts_only else condition


def _first_violation_sql(rules: Sequence[Rule]) -> str:
    branches = " ".join(
        f"WHEN {violation_sql(rule)} THEN '{rule.label}'" for rule in rules
    )
    return f"CASE {branches} END"


def validate(messages: DataFrame, spec: TableSpec, *extra_fields: str) -> DataFrame:
    """Decode, cast and validate every message in a batch or stream.

    Adds ``error_type`` (null if valid), ``quarantine_type`` (the first target rule that a valid
    message violates) and ``is_change`` (whether replication applies the message).
    ``extra_fields`` is passed to ``decode``.
    """
    quarantine_rules = target_rules(spec)
    blocking_rules = [
        r
        for r in quarantine_rules
        if spec.require_after_image or r != MISSING_AFTER_IMAGE
    ]
    return (
        with_typed_columns(decode(messages, spec, *extra_fields), spec)
        .selectExpr(
            "*", f"{_first_violation_sql(validation_rules(spec))} AS error_type"
        )
        .selectExpr(
            "*",
            f"IF(error_type IS NULL, {_first_violation_sql(quarantine_rules)}, NULL) AS quarantine_type",
            f"error_type IS NULL AND {_first_violation_sql(blocking_rules)} IS NULL AS is_change",
        )
    )


def prune_payloads(validated: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop row images and null out the raw payload of accepted changes before caching or writing."""
    order_columns = [name for name in spec.order if name not in POSITION_COLUMNS]
    return validated.selectExpr(
        "topic",
        *POSITION_COLUMNS,
        *order_columns,
        "msg_time",
        "op",
        *spec.columns,
        "error_type",
        "quarantine_type",
        "is_change",
        "IF(is_change, NULL, raw_value) AS raw_value",
    )


def filter_invalid(validated: DataFrame) -> DataFrame:
    """Return the messages that violate a validation rule."""
    return validated.filter("error_type IS NOT NULL")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return all messages that replication rejects, with either tier's label as ``error_type``."""
    return validated.filter("NOT is_change").selectExpr(
        "* EXCEPT (error_type)", "coalesce(error_type, quarantine_type) AS error_type"
    )


def held_back(validated: DataFrame) -> DataFrame:
    """Return the valid messages blocked by a target rule, with their label as ``error_type``."""
    return filter_rejected(validated.filter("error_type IS NULL"))
