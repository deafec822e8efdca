"""Declarative specifications for replicated tables.

Envelope schemas, validation rules, storage layouts and database DDL are derived from a
specification, so replicating another table or column requires no new job code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from wakeline.messages import BROKER_ORDER, ORDER_TYPES, RESERVED_COLUMNS

# Names and types are interpolated into SQL, so they must match these patterns.
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_TYPE_PATTERN = re.compile(r"bigint|int|boolean|string|timestamp|decimal\(\d+,\d+\)")


def _require_identifier(name: str) -> None:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain identifier")


@dataclass(frozen=True)
class Field:
    """A table column and the constraints that the target enforces on it.

    For a foreign key, ``parent`` is the name of the referenced table.
    """

    name: str
    type: str
    required: bool = False
    non_negative: bool = False
    max_length: int | None = None
    parent: str | None = None

    def __post_init__(self) -> None:
        _require_identifier(self.name)
        if self.name.lower() in RESERVED_COLUMNS:
            raise ValueError(f"the column name {self.name!r} is reserved")
        if not _TYPE_PATTERN.fullmatch(self.type):
            raise ValueError(f"{self.name} has the unsupported type {self.type!r}")

    @property
    def is_decimal(self) -> bool:
        return self.type.startswith("decimal")

    @property
    def sent_as_text(self) -> bool:
        """Whether the value is serialized as a string in messages and must be parsed."""
        return self.is_decimal or self.type == "timestamp"


@dataclass(frozen=True)
class Rule:
    """A validation rule that labels messages matching a Spark SQL predicate.

    The predicate can reference ``op``, the ``before`` and ``after`` images, and every typed column
    by name. A null result does not count as a violation.
    """

    label: str
    broken_when: str
    upserts_only: bool = True

    def __post_init__(self) -> None:
        _require_identifier(self.label)


@dataclass(frozen=True)
class TableSpec:
    """The specification of a replicated table.

    Attributes:
        name: The table name, reported as ``entity`` by multi-table jobs.
        fields: The table's columns, with the primary key first.
        topic: The topic that carries the table's changes.
        dead_letter_topic: The topic for invalid messages.
        unique: Additional unique constraints, each a set of columns.
        order: The ordering columns that determine the latest change for a key.
        extra_rules: Validation rules checked after those derived from the fields.
        target_limits: Rules that quarantine valid values the target cannot store.
        require_after_image: Whether to exclude upserts without an after image. By default they
            are applied, which sets the row's values to null.
    """

    name: str
    fields: tuple[Field, ...]
    topic: str
    dead_letter_topic: str
    unique: tuple[tuple[str, ...], ...] = ()
    order: tuple[str, ...] = BROKER_ORDER
    extra_rules: tuple[Rule, ...] = ()
    target_limits: tuple[Rule, ...] = ()
    require_after_image: bool = False

    def __post_init__(self) -> None:
        _require_identifier(self.name)
        if not self.fields or self.fields[0].type not in ("bigint", "int"):
            raise ValueError(
                f"{self.name} needs an integer primary key as its first field"
            )
        if len({name.lower() for name in self.columns}) < len(self.columns):
            raise ValueError(f"{self.name} declares a column twice")
        if not self.order or not set(self.order) <= set(ORDER_TYPES):
            raise ValueError(
                f"the order of {self.name} must be made of {sorted(ORDER_TYPES)}"
            )
        if any(not set(columns) <= set(self.columns) for columns in self.unique):
            raise ValueError(
                f"a unique constraint of {self.name} names an unknown column"
            )

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def value_columns(self) -> tuple[str, ...]:
        """All columns except the primary key."""
        return self.columns[1:]

    @property
    def foreign_keys(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.parent)

    @property
    def id_columns(self) -> tuple[str, ...]:
        """The primary key and the foreign keys."""
        return (self.key, *(field.name for field in self.foreign_keys))

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def quarantine_topic(self) -> str:
        """The topic for valid messages that cannot be applied."""
        return f"{self.dead_letter_topic.removesuffix('.dlq')}.quarantine"

    def with_fields(self, *new_fields: Field) -> TableSpec:
        """Return a copy of this spec with the given fields appended."""
        return replace(self, fields=(*self.fields, *new_fields))
