"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any, NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wakeline import INVENTORY, TABLES
from wakeline.messages import LOG_SCHEMA
from wakeline.plans.definitions import build_definition
from wakeline.plans.registry import jobs
from wakeline.sources.dataset import BATCH_MARKS_SCHEMA, LOG_NAMES

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
UPDATED_AT_ISO = "2025-03-01T10:00:00Z"
UPDATED_AT = datetime(2025, 3, 1, 10, tzinfo=UTC)

SCHEMAS = {
    **dict.fromkeys(LOG_NAMES.values(), LOG_SCHEMA),
    **{
        f"{side}_{spec.name}": spec.schema
        for side in ("source", "replica")
        for spec in TABLES
    },
    "recreated_inventory_log": LOG_SCHEMA,
    "dead_letter_log": LOG_SCHEMA,
    "batch_marks": BATCH_MARKS_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


class Message(NamedTuple):
    msg_offset: int
    msg_partition: int
    topic: str
    msg_key: str | None
    msg_value: bytes | None
    msg_time: datetime


def make_message(
    offset: int,
    payload: Mapping[str, Any] | str | bytes | None,
    partition: int = 0,
    key: str | None = None,
    at: datetime | None = None,
    topic: str = INVENTORY.topic,
) -> Message:
    """Build a log message. The timestamp defaults to ``offset`` seconds after ``START_TIME``."""
    serialized = json.dumps(payload) if isinstance(payload, Mapping) else payload
    value = serialized.encode() if isinstance(serialized, str) else serialized
    return Message(
        offset,
        partition,
        topic,
        key,
        value,
        at or START_TIME + timedelta(seconds=offset),
    )


def stock(inventory_id: Any = 10, **overrides: Any) -> dict[str, Any]:
    defaults = {
        "product_id": 2,
        "warehouse_id": 3,
        "quantity": 50,
        "updated_at": UPDATED_AT_ISO,
    }
    return {"inventory_id": inventory_id, **defaults, **overrides}


def make_product(product_id: Any = 2, **overrides: Any) -> dict[str, Any]:
    defaults = {
        "name": "Rake",
        "category": "Garden",
        "price": "10.00",
        "is_active": True,
    }
    return {
        "product_id": product_id,
        **defaults,
        "updated_at": UPDATED_AT_ISO,
        **overrides,
    }


def make_warehouse(warehouse_id: Any = 3, **overrides: Any) -> dict[str, Any]:
    defaults = {
        "name": "North",
        "location": "Oslo",
        "is_active": True,
        "updated_at": UPDATED_AT_ISO,
    }
    return {"warehouse_id": warehouse_id, **defaults, **overrides}


def make_upsert(image: Any, op: Any = "u", **extra_fields: Any) -> dict[str, Any]:
    return {"op": op, "after": image, **extra_fields}


def delete(image: Any, **extra_fields: Any) -> dict[str, Any]:
    return {"op": "d", "before": image, **extra_fields}


def arrow(schema: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, r, strict=True)) for r in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    return spark.createDataFrame(arrow(schema, rows))


def log(spark: SparkSession, *messages: Message) -> DataFrame:
    return create_df(spark, LOG_SCHEMA, messages)


def create_log_df(spark: SparkSession, payloads: Iterable[Any]) -> DataFrame:
    """Create a log DataFrame from payloads, assigning consecutive offsets starting at 0."""
    return log(
        spark,
        *(make_message(offset, payload) for offset, payload in enumerate(payloads)),
    )


def deliver(folder: Path, *messages: Message) -> None:
    """Write messages to a new Parquet file in a streaming source directory."""
    folder.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(folder.iterdir())):04d}.parquet"
    pq.write_table(arrow(LOG_SCHEMA, messages), folder / filename)


def write_tables(folder: Path, **tables: Iterable[Sequence[Any]]) -> Path:
    """Write every table in ``SCHEMAS`` to ``folder``. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(arrow(schema, tables.get(name, ())), folder / f"{name}.parquet")
    return folder


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple[Any, ...]]:
    """Collect rows as tuples, sorted with nulls first."""
    if isinstance(table, DataFrame):
        table = table.selectExpr(*(columns or "*")).toArrow()
    elif columns:
        table = table.select(columns)
    tuples = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_counts = Counter(rows(actual))
    expected_counts = Counter(rows(expected))
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])


def run_jobs_concurrently(
    request: pytest.FixtureRequest, run_job: Callable[[str], pa.Table]
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Run the ``job`` of each selected test in the module concurrently, as one job leaves most cores idle."""
    tests = (item for item in request.session.items if item.module is request.module)
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(6)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


class JobHarness:
    """Run jobs in Spark and their reference SQL definitions in DuckDB on the same data directory."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._duckdb = duckdb.connect()
        self._duckdb.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            self._duckdb.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def run(self, job: str, **parameters: Any) -> pa.Table:
        return jobs()[job](self.spark, self.folder, **parameters).toArrow()

    def expected(self, name: str) -> pa.Table:
        return self.sql(build_definition(name))

    def sql(self, statement: str) -> pa.Table:
        return pa.table(self._duckdb.sql(statement))
