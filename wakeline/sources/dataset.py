"""The input dataset for the built-in jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wakeline import files
from wakeline.catalog import TABLES
from wakeline.messages import LOG_SCHEMA
from wakeline.operators.changes import apply_changes, read_changes
from wakeline.operators.dead_letters import read_dead_letters
from wakeline.sources.streams import FolderSource
from wakeline.spec import TableSpec

LOG_NAMES = {
    "products": "product_log",
    "warehouses": "warehouse_log",
    "inventory": "inventory_log",
}
BATCH_MARKS_SCHEMA = "batch_id bigint, topic string, msg_partition int, end_offset bigint, committed_at timestamp"


@dataclass(frozen=True)
class Dataset:
    """A directory with one Parquet file or subdirectory, ``<name>.parquet``, per table.

    It contains the archived change logs, ``source_<table>`` (source database snapshots),
    ``replica_<table>`` (the replicas before the logs are applied), ``dead_letter_log`` and
    ``batch_marks`` (a consumer's committed offsets). A job requires only the tables it reads.
    """

    spark: SparkSession
    folder: str

    def log_source(self, spec: TableSpec) -> FolderSource:
        return FolderSource(self._path(LOG_NAMES[spec.name]))

    def recreated_log_source(self, spec: TableSpec) -> FolderSource:
        """Return the source for the log written after a table's topic was lost and recreated."""
        return FolderSource(self._path(f"recreated_{LOG_NAMES[spec.name]}"))

    def log(self, spec: TableSpec) -> DataFrame:
        return self.log_source(spec).read(self.spark)

    def log_if_any(self, spec: TableSpec) -> DataFrame:
        """Read a table's log, or return an empty DataFrame if it does not exist."""
        paths = files.filter_existing_paths(self.spark, self.log_source(spec).path)
        return self.spark.read.schema(LOG_SCHEMA).parquet(*paths)

    def logs(self) -> dict[TableSpec, DataFrame]:
        return {spec: self.log(spec) for spec in TABLES}

    def stream(self, spec: TableSpec) -> DataFrame:
        return self.log_source(spec).stream(self.spark)

    def changes(self, spec: TableSpec, *extra_columns: str) -> DataFrame:
        """Read the changes in a table's log, with any extra columns from the decoded message."""
        return read_changes(self.log(spec), spec, *extra_columns)

    def source(self, spec: TableSpec) -> DataFrame:
        return self._read(f"source_{spec.name}", spec.schema)

    def replica(self, spec: TableSpec) -> DataFrame:
        return self._read(f"replica_{spec.name}", spec.schema)

    def current(self, spec: TableSpec) -> DataFrame:
        """Return a replica's state after applying its entire change log."""
        return apply_changes(self.replica(spec), self.changes(spec), spec)

    def letters(self) -> DataFrame:
        """Read the records in the archived dead-letter topics."""
        return read_dead_letters(self._read("dead_letter_log", LOG_SCHEMA))

    def batch_marks(self) -> DataFrame:
        return self._read("batch_marks", BATCH_MARKS_SCHEMA)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
