"""Parquet tables that a micro-batch can update atomically.

Plain Parquet cannot be updated in place, and rewriting a large table for each batch does not
scale. Instead, every write goes to a new directory, and a small versioned manifest lists the
directories that make up each table. Readers see all of a batch or none of it, and a failed batch
changes nothing. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import time
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wakeline import files
from wakeline.files import ManagedDirectory
from wakeline.operators.ranges import build_key_range_filter
from wakeline.operators.skew import semi_join, split_by_bloom_filter
from wakeline.session import REWRITE_BELOW_BYTES


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        keys: The columns that identify a row.
        combine: Reduces rows to one per key, for example by keeping the latest or summing. Must be
            associative and commutative. Without it the table is append-only.
        visible: A SQL predicate applied to the combined rows on read, used to hide tombstones.
        sorted_by: The sort order within files, which lets filters on these columns skip most pages.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    visible: str = "true"
    sorted_by: tuple[str, ...] = ()


class Part(NamedTuple):
    """One data directory of a table. Its rows are already combined."""

    folder: str
    size: int


class Snapshot:
    """A read-only view of a store's tables at one version."""

    def __init__(
        self, store: Store, version: int, parts: Mapping[str, Sequence[Part]]
    ) -> None:
        self.version = version
        self.parts = {name: list(table_parts) for name, table_parts in parts.items()}
        self._store = store

    def has(self, table: Table) -> bool:
        return table.name in self.parts

    def scan(self, table: Table) -> DataFrame:
        """Return all stored rows, including superseded ones, without a shuffle."""
        return self._scan(table, self.parts.get(table.name, []))

    def state(self, table: Table, among: DataFrame | None = None) -> DataFrame:
        """Return one row per key, including hidden rows.

        ``among`` contains a subset of the key columns and filters rows before they are combined,
        so looking up a batch's keys does not aggregate or shuffle the whole table. It should be
        materialized. If it has a single integer key column and the table is large and sorted by
        that column, the scan also skips wide gaps between the batch's keys.
        """
        parts = self.parts.get(table.name, [])
        df = self._scan(table, parts)
        if parts and among is not None:
            is_large = sum(part.size for part in parts) > REWRITE_BELOW_BYTES.get(
                self._store.spark
            )
            if is_large and tuple(among.columns) == table.sorted_by[:1]:
                df = df.filter(build_key_range_filter(among))
            df = semi_join(df, among)
        if len(parts) < 2 or table.combine is None:
            return df
        if among is not None:
            return table.combine(df)

        # Avoid shuffling rows in the oldest part whose keys do not appear in newer parts.
        base_df = self._scan(table, parts[:1])
        delta_df = self._scan(table, parts[1:])
        candidates_df, unchanged_df = split_by_bloom_filter(
            base_df, delta_df.select(*table.keys)
        )
        return unchanged_df.unionByName(
            table.combine(candidates_df.unionByName(delta_df))
        )

    def read(self, table: Table, among: DataFrame | None = None) -> DataFrame:
        """Return the visible rows of :meth:`state`."""
        return self.state(table, among).filter(table.visible)

    def paths(self, table: Table) -> list[str]:
        """Return the paths of a table's Parquet directories, oldest first."""
        return [
            f"{self._store.data}/{part.folder}"
            for part in self.parts.get(table.name, [])
        ]

    def folders(self) -> set[str]:
        """Return the names of the directories under ``data`` that this version references."""
        return {part.folder for parts in self.parts.values() for part in parts}

    def _scan(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        paths = [f"{self._store.data}/{part.folder}" for part in parts]
        df = self._store.spark.read.schema(table.schema).parquet(*paths)
        return df if paths else df.filter("false")


class Transaction(Snapshot):
    """The pending version of a store. It reads its own writes; others see them after commit."""

    def __init__(self, store: Store, base: Snapshot) -> None:
        super().__init__(store, base.version + 1, base.parts)
        self.written: list[ManagedDirectory] = []

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self.parts[table.name] = [self._write(table, df)]

    def merge(self, table: Table, df: DataFrame, one_per_key: bool = False) -> None:
        """Merge ``df`` into the table. If its keys are unique, ``one_per_key`` may save a shuffle.

        New rows are compacted with the newest parts, back to the oldest part that is either small
        or no larger than all later parts combined. A small table is therefore always one
        directory, while a large table's part count and write amplification grow logarithmically.
        """
        parts = self.parts.get(table.name, [])
        rewrite_threshold = REWRITE_BELOW_BYTES.get(self._store.spark)
        num_retained = 0
        while num_retained < len(parts):
            if parts[num_retained].size <= max(
                rewrite_threshold, sum(part.size for part in parts[num_retained + 1 :])
            ):
                break
            num_retained += 1
        existing_df = self._scan(table, parts[num_retained:])
        merged_df = existing_df.unionByName(df.select(existing_df.columns))
        if table.combine and (parts[num_retained:] or not one_per_key):
            merged_df = table.combine(merged_df)
        self.parts[table.name] = [*parts[:num_retained], self._write(table, merged_df)]

    def _write(self, table: Table, df: DataFrame) -> Part:
        spark = self._store.spark
        directory = ManagedDirectory(spark, self._store.data, table.name)
        self.written.append(directory)
        if table.sorted_by:
            df = df.sortWithinPartitions(*table.sorted_by)
        df.to(self._scan(table, []).schema).write.parquet(directory.path)
        return Part(directory.name, files.size(spark, directory.path))


class Store:
    """A directory of tables that are committed together.

    Superseded directories are kept for ``retention`` so that active readers can finish. After
    that, this instance deletes only the ones it wrote. Directories from earlier runs must be
    cleaned up separately; :meth:`unused_folders` lists them.
    """

    def __init__(
        self, spark: SparkSession, root: str, retention: timedelta = timedelta(hours=6)
    ) -> None:
        self.spark = spark
        self.root = root
        self.data = f"{root}/data"
        self._retention = retention.total_seconds()
        self._own: dict[str, ManagedDirectory] = {}
        self._superseded_at: dict[str, float] = {}

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version. Version 0 is empty."""
        version = self._latest_version()
        if version == 0:
            return Snapshot(self, 0, {})
        manifest = json.loads(files.read_text(self.spark, self._manifest(version)))
        parts = {
            name: [Part(*entry) for entry in entries]
            for name, entries in manifest.items()
        }
        return Snapshot(self, version, parts)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically. Nothing is committed if the block raises."""
        txn = Transaction(self, self.snapshot())
        try:
            yield txn
        finally:
            self._own.update({directory.name: directory for directory in txn.written})
        if txn.written:
            files.publish_text(
                self.spark, self._manifest(txn.version), json.dumps(txn.parts)
            )
            self._remove_expired(txn)

    def unused_folders(self) -> list[str]:
        """List paths the latest version does not reference. Call only while no writer is active."""
        if not files.exists(self.spark, self.data):
            return []
        names = files.list_dir_names(self.spark, self.data) - self.snapshot().folders()
        return [f"{self.data}/{name}" for name in sorted(names)]

    def _manifest(self, version: int) -> str:
        return f"{self.root}/versions/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are consecutive, so there is no need to list every manifest.
        """

        def is_absent(version: int) -> bool:
            return not files.exists(self.spark, self._manifest(version))

        upper_bound = 1
        while not is_absent(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_absent
            )
            - 1
        )

    def _remove_expired(self, snapshot: Snapshot) -> None:
        now = time.monotonic()
        for name in self._own.keys() - snapshot.folders():
            if now - self._superseded_at.setdefault(name, now) >= self._retention:
                self._own.pop(name).remove()
                del self._superseded_at[name]
