"""Output directories and intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wakeline.files import ManagedDirectory
from wakeline.session import run_concurrently, is_single_process

_scratch_folders: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scratch", default=None
)
_materialized: WeakKeyDictionary[DataFrame, Observation] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, chosen: str | None, label: str) -> str:
    """Return the caller's output directory, defaulting to a new one under the shared root."""
    return chosen or ManagedDirectory(spark, get_shared_root(spark), label).path


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    saved_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return saved_df.select(rows.columns) if partition_by else saved_df


def save_all(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """:func:`save` several tables concurrently, each under its name in ``folder``."""
    write_tasks = [partial(save, df, f"{folder}/{name}") for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, write_tasks), strict=True))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage once, to truncate its lineage and survive executor loss.

    The data is stored as Parquet, so later reads benefit from column pruning. It is deleted when
    the enclosing :func:`scratch_scope` exits, or at application exit if there is no scope.
    """
    if rows in _materialized:
        return rows
    spark = rows.sparkSession
    scratch_dir = ManagedDirectory(spark, get_shared_root(spark), "scratch")
    observation = Observation()
    saved_df = save(
        rows.observe(observation, F.count("*").alias("rows")), scratch_dir.path
    )
    _materialized[saved_df] = observation
    scope_dirs = _scratch_folders.get()
    if scope_dirs is None:
        scratch_dir.remove_at_exit()
    else:
        scope_dirs.append(scratch_dir)
    return saved_df


def row_count(rows: DataFrame) -> int:
    """Return the row count, avoiding an extra Spark job for results of :func:`materialize`."""
    observation = _materialized.get(rows)
    return rows.count() if observation is None else observation.get["rows"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in this scope on exit, so long-running streams don't leak them."""
    scope_dirs: list[ManagedDirectory] = []
    token = _scratch_folders.set(scope_dirs)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for scratch_dir in scope_dirs:
            scratch_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
