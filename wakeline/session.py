"""Spark session setup and library configuration."""

from __future__ import annotations

import contextvars
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer tuning option read from the Spark configuration. Settings never affect results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum row count for a key to be treated as a hot key.
MIN_HOT_KEY_ROWS = Setting("spark.wakeline.minHotKeyRows", 32_000)

# Narrow rows, such as keys or offsets, are broadcast up to this row count and shuffled above it.
MAX_BROADCAST_ROWS = Setting("spark.wakeline.maxBroadcastRows", 500_000)

# A merge rewrites existing data up to this size instead of writing the new rows alongside it.
REWRITE_BELOW_BYTES = Setting("spark.wakeline.rewriteBelowBytes", 32 << 20)

# Approximate maximum uncompressed bytes per task when archiving a batch; determines the task count.
ARCHIVE_TASK_BYTES = Setting("spark.wakeline.archiveTaskBytes", 128 << 20)

# Recommended defaults for these jobs. None of them affects results, including the time zone.
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One megabyte of compressed payloads is enough work to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    name: str = "wakeline", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the library's defaults, overridden by ``conf``."""
    spark_conf = (
        SparkConf().setAppName(name).setAll(list({**_DEFAULTS, **(conf or {})}.items()))
    )
    return SparkSession.builder.config(conf=spark_conf).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process (local mode, such as ``local[8]``)."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]
