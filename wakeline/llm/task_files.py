"""File I/O for Spark tasks, using a directory shared by all executors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from io import BytesIO
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

from wakeline import files
from wakeline.files import ManagedDirectory
from wakeline.workspace import get_shared_root

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python tasks can import it without installing it on executors."""
    sc = spark.sparkContext
    package_dir = Path(files.__file__).parent
    # If the package is not a directory, it came from an archive that Spark already distributed.
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    staging_dir = ManagedDirectory(spark, get_shared_root(spark), "library")
    archive_path = f"{staging_dir.path}/{staging_dir.name}.zip"
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.write(source, source.relative_to(package_dir.parent))
    files.publish(spark, archive_path, buffer.getvalue())
    staging_dir.remove_at_exit()
    sc.addPyFile(files.uri(spark, archive_path))
    _shipped_contexts.add(sc)


def resolve_new_dir_uri(spark: SparkSession, folder: str) -> str:
    """Return the full URI of ``folder``, raising ``FileExistsError`` if it already exists."""
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    return files.uri(spark, folder)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, even if two task attempts run concurrently."""
    fs, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid4().hex}.tmp"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def mounted_path(uri: str) -> str | None:
    """Return the local filesystem path for a URI, or None if it points to remote storage."""
    fs, path = _resolve_filesystem(uri)
    return path if isinstance(fs, LocalFileSystem) else None


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a scheme for S3, while PyArrow expects s3.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
