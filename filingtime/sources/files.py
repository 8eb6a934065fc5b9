"""Helpers for folders and small JSON files on any file system accessible to the Spark session.

Existing paths are never overwritten. Outputs are written to a hidden staging path and renamed
when complete, so partial output is never visible.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already; outputs are never overwritten")


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    require_absent(spark, target)
    file_system, destination = _get_fs_and_path(spark, target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(_get_fs_and_path(spark, source)[1], destination):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def private_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique hidden staging folder under ``parent`` and delete it on exit."""
    folder = posixpath.join(parent, f"_staging-{uuid.uuid4().hex}")
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique folder under ``parent`` that is deleted when the application exits."""
    folder = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def staged(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``output`` only if the block succeeds."""
    require_absent(spark, output)
    parent, name = posixpath.split(output.rstrip("/"))
    with private_folder(spark, parent) as folder:
        yield f"{folder}/{name}"
        move(spark, f"{folder}/{name}", output)


def write_json(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small record to a new JSON file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write((json.dumps(record, indent=2) + "\n").encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a record written by ``write_json``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``; PySpark has no public API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
