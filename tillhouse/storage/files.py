"""Folder listings and small-file I/O on any file system Spark is configured for."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

_HIERARCHICAL_SCHEMES = ("file", "hdfs", "viewfs", "abfs", "abfss")


def join(folder: str, *names: str) -> str:
    """Join path components onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    names = (status.getPath().getName() for status in statuses)
    return (name for name in names if not name.startswith(("_", ".")))


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    return sorted(_iter_visible_names(spark, folder))


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains anything other than hidden metadata."""
    return next(_iter_visible_names(spark, folder), None) is not None


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under a folder recursively, returning 0 if it does not exist."""
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getFileCount()
        if fs.exists(hadoop_path)
        else 0
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> datetime:
    """Return a file's last modification time in UTC."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return datetime.fromtimestamp(
        fs.getFileStatus(hadoop_path).getModificationTime() / 1000, UTC
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it on exit."""
    folder = join(parent, uuid.uuid4().hex)
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        delete_owned_folder(spark, folder)


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named folder that the caller created during this run."""
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def can_rename_folders(uri: str) -> bool:
    """Return whether the file system is hierarchical and can rename folders without copying."""
    return uri.partition(":")[0] in _HIERARCHICAL_SCHEMES


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within the same file system. The target must not already exist."""
    fs, target_path = _resolve_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a JSON document, serializing dates and decimals as strings to preserve precision."""
    write_bytes(spark, path, json.dumps(document, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON document, or return ``None`` if it is missing or malformed (e.g. truncated)."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()
    try:
        return json.loads(content)
    except ValueError:
        return None
