"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Yield the size in bytes of each file at or below ``path``, listing lazily."""
    fs, hadoop_path = _resolve_path(spark, path)
    pending_paths = [hadoop_path]
    while pending_paths:
        listing = fs.listStatusIterator(pending_paths.pop())
        while listing.hasNext():
            status = listing.next()
            if status.isDirectory():
                pending_paths.append(status.getPath())
            else:
                yield status.getLen()


def names(spark: SparkSession, folder: str) -> list[str]:
    """List the non-hidden entry names in a directory; empty if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entry_names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name for name in entry_names if not name.startswith((".", "_"))]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _resolve_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, _resolve_path(spark, f"{folder}/{name}")[1]):
        raise OSError(f"Could not create {folder}/{name}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory and delete only that directory on context exit."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
