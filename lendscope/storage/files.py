"""Utilities for small metadata files on any file system that Spark can access.

PySpark has no public API for these, so this module calls Hadoop's FileSystem API through the JVM.
"""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without scheme or host."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size of each directory entry by name, excluding those Spark treats as hidden."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    sizes = {
        entry.getPath().getName(): entry.getLen()
        for entry in fs.listStatus(hadoop_path)
    }
    return {
        name: size for name, size in sizes.items() if not name.startswith(("_", "."))
    }


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a new JSON file."""
    create_file(spark, path, json.dumps(content, sort_keys=True).encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file to a hidden temp path and rename it, so readers never see partial data."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _locate(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def append_to_log(spark: SparkSession, folder: str, number: int, entry: Any) -> None:
    """Append a numbered JSON entry to a log directory. Fails if another writer took the number."""
    create_json(spark, f"{folder}/{number:012d}.json", entry)


def read_latest_log_entry(spark: SparkSession, folder: str) -> Any:
    """Return the highest-numbered entry in a log directory, or ``None`` if there is none."""
    names = list_sizes(spark, folder)
    return read_json(spark, f"{folder}/{max(names)}") if names else None


class TemporaryFolder:
    """A new, uniquely named directory in ``parent``, deleted at Spark shutdown at the latest."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
