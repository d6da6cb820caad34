"""Small-file utilities on the Hadoop FileSystem API, for local, HDFS or object store paths."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found at {path}")


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast if an output path already exists, since jobs never overwrite data."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output path {path} exists already")


def list_child_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """List entry names matching the glob `pattern`, or [] if the directory does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return [
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist."""
    require_paths_absent(spark, target)
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def create_temp_dir_with_cleanup(
    spark: SparkSession, prefix: str
) -> tuple[str, Callable[[], None]]:
    """Create a temporary directory and return its path and a callback that deletes it early."""
    path = create_temp_dir(spark, prefix)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return path, cleanup


@contextmanager
def scoped_temp_dir(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a temporary directory that is deleted when the context exits."""
    path, cleanup = create_temp_dir_with_cleanup(spark, prefix)
    try:
        yield path
    finally:
        cleanup()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file to a temporary path, then rename it so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))
