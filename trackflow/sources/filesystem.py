"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import json
from datetime import UTC, datetime
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Use the raw local file system: Hadoop's hidden checksum files would make a config file unreadable once edited.
    is_local = filesystem.getUri().getScheme() == "file"
    while is_local and is_instance_of(
        spark.sparkContext._gateway, filesystem, "org.apache.hadoop.fs.FilterFileSystem"
    ):
        filesystem = filesystem.getRawFileSystem()
    return filesystem, hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and folders matching a path or glob."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any file or folder."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str = "_SUCCESS"
) -> list[str]:
    """Return the names of folders under ``parent`` that contain a marker file, by default Spark's ``_SUCCESS``."""
    return [
        path.rsplit("/", 2)[1] for path in glob_paths(spark, f"{parent}/*/{marker}")
    ]


def stored_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files at or under a path or glob."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path) or []
    return sum(
        filesystem.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def add_timestamp_suffix(path: str) -> str:
    """Append the current UTC timestamp to a path so each run has its own output location."""
    return f"{path}_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"No such file: {path}")
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write settings or summary statistics to a single JSON file, creating parent folders as needed."""
    content = json.dumps(value, indent=2, ensure_ascii=False).encode()
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def remove_created_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use this only on folders the caller created during the current run."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    filesystem.delete(hadoop_path, True)
