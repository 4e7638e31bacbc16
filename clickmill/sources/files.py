"""File utilities for any Hadoop-compatible file system.

None of these functions delete or overwrite data.
"""

import json
from datetime import datetime
from itertools import chain, count
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Month, day, hour and minute, used in output names.
TIMESTAMP_FORMAT = "%m-%d-%H-%M"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def get_path_fingerprint(spark: SparkSession, pattern: str) -> dict[str, int] | None:
    """Return file stats for detecting changes at a path or glob, or None if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    if not (matches := list(fs.globStatus(hadoop_path) or [])):
        return None
    summaries = [fs.getContentSummary(match.getPath()) for match in matches]
    return {
        "files": sum(summary.getFileCount() for summary in summaries),
        "bytes": sum(summary.getLength() for summary in summaries),
        "changed": max(
            match.getModificationTime() if match.isFile() else 0 for match in matches
        ),
    }


def row_group_sizes(spark: SparkSession, path: str) -> list[int]:
    """Return the row count of each Parquet row group. Row groups cannot be split across tasks."""
    _, hadoop_path = _resolve_hadoop_path(spark, path)
    reader = _get_java_class(spark, "parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
    return [row_group.getRowCount() for row_group in footer.getBlocks().toArray()]


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Create a small JSON file, failing if it already exists."""
    create_file(spark, path, json.dumps(content, indent=2))


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON file."""
    return json.loads(read_bytes(spark, path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def make_timestamped_path(
    spark: SparkSession,
    base_dir: str,
    name: str,
    suffix: str = "",
    now: datetime | None = None,
) -> str:
    """Return an unused path timestamped to the minute, appending a counter on collision."""
    stem = f"{base_dir}/{name}_{(now or datetime.now()).strftime(TIMESTAMP_FORMAT)}"
    candidates = chain([stem + suffix], (f"{stem}_{n}{suffix}" for n in count(2)))
    return next(path for path in candidates if not exists(spark, path))


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.{name}")
