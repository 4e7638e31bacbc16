"""Materialize intermediate tables and clean up the shuffle files that produced them."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickmill.session import scratch_folder, materialize_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_LOCK = threading.Lock()


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch directory and let Spark delete its shuffle files right away.

    The materialized table replaces those files, which would otherwise fill the executors' disks
    until the next garbage collection.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_parquet(df)


@contextmanager
def settled_for_now(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large table in a temporary directory that is deleted on exit.

    Frees shuffle files like `materialize_and_free_shuffles`. The table is compressed with
    Zstandard because it shares disk space with downstream shuffles.
    """
    spark = df.sparkSession
    temp_dir = scratch_folder(spark, "passing")
    # The write fails if the directory exists, so cleanup can only delete one that it created.
    with _shuffle_cleanup_enabled(spark):
        df.write.mode("errorifexists").parquet(temp_dir, compression="zstd")
    try:
        yield spark.read.schema(df.schema).parquet(temp_dir)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the block; only the call that enabled it disables it."""
    with _SHUFFLE_CLEANUP_LOCK:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _SHUFFLE_CLEANUP_LOCK:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
