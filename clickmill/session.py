"""Spark session setup for the CLI, and shared scratch storage for any session."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_PARALLEL_JOBS = 10

# Partitions a task can write concurrently before it falls back to a sort-based write.
MAX_OPEN_WRITERS = 4
_OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("clickmill").config(map=dict(conf or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    If none is configured, local sessions use a temporary directory and others raise ValueError.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="clickmill-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/clickmill/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `df` as Parquet. Unlike `checkpoint`, this allows column pruning on large data."""
    spark = df.sparkSession
    staging_dir = scratch_folder(spark, "staged")
    df.write.partitionBy(*partition_by).parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write Parquet to a few partitions, using concurrent writers to avoid a per-task sort.

    A writer limit already configured on the session is respected. A limit set here is not reset,
    because that would break any write another thread has already planned without a sort.
    """
    conf = df.sparkSession.conf
    if partition_by and conf.get(_OPEN_WRITERS_SETTING) == "0":
        conf.set(_OPEN_WRITERS_SETTING, MAX_OPEN_WRITERS)
    df.write.partitionBy(*partition_by).parquet(path)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_PARALLEL_JOBS,
) -> list[Result]:
    """Run independent Spark jobs concurrently to keep executors busy between stages."""
    with ThreadPoolExecutor(min(max_workers, MAX_PARALLEL_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
