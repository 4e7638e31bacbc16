"""Streaming job execution and exactly-once sinks."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickmill.operators.lookup import (
    get_broadcast_budget,
    build_lookup,
    estimate_entry_bytes,
)
from clickmill.session import checkpoint
from clickmill.sources.local import collect_bounded
from clickmill.sources.versions import VersionedTable

# Keep state off-heap and upload only its changelog, unless the session overrides these settings.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_BATCH_PARTITIONS = 100_000

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a callable that reads its current output."""

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def drain(self) -> DataFrame:
        """Process all available input and return the result."""
        self.catch_up()
        return self.result()

    def follow(self, interval: str) -> StreamingQuery:
        """Start a long-running query with the given trigger interval, such as "1 minute"."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        # A query copies the session config on start, so the config can be restored immediately.
        conf = self.spark.conf
        with _START_LOCK:
            unset_settings = [
                name for name in STATE_STORE_SETTINGS if conf.get(name, None) is None
            ]
            for name in unset_settings:
                conf.set(name, STATE_STORE_SETTINGS[name])
            try:
                return self.writer.trigger(**trigger).start()
            finally:
                for name in unset_settings:
                    conf.unset(name)


def build_foreach_batch_job(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    commit_table: VersionedTable,
    output_mode: str = "append",
) -> StreamJob:
    """Build a job that calls `write_batch` for each batch ID not yet committed to `commit_table`."""

    def write_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
        if commit_table.has(batch_id):
            # A replayed batch must still be evaluated so that the state store advances.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, batch_id)

    writer = (
        _checkpointed_writer(stream_df, output_dir)
        .outputMode(output_mode)
        .foreachBatch(write_if_uncommitted)
    )
    return StreamJob(stream_df.sparkSession, writer, commit_table.read)


def build_upsert_job(
    agg_df: DataFrame, output_dir: str, keys: Sequence[str]
) -> StreamJob:
    """Build a job that upserts a streaming aggregate, writing only each batch's updated groups."""
    table = VersionedTable(agg_df.sparkSession, f"{output_dir}/table")
    return build_foreach_batch_job(
        agg_df,
        output_dir,
        lambda batch, batch_id: table.upsert(batch, keys, batch_id),
        table,
        "update",
    )


def build_file_sink_job(
    df: DataFrame, output_dir: str, file_format: str = "parquet", **options: bool
) -> StreamJob:
    """Build a job that appends to Spark's file sink, whose metadata log hides partial writes."""
    spark = df.sparkSession
    path = f"{output_dir}/table"
    writer = (
        _checkpointed_writer(df, output_dir)
        .format(file_format)
        .options(path=path, **options)
    )
    return StreamJob(
        spark, writer, lambda: spark.read.load(path, file_format, df.schema, **options)
    )


def append_new_rows(
    table: VersionedTable, df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Append rows whose keys are not already in the table. `df` must be unique by `keys`.

    Deduplicating against the table avoids unbounded streaming state on the executors.
    A duplicate lands in the same partition as the original, so only the key columns of the batch's
    partitions are read. Only keys are shuffled unless the duplicates are too large to broadcast.
    """
    if table.exists():
        df = checkpoint(df)
        (partition_column,) = table.partition_by
        batch_keys = df.select(*keys)
        partition_stats = df.groupBy(partition_column).agg(
            F.sum(estimate_entry_bytes(batch_keys))
        )
        partition_sizes = dict(
            collect_bounded(
                partition_stats, MAX_BATCH_PARTITIONS, "partitions in a batch"
            )
        )
        existing_keys = (
            table.read()
            .filter(col(partition_column).isin(list(partition_sizes)))
            .select(*keys)
        )
        broadcast_budget = get_broadcast_budget(table.spark)
        if sum(partition_sizes.values()) <= broadcast_budget:
            batch_keys = broadcast(batch_keys)
        duplicates = build_lookup(
            existing_keys.join(batch_keys, list(keys), "left_semi"), keys
        )
        duplicate_keys = (
            broadcast(duplicates.entries)
            if duplicates.n_bytes <= broadcast_budget
            else duplicates.entries
        )
        df = df.join(duplicate_keys, list(keys), "left_anti").select(*df.columns)
    table.append(df, batch_id)


def _checkpointed_writer(stream_df: DataFrame, output_dir: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{output_dir}/progress")
