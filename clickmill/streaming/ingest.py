"""Streaming ingestion of log files and impressions into tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators.prepare import add_log_date, derive_label, prepare
from clickmill.sources.loaded_log import LoadedLog
from clickmill.sources.log_files import number_lines
from clickmill.sources.versions import VersionedTable
from clickmill.streaming.jobs import StreamJob, append_new_rows, build_foreach_batch_job

# Each micro-batch has its own ID range for text files, so files in later batches get higher IDs.
FILE_IDS_PER_BATCH = 10**9


def ingest_log_files(lines: DataFrame, output_dir: str) -> StreamJob:
    """Validate whole files as they land. The job result has valid and invalid line counts per file.

    `lines` must already be numbered or come from `stream_log_folder`. Accepted and quarantined
    rows are stored in the `LoadedLog` at `<output_dir>/table`.
    """
    loaded_log = LoadedLog(lines.sparkSession, f"{output_dir}/table")

    def load_batch(batch: DataFrame, number: int) -> None:
        if "line_no" not in batch.columns:
            batch = number_lines(batch, first_file_id=number * FILE_IDS_PER_BATCH + 1)
        loaded_log.load_more(batch, number)

    return replace(
        build_foreach_batch_job(lines, output_dir, load_batch, loaded_log.table),
        result=loaded_log.file_summary,
    )


def get_prepared_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the date-partitioned table in `output_dir` that `append_prepared` writes to."""
    return VersionedTable(spark, f"{output_dir}/table", partition_by=["log_date"])


def append_prepared(table: VersionedTable, batch: DataFrame, number: int) -> None:
    """Clean a batch of labelled impressions and append those not already in the table."""
    prepared = add_log_date(prepare(derive_label(batch.distinct())))
    append_new_rows(table, prepared, ["instance_id"], number)


def prepare_once(impressions: DataFrame, output_dir: str) -> StreamJob:
    """Append labelled impressions to the prepared table, deduplicating with no lateness limit."""
    table = get_prepared_table(impressions.sparkSession, output_dir)
    return build_foreach_batch_job(
        impressions, output_dir, partial(append_prepared, table), table
    )
