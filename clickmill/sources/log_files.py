"""Read raw log files as numbered lines: `file_id`, `line_no`, `raw_line`, `file_path`.

Lines are numbered per input split, so a large file is processed by many tasks in parallel. Each
split's line numbers are then offset by the line counts of the preceding splits.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from clickmill.operators.lookup import build_lookup, join_lookups
from clickmill.operators.numbering import add_row_numbers
from clickmill.session import checkpoint, materialize_parquet
from clickmill.sources.tables import get_batch_bytes

_FILE_SPLIT_KEY = ["file_path", "split_start"]


def read_log_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a file, directory or glob. File IDs start at 1, in path order."""
    return number_lines(_with_file_metadata(spark.read.text(path, lineSep="\n")))


def stream_log_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream whole files as they land in a directory. Pass each micro-batch to `number_lines`."""
    reader = spark.readStream.option("maxBytesPerTrigger", get_batch_bytes(spark))
    return _with_file_metadata(reader.text(path, lineSep="\n"))


def number_lines(raw_df: DataFrame, first_file_id: int = 1) -> DataFrame:
    """Assign file IDs and line numbers. `raw_df` must come directly from a file scan."""
    lines = materialize_parquet(
        raw_df.withColumn("serial", monotonically_increasing_id())
    )
    splits = checkpoint(
        lines.groupBy(*_FILE_SPLIT_KEY).agg(
            F.min("serial").alias("first"), count("*").alias("n_lines")
        )
    )
    paths = splits.select("file_path").distinct()
    file_ids = add_row_numbers(
        paths, "file_id", ["file_path"], start=first_file_id, kind="long"
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offset = cumulative_lines - col("n_lines") + 1 - col("first")
    split_offsets = splits.join(file_ids, "file_path").select(
        *_FILE_SPLIT_KEY, "file_id", "n_lines", offset.alias("shift")
    )
    return join_lookups(
        lines, build_lookup(split_offsets, _FILE_SPLIT_KEY, demand="n_lines")
    ).select(
        "file_id",
        (col("serial") + col("shift")).alias("line_no"),
        "raw_line",
        "file_path",
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("raw_line"),
    )
