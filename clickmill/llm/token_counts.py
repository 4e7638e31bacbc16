"""Per-document token counts for flat token files that have no index.

Each file is an array of little-endian token ids, with a separator id terminating each document.
Files are split into blocks that are scanned independently, so even a single large file is
processed in parallel across the cluster. A prefix scan over one summary row per block then gives
each block the number of preceding documents and the start offset of the document spanning into it.
"""

from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    when,
)

from clickmill.llm.staging import materialize_and_free_shuffles

BLOCK_TOKENS = 2**21

_TOKENS_PER_TASK = 2**27
_SCAN_SCHEMA = "file string, block bigint, file_tokens bigint, ends array<bigint>"


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    token_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files at `path` (a file, directory or glob pattern).

    The columns are `file`, `doc_no` (zero-based within the file), `start` (token offset),
    `n_tokens` (excluding the separator) and `terminated` (false for tokens after a file's last
    separator). Consecutive separators produce an empty document, a document may span any number
    of blocks, and identical documents are not deduplicated. Empty files and directories produce
    no rows. A file truncated mid-token raises ValueError. Executors read byte ranges through
    Arrow, which supports mounted file systems, HDFS, S3, GCS and Azure.
    """
    if token_bytes not in (1, 2, 4, 8) or not 0 <= separator < 256**token_bytes:
        raise ValueError(
            "token_bytes must be 1, 2, 4 or 8, and the separator must fit in them"
        )
    if block_tokens < 1:
        raise ValueError("block_tokens must be at least 1")

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, (file, block, file_tokens) in enumerate(
                zip(*batch.to_pydict().values())
            ):
                start = block * block_tokens
                stop = min((block + 1) * block_tokens, file_tokens)
                is_separator = _read_tokens(file, start, stop, token_bytes) == separator
                end_offsets = start + np.flatnonzero(is_separator)
                if stop == file_tokens and not is_separator[-1]:
                    end_offsets = np.append(end_offsets, file_tokens)
                ends_array = pa.array([end_offsets], pa.list_(pa.int64()))
                yield batch.slice(row_idx, 1).append_column("ends", ends_array)

    blocks_df = _list_blocks(spark, path, token_bytes, block_tokens)
    return _merge_block_boundaries(
        materialize_and_free_shuffles(blocks_df.mapInArrow(scan_blocks, _SCAN_SCHEMA))
    )


def _list_blocks(
    spark: SparkSession, path: str, token_bytes: int, block_tokens: int
) -> DataFrame:
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    files_df = listing_df.select(
        col("_metadata.file_path").alias("file"), "length"
    ).filter("length > 0")
    is_truncated = col("length") % token_bytes != 0
    n_bytes, truncated_file = files_df.agg(
        F.sum("length"), F.min(when(is_truncated, col("file")))
    ).first()
    if truncated_file:
        raise ValueError(
            f"{truncated_file} is not a whole number of {token_bytes}-byte tokens"
        )
    n_tasks = (n_bytes or 0) // (token_bytes * _TOKENS_PER_TASK)
    return files_df.selectExpr(
        "file",
        f"explode(sequence(0L, (length - 1) DIV {token_bytes * block_tokens})) AS block",
        f"length DIV {token_bytes} AS file_tokens",
    ).repartition(
        max(n_tasks, 2 * spark.sparkContext.defaultParallelism), "file", "block"
    )


def _read_tokens(file: str, start: int, stop: int, token_bytes: int) -> np.ndarray:
    uri = urlsplit(file)
    if uri.scheme == "file":
        filesystem = pyarrow.fs.LocalFileSystem()
        path = unquote(uri.path)
    else:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(
            file.replace("s3a://", "s3://", 1)
        )
    with filesystem.open_input_file(path) as source:
        content = source.read_at((stop - start) * token_bytes, start * token_bytes)
    return np.frombuffer(content, f"<u{token_bytes}", count=stop - start)


def _merge_block_boundaries(scanned_df: DataFrame) -> DataFrame:
    """Convert per-block end offsets to document rows, windowing over block summaries only."""
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries_df = scanned_df.select(
        "file",
        "block",
        size("ends").alias("n_ends"),
        array_max("ends").alias("last_end"),
    )
    cumulative_df = summaries_df.select(
        "file",
        "block",
        coalesce(F.sum("n_ends").over(preceding_blocks), lit(0)).alias("docs_before"),
        coalesce(F.max("last_end").over(preceding_blocks), lit(-1)).alias("end_before"),
    )
    start = coalesce(get("ends", col("place") - 1), "end_before") + 1
    return (
        scanned_df.join(cumulative_df, ["file", "block"])
        .select("*", posexplode("ends").alias("place", "end"))
        .select(
            "file",
            (col("docs_before") + col("place")).alias("doc_no"),
            start.alias("start"),
            (col("end") - start).alias("n_tokens"),
            (col("end") < col("file_tokens")).alias("terminated"),
        )
    )
