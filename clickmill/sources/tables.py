"""Batch and streaming readers for a data directory's input tables, using declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.schema import TABLE_SCHEMAS
from clickmill.sources import files

# Row count at which a shuffle becomes cheaper than running a typical workload on one core.
LARGE_FILE_ROWS = 250_000

# Input size limit for a streaming micro-batch, per cluster core.
BATCH_BYTES_PER_CORE = 512 * 1024**2


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return read_parquet(
        spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name], spread
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or directory.

    A single file with too few row groups to use the available cores is repartitioned if it is large
    or if `spread` is set (for expensive per-row work). Other inputs are never repartitioned.
    """
    return _repartition_for_parallelism(
        spark.read.schema(schema).parquet(path), path, spread
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Stream `<data_dir>/<name>.parquet` in micro-batches of bounded size."""
    reader = spark.readStream.option("maxBytesPerTrigger", get_batch_bytes(spark))
    # The file stream source only accepts a single file when it is given as a glob.
    df = reader.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{{{name}}}.parquet")
    return _repartition_for_parallelism(df, f"{data_dir}/{name}.parquet", spread)


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes for this cluster."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _repartition_for_parallelism(
    df: DataFrame, path: str, ignore_row_threshold: bool
) -> DataFrame:
    spark = df.sparkSession
    if not files.is_file(spark, path):
        return df
    n_cores = spark.sparkContext.defaultParallelism
    group_sizes = files.row_group_sizes(spark, path)
    if 2 * len(group_sizes) < n_cores and (
        ignore_row_threshold or sum(group_sizes) >= LARGE_FILE_ROWS
    ):
        return df.repartition(n_cores, "_metadata.row_index")
    return df
