"""Shared helpers that load a data directory's impression logs as query inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from clickmill.operators.prepare import derive_label, prepare, union_logs
from clickmill.sources.tables import read_table


def read_combined_log(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the union of the training and scoring logs."""
    train_df = read_table(spark, data_dir, "train_impressions", spread)
    return union_logs(train_df, read_table(spark, data_dir, "score_impressions"))


def read_prepared_log(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the union of both logs, fill nulls and add derived columns."""
    return prepare(read_combined_log(spark, data_dir, spread))


def read_prepared_training_log(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the training log, fill nulls and add derived columns."""
    return prepare(
        derive_label(read_table(spark, data_dir, "train_impressions", spread))
    )


def read_prepared_scoring_log(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the scoring log, fill nulls and add derived columns."""
    return prepare(read_table(spark, data_dir, "score_impressions", spread))


def split_at_midpoint(
    df: DataFrame, column: str, unit: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (upper, lower) batches at the midpoint of a column's range.

    The midpoint is rounded down to a multiple of `unit`.
    """
    min_value, max_value = df.agg(
        zeroifnull(F.min(column)), zeroifnull(F.max(column))
    ).first()
    midpoint = (min_value + max_value + 1) // 2 // unit * unit
    return df.filter(col(column) >= midpoint), df.filter(col(column) < midpoint)
