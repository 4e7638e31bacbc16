"""Shared test utilities."""

import csv
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from clickmill.schema import TABLE_SCHEMAS
from clickmill.sources.local import create_local_dataframe

TIMESTAMP_GLOB = "[0-9][0-9]-[0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


def create_table_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    schema = TABLE_SCHEMAS[table_name]
    return create_local_dataframe(
        spark, ([row.get(column) for column in schema.names] for row in rows), schema
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, *rows: tuple
) -> list:
    """Evaluate a column expression on each input row and return the values."""
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def log_loss(clicks: Sequence[int], probs: Sequence[float]) -> float:
    """Compute the mean log loss with clipped probabilities."""
    clipped = np.clip(np.asarray(probs, float), 1e-15, 1 - 1e-15)
    return float(
        -np.log(np.where(np.asarray(clicks) == 1, clipped, 1 - clipped)).mean()
    )


def baseline_log_loss(clicks: Sequence[int]) -> float:
    """Compute the log loss of predicting the overall click-through rate for every row."""
    return log_loss(clicks, [np.mean(clicks)] * len(clicks))


def read_part_files(
    base_dir: Path, pattern: str, header: list[str], sep: str = ","
) -> list[list[str]]:
    """Read rows from the single output directory matching a glob, checking each part's header."""
    (output_dir,) = base_dir.glob(pattern)
    rows = []
    for part_file in sorted(output_dir.glob("part-*")):
        part_header, *part_rows = csv.reader(
            part_file.read_text().splitlines(), delimiter=sep
        )
        assert part_header == header
        rows += part_rows
    return rows
