"""Distributed row numbering for tables and groups that are too large for a single task."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from clickmill.session import checkpoint
from clickmill.sources.local import collect_bounded, create_local_dataframe

# A span is one group's rows within one sorted partition. There is one span per partition, plus
# one for each group after the first.
MAX_SPANS = 1_000_000


def add_row_numbers(
    df: DataFrame,
    name: str,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
    start: int = 0,
    kind: str = "int",
) -> DataFrame:
    """Add the column `name` with consecutive row numbers from `start` in each `within` group.

    Equivalent to `row_number`, but without sending a whole group to one task. Rows are
    range-partitioned, sorted and numbered per partition, then offset by the row counts of the
    preceding partitions. Only those counts are collected to the driver, so `within` should define
    few groups, which can be of any size. Null is treated as a regular group.
    """
    sorted_df = checkpoint(
        df.orderBy(*within, *order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    span_key = ["_range", *within]
    spans_df = sorted_df.groupBy(*span_key).agg(F.min("_serial"), count("*"))
    spans = collect_bounded(spans_df, MAX_SPANS, "groups to number")
    preceding_counts = Counter()
    offsets = []
    for partition_id, *group, first_row_id, n_rows in sorted(
        spans, key=lambda span: span[0]
    ):
        offsets.append(
            (
                partition_id,
                *group,
                start + preceding_counts[tuple(group)] - first_row_id,
            )
        )
        preceding_counts[tuple(group)] += n_rows
    schema = StructType()
    for column in span_key:
        schema.add(f"_span_{column}", sorted_df.schema[column].dataType)
    offsets_df = broadcast(
        create_local_dataframe(df.sparkSession, offsets, schema.add("_shift", "long"))
    )
    joined_df = sorted_df.join(
        offsets_df, [col(c).eqNullSafe(col(f"_span_{c}")) for c in span_key]
    )
    row_number = (col("_serial") + col("_shift")).cast(kind)
    return joined_df.select(*df.columns, row_number.alias(name))
