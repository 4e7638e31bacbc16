"""Frequency features for single values and pairs of values."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws

from clickmill.functions.numeric import minmax_bucket
from clickmill.operators.keys import KEY_COLUMNS, aggregate_keys, join_key_table
from clickmill.session import checkpoint

NamedKeys = Mapping[str, Sequence[str]]
Pairs = Sequence[tuple[str, str]]


def single_count_keys(columns: Sequence[str]) -> dict[str, Sequence[str]]:
    """Return a grouping key for each column, named after its frequency feature."""
    return {f"cnt_click_of_{column}": (column,) for column in columns}


def pair_count_keys(columns: Sequence[str]) -> dict[str, Sequence[str]]:
    """Return a grouping key for each pair of columns, named after its frequency feature."""
    return {f"cnt_click_of_{b}_and_{a}": (a, b) for a, b in combinations(columns, 2)}


def count_by_keys(df: DataFrame, keys: NamedKeys, **counts: Column) -> DataFrame:
    """Return a key table with `n_rows` and any additional `counts`.

    When many keys share a few columns, pre-aggregate by all of those columns. They tend to be
    highly correlated, so far fewer rows are then exploded across the keys.
    """
    columns = list(dict.fromkeys(column for key in keys.values() for column in key))
    if len(keys) < 2 * len(columns):
        return aggregate_keys(df, keys, **counts)
    counts = {"n_rows": F.count("*")} | counts
    preaggregated = df.groupBy(*columns).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return aggregate_keys(preaggregated, keys, **{name: F.sum(name) for name in counts})


def with_frequency_bucket(counts: DataFrame) -> DataFrame:
    """Add `bucket`: each value's count, min-max scaled to 0-100 within its key."""
    counts = checkpoint(counts)
    key_bounds = counts.groupBy("key_name").agg(
        F.min("n_rows").alias("_low"), F.max("n_rows").alias("_high")
    )
    bucket = minmax_bucket(col("n_rows"), col("_low"), col("_high"))
    with_bounds = counts.join(broadcast(key_bounds), "key_name", "left")
    return with_bounds.select(*counts.columns, bucket.alias("bucket"))


def add_count_buckets(df: DataFrame, keys: NamedKeys) -> DataFrame:
    """Add a frequency bucket column named after each key. Counts are impressions, not clicks."""
    return join_key_table(
        df, with_frequency_bucket(count_by_keys(df, keys)), keys, "bucket"
    )


def ratio_column_names(pairs: Pairs) -> list[str]:
    """Return the names of the columns added by `add_ratios`."""
    return [f"ratio_{value_col}_in_{group_col}" for group_col, value_col in pairs]


def add_ratios(df: DataFrame, pairs: Pairs) -> DataFrame:
    """For each (group, value) column pair, add the value's relative frequency within its group."""

    def count_name(*columns: str) -> str:
        return "_n_" + "_".join(sorted(columns))

    keys = {count_name(*key): key for pair in pairs for key in (pair, pair[:1])}
    with_counts = join_key_table(df, count_by_keys(df, keys), keys, "n_rows")
    ratios = [
        col(count_name(group_col, value_col)) / col(count_name(group_col))
        for group_col, value_col in pairs
    ]
    return with_counts.withColumns(dict(zip(ratio_column_names(pairs), ratios))).drop(
        *keys
    )


def distinct_count_column_names(pairs: Pairs) -> list[str]:
    """Return the names of the columns added by `add_distinct_counts`."""
    return [f"nunique_{value_col}_per_{group_col}" for group_col, value_col in pairs]


def add_distinct_counts(df: DataFrame, pairs: Pairs) -> DataFrame:
    """For each (group, value) column pair, add the exact distinct count of values in the group."""
    keys = dict(zip(distinct_count_column_names(pairs), pairs))
    distinct_counts = (
        count_by_keys(df, keys)
        .groupBy(*KEY_COLUMNS)
        .agg(F.count("*").alias("n_distinct"), F.sum("n_rows").alias("n_rows"))
    )
    return join_key_table(
        df,
        distinct_counts,
        {name: pair[:1] for name, pair in keys.items()},
        "n_distinct",
    )


def add_feature_crosses(
    df: DataFrame, crosses: NamedKeys, separator: str = "_"
) -> DataFrame:
    """Add feature crosses as strings. The separator stops (1, 23) from colliding with (12, 3)."""
    return df.withColumns(
        {
            name: concat_ws(
                separator, *(col(column).cast("string") for column in columns)
            )
            for name, columns in crosses.items()
        }
    )
