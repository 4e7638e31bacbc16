"""Counts of values and value pairs, and the features derived from them."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from clickmill.operators import counts
from clickmill.operators.keys import aggregate_keys
from clickmill.presets import COUNT_KEYS, FEATURE_CROSSES, NESTED_PAIRS
from clickmill.queries import sql_parts as sql
from clickmill.queries.inputs import read_prepared_log

_SINGLE_KEYS = counts.single_count_keys(COUNT_KEYS)
_PAIR_KEYS = counts.pair_count_keys(COUNT_KEYS)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions per ad, advertiser, campaign, creative, OS and carrier."""
    counts_df = aggregate_keys(read_prepared_log(spark, data_dir), COUNT_KEYS)
    return counts_df.selectExpr("key_name AS column_name", "number AS value", "n_rows")


COUNTS_PER_VALUE = sql.render_union(
    "SELECT '{0}' AS column_name, {0} AS value, count(*) AS n_rows FROM prepared GROUP BY {0}",
    COUNT_KEYS,
)
VALUE_COUNTS_SQL = f"WITH {sql.PREPARED_CTE} {COUNTS_PER_VALUE}"


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions per observed value pair, for all 15 column pairs from `COUNT_KEYS`."""
    pairs = {f"{a} {b}": (a, b) for a, b in combinations(COUNT_KEYS, 2)}
    return counts.count_by_keys(read_prepared_log(spark, data_dir), pairs).select(
        substring_index("key_name", " ", 1).alias("column_a"),
        substring_index("key_name", " ", -1).alias("column_b"),
        col("number").alias("value_a"),
        col("number_2").alias("value_b"),
        "n_rows",
    )


PAIR_COUNTS_SQL = f"WITH {sql.PREPARED_CTE} " + sql.render_union(
    """SELECT '{0}' AS column_a, '{1}' AS column_b, {0} AS value_a, {1} AS value_b,
              count(*) AS n_rows
       FROM prepared GROUP BY {0}, {1}""",
    _PAIR_KEYS.values(),
)


def count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode each impression's `COUNT_KEYS` values as buckets from 0 to 100."""
    bucketed_df = counts.add_count_buckets(
        read_prepared_log(spark, data_dir), _SINGLE_KEYS
    )
    return bucketed_df.select("src", "instance_id", *_SINGLE_KEYS)


COUNT_BUCKETS_SQL = f"""
WITH {sql.PREPARED_CTE}, {sql.bucketed_cte("prepared", _SINGLE_KEYS)}
SELECT src, instance_id, {", ".join(_SINGLE_KEYS)} FROM bucketed
"""


def pair_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode each impression's 15 value pairs as buckets from 0 to 100."""
    bucketed_df = counts.add_count_buckets(
        read_prepared_log(spark, data_dir), _PAIR_KEYS
    )
    return bucketed_df.select("src", "instance_id", *_PAIR_KEYS)


PAIR_COUNT_BUCKETS_SQL = f"""
WITH {sql.PREPARED_CTE}, {sql.bucketed_cte("prepared", _PAIR_KEYS)}
SELECT src, instance_id, {", ".join(_PAIR_KEYS)} FROM bucketed
"""


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratio features, such as the fraction of an ad's impressions in the row's ad slot."""
    ratios_df = counts.add_ratios(read_prepared_log(spark, data_dir), NESTED_PAIRS)
    return ratios_df.select(
        "src", "instance_id", *counts.ratio_column_names(NESTED_PAIRS)
    )


_RATIOS = sql.render_each(
    "count(*) OVER (PARTITION BY {0}, {1}) / count(*) OVER (PARTITION BY {0}) AS ratio_{1}_in_{0}",
    NESTED_PAIRS,
)
RATIOS_SQL = f"WITH {sql.PREPARED_CTE} SELECT src, instance_id, {_RATIOS} FROM prepared"


def nunique_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct-count features, such as the number of ad slots per ad."""
    counts_df = counts.add_distinct_counts(
        read_prepared_log(spark, data_dir), NESTED_PAIRS
    )
    return counts_df.select(
        "src", "instance_id", *counts.distinct_count_column_names(NESTED_PAIRS)
    )


_DISTINCT_COUNTS = sql.render_each(
    "(SELECT count(DISTINCT h.{1}) FROM prepared h WHERE h.{0} = r.{0}) AS nunique_{1}_per_{0}",
    NESTED_PAIRS,
)
DISTINCT_COUNTS_SQL = f"""
WITH {sql.PREPARED_CTE} SELECT src, instance_id, {_DISTINCT_COUNTS} FROM prepared r
"""


def cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build seven categorical feature crosses so that a model can learn interactions."""
    crosses_df = counts.add_feature_crosses(
        read_prepared_log(spark, data_dir), FEATURE_CROSSES
    )
    return crosses_df.select("src", "instance_id", *FEATURE_CROSSES)


_CROSS_COLUMNS = sql.render_each(
    "{1} || '_' || {2} AS {0}",
    [(name, *pair) for name, pair in FEATURE_CROSSES.items()],
)
CROSSES_SQL = (
    f"WITH {sql.PREPARED_CTE} SELECT src, instance_id, {_CROSS_COLUMNS} FROM prepared"
)
