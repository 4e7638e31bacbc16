"""Tests that pre-aggregating related columns gives the same totals as per-key aggregation."""

from collections import Counter

from pyspark.sql import functions as F

from clickmill.operators.keys import aggregate_keys, total_keys
from tests.helpers import get_physical_plan

KEYS = ("adid", "advert_id", "orderid", "area", "city", "province")


def test_preaggregation_preserves_totals_with_uncorrelated_values_and_nulls(spark):
    key_exprs = (f"nullif(pmod(hash(id, '{key}'), 4), 0) AS {key}" for key in KEYS)
    df = spark.range(500).selectExpr("id", "nullif(id % 3, 0) AS period", *key_exprs)
    actual_df, expected_df = (
        aggregate(df, KEYS, ["period"], ids=F.sum("id"))
        for aggregate in (total_keys, aggregate_keys)
    )
    assert "partial_count" in get_physical_plan(actual_df).partition("Generate")[2]
    assert actual_df.dtypes == expected_df.dtypes
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())
