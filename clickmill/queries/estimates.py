"""Approximate queries backed by compact sketches with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import sketches
from clickmill.operators.prepare import add_log_date
from clickmill.presets import NESTED_PAIRS, SKETCHED_PAIRS, SORTED_CODE_COLUMNS
from clickmill.queries.inputs import (
    read_prepared_log,
    read_prepared_scoring_log,
    read_prepared_training_log,
    read_combined_log,
)
from clickmill.session import checkpoint
from clickmill.sources.tables import read_table


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative cardinality per categorical column to forecast matrix width."""
    log_df = add_log_date(read_prepared_log(spark, data_dir))
    return sketches.estimate_daily_cardinality(log_df, SORTED_CODE_COLUMNS)


def approx_nunique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts, such as ad slots per ad, without shuffling every distinct pair."""
    return sketches.estimate_distinct_counts(
        read_prepared_log(spark, data_dir, spread=True), NESTED_PAIRS
    )


def approx_pair_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate training co-occurrences of each scoring row's ad with its slot, app and device model."""
    sketch_df = sketches.build_count_min_sketch(
        read_prepared_training_log(spark, data_dir), SKETCHED_PAIRS
    )
    scoring_df = read_prepared_scoring_log(spark, data_dir)
    estimates_df = sketches.add_pair_estimates(
        scoring_df, checkpoint(sketch_df), SKETCHED_PAIRS
    )
    return estimates_df.select(
        "instance_id", *(f"n_{a}_{b}" for a, b in SKETCHED_PAIRS)
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that occur in at least 1% of impressions, without a counter for every rare tag."""
    return sketches.estimate_frequent_tags(
        read_combined_log(spark, data_dir, spread=True)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven prediction quantiles per fold to compare distributions before blending."""
    return sketches.estimate_score_quantiles(read_table(spark, data_dir, "fold_probs"))
