"""Align and blend the predictions of fold models. Rows are matched by ID, never by position."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from clickmill.functions.probability import mean_blend, valid_probability
from clickmill.operators.lookup import build_lookup, join_lookups
from clickmill.sources.local import collect_bounded

# Limit on runs collected to the driver, for results that need a row or column per run.
MAX_RUNS = 10_000


def valid_weight(weight: Column) -> Column:
    """Return the run weight if it is positive and finite, otherwise null."""
    return when((weight > 0) & (weight < float("inf")), weight)


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows whose `prob` is a valid probability and drop duplicates."""
    return predictions.filter(valid_probability(col("prob")).isNotNull()).distinct()


def filter_planned_folds(fold_probs: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep rows with a known run and a planned fold, adding the run's `n_folds` and `weight`.

    `fold_probs` may be a streaming DataFrame.
    """
    # A run's row count is proportional to its number of folds.
    run_configs = runs.select(
        "run_id", "n_folds", "weight", greatest("n_folds", lit(1)).alias("n")
    )
    joined = join_lookups(fold_probs, build_lookup(run_configs, ["run_id"], demand="n"))
    return joined.filter((col("fold") >= 0) & (col("fold") < col("n_folds")))


def collect_fold_predictions(fold_probs: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate the predictions of planned folds into one row per known run and impression.

    `folds` holds (fold, prob) sorted by fold, without duplicates or invalid values, so it is never
    longer than the run's `n_folds`. `n_present` is its length; `complete` means no fold is missing.
    """
    valid_prediction = when(
        valid_probability(col("prob")).isNotNull(), struct("fold", "prob")
    )
    return (
        filter_planned_folds(fold_probs, runs)
        .groupBy("instance_id", "run_id")
        .agg(
            sort_array(collect_set(valid_prediction)).alias("folds"),
            F.max("n_folds").alias("n_folds"),
            F.max("weight").alias("weight"),
        )
        .withColumn("n_present", size("folds"))
        .withColumn("complete", col("n_present") == col("n_folds"))
    )


def pivot_folds(collected_folds: DataFrame, n_columns: int = 10) -> DataFrame:
    """Pivot collected fold predictions into the columns `prob_0`, `prob_1` and so on."""
    by_fold = collected_folds.withColumn("by_fold", map_from_entries("folds"))
    columns = [
        try_element_at("by_fold", lit(fold)).alias(f"prob_{fold}")
        for fold in range(n_columns)
    ]
    return by_fold.select("run_id", "instance_id", *columns, "n_present", "complete")


def blend_folds(
    impressions: DataFrame,
    fold_probs: DataFrame,
    runs: DataFrame,
    blend: Callable[[Column], Column],
) -> DataFrame:
    """Return `predicted_score` per run and impression, or a null score if any fold is missing."""
    run_ids = [
        row.run_id for row in collect_bounded(runs.select("run_id"), MAX_RUNS, "runs")
    ]
    exploded_run_id = explode(lit(run_ids).cast("array<bigint>")).alias("run_id")
    scores = collect_fold_predictions(fold_probs, runs).select(
        "instance_id",
        "run_id",
        "n_present",
        when(col("complete"), blend(col("folds.prob"))).alias("predicted_score"),
    )
    return (
        impressions.select("instance_id", exploded_run_id)
        .join(scores, ["instance_id", "run_id"], "left")
        .fillna(0, ["n_present"])
        .select("run_id", "instance_id", "n_present", "predicted_score")
    )


def blend_runs(
    impressions: DataFrame, fold_probs: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each impression's weighted mean score over runs with a valid weight and all folds."""
    # Scale weights by the impression's maximum weight so that their sum cannot overflow.
    scaled_weights = transform("runs.weight", lambda weight: weight / col("largest"))
    weighted_scores = zip_with(scaled_weights, "runs.score", operator.mul)
    score_sum, weight_sum = (
        aggregate(x, lit(0.0), operator.add) for x in (weighted_scores, scaled_weights)
    )
    blended = (
        collect_fold_predictions(
            fold_probs, runs.filter(valid_weight(col("weight")).isNotNull())
        )
        .filter("complete")
        .select("instance_id", "weight", mean_blend(col("folds.prob")).alias("score"))
        .groupBy("instance_id")
        .agg(
            sort_array(collect_list(struct("weight", "score"))).alias("runs"),
            F.max("weight").alias("largest"),
        )
        .select(
            "instance_id",
            size("runs").alias("n_runs"),
            (score_sum / weight_sum).alias("predicted_score"),
        )
    )
    scored = impressions.select("instance_id").join(blended, "instance_id", "left")
    return scored.fillna(0, ["n_runs"])


def summarise_scores(collected_folds: DataFrame) -> DataFrame:
    """Return score count, mean and range per run and fold, and for the mean blend where complete."""
    blended = struct(
        lit(None).cast("int").alias("fold"),
        when(col("complete"), mean_blend(col("folds.prob"))).alias("prob"),
    )
    fold_name = concat(lit("prob_"), col("fold").cast("string"))
    return (
        collected_folds.select("run_id", inline(concat("folds", array(blended))))
        .filter(col("prob").isNotNull())
        .groupBy("run_id", "fold")
        .agg(
            count("*").alias("n_values"),
            avg("prob").alias("mean_score"),
            F.min("prob").alias("min_score"),
            F.max("prob").alias("max_score"),
        )
        .withColumn("fold", coalesce(fold_name, lit("predicted_score")))
        .withColumnRenamed("fold", "score_name")
    )
