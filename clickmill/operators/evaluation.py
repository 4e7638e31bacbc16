"""Evaluate held-out predictions against click labels to compare runs and choose a blend."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from clickmill.functions.probability import log_loss, logit, sigmoid, valid_probability
from clickmill.operators.blending import (
    MAX_RUNS,
    valid_weight,
    filter_valid_predictions,
)
from clickmill.operators.numbering import add_row_numbers
from clickmill.operators.splits import distinct_labels
from clickmill.sources.local import collect_bounded


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns, lit(0.0))


def join_click_labels(predictions: DataFrame, impressions: DataFrame) -> DataFrame:
    """Join valid predictions to their click labels, deduplicating both sides before the join."""
    return filter_valid_predictions(predictions).join(
        distinct_labels(impressions, "click"), "instance_id"
    )


def compute_fold_losses(predictions: DataFrame, impressions: DataFrame) -> DataFrame:
    """Compute log loss and calibration per run and fold, plus each run's mean fold loss."""
    return (
        join_click_labels(predictions, impressions)
        .groupBy("run_id", "fold")
        .agg(
            count("*").alias("n_rows"),
            avg("click").alias("click_share"),
            avg("prob").alias("mean_prob"),
            log_loss(col("click"), col("prob")).alias("log_loss"),
        )
        .withColumn("run_loss", avg("log_loss").over(Window.partitionBy("run_id")))
    )


def compute_fold_aucs(predictions: DataFrame, impressions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per run and fold, and for each run overall.

    Uses the Mann-Whitney U statistic of the clicked rows, with average ranks for tied probabilities.
    Ranking is range-partitioned, so neither a large run nor a frequent value skews a single task.
    """
    fold_or_overall = explode(array("fold", lit(None)))
    exploded = join_click_labels(predictions, impressions).withColumn(
        "fold", fold_or_overall
    )
    order_by = ["prob", "instance_id"]
    ranked = add_row_numbers(
        exploded, "rank", order_by, ["run_id", "fold"], 1, "decimal(18, 0)"
    )
    tie_groups = ranked.groupBy("run_id", "fold", "prob").agg(
        F.sum("click").alias("clicked"),
        count_if(col("click") == 0).alias("unclicked"),
        (F.min("rank") + F.max("rank")).alias("twice_rank"),
    )
    clicked, unclicked = (
        F.sum(name).cast("decimal(18, 0)") for name in ("clicked", "unclicked")
    )
    twice_u_statistic = F.sum(col("twice_rank") * col("clicked")) - clicked * (
        clicked + 1
    )
    auc = try_divide(
        twice_u_statistic.cast("double"), (2 * clicked * unclicked).cast("double")
    )
    aucs = tie_groups.groupBy("run_id", "fold").agg(
        F.sum("clicked").alias("n_clicked"),
        F.sum("unclicked").alias("n_unclicked"),
        auc.alias("auc"),
    )
    run_auc = F.max(when(col("fold").isNull(), col("auc"))).over(
        Window.partitionBy("run_id")
    )
    return aucs.withColumn("run_auc", run_auc).filter(col("fold").isNotNull())


def compute_calibration(
    predictions: DataFrame, impressions: DataFrame, n_bins: int = 20
) -> DataFrame:
    """Compute each run's mean prediction and observed click rate in equal-width probability bins."""
    bin_index = least(floor(col("prob") * n_bins), lit(n_bins - 1)).cast("int")
    return (
        join_click_labels(predictions, impressions)
        .groupBy("run_id", bin_index.alias("band"))
        .agg(
            count("*").alias("n_rows"),
            avg("prob").alias("mean_prob"),
            avg("click").alias("click_share"),
        )
    )


def align_runs(
    predictions: DataFrame, impressions: DataFrame
) -> tuple[DataFrame, dict[int, Column]]:
    """Return the impressions scored by every run, with `click`, and a map of run ID to column."""
    run_rows = collect_bounded(
        predictions.select("run_id").distinct(), MAX_RUNS, "runs"
    )
    column_names = {
        row.run_id: f"prob_{idx}" for idx, row in enumerate(sorted(run_rows))
    }
    prob = valid_probability(col("prob"))
    # Aggregating the union deduplicates, pivots and joins in a single shuffle.
    unioned = predictions.unionByName(
        impressions.select("instance_id", "click"), allowMissingColumns=True
    )
    aligned = unioned.groupBy("instance_id").agg(
        F.max("click").alias("click"),
        *(
            F.max(when(col("run_id") == run, prob)).alias(name)
            for run, name in column_names.items()
        ),
    )
    complete = aligned.dropna().filter(lit(bool(column_names))).drop("instance_id")
    return complete, {run: col(name) for run, name in column_names.items()}


def compare_blends(
    predictions: DataFrame, impressions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute the log loss of each run and the mean, logit and weighted blends on the same rows."""
    aligned, probs = align_runs(predictions, impressions)
    n_runs = max(len(probs), 1)
    methods = {f"run_{run}": prob for run, prob in probs.items()}
    methods["mean"] = sum_columns(probs.values()) / n_runs
    methods["logit"] = sigmoid(sum_columns(map(logit, probs.values())) / n_runs)
    run_weights = runs.filter(col("run_id").isin(list(probs))).select(
        "run_id", valid_weight(col("weight")).alias("weight")
    )
    if weights := dict(sorted(collect_bounded(run_weights.dropna(), MAX_RUNS, "runs"))):
        max_weight = max(weights.values())
        scaled_weights = {run: weight / max_weight for run, weight in weights.items()}
        weighted_sum = sum_columns(
            probs[run] * scaled_weight for run, scaled_weight in scaled_weights.items()
        )
        methods["weighted"] = weighted_sum / sum(scaled_weights.values())
    exploded_methods = explode(
        create_map(
            *(column for name, prob in methods.items() for column in (lit(name), prob))
        )
    )
    return (
        aligned.select("click", exploded_methods.alias("method", "prob"))
        .groupBy("method")
        .agg(
            count("*").alias("n_rows"),
            log_loss(col("click"), col("prob")).alias("log_loss"),
        )
    )
