"""Streaming jobs that blend and monitor predictions.

Both jobs collect an impression's predictions in one streaming aggregation, which deduplicates them
before the shuffle. Each is stored as a `part` with its batch timestamp, so the state alone
identifies what the current batch completed, without rereading earlier output.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_set,
    current_timestamp,
    inline,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
)

from clickmill.functions.probability import (
    logit_blend,
    outcome_probability,
    valid_probability,
)
from clickmill.operators.blending import filter_planned_folds
from clickmill.operators.prepare import add_log_date
from clickmill.sources.versions import VersionedTable
from clickmill.streaming.jobs import StreamJob, build_foreach_batch_job

_SUM_COLUMNS = ("n_rows", "n_clicks", "prob_sum", "loss_sum")


def blend_when_complete(
    fold_probs: DataFrame, runs: DataFrame, output_dir: str
) -> StreamJob:
    """Append an impression's log-odds blend in the batch where its run's last fold arrives."""
    table = VersionedTable(
        fold_probs.sparkSession, f"{output_dir}/table", partition_by=["run_id"]
    )
    collected_folds = (
        filter_planned_folds(_filter_valid_predictions(fold_probs), runs)
        .groupBy("instance_id", "run_id")
        .agg(
            _collect_part_arrivals(struct("fold", "prob")),
            F.max("n_folds").alias("n_folds"),
        )
    )
    folds = _sorted_distinct_parts()
    n_folds = col("n_folds")
    is_newly_complete = (size(folds) == n_folds) & (
        size(_previous_distinct_parts()) < n_folds
    )
    blends = collected_folds.filter(is_newly_complete).select(
        "run_id", "instance_id", logit_blend(folds["prob"]).alias("predicted_score")
    )
    return build_foreach_batch_job(blends, output_dir, table.append, table, "update")


def daily_log_loss(
    predictions: DataFrame, impressions: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain daily log loss per run. Either stream may lag the other by any amount of time."""
    totals_table = VersionedTable(predictions.sparkSession, f"{output_dir}/table")

    def update_daily_totals(batch: DataFrame, batch_id: int) -> None:
        sums = batch.select(
            "run_id",
            "log_date",
            lit(1).alias("n_rows"),
            col("click").alias("n_clicks"),
            col("prob").alias("prob_sum"),
            (-log(outcome_probability(col("click"), col("prob")))).alias("loss_sum"),
        )
        if totals_table.exists():
            sums = sums.unionByName(totals_table.read())
        daily_totals = sums.groupBy("run_id", "log_date").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        totals_table.replace(daily_totals, batch_id)

    def read_daily_metrics() -> DataFrame:
        return totals_table.read().select(
            "run_id",
            "log_date",
            "n_rows",
            "n_clicks",
            (col("prob_sum") / col("n_rows")).alias("mean_prob"),
            (col("loss_sum") / col("n_rows")).alias("log_loss"),
        )

    job = build_foreach_batch_job(
        _join_new_matches(predictions, impressions),
        output_dir,
        update_daily_totals,
        totals_table,
        "update",
    )
    return replace(job, result=read_daily_metrics)


def _join_new_matches(predictions: DataFrame, impressions: DataFrame) -> DataFrame:
    """Join predictions to labels, emitting each pair in the batch where the later side arrives."""
    valid_predictions = _filter_valid_predictions(predictions).select(
        "instance_id", "batch", struct("run_id", "prob").alias("prediction")
    )
    labels = add_log_date(impressions).select(
        "instance_id", "log_date", "click", current_timestamp().alias("labelled_in")
    )
    is_new_label = col("labelled_in") == current_timestamp()
    new_matches = when(is_new_label, _sorted_distinct_parts()).otherwise(
        array_except(_sorted_distinct_parts(), _previous_distinct_parts())
    )
    return (
        valid_predictions.unionByName(labels, allowMissingColumns=True)
        .groupBy("instance_id")
        .agg(
            F.max("log_date").alias("log_date"),
            F.max("click").alias("click"),
            F.min("labelled_in").alias("labelled_in"),
            _collect_part_arrivals(col("prediction")),
        )
        .filter(col("click").isNotNull())
        .select("log_date", "click", inline(new_matches))
    )


def _filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep predictions with a valid probability and add the batch timestamp as `batch`."""
    valid_df = predictions.filter(valid_probability(col("prob")).isNotNull())
    return valid_df.withColumn("batch", current_timestamp())


def _collect_part_arrivals(part: Column) -> Column:
    """Collect distinct (part, batch timestamp) pairs. The timestamp is stable across replays."""
    arrival = struct(part.alias("part"), "batch")
    return collect_set(when(part.isNotNull(), arrival)).alias("arrivals")


def _sorted_distinct_parts() -> Column:
    return sort_array(array_distinct("arrivals.part"))


def _previous_distinct_parts() -> Column:
    previous_arrivals = F.filter(
        "arrivals", lambda arrival: arrival["batch"] != current_timestamp()
    )
    return array_distinct(previous_arrivals["part"])
