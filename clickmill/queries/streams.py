"""Queries that run the streaming jobs until all files in a data folder are processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.models.settings import FINAL, quick
from clickmill.operators.keys import value_as_text
from clickmill.presets import DENSE_RATE_KEYS
from clickmill.queries import sql_parts as sql
from clickmill.queries.blends import MATCHED_PREDICTIONS_CTE, PLANNED_FOLDS_CTE
from clickmill.queries.click_rates import rate_table_sql
from clickmill.queries.frequencies import COUNTS_PER_VALUE
from clickmill.queries.saved_models import SAVED_MODEL_SCORES_SQL
from clickmill.session import scratch_folder
from clickmill.sources.tables import read_table, stream_table
from clickmill.streaming import ingest, predictions, refresh, serving, totals


def stream_prepare_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, deduplicate and store incoming labelled impressions."""
    impressions = stream_table(spark, folder, "train_impressions")
    job = ingest.prepare_once(impressions, scratch_folder(spark, "prepared-stream"))
    return job.drain().drop("log_date")


DEDUPLICATED_PREPARED_SQL = (
    f"WITH {sql.PREPARED_TRAINING_CTE} SELECT DISTINCT * FROM prepared"
)


def stream_hourly_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate impressions, clicks and CTR per advertiser and hour, including late data."""
    impressions = stream_table(spark, folder, "train_impressions")
    return totals.hourly_click_rates(
        impressions, scratch_folder(spark, "hourly-rates")
    ).drain()


HOURLY_RATES_SQL = """
SELECT coalesce(advert_id, -1) AS advert_id, floor(time / 3600)::BIGINT * 3600 AS hour_start,
       count(*) AS n_rows, sum(click)::BIGINT AS n_clicks, sum(click)::DOUBLE / count(*) AS ctr
FROM train_impressions GROUP BY 1, 2
"""


def stream_ctr_history(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the historical CTR table, updating all later periods when late data arrives."""
    impressions = stream_table(spark, folder, "train_impressions")
    rates = totals.rate_history(
        impressions, scratch_folder(spark, "rate-history")
    ).drain()
    key_value = value_as_text().alias("key_value")
    n_clicks = col("label_sum").alias("n_clicks")
    return rates.select("key_name", key_value, "period", "n_rows", n_clicks, "rate")


TRAINING_RATE_TABLE_SQL = rate_table_sql(
    sql.PREPARED_TRAINING_CTE, DENSE_RATE_KEYS, "n_clicks"
)


def stream_count_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts and frequency buckets for ad, advertiser and four other keys."""
    impressions = stream_table(spark, folder, "train_impressions")
    buckets = totals.frequency_buckets(
        impressions, scratch_folder(spark, "frequencies")
    ).drain()
    return buckets.selectExpr(
        "key_name AS column_name", "number AS value", "n_rows", "bucket"
    )


TRAINING_BUCKETS_SQL = f"""
WITH {sql.PREPARED_TRAINING_CTE}
SELECT *, {sql.frequency_bucket("n_rows", "PARTITION BY column_name")} AS bucket FROM ({COUNTS_PER_VALUE})
"""


def stream_tag_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the vocabulary of tags that appear in at least 20 impressions."""
    impressions = stream_table(spark, folder, "train_impressions", spread=True)
    return totals.growing_vocabulary(
        impressions, scratch_folder(spark, "vocabulary")
    ).drain()


TRAINING_VOCABULARY_SQL = f"""
SELECT token, count(*) AS n_rows, sum(click)::BIGINT AS n_clicks, min(time) AS first_time
FROM (SELECT click, time, unnest({sql.TOKENS}) AS token FROM train_impressions)
GROUP BY token HAVING count(*) >= 20
"""


def stream_rate_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich incoming impressions with historical click rates from the training log."""
    impressions = stream_table(spark, folder, "score_impressions")
    train = read_table(spark, folder, "train_impressions")
    return serving.look_up_rates(
        impressions, train, scratch_folder(spark, "rated")
    ).drain()


SERVED_RATES_SQL = f"""
WITH {sql.PREPARED_CTE}, training AS (SELECT * FROM prepared WHERE src = 0)
SELECT instance_id, period, {sql.weekly_rates("training", DENSE_RATE_KEYS)}
FROM prepared r WHERE src = 1
"""


def stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming impressions by averaging the saved models, and read back the submission."""
    impressions = stream_table(spark, folder, "score_impressions", spread=True)
    nodes = read_table(spark, folder, "tree_nodes")
    return serving.score_arrivals(
        impressions, nodes, scratch_folder(spark, "scores")
    ).drain()


MEAN_MODEL_SCORES_SQL = f"""
SELECT instance_id, avg(prob) AS predicted_score
FROM score_impressions LEFT JOIN ({SAVED_MODEL_SCORES_SQL}) USING (instance_id)
GROUP BY instance_id
"""


def stream_fold_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Write each impression's log-odds blend once all folds of its run have arrived."""
    fold_probs = stream_table(spark, folder, "fold_probs")
    runs = read_table(spark, folder, "model_runs")
    job = predictions.blend_when_complete(
        fold_probs, runs, scratch_folder(spark, "blends")
    )
    return job.drain()


COMPLETE_BLENDS_SQL = f"""
WITH {PLANNED_FOLDS_CTE}
SELECT run_id, instance_id, logit_score AS predicted_score FROM run_scores WHERE complete
"""


def stream_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's daily log loss from separate prediction and label streams."""
    validation_probs = stream_table(spark, folder, "validation_probs")
    impressions = stream_table(spark, folder, "train_impressions")
    job = predictions.daily_log_loss(
        validation_probs, impressions, scratch_folder(spark, "daily-loss")
    )
    return job.drain()


DAILY_LOSS_SQL = f"""
WITH {MATCHED_PREDICTIONS_CTE}
SELECT run_id, log_date, count(*) AS n_rows, sum(click)::BIGINT AS n_clicks, avg(prob) AS mean_prob,
       {sql.log_loss("click", "prob")} AS log_loss
FROM matched GROUP BY run_id, log_date
"""


def stream_model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain on the labelled stream, then score the unlabelled stream with the latest model.

    Each output row has a `predicted_score` and the `model_id` of the model that produced it.
    """
    training_folder = scratch_folder(spark, "retraining")
    labelled = stream_table(spark, folder, "train_impressions")
    refresh.retrain(labelled, training_folder, quick(FINAL)).drain()
    unlabelled = stream_table(spark, folder, "score_impressions")
    job = refresh.score_with_newest(
        unlabelled, training_folder, scratch_folder(spark, "scores")
    )
    return job.drain()
