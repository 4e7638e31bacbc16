"""Statistics updated incrementally from a stream of labelled impressions.

Each is a streaming aggregation with map-side partial sums and one state row per key.
Values that depend on other keys, such as buckets and cumulative sums, are computed at
read time, so a late impression only updates the stored row for its own key.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clickmill.functions.clock import hour_start
from clickmill.operators.counts import with_frequency_bucket
from clickmill.operators.history import aggregate_click_totals, build_rate_table
from clickmill.operators.keys import KEY_COLUMNS, aggregate_keys
from clickmill.operators.prepare import derive_label, fill_missing, prepare
from clickmill.operators.tags import find_frequent_tokens, tokenize
from clickmill.presets import COUNT_KEYS, DENSE_RATE_KEYS, MIN_TAG_ROWS
from clickmill.streaming.jobs import StreamJob, build_upsert_job


def hourly_click_rates(impressions: DataFrame, output_dir: str) -> StreamJob:
    """Maintain hourly impressions, clicks and click-through rate per advertiser."""
    hourly_stats = (
        fill_missing(impressions, ["advert_id"])
        .groupBy("advert_id", hour_start(col("time")).alias("hour_start"))
        .agg(count("*").alias("n_rows"), F.sum("click").alias("n_clicks"))
        .withColumn("ctr", col("n_clicks") / col("n_rows"))
    )
    return build_upsert_job(hourly_stats, output_dir, ["advert_id", "hour_start"])


def rate_history(
    impressions: DataFrame, output_dir: str, keys: Sequence[str] = DENSE_RATE_KEYS
) -> StreamJob:
    """Maintain the historical click rate for each key value and period."""
    totals = aggregate_click_totals(prepare(derive_label(impressions)), keys)
    job = build_upsert_job(totals, output_dir, [*KEY_COLUMNS, "period"])
    return replace(job, result=lambda: build_rate_table(job.result()))


def frequency_buckets(
    impressions: DataFrame, output_dir: str, keys: Sequence[str] = COUNT_KEYS
) -> StreamJob:
    """Maintain the row count and frequency bucket (0 to 100) for each key value."""
    job = build_upsert_job(
        aggregate_keys(fill_missing(impressions, keys), keys), output_dir, KEY_COLUMNS
    )
    return replace(job, result=lambda: with_frequency_bucket(job.result()))


def growing_vocabulary(
    impressions: DataFrame, output_dir: str, min_rows: int = MIN_TAG_ROWS
) -> StreamJob:
    """Upsert tags with at least `min_rows` impressions. Rarer tags are only tracked in state."""
    frequent_tokens = find_frequent_tokens(
        tokenize(impressions),
        min_rows,
        n_clicks=F.sum("click"),
        first_time=F.min("time"),
    )
    return build_upsert_job(frequent_tokens, output_dir, ["token"])
