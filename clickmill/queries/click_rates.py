"""Historical click-through rates (CTR) as features, lookup tables and standalone predictors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.clock import DAY_SECONDS
from clickmill.operators import history
from clickmill.operators.keys import value_as_text
from clickmill.operators.merges import merge_click_totals
from clickmill.operators.prepare import add_log_date, derive_label, prepare
from clickmill.operators.tags import summarise_tag_rates, tokenize
from clickmill.presets import FEATURE_CROSSES, DENSE_RATE_KEYS, LAST_PERIOD, RATE_KEYS
from clickmill.queries import sql_parts as sql
from clickmill.queries.inputs import (
    split_at_midpoint,
    read_prepared_log,
    read_prepared_training_log,
    read_combined_log,
)
from clickmill.session import scratch_folder
from clickmill.sources.tables import read_table
from clickmill.sources.versions import VersionedTable


def keyed_rows_sql(keys: Sequence[str]) -> str:
    """Build the `keyed` CTE, which unpivots `prepared` to one row per input row and key."""
    select_template = """SELECT '{0}' AS key_name, {0}::VARCHAR AS key_value, time, period, label
                FROM prepared"""
    return f"keyed AS ({sql.render_union(select_template, keys)})"


def rate_table_sql(prepared_cte: str, keys: Sequence[str], sum_alias: str) -> str:
    """Build the SQL for each key value's historical totals and CTR in periods 27 to 34."""
    return f"""
WITH {prepared_cte}, {keyed_rows_sql(keys)}
SELECT r.key_name, r.key_value, r.period::INT AS period, count(h.label) AS n_rows,
       coalesce(sum(h.label), 0)::BIGINT AS {sum_alias},
       {sql.rounded_rate("sum(h.label)", "count(h.label)")} AS rate
FROM (SELECT *, unnest(range(27, 35)) AS period
      FROM (SELECT DISTINCT key_name, key_value FROM keyed)) r
LEFT JOIN keyed h
  ON h.key_name = r.key_name AND h.key_value = r.key_value AND h.period < greatest(r.period, 28)
GROUP BY r.key_name, r.key_value, r.period
"""


def historical_ctr_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each impression's CTR over prior periods for every key in `RATE_KEYS`."""
    features_df = history.add_rates(read_prepared_log(spark, data_dir), RATE_KEYS)
    return features_df.select(
        "src", "instance_id", "period", *history.rate_column_names(RATE_KEYS)
    )


HISTORICAL_RATES_SQL = f"""
WITH {sql.PREPARED_CTE}
SELECT src, instance_id, period, {sql.weekly_rates("prepared", RATE_KEYS)} FROM prepared r
"""


def leak_free_ctr_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR features from labelled rows on strictly earlier dates to avoid target leakage."""
    log_df = add_log_date(read_prepared_log(spark, data_dir))
    features_df = history.add_rates(log_df, RATE_KEYS, history.PRIOR_DATES_WINDOW)
    return features_df.select(
        "src", "instance_id", "log_date", *history.rate_column_names(RATE_KEYS)
    )


_PRIOR_DATE_RATES = ", ".join(
    f"{sql.history_rate('dated', [key], 'h.src = 0 AND h.log_date < r.log_date')} AS {key}_rate"
    for key in RATE_KEYS
)
LEAK_FREE_RATES_SQL = f"""
WITH {sql.PREPARED_CTE}, dated AS (SELECT *, {sql.LOG_DATE} AS log_date FROM prepared)
SELECT src, instance_id, log_date, {_PRIOR_DATE_RATES} FROM dated r
"""


def cross_ctr_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each impression's historical CTR for seven media, ad and campaign feature crosses."""
    features_df = history.add_rates(read_prepared_log(spark, data_dir), FEATURE_CROSSES)
    return features_df.select(
        "src", "instance_id", "period", *history.rate_column_names(FEATURE_CROSSES)
    )


CROSSED_RATES_SQL = f"""
WITH {sql.PREPARED_CTE}
SELECT src, instance_id, period, {sql.weekly_rates("prepared", FEATURE_CROSSES)} FROM prepared r
"""


def ctr_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of historical impressions, clicks and CTR per key value and period."""
    rates_df = history.build_rate_table(
        history.aggregate_click_totals(read_prepared_log(spark, data_dir), RATE_KEYS)
    )
    key_value = value_as_text().alias("key_value")
    return rates_df.select(
        "key_name", key_value, "period", "n_rows", "label_sum", "rate"
    )


RATE_TABLE_SQL = rate_table_sql(sql.PREPARED_CTE, RATE_KEYS, "label_sum")


def clicks_before(
    spark: SparkSession, data_dir: str, period: int = LAST_PERIOD
) -> DataFrame:
    """Return training impressions, clicks and CTR per key value before the scoring `period`."""
    totals_df = history.aggregate_click_totals(
        read_prepared_training_log(spark, data_dir), RATE_KEYS
    )
    prior_totals_df = history.totals_before(totals_df, period).withColumnRenamed(
        "label_sum", "n_clicks"
    )
    key_value = value_as_text().alias("key_value")
    return prior_totals_df.select("key_name", key_value, "n_rows", "n_clicks", "rate")


CLICKS_BEFORE_SQL = f"""
WITH {sql.PREPARED_TRAINING_CTE}, {keyed_rows_sql(RATE_KEYS)}
SELECT *, {sql.rounded_rate("n_clicks", "n_rows")} AS rate
FROM (SELECT key_name, key_value, count(*) FILTER (period < 34) AS n_rows,
             count(*) FILTER (period < 34 AND label = 1) AS n_clicks
      FROM keyed GROUP BY key_name, key_value)
"""


def ctr_key_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of each key's CTR as a predictor, to expose weak keys and leakage."""
    return history.compute_rate_log_loss(
        read_prepared_training_log(spark, data_dir), DENSE_RATE_KEYS
    )


KEY_LOG_LOSS_SQL = f"""
WITH {sql.PREPARED_TRAINING_CTE}, {keyed_rows_sql(DENSE_RATE_KEYS)},
rates AS ({rate_table_sql(sql.PREPARED_TRAINING_CTE, DENSE_RATE_KEYS, "n_clicks")})
SELECT key_name, period, count(*) AS n_rows, count(*) FILTER (rates.n_rows = 0) AS n_cold,
       avg(rate) AS mean_rate, {sql.log_loss("label", "rate")} AS log_loss
FROM keyed JOIN rates USING (key_name, key_value, period) GROUP BY key_name, period
"""


def click_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily and running totals per key value in two batches; earlier dates arrive late."""
    table = VersionedTable(spark, scratch_folder(spark, "click-totals"))
    train_df = read_table(spark, data_dir, "train_impressions")
    for batch_df in split_at_midpoint(train_df, "time", unit=DAY_SECONDS):
        merge_click_totals(
            table, add_log_date(prepare(derive_label(batch_df))), DENSE_RATE_KEYS
        )
    total_columns = ["n_rows", "n_clicks", "rows_before", "clicks_before"]
    return table.read().select(
        "key_name", value_as_text().alias("key_value"), "log_date", *total_columns
    )


CLICK_TOTALS_SQL = f"""
WITH {sql.PREPARED_TRAINING_CTE}, {keyed_rows_sql(DENSE_RATE_KEYS)},
daily AS (
  SELECT key_name, key_value, {sql.LOG_DATE} AS log_date, count(*) AS n_rows,
         sum(label)::BIGINT AS n_clicks
  FROM keyed GROUP BY ALL)
SELECT r.*, coalesce(sum(h.n_rows), 0)::BIGINT AS rows_before,
       coalesce(sum(h.n_clicks), 0)::BIGINT AS clicks_before
FROM daily r LEFT JOIN daily h
  ON h.key_name = r.key_name AND h.key_value = r.key_value AND h.log_date < r.log_date
GROUP BY ALL
"""


def tag_ctr_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the CTRs of each impression's tags over prior dates."""
    log_df = add_log_date(read_combined_log(spark, data_dir, spread=True))
    tokenized_df = tokenize(
        log_df.select("src", "instance_id", "log_date", "label", "user_tags")
    )
    features_df = summarise_tag_rates(tokenized_df)
    return features_df.select("src", "instance_id", "n_tags", "mean_rate", "max_rate")


TAG_RATES_SQL = f"""
WITH held AS (
  SELECT src, instance_id, label, {sql.LOG_DATE} AS log_date, unnest({sql.TOKENS}) AS token
  FROM {sql.COMBINED_ROWS}),
kept AS (SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY token) >= 20),
rated AS (
  SELECT DISTINCT src, instance_id, token,
         (SELECT avg(h.label) FROM kept h
          WHERE h.token = r.token AND h.src = 0 AND h.log_date < r.log_date) AS rate
  FROM kept r),
summaries AS (
  SELECT src, instance_id, count(rate) AS n_tags, avg(rate) AS mean_rate, max(rate) AS max_rate
  FROM rated GROUP BY src, instance_id)
SELECT src, instance_id, coalesce(n_tags, 0)::INT AS n_tags, coalesce(mean_rate, 0) AS mean_rate,
       coalesce(max_rate, 0) AS max_rate
FROM {sql.COMBINED_ROWS} LEFT JOIN summaries USING (src, instance_id)
"""
