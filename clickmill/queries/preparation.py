"""Queries that prepare the impression logs and check data quality before training."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators.prepare import add_time_parts, prepare
from clickmill.operators.profile import period_shapes, profile_columns
from clickmill.queries import sql_parts as sql
from clickmill.queries.inputs import read_combined_log
from clickmill.schema import SCORING_SCHEMA, TEXT_COLUMNS
from clickmill.session import scratch_folder
from clickmill.sources.versions import VersionedTable


def prepare_impressions(
    spark: SparkSession, folder: str, zone: str = "UTC"
) -> DataFrame:
    """Union the training and scoring logs, fill nulls, add derived columns and save the result.

    The table is partitioned by `src` so that each log can be read separately.
    """
    table = VersionedTable(
        spark, scratch_folder(spark, "prepared"), partition_by=["src"]
    )
    table.replace(prepare(read_combined_log(spark, folder), zone))
    return table.read()


PREPARED_IMPRESSIONS_SQL = f"WITH {sql.PREPARED_CTE} SELECT * FROM prepared"


def split_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and click rates per log and period, to help detect bad timestamps."""
    return period_shapes(add_time_parts(read_combined_log(spark, folder)))


SPLIT_SHAPES_SQL = f"""
WITH {sql.PREPARED_CTE}
SELECT src, period, count(*) AS n_rows, count(DISTINCT instance_id) AS n_ids,
       (sum(label) FILTER (src = 0))::BIGINT AS n_clicks,
       (sum(label) FILTER (src = 0))::DOUBLE / count(*) AS click_share,
       min(time) AS first_time, max(time) AS last_time, period BETWEEN 27 AND 34 AS has_history
FROM prepared GROUP BY src, period
"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each log column: null count, distinct count, range and values unseen in training."""
    return profile_columns(read_combined_log(spark, folder), SCORING_SCHEMA.names)


_PROFILED_CELLS = sql.render_union(
    "SELECT '{0}' AS column_name, src, {0}::VARCHAR AS value, {1}::BIGINT AS number FROM stacked",
    [(name, "NULL" if name in TEXT_COLUMNS else name) for name in SCORING_SCHEMA.names],
)
COLUMN_PROFILE_SQL = f"""
WITH stacked AS {sql.COMBINED_ROWS}
SELECT column_name, count(src) - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
       count(DISTINCT value) - count(DISTINCT value) FILTER (src = 0) AS n_unseen,
       min(number) AS min_value, max(number) AS max_value
FROM (SELECT unnest({SCORING_SCHEMA.names}) AS column_name)
LEFT JOIN ({_PROFILED_CELLS}) USING (column_name) GROUP BY column_name
"""
