"""Queries that encode categorical columns and tags as integer codes and sparse vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.functions.clock import appearance_sort_key
from clickmill.operators import encode, tags
from clickmill.operators.keys import value_as_text
from clickmill.operators.merges import extend_dictionary, save_dictionary
from clickmill.presets import CATEGORIES, SORTED_CODE_COLUMNS
from clickmill.queries import sql_parts as sql
from clickmill.queries.inputs import (
    read_prepared_log,
    read_prepared_scoring_log,
    read_prepared_training_log,
    read_combined_log,
)
from clickmill.session import scratch_folder
from clickmill.sources.versions import VersionedTable


def sorted_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dictionaries for 18 categorical columns, with codes in ascending order of value."""
    dictionary_df = encode.sorted_dictionary(
        read_prepared_log(spark, data_dir), SORTED_CODE_COLUMNS
    )
    return _format_dictionary(dictionary_df, "code")


SORTED_DICTIONARY_SQL = f"WITH {sql.PREPARED_CTE} " + sql.render_union(
    """SELECT '{0}' AS column_name, {0}::VARCHAR AS value,
              (row_number() OVER (ORDER BY {0}) - 1)::INT AS code
       FROM prepared GROUP BY {0}""",
    SORTED_CODE_COLUMNS,
)


def first_seen_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode 25 categorical columns in order of first appearance, training log first."""
    log_df = read_prepared_log(spark, data_dir)
    sort_key = appearance_sort_key(col("src"), col("time"), col("instance_id"))
    encoded_df = encode.encode_first_seen(log_df, CATEGORIES, sort_key)
    return encoded_df.select("src", "instance_id", *encode.code_names(CATEGORIES))


FIRST_SEEN_CODES_SQL = f"""
WITH {sql.PREPARED_CTE},
placed AS (SELECT *, rank() OVER (ORDER BY src, time, instance_id) AS place FROM prepared)
SELECT src, instance_id,
       {sql.render_each("(dense_rank() OVER (ORDER BY first_{0}) - 1)::INT AS {0}_code", CATEGORIES)}
FROM (SELECT *, {sql.render_each("min(place) OVER (PARTITION BY {0}) AS first_{0}", CATEGORIES)}
      FROM placed)
"""


def extend_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training dictionaries, then append codes for the scoring log's unseen values."""
    table = _saved_dictionary(spark, data_dir)
    extend_dictionary(
        table, read_prepared_scoring_log(spark, data_dir), SORTED_CODE_COLUMNS
    )
    return _format_dictionary(table.read(), "code", "added")


EXTENDED_DICTIONARY_SQL = f"WITH {sql.PREPARED_CTE} " + sql.render_union(
    """SELECT '{0}' AS column_name, {0}::VARCHAR AS value,
              (row_number() OVER (ORDER BY min(src), {0}) - 1)::INT AS code, min(src) = 1 AS added
       FROM prepared GROUP BY {0}""",
    SORTED_CODE_COLUMNS,
)


def encode_with_saved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the scoring log with saved training dictionaries and count unseen values per row."""
    dictionary_df = _saved_dictionary(spark, data_dir).read()
    encoded_df = encode.encode(
        read_prepared_scoring_log(spark, data_dir), dictionary_df, SORTED_CODE_COLUMNS
    )
    code_columns = encode.code_names(SORTED_CODE_COLUMNS)
    n_unseen = sum(col(column).isNull().cast("int") for column in code_columns)
    return encoded_df.select("instance_id", *code_columns, n_unseen.alias("n_unseen"))


_TRAINING_CODES = sql.render_each(
    """LEFT JOIN (SELECT {0}, (row_number() OVER (ORDER BY {0}) - 1)::INT AS {0}_code
                  FROM prepared WHERE src = 0 GROUP BY {0}) USING ({0})""",
    SORTED_CODE_COLUMNS,
    "\n",
)
SAVED_CODES_SQL = f"""
WITH {sql.PREPARED_CTE}
SELECT instance_id, {sql.render_each("{0}_code", SORTED_CODE_COLUMNS)},
       {sql.render_each("({0}_code IS NULL)::INT", SORTED_CODE_COLUMNS, " + ")} AS n_unseen
FROM prepared {_TRAINING_CODES} WHERE src = 1
"""


def one_hot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode 25 categorical columns as one sparse vector, one index per observed value."""
    vectors_df = encode.one_hot(read_prepared_log(spark, data_dir), CATEGORIES)
    return vectors_df.select("src", "instance_id", "width", "slots")


_OFFSETS = [
    " + ".join(["0", *(f"n_{name}" for name in CATEGORIES[:index])])
    for index in range(len(CATEGORIES) + 1)
]
ONE_HOT_SQL = f"""
WITH {sql.PREPARED_CTE}
SELECT src, instance_id, ({_OFFSETS[-1]})::INT AS width,
       [{sql.render_each("{1} + rank_{0} - 1", zip(CATEGORIES, _OFFSETS))}]::INT[] AS slots
FROM (SELECT *, {sql.render_each("max(rank_{0}) OVER () AS n_{0}", CATEGORIES)}
      FROM (SELECT src, instance_id,
                   {sql.render_each("dense_rank() OVER (ORDER BY {0}) AS rank_{0}", CATEGORIES)}
            FROM prepared))
"""


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags that occur in at least 20 impressions, with their counts and indices."""
    return tags.build_vocabulary(
        tags.tokenize(read_combined_log(spark, data_dir, spread=True))
    )


_EXPLODED_TOKENS = (
    f"(SELECT src, instance_id, unnest({sql.TOKENS}) AS token FROM {sql.COMBINED_ROWS})"
)
TAG_VOCABULARY_SQL = f"""
SELECT token, count(*) AS n_rows, (row_number() OVER (ORDER BY token) - 1)::INT AS slot
FROM {_EXPLODED_TOKENS} GROUP BY token HAVING count(*) >= 20
"""


def tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each impression's tags as a sparse multi-hot vector over the tag vocabulary."""
    log_df = read_combined_log(spark, data_dir, spread=True).select(
        "src", "instance_id", "user_tags"
    )
    return tags.build_multi_hot_vectors(tags.tokenize(log_df))


TAG_VECTORS_SQL = f"""
WITH vocabulary AS ({TAG_VOCABULARY_SQL}),
found AS (
  SELECT src, instance_id, list_sort(list(DISTINCT slot)) AS slots
  FROM {_EXPLODED_TOKENS} JOIN vocabulary USING (token) GROUP BY src, instance_id)
SELECT src, instance_id, (SELECT count(*) FROM vocabulary)::INT AS width,
       coalesce(slots, []) AS slots
FROM {sql.COMBINED_ROWS} LEFT JOIN found USING (src, instance_id)
"""


def _saved_dictionary(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = VersionedTable(spark, scratch_folder(spark, "dictionary"))
    save_dictionary(
        table, read_prepared_training_log(spark, data_dir), SORTED_CODE_COLUMNS
    )
    return table


def _format_dictionary(dictionary_df: DataFrame, *columns: str) -> DataFrame:
    column_name = col("key_name").alias("column_name")
    return dictionary_df.select(column_name, value_as_text().alias("value"), *columns)
