"""Queries for the dense and sparse feature matrices, the feature store and chi-square selection."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, size, zeroifnull

from clickmill.operators.counts import pair_count_keys, single_count_keys
from clickmill.operators.dense import DENSE_FEATURES, dense_matrix
from clickmill.operators.prepare import split_by_source
from clickmill.operators.selection import class_sizes, keep_slots, rank_by_chi2
from clickmill.operators.sparse import (
    INDICATOR_COLUMNS,
    build_catalog,
    build_matrix,
    with_cells,
)
from clickmill.presets import (
    COUNT_KEYS,
    DENSE_FILL_COLUMNS,
    DENSE_RATE_KEYS,
    MIN_TAG_ROWS,
    NUMERIC_FEATURES,
    RATE_KEYS,
    SORTED_CODE_COLUMNS,
)
from clickmill.queries import sql_parts as sql
from clickmill.queries.inputs import read_prepared_log, read_combined_log
from clickmill.schema import FLAG_COLUMNS, SCORING, TEXT_COLUMNS, TRAINING
from clickmill.session import scratch_folder
from clickmill.sources.feature_store import FeatureStore

# Four consecutive requests to the same feature store, as (min_tag_rows, refresh) pairs.
STORE_REQUESTS = ((MIN_TAG_ROWS, False), (MIN_TAG_ROWS, False), (10, True), (10, False))


def dense_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 40 dense features: category codes, numeric columns, time parts and nine CTRs."""
    return dense_matrix(read_combined_log(spark, folder))


_DENSE_CODES = sql.render_each(
    """CASE WHEN {0} IS NOT NULL THEN dense_rank() OVER (ORDER BY {0} NULLS LAST) - 1 END::INT
       AS {0}_code""",
    SORTED_CODE_COLUMNS,
)
DENSE_MATRIX_SQL = f"""
WITH filled AS (
  SELECT * REPLACE ({sql.render_each("coalesce({0}, '-1') AS {0}", DENSE_FILL_COLUMNS)},
                    {sql.render_each("{0}::INT AS {0}", FLAG_COLUMNS)}), {sql.TIME_PARTS}
  FROM {sql.COMBINED_ROWS})
SELECT src, instance_id, label, {", ".join(DENSE_FEATURES)}
FROM (SELECT *, {_DENSE_CODES}, {sql.weekly_rates("filled", DENSE_RATE_KEYS)} FROM filled r)
"""


def _category_value_sql(column: str) -> tuple[str, str]:
    """Return (numeric, text) SQL expressions for a categorical column; one of them is NULL."""
    if column in (*TEXT_COLUMNS, "advert_industry_inner_1"):
        return "NULL", column
    return (
        f"round(coalesce({column}, 0) * 100000)" if column.endswith("_rate") else column
    ), "NULL"


_NUMERIC_CELLS = sql.render_union(
    """SELECT row_no, src, label, {0} AS place, '{1}' AS name, 'numeric' AS kind,
              NULL::BIGINT AS number, NULL::VARCHAR AS text, coalesce({1}, 0)::DOUBLE AS cell
       FROM numbered""",
    enumerate(NUMERIC_FEATURES),
)
_CATEGORY_CELLS = sql.render_union(
    "SELECT row_no, src, label, {0}, '{1}', 'category', {2}::BIGINT, {3}, 1 FROM numbered",
    [
        (index, name, *_category_value_sql(name))
        for index, name in enumerate(INDICATOR_COLUMNS, start=6)
    ],
)
_CATALOG_CTE = f"""{sql.PREPARED_CTE},
rated AS (SELECT *, {sql.weekly_rates("prepared", RATE_KEYS)} FROM prepared r),
{sql.bucketed_cte("rated", single_count_keys(COUNT_KEYS) | pair_count_keys(COUNT_KEYS))},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM bucketed),
held AS (
  SELECT *, count(*) OVER (PARTITION BY token) AS token_rows
  FROM (SELECT row_no, src, label, unnest({sql.TOKENS}) AS token FROM numbered)),
cells AS MATERIALIZED (
  SELECT *, concat_ws('=', name, number, text) AS feature
  FROM ({_NUMERIC_CELLS} UNION ALL {_CATEGORY_CELLS}
        UNION ALL SELECT row_no, src, label, 99, 'user_tags', 'tag', NULL, token, 1
                  FROM held WHERE token_rows >= 20)),
catalog AS (
  SELECT (row_number() OVER (ORDER BY place, number, text) - 1)::INT AS slot, feature, kind,
         count(*) FILTER (cell <> 0) AS n_rows
  FROM cells GROUP BY place, number, text, feature, kind)"""


def feature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog that maps each slot of the sparse matrix to its feature name."""
    catalog = build_catalog(read_prepared_log(spark, folder, spread=True))
    return catalog.select("slot", "feature", "kind", "n_rows")


FEATURE_CATALOG_SQL = f"WITH {_CATALOG_CTE} SELECT * FROM catalog"


def feature_store_build(spark: SparkSession, folder: str) -> DataFrame:
    """Save the sparse matrix of numeric, one-hot and tag features, and read it back."""
    store = FeatureStore(spark, scratch_folder(spark, "features"))
    features = store.save(*build_matrix(read_prepared_log(spark, folder, spread=True)))
    leading_columns = features.matrix.drop("slots").columns
    return features.matrix.select(
        *leading_columns, lit(features.width).alias("width"), "slots"
    )


SPARSE_MATRIX_SQL = f"""
WITH {_CATALOG_CTE}
SELECT src, instance_id, label, creative_width, creative_height, hour, area, period,
       coalesce(area_rate, 0) AS area_rate, (SELECT count(*) FROM catalog)::INT AS width, slots
FROM numbered
JOIN (SELECT row_no, list_sort(list(slot)) AS slots FROM cells JOIN catalog USING (feature)
      WHERE slot >= 6 GROUP BY row_no) USING (row_no)
"""


def feature_store_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each feature store request builds or loads the matrix, and the matrix size.

    The requests are an initial build, a repeat, a forced refresh and another repeat.
    """
    store = FeatureStore(spark, scratch_folder(spark, "features"))
    prepared = read_prepared_log(spark, folder, spread=True)
    summaries = []
    for request_no, (min_tag_rows, refresh) in enumerate(STORE_REQUESTS, start=1):
        features = store.load_or_build(
            partial(build_matrix, prepared, min_tag_rows), refresh
        )
        for src, matrix in zip((TRAINING, SCORING), split_by_source(features.matrix)):
            summaries.append(
                matrix.select(
                    lit(request_no).alias("request_no"),
                    lit(src).alias("src"),
                    lit("built" if features.just_built else "loaded").alias("action"),
                    count("*").alias("n_rows"),
                    lit(features.width).alias("width"),
                    zeroifnull(F.sum(size("slots"))).alias("n_ones"),
                )
            )
    return reduce(DataFrame.unionByName, summaries)


STORE_REQUESTS_SQL = f"""
WITH {_CATALOG_CTE}
SELECT request_no, src, action,
       (SELECT count(*) FROM numbered n WHERE n.src = r.src) AS n_rows,
       ((SELECT count(*) FROM catalog WHERE kind <> 'tag')
        + (SELECT count(DISTINCT token) FROM held WHERE token_rows >= threshold))::INT AS width,
       (SELECT 56 * count(*) FROM numbered n WHERE n.src = r.src)
        + (SELECT count(*) FROM held h WHERE h.src = r.src AND token_rows >= threshold) AS n_ones
FROM (SELECT *, unnest([0, 1]) AS src
      FROM (VALUES (1, 'built', 20), (2, 'loaded', 20), (3, 'built', 10), (4, 'loaded', 10))
           AS requests(request_no, action, threshold)) r
"""


def chi2_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the sparse features by chi-square score and flag the top half as selected."""
    catalog = build_catalog(read_prepared_log(spark, folder, spread=True))
    return rank_by_chi2(catalog, class_sizes(read_combined_log(spark, folder))).select(
        "slot", "feature", "sum_clicked", "sum_unclicked", "score", "rank", "selected"
    )


_CHI2_SCORES_CTE = f"""{_CATALOG_CTE},
sums AS (
  SELECT slot, feature, coalesce(fsum(greatest(cell, 0)) FILTER (label = 1), 0) AS sum_clicked,
         coalesce(fsum(greatest(cell, 0)) FILTER (label = 0), 0) AS sum_unclicked
  FROM cells JOIN catalog USING (feature) GROUP BY slot, feature),
expectations AS (
  SELECT *, (sum_clicked + sum_unclicked) * (SELECT avg(click) FROM train_impressions) AS clicked,
         (sum_clicked + sum_unclicked) * (SELECT avg(1 - click) FROM train_impressions) AS unclicked
  FROM sums),
scores AS (
  SELECT *, (row_number() OVER (ORDER BY round(score, 6) DESC NULLS LAST, slot))::INT AS rank,
         rank <= count(*) OVER () // 2 AS selected
  FROM (SELECT slot, feature, sum_clicked, sum_unclicked,
               (sum_clicked - clicked) ** 2 / nullif(clicked, 0)
               + (sum_unclicked - unclicked) ** 2 / nullif(unclicked, 0) AS score
        FROM expectations))"""
CHI2_SCORES_SQL = f"WITH {_CHI2_SCORES_CTE} SELECT * FROM scores"


def chi2_selected_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce the training and scoring matrices to the top half of features by chi-square score."""
    matrix, catalog = build_matrix(read_prepared_log(spark, folder, spread=True))
    scores = rank_by_chi2(catalog, class_sizes(read_combined_log(spark, folder)))
    return keep_slots(with_cells(matrix, ones=False), scores.filter("selected"))


SELECTED_MATRIX_SQL = f"""
WITH {_CHI2_SCORES_CTE},
kept AS (
  SELECT feature, (row_number() OVER (ORDER BY slot) - 1)::INT AS slot FROM scores WHERE selected),
kept_cells AS (
  SELECT row_no, list(slot ORDER BY slot) AS slots, list(cell ORDER BY slot) AS cell_list
  FROM cells JOIN kept USING (feature) WHERE cell <> 0 GROUP BY row_no)
SELECT src, instance_id, label, (SELECT count(*) FROM kept)::INT AS width,
       coalesce(slots, []) AS slots, coalesce(cell_list, []) AS cells
FROM numbered LEFT JOIN kept_cells USING (row_no)
"""
