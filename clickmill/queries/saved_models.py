"""Queries over `tree_nodes`, the table of saved gradient-boosted tree models."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.models import saved
from clickmill.models.named_features import NUMBERS, named_matrix
from clickmill.plans.final_job import TOP_FEATURES
from clickmill.queries import sql_parts as sql
from clickmill.queries.inputs import (
    read_prepared_log,
    read_prepared_scoring_log,
    read_prepared_training_log,
)
from clickmill.schema import SCORING_SCHEMA
from clickmill.session import scratch_folder
from clickmill.sources.rankings import (
    MODEL_RANKING_COLUMNS,
    read_ranking,
    write_ranking,
)
from clickmill.sources.tables import read_table

_NUMERIC_CELLS = sql.render_union(
    "SELECT row_no, '{0}' AS feature, {0} AS cell FROM numbered", NUMBERS
)
_INDICATOR_CELLS = sql.render_union(
    "SELECT row_no, '{0}=' || {0}, 1 FROM numbered",
    [name for name in SCORING_SCHEMA.names if name != "user_tags"],
)
_NAMED_CELLS_CTE = f"""
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM prepared),
named_cells AS MATERIALIZED (
  {_NUMERIC_CELLS} UNION ALL {_INDICATOR_CELLS}
  UNION ALL SELECT row_no, 'user_tags=' || unnest({sql.TOKENS}), 1 FROM numbered),
splits AS (SELECT * FROM tree_nodes WHERE feature IS NOT NULL AND threshold IS NOT NULL)"""

_TREE_VALUES_CTE = f"""{_NAMED_CELLS_CTE},
walk AS (
  SELECT row_no, tree.model_id, tree.tree_no, 1::HUGEINT AS node_no
  FROM (SELECT row_no, unnest((SELECT list(DISTINCT struct_pack(model_id, tree_no))
                               FROM tree_nodes)) AS tree
        FROM numbered)
  UNION ALL
  SELECT row_no, model_id, tree_no, 2 * node_no + (coalesce(cell, 0) > threshold)::INT
  FROM walk JOIN splits USING (model_id, tree_no, node_no)
  LEFT JOIN named_cells USING (row_no, feature)),
tree_values AS (
  SELECT row_no, model_id, tree_no, coalesce(leaf_value, 0) AS value
  FROM (SELECT row_no, model_id, tree_no, max(node_no) AS node_no FROM walk GROUP BY ALL)
  LEFT JOIN tree_nodes USING (model_id, tree_no, node_no))"""


def score_with_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the click probability of each impression in the scoring log with each saved model."""
    impressions = read_prepared_scoring_log(spark, folder, spread=True)
    return saved.score(impressions, read_table(spark, folder, "tree_nodes"))


SAVED_MODEL_SCORES_SQL = f"""
WITH RECURSIVE {sql.PREPARED_SCORING_CTE}, {_TREE_VALUES_CTE}
SELECT model_id, instance_id, 1 / (1 + exp(-sum(value))) AS prob
FROM tree_values JOIN numbered USING (row_no) GROUP BY model_id, instance_id
"""


def saved_model_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved model's loss per round on the training log and flag its best round."""
    labelled = read_prepared_training_log(spark, folder, spread=True)
    return saved.replay(labelled, read_table(spark, folder, "tree_nodes"))


SAVED_MODEL_CURVES_SQL = f"""
WITH RECURSIVE {sql.PREPARED_TRAINING_CTE}, {_TREE_VALUES_CTE},
staged AS (
  SELECT model_id, label, (row_number() OVER so_far)::INT AS round_no,
         1 / (1 + exp(-sum(value) OVER so_far)) AS prob
  FROM tree_values JOIN numbered USING (row_no)
  WINDOW so_far AS (PARTITION BY row_no, model_id ORDER BY tree_no)),
curves AS MATERIALIZED (
  SELECT model_id, round_no, round({sql.log_loss("label", "prob")}, 13) AS log_loss
  FROM staged GROUP BY model_id, round_no),
best_so_far AS (
  SELECT *, (SELECT first(h.round_no ORDER BY h.log_loss, h.round_no) FROM curves h
             WHERE h.model_id = r.model_id AND h.round_no <= r.round_no) AS best
  FROM curves r),
reached AS (
  SELECT * FROM best_so_far r
  WHERE NOT EXISTS (SELECT 1 FROM best_so_far h WHERE h.model_id = r.model_id
                    AND h.round_no < r.round_no AND h.round_no - h.best >= 100))
SELECT model_id, round_no, log_loss, round_no = max(best) OVER (PARTITION BY model_id) AS is_best
FROM reached
"""


def split_importance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each saved model's features by split count, then write the ranking and read it back."""
    path = scratch_folder(spark, "ranking")
    write_ranking(saved.rank_by_splits(read_table(spark, folder, "tree_nodes")), path)
    return read_ranking(spark, path, MODEL_RANKING_COLUMNS)


SPLIT_IMPORTANCE_SQL = """
SELECT model_id,
       (row_number() OVER (PARTITION BY model_id ORDER BY count(*) DESC, feature))::INT AS rank,
       feature, count(*) AS importance
FROM tree_nodes WHERE feature IS NOT NULL AND threshold IS NOT NULL GROUP BY model_id, feature
"""


def top_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a sparse matrix of both logs on the saved models' top 1,300 features by split count."""
    features = saved.most_used_features(
        read_table(spark, folder, "tree_nodes"), TOP_FEATURES
    )
    matrix = named_matrix(read_prepared_log(spark, folder, spread=True), features)
    return matrix.select("src", "instance_id", "slots", "cells")


TOP_FEATURE_MATRIX_SQL = f"""
WITH {sql.PREPARED_CTE}, {_NAMED_CELLS_CTE},
ranked AS (
  SELECT feature, (row_number() OVER (ORDER BY count(*) DESC, feature) - 1)::INT AS slot
  FROM splits GROUP BY feature),
found AS (
  SELECT row_no, list(slot ORDER BY slot) AS slots, list(cell ORDER BY slot) AS cells
  FROM named_cells JOIN ranked USING (feature) WHERE slot < 1300 AND cell <> 0 GROUP BY row_no)
SELECT src, instance_id, coalesce(slots, []) AS slots, coalesce(cells, []) AS cells
FROM numbered LEFT JOIN found USING (row_no)
"""
