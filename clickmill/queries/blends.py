"""Queries that blend and evaluate the predictions of completed model runs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from clickmill.functions.probability import logit_blend, mean_blend
from clickmill.operators import blending, evaluation
from clickmill.operators.blend_weights import fit_weights
from clickmill.queries import sql_parts as sql
from clickmill.session import checkpoint, scratch_folder
from clickmill.sources.predictions import (
    FoldFiles,
    write_run_submissions,
    write_submission,
)
from clickmill.sources.tables import read_table

PLANNED_FOLDS_CTE = f"""
planned AS (
  SELECT DISTINCT run_id, instance_id, fold, n_folds, weight,
         CASE WHEN prob BETWEEN 0 AND 1 THEN prob END AS prob
  FROM fold_probs JOIN model_runs USING (run_id) WHERE fold >= 0 AND fold < n_folds),
run_scores AS (
  SELECT run_id, instance_id, weight, count(*)::INT AS n_present, count(*) = n_folds AS complete,
         avg(prob) AS mean_score, {sql.logit_mean("prob")} AS logit_score
  FROM planned WHERE prob IS NOT NULL GROUP BY run_id, instance_id, n_folds, weight)"""

MATCHED_PREDICTIONS_CTE = f"""
matched AS (
  SELECT * FROM (SELECT DISTINCT * FROM validation_probs WHERE prob BETWEEN 0 AND 1)
  JOIN (SELECT DISTINCT instance_id, click, {sql.LOG_DATE} AS log_date FROM train_impressions)
  USING (instance_id))"""


def _run_blend_sql(score_column: str) -> str:
    return f"""
WITH {PLANNED_FOLDS_CTE}
SELECT run_id, instance_id, coalesce(n_present, 0) AS n_present,
       CASE WHEN complete THEN {score_column} END AS predicted_score
FROM (SELECT unnest((SELECT list(run_id) FROM model_runs)) AS run_id, instance_id
      FROM score_impressions)
LEFT JOIN run_scores USING (run_id, instance_id)
"""


def fold_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predictions to one space-separated output per run and fold, and read them back."""
    fold_files = FoldFiles(spark, scratch_folder(spark, "fold-predictions"))
    fold_files.write(
        blending.filter_valid_predictions(read_table(spark, data_dir, "fold_probs"))
    )
    return fold_files.read().select("run_id", "fold", "instance_id", "prob")


VALID_FOLD_PREDICTIONS_SQL = """
SELECT DISTINCT run_id, fold, instance_id, prob FROM fold_probs WHERE prob BETWEEN 0 AND 1
"""


def align_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each impression's predictions to one column per fold to expose missing folds."""
    return blending.pivot_folds(
        blending.collect_fold_predictions(*_read_folds_and_runs(spark, data_dir))
    )


_FOLD_COLUMNS = sql.render_each(
    "max(prob) FILTER (fold = {0}) AS prob_{0}", map(str, range(10))
)
ALIGNED_FOLDS_SQL = f"""
WITH {PLANNED_FOLDS_CTE}
SELECT run_id, instance_id, {_FOLD_COLUMNS},
       count(prob)::INT AS n_present, count(prob) = n_folds AS complete
FROM planned GROUP BY run_id, instance_id, n_folds
"""


def blend_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's fold predictions and write a comma-separated submission per run."""
    return _write_run_submissions(spark, data_dir, mean_blend, "mean_blend", sep=",")


MEAN_BLEND_SQL = _run_blend_sql("mean_score")


def blend_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's fold predictions in log-odds, which suits models of similar quality.

    Also writes a space-separated submission per run.
    """
    return _write_run_submissions(spark, data_dir, logit_blend, "logit_blend", sep=" ")


LOGIT_BLEND_SQL = _run_blend_sql("logit_score")


def blend_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend all complete runs into one submission, using the weights in `model_runs`."""
    runs_df = read_table(spark, data_dir, "model_runs")
    return _write_weighted_submission(spark, data_dir, runs_df, "weighted_blend")


WEIGHTED_BLEND_SQL = f"""
WITH {PLANNED_FOLDS_CTE}
SELECT instance_id, count(run_id)::INT AS n_runs,
       sum(weight * mean_score) / sum(weight) AS predicted_score
FROM score_impressions
LEFT JOIN (SELECT * FROM run_scores WHERE complete AND weight > 0 AND isfinite(weight))
USING (instance_id) GROUP BY instance_id
"""


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score count, mean and range per fold and per run blend, to detect bad folds."""
    return blending.summarise_scores(
        blending.collect_fold_predictions(*_read_folds_and_runs(spark, data_dir))
    )


SCORE_SUMMARY_SQL = f"""
WITH {PLANNED_FOLDS_CTE}
SELECT run_id, score_name, count(*) AS n_values, avg(prob) AS mean_score, min(prob) AS min_score,
       max(prob) AS max_score
FROM (SELECT run_id, 'prob_' || fold AS score_name, prob FROM planned WHERE prob IS NOT NULL
      UNION ALL SELECT run_id, 'predicted_score', mean_score FROM run_scores WHERE complete)
GROUP BY run_id, score_name
"""


def validation_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and calibration per validation fold, and each run's mean fold loss."""
    return evaluation.compute_fold_losses(*_read_validation_inputs(spark, data_dir))


FOLD_LOSSES_SQL = f"""
WITH {MATCHED_PREDICTIONS_CTE}
SELECT *, avg(log_loss) OVER (PARTITION BY run_id) AS run_loss
FROM (SELECT run_id, fold, count(*) AS n_rows, avg(click) AS click_share, avg(prob) AS mean_prob,
             {sql.log_loss("click", "prob")} AS log_loss
      FROM matched GROUP BY run_id, fold)
"""


def validation_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation ROC AUC of each run and each of its folds."""
    validation_df = read_table(spark, data_dir, "validation_probs")
    return evaluation.compute_fold_aucs(
        validation_df, read_table(spark, data_dir, "train_impressions")
    )


FOLD_AUCS_SQL = f"""
WITH {MATCHED_PREDICTIONS_CTE},
counted AS (
    SELECT run_id, fold, click,
           sum(1 - click) OVER (in_fold ORDER BY prob)
               - sum(1 - click) OVER (PARTITION BY run_id, fold, prob) / 2 AS fold_wins,
           sum(1 - click) OVER (in_run ORDER BY prob)
               - sum(1 - click) OVER (PARTITION BY run_id, prob) / 2 AS run_wins
    FROM matched WINDOW in_fold AS (PARTITION BY run_id, fold), in_run AS (PARTITION BY run_id)),
folds AS (
    SELECT run_id, fold, sum(click)::BIGINT AS n_clicked, sum(1 - click)::BIGINT AS n_unclicked,
           sum(click * fold_wins) AS fold_wins, sum(click * run_wins) AS run_wins
    FROM counted GROUP BY run_id, fold)
SELECT run_id, fold, n_clicked, n_unclicked, fold_wins / nullif(n_clicked * n_unclicked, 0) AS auc,
       sum(run_wins) OVER in_run
           / nullif(sum(n_clicked) OVER in_run * sum(n_unclicked) OVER in_run, 0) AS run_auc
FROM folds WINDOW in_run AS (PARTITION BY run_id)
"""


def calibration_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted and observed CTR in 20 bins to locate miscalibration."""
    return evaluation.compute_calibration(*_read_validation_inputs(spark, data_dir))


CALIBRATION_SQL = f"""
WITH {MATCHED_PREDICTIONS_CTE}
SELECT run_id, least(floor(prob * 20), 19)::INT AS band, count(*) AS n_rows, avg(prob) AS mean_prob,
       avg(click) AS click_share
FROM matched GROUP BY run_id, band
"""


def blend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the validation loss of individual runs and three blends to choose a submission."""
    runs_df = read_table(spark, data_dir, "model_runs")
    return evaluation.compare_blends(*_read_validation_inputs(spark, data_dir), runs_df)


BLEND_COMPARISON_SQL = f"""
WITH {MATCHED_PREDICTIONS_CTE},
shared AS (
  SELECT * FROM matched QUALIFY count(*) OVER (PARTITION BY instance_id)
                                = (SELECT count(DISTINCT run_id) FROM validation_probs)),
methods AS (
  SELECT 'run_' || run_id AS method, click, prob FROM shared
  UNION ALL SELECT 'mean', click, avg(prob) FROM shared GROUP BY instance_id, click
  UNION ALL SELECT 'logit', click, {sql.logit_mean("prob")} FROM shared GROUP BY instance_id, click
  UNION ALL SELECT 'weighted', click, sum(weight * prob) / sum(weight)
            FROM shared JOIN model_runs USING (run_id) WHERE weight > 0 AND isfinite(weight)
            GROUP BY instance_id, click)
SELECT method, count(*) AS n_rows, {sql.log_loss("click", "prob")} AS log_loss
FROM methods GROUP BY method
"""


def fit_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the run weights that minimise validation loss, as an alternative to manual weights."""
    return fit_weights(*_read_validation_inputs(spark, data_dir))


def blend_with_fitted_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted submission using fitted weights instead of manual ones."""
    weights_df = fit_blend_weights(spark, data_dir).select("run_id", "weight")
    runs_df = (
        read_table(spark, data_dir, "model_runs")
        .drop("weight")
        .join(weights_df, "run_id")
    )
    return _write_weighted_submission(spark, data_dir, runs_df, "fitted_blend")


def _write_weighted_submission(
    spark: SparkSession, data_dir: str, runs_df: DataFrame, name: str
) -> DataFrame:
    impressions_df = read_table(spark, data_dir, "score_impressions")
    fold_probs_df = read_table(spark, data_dir, "fold_probs")
    scores_df = checkpoint(blending.blend_runs(impressions_df, fold_probs_df, runs_df))
    write_submission(scores_df, scratch_folder(spark, "submissions"), name)
    return scores_df


def _read_folds_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "fold_probs"), read_table(
        spark, data_dir, "model_runs"
    )


def _read_validation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    validation_df = read_table(spark, data_dir, "validation_probs")
    return validation_df, read_table(spark, data_dir, "train_impressions")


def _write_run_submissions(
    spark: SparkSession,
    data_dir: str,
    blend_fn: Callable[[Column], Column],
    name: str,
    sep: str,
) -> DataFrame:
    impressions_df = read_table(spark, data_dir, "score_impressions")
    scores_df = checkpoint(
        blending.blend_folds(
            impressions_df, *_read_folds_and_runs(spark, data_dir), blend_fn
        )
    )
    write_run_submissions(scores_df, scratch_folder(spark, "submissions"), name, sep)
    return scores_df
