"""Queries for validation splits, model training and end-to-end jobs over a data folder.

The models use the `quick` settings (a few small trees) so that each query finishes in seconds.
The CLI runs the same jobs at full size.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clickmill.models.boosting import fit_and_validate
from clickmill.models.settings import (
    BASELINE,
    ENSEMBLE,
    ENSEMBLE_FOLDS,
    FINAL,
    RANKING,
    SELECTION_FOLDS,
    quick,
)
from clickmill.operators.splits import add_stratified_fold, distinct_labels, in_holdout
from clickmill.plans import experiments, export_job, serving_job
from clickmill.plans.dense_jobs import run_baseline, run_ensemble
from clickmill.plans.final_job import FinalSettings, run_final
from clickmill.plans.inputs import dense_inputs
from clickmill.plans.raw_log_job import INPUT_ORDER, run_from_lines
from clickmill.plans.selection_job import (
    Selection,
    SelectionSettings,
    fit_on_selected,
    obtain_features,
    run_selection,
)
from clickmill.queries.inputs import read_combined_log
from clickmill.schema import TRAINING
from clickmill.session import scratch_folder
from clickmill.sources.feature_store import StoredFeatures
from clickmill.sources.local import create_local_dataframe
from clickmill.sources.tables import read_table

QUICK_BASELINE = quick(BASELINE)
QUICK_ENSEMBLE = quick(ENSEMBLE)
QUICK_SELECTION = SelectionSettings(boosting=quick(RANKING))
QUICK_FINAL = FinalSettings(boosting=quick(FINAL), selection=QUICK_SELECTION)
QUICK_CURVE = replace(QUICK_ENSEMBLE, max_rounds=12, patience=3)
QUICK_EXPORT = replace(FINAL, max_rounds=QUICK_FINAL.boosting.max_rounds)

_SUBMISSION_COLUMNS = ("src", "instance_id", "fold", "probs", "predicted_score")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Flag a reproducible random 20% of the labelled impressions as the holdout set."""
    ids = distinct_labels(read_table(spark, folder, "train_impressions"), "click")
    return ids.withColumn("in_holdout", in_holdout())


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the labelled impressions to 5-fold and 10-fold splits, stratified by click."""
    ids = distinct_labels(read_table(spark, folder, "train_impressions"), "click")
    for folds in (SELECTION_FOLDS, ENSEMBLE_FOLDS):
        ids = add_stratified_fold(
            ids, folds.count, folds.seed, "click", f"fold{folds.count}"
        )
    return ids


def baseline_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Run the baseline job: train five fold models on dense features and average their scores."""
    output = scratch_folder(spark, "baseline")
    predictions = run_baseline(read_combined_log(spark, folder), output, QUICK_BASELINE)
    return predictions.select(*_SUBMISSION_COLUMNS)


def logit_ensemble_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ensemble job: train ten fold models, write a file for each and blend in log-odds."""
    output = scratch_folder(spark, "ensemble")
    predictions = run_ensemble(read_combined_log(spark, folder), output, QUICK_ENSEMBLE)
    return predictions.select(*_SUBMISSION_COLUMNS)


def feature_selection_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the selection job's feature ranking, model metrics and best feature count."""
    selection = _select_features(spark, folder)
    return selection.ranking.withColumns(
        {
            "best_round": lit(selection.best_round),
            "holdout_loss": lit(selection.holdout_loss).cast("double"),
            "best_count": lit(selection.best_count),
        }
    )


def feature_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the selection job's trials: log loss per fold for increasing feature counts."""
    selection = _select_features(spark, folder)
    schema = "fold int, n_features int, log_loss double, improved boolean"
    return create_local_dataframe(
        spark, (trial[:4] for trial in selection.trials), schema
    ).withColumns(
        {
            "step": lit(selection.step),
            "n_ranked": lit(selection.n_ranked),
            "base_loss": lit(selection.holdout_loss).cast("double"),
        }
    )


def top_feature_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Run the final job: train five fold models on the top features and average their scores."""
    output = scratch_folder(spark, "final")
    predictions = run_final(_get_features(spark, folder, output), output, QUICK_FINAL)
    return predictions.select(*_SUBMISSION_COLUMNS)


def best_count_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sweep's trials and the final job's predictions using the best feature count.

    For `trial` rows, `row_id` is the trial number, where 0 is the model that ranked all features.
    For `train` and `score` rows, it is the impression's `instance_id`.
    """
    output = scratch_folder(spark, "tuned")
    features = _get_features(spark, folder, output)
    selection = run_selection(features, output, QUICK_SELECTION)
    trials = [
        (None, selection.n_ranked, selection.holdout_loss, selection.mean_prediction)
    ]
    trials += [
        (t.fold, t.n_features, t.log_loss, t.mean_prediction) for t in selection.trials
    ]
    trials_df = create_local_dataframe(
        spark,
        (("trial", row_id, *trial) for row_id, trial in enumerate(trials)),
        "kind string, row_id bigint, fold int, n_features int, log_loss double,"
        " predicted_score double",
    )
    predictions = run_final(
        features, output, replace(QUICK_FINAL, top_features=selection.best_count)
    )
    scores_df = predictions.select(
        when(col("src") == TRAINING, "train").otherwise("score").alias("kind"),
        col("instance_id").alias("row_id"),
        "fold",
        lit(selection.best_count).alias("n_features"),
        "predicted_score",
    )
    return trials_df.unionByName(scores_df, allowMissingColumns=True)


def export_fold_models(spark: SparkSession, folder: str) -> DataFrame:
    """Export five fold models with full-size trees, and read back their nodes and metrics."""
    combined_log = read_combined_log(spark, folder, spread=True)
    exported = export_job.run_export(
        combined_log, scratch_folder(spark, "export"), QUICK_EXPORT
    )
    nodes = export_job.read_nodes(spark, exported, all_trees=True)
    return nodes.join(export_job.read_figures(spark, exported), "model_id")


def score_later_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a pipeline on the training log, then featurize and score each valid raw line."""
    pipeline_path = scratch_folder(spark, "fitted")
    train = read_table(spark, folder, "train_impressions")
    serving_job.fit_for_serving(train, pipeline_path, QUICK_FINAL)
    lines = read_table(spark, folder, "log_lines", spread=True)
    scored = serving_job.score_deliveries(
        lines, pipeline_path, scratch_folder(spark, "deliveries")
    )
    return scored.select(
        *INPUT_ORDER,
        "instance_id",
        "click",
        "area_rate",
        "width",
        "slots",
        "predicted_score",
    )


def log_files_to_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Run the selection and final jobs on the raw logs, and return a prediction per valid line."""
    lines = read_table(spark, folder, "log_lines", spread=True)
    output = scratch_folder(spark, "raw-log-job")
    input_path = f"{folder}/log_lines.parquet"
    return run_from_lines(
        spark, lambda: lines, output, QUICK_FINAL, location=input_path
    ).select(
        "file_id",
        "line_no",
        "instance_id",
        "label",
        "position",
        "fold",
        "predicted_score",
    )


def dense_model_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Train a depth-limited dense model with early stopping on a holdout, and score all rows."""
    inputs = dense_inputs(read_combined_log(spark, folder), QUICK_BASELINE)
    fit = fit_and_validate(
        inputs.examples, in_holdout(), QUICK_BASELINE, train_losses=True
    )
    return experiments.holdout_predictions(inputs, fit)


def sparse_model_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Train a leaf-limited model on the top half of features by chi-square, and score all rows."""
    features = _get_features(spark, folder, scratch_folder(spark, "sparse-model"))
    inputs, _, fit = fit_on_selected(features, QUICK_SELECTION)
    return experiments.holdout_predictions(inputs, fit)


def early_stopping_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return training and holdout loss per boosting round, until early stopping or `max_rounds`."""
    settings = QUICK_CURVE
    inputs = dense_inputs(read_combined_log(spark, folder), settings)
    fit = fit_and_validate(
        inputs.examples,
        in_holdout(),
        settings,
        train_losses=True,
        labelled=inputs.labelled,
    )
    curve = [
        (round_no, *losses, round_no == fit.best_round)
        for round_no, losses in enumerate(
            zip(fit.train_losses, fit.valid_losses), start=1
        )
    ]
    schema = "round_no int, train_loss double, valid_loss double, is_best boolean"
    return create_local_dataframe(spark, curve, schema).withColumns(
        {"max_rounds": lit(settings.max_rounds), "patience": lit(settings.patience)}
    )


def feature_family_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how click-rate, count, ratio and distinct-count features affect model quality."""
    return experiments.compare_families(
        read_combined_log(spark, folder), QUICK_BASELINE
    )


def next_day_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the last labelled day from earlier days only, to estimate next-day performance."""
    return experiments.backtest(
        read_table(spark, folder, "train_impressions"), QUICK_BASELINE
    )


def per_fold_selection_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold predictions, rerunning feature selection per fold to avoid leakage."""
    features = _get_features(spark, folder, scratch_folder(spark, "selection-check"))
    return experiments.validate_selection(features, QUICK_FINAL)


def _get_features(spark: SparkSession, folder: str, output: str) -> StoredFeatures:
    combined_log = read_combined_log(spark, folder, spread=True)
    log_paths = [f"{folder}/{name}_impressions.parquet" for name in ("train", "score")]
    return obtain_features(
        spark, lambda: combined_log, output, QUICK_SELECTION, locations=log_paths
    )


def _select_features(spark: SparkSession, folder: str) -> Selection:
    output = scratch_folder(spark, "selection")
    return run_selection(_get_features(spark, folder, output), output, QUICK_SELECTION)
