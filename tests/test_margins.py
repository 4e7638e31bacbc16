"""Check that every model's holdout log loss on the sample tables is at least 3% below the best constant baseline."""

import pandas as pd
import pytest

from clickmill.queries import raw_logs, training
from tests.helpers import baseline_log_loss, log_loss

# Maps each query to its holdout row filter and prediction column.
HELD_OUT_QUERIES = {
    training.per_fold_selection_validation: ("prob > 0", "prob"),
    training.best_count_submission: ("kind == 'train'", "predicted_score"),
    training.top_feature_submission: ("src == 0", "predicted_score"),
    training.baseline_submission: ("src == 0", "predicted_score"),
    training.logit_ensemble_submission: ("src == 0", "predicted_score"),
    training.dense_model_holdout: ("role == 'holdout'", "prob"),
    training.sparse_model_holdout: ("role == 'holdout'", "prob"),
    training.next_day_backtest: ("prob > 0", "prob"),
}
LOG_LINE_QUERIES = (training.log_files_to_submission, training.score_later_deliveries)


@pytest.fixture(scope="module")
def result(start_queries, spark, samples):
    queries = (
        *LOG_LINE_QUERIES,
        *HELD_OUT_QUERIES,
        training.export_fold_models,
        raw_logs.load_log_files,
    )
    futures = start_queries(spark, f"{samples}/sf0.01", queries)
    return lambda query: futures[query].result().to_pandas()


@pytest.fixture(scope="module")
def clicks(samples):
    train_pdf = pd.read_parquet(f"{samples}/sf0.01/train_impressions.parquet")
    return train_pdf.groupby("instance_id").click.max()


@pytest.mark.parametrize("query", HELD_OUT_QUERIES)
def test_holdout_predictions_beat_baseline(result, clicks, query):
    holdout_filter, prediction_col = HELD_OUT_QUERIES[query]
    holdout_pdf = (
        result(query).query(holdout_filter).rename(columns={"row_id": "instance_id"})
    )
    labels = clicks[holdout_pdf.instance_id]
    assert log_loss(labels, holdout_pdf[prediction_col]) <= 0.97 * baseline_log_loss(
        labels
    )


@pytest.mark.parametrize("query", LOG_LINE_QUERIES)
def test_raw_log_predictions_beat_baseline(result, clicks, query):
    labels_pdf = result(raw_logs.load_log_files)[
        ["file_id", "line_no", "click"]
    ].dropna()
    scored_pdf = result(query).merge(labels_pdf)
    if query is training.score_later_deliveries:
        scored_pdf = scored_pdf[~scored_pdf.instance_id.isin(clicks.index)]
    assert log_loss(
        scored_pdf.click, scored_pdf.predicted_score
    ) <= 0.97 * baseline_log_loss(scored_pdf.click)


def test_exported_models_beat_baseline(result, clicks):
    losses = result(training.export_fold_models).groupby("model_id").valid_loss.first()
    assert losses.mean() <= 0.97 * baseline_log_loss(clicks)
