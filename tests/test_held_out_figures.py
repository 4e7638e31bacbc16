"""Tests that reported counts and losses cover the full holdout despite the training row limit."""

from dataclasses import replace

import pytest

from clickmill.models import boosting
from clickmill.models.settings import SELECTION_FOLDS, BoostingSettings
from clickmill.operators.splits import in_holdout
from clickmill.queries import training
from tests.helpers import log_loss

ROW_LIMITED_BOOSTING = BoostingSettings(
    max_rounds=1, learning_rate=0.3, max_leaves=2, max_bins=16, max_fit_rows=300
)
TWO_FOLDS = replace(SELECTION_FOLDS, count=2)


@pytest.fixture
def evaluated(monkeypatch):
    """Map each computed loss to the number of rows it was evaluated on."""
    row_counts = {}
    original_loss_curve = boosting._loss_curve

    def spy_loss_curve(model, df):
        losses = original_loss_curve(model, df)
        row_counts.update(dict.fromkeys(losses, df.count()))
        return losses

    monkeypatch.setattr(boosting, "_loss_curve", spy_loss_curve)
    return row_counts


@pytest.fixture(scope="module")
def ids(spark, sample_folder):
    split_pdf = training.holdout_split(spark, sample_folder).toPandas()
    assert len(split_pdf) > 2 * ROW_LIMITED_BOOSTING.max_fit_rows
    return split_pdf


def test_early_stopping_curve_uses_full_holdout(
    spark, sample_folder, ids, evaluated, monkeypatch
):
    monkeypatch.setattr(training, "QUICK_CURVE", ROW_LIMITED_BOOSTING)
    (row,) = training.early_stopping_curve(spark, sample_folder).collect()
    assert evaluated[row.valid_loss] == ids.in_holdout.sum()
