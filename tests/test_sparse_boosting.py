"""Tests comparing sparse gradient boosting with MLlib on the same data."""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from clickmill.models import boosting, sparse_boosting
from clickmill.models.examples import repartition_and_store, slice_vectors
from clickmill.models.settings import BoostingSettings
from clickmill.operators.splits import in_holdout

SETTINGS = BoostingSettings(
    max_rounds=3, learning_rate=0.3, max_depth=3, max_bins=16, all_trees=True
)


@pytest.fixture(scope="module")
def examples(spark):
    rng, rows = random.Random(3), []
    for instance_id in range(1500):
        features = dict.fromkeys(rng.sample(range(2, 40), 5), 1.0)
        features |= {0: rng.gauss(0, 1), 1: float(rng.randint(-2, 2))}
        click_prob = (
            0.1
            + 0.3 * (features[0] < -0.4)
            + 0.2 * (features[1] > 0)
            + 0.3 * (7 in features)
        )
        label = int(rng.random() < click_prob)
        weight = float(rng.randint(1, 3))
        rows.append((instance_id, label, weight, Vectors.sparse(41, features)))
    return repartition_and_store(
        spark.createDataFrame(rows, ["instance_id", "label", "weight", "features"]), 0
    )


@pytest.mark.parametrize("sums_per_pass, rounds_per_reading", [(10_000, 32), (1, 2)])
def test_sparse_boosting_matches_mllib_without_densifying(
    examples, monkeypatch, sums_per_pass, rounds_per_reading
):
    expected = boosting.fit_and_validate(
        examples, in_holdout(), SETTINGS, train_losses=True
    )
    monkeypatch.setattr(boosting, "GBTClassifier", None)
    monkeypatch.setattr(boosting, "MAX_UNPACKED_CELLS", 1000)
    monkeypatch.setattr(
        sparse_boosting, "ROWS_PER_TASK", 500 if sums_per_pass == 1 else 5000
    )
    monkeypatch.setattr(sparse_boosting, "SUMS_PER_PASS", sums_per_pass)
    monkeypatch.setattr(sparse_boosting, "ROUNDS_PER_READING", rounds_per_reading)
    actual = boosting.fit_and_validate(
        examples, in_holdout(), SETTINGS, train_losses=True
    )
    for actual_tree, expected_tree in zip(actual.model, expected.model, strict=True):
        np.testing.assert_allclose(
            actual_tree.tolist(), expected_tree.tolist(), atol=1e-10
        )
    assert actual.valid_losses == pytest.approx(expected.valid_losses, rel=1e-10)
    assert actual.train_losses == pytest.approx(expected.train_losses, rel=1e-10)


def test_lookup_based_slicing_matches_vector_slicer(examples, monkeypatch):
    expected = slice_vectors(examples, [7, 0, 40, 1]).collect()
    monkeypatch.setattr("clickmill.models.examples.MAX_SLICED_POSITIONS", 3)
    monkeypatch.setattr("clickmill.models.examples.VectorSlicer", None)
    sliced_df = slice_vectors(examples, [7, 0, 40, 1])
    assert sliced_df.collect() == expected
    monkeypatch.setattr(boosting, "GBTClassifier", None)
    monkeypatch.setattr(boosting, "MAX_UNPACKED_CELLS", 1000)
    fit = boosting.fit_and_validate(
        slice_vectors(examples, range(30)), in_holdout(), SETTINGS
    )
    assert fit.valid_loss < np.log(2)


def test_coalescing_sparse_rows_into_fewer_partitions_preserves_trees(
    examples, monkeypatch
):
    monkeypatch.setattr(boosting, "MAX_UNPACKED_CELLS", 1000)
    partition_counts = []
    original_grow = sparse_boosting._grow
    models = []

    def spy_on_grow(blocks, *args):
        partition_counts.append(blocks.getNumPartitions())
        return original_grow(blocks, *args)

    monkeypatch.setattr(sparse_boosting, "_grow", spy_on_grow)
    for rows_per_task in (100, 500):
        monkeypatch.setattr(sparse_boosting, "ROWS_PER_TASK", rows_per_task)
        models.append(
            [
                tree.tolist()
                for tree in boosting.fit_all_rounds(examples, SETTINGS).model
            ]
        )
    assert partition_counts == [2, 2, 2, 1, 1, 1] and models[0] == models[1]
