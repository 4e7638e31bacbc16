"""Tests for data splits, gradient boosting and tree scoring."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit, spark_partition_id

from clickmill.functions.vectors import as_sparse
from clickmill.models import boosting, trees
from clickmill.models.examples import (
    assign_folds,
    assemble_dense_vectors,
    repartition_and_store,
    merge_duplicate_rows,
    slice_vectors,
    build_training_examples,
)
from clickmill.models.settings import (
    ENSEMBLE,
    FINAL,
    RANKING,
    BoostingSettings,
    FoldSettings,
)
from clickmill.operators.splits import add_stratified_fold, distinct_labels, in_holdout
from tests.helpers import log_loss, get_physical_plan, collect_sorted_tuples

SMALL_BOOSTING = BoostingSettings(
    max_rounds=3, learning_rate=0.3, max_leaves=4, max_bins=16, row_sample=1.0
)
LOSS_CURVE = [0.6, 0.5, 0.55, 0.5, 0.4]


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(900).selectExpr(
        "id AS instance_id",
        "int(pmod(hash(id), 100) < 10 + 6 * (id % 10)) AS label",
        "nullif(id % 7, 0) AS noise",
        "id % 10 AS signal",
        "int(id < 5) AS rare",
    )
    merged_df = merge_duplicate_rows(
        assemble_dense_vectors(df, ["noise", "signal", "rare"])
    )
    return build_training_examples(merged_df, 900, 3, SMALL_BOOSTING)


def predict_probs(examples, fit):
    return (
        boosting.with_probs(examples, [fit])
        .selectExpr("label", "probs[0] AS prob")
        .toPandas()
    )


def test_splits_depend_only_on_ids_and_seed(spark):
    labels_df = spark.range(2003).selectExpr(
        "id AS instance_id", "int(id % 5 = 0) AS label"
    )

    def collect_splits(df, seed):
        folds_df = add_stratified_fold(distinct_labels(df), 5, seed)
        return collect_sorted_tuples(
            folds_df.select("instance_id", "fold", in_holdout(seed=seed))
        )

    assert collect_splits(labels_df, 1) == collect_splits(
        labels_df.union(labels_df.limit(50)).repartition(7), 1
    )
    for i in (1, 2):
        assert [row[i] for row in collect_splits(labels_df, 1)] != [
            row[i] for row in collect_splits(labels_df, 2)
        ]


@pytest.mark.parametrize(
    "leaves, depth", [(2, 1), (32, 5), (60, 6), (64, 6), (None, 30)]
)
def test_depth_is_derived_from_max_leaves(leaves, depth):
    assert replace(SMALL_BOOSTING, max_leaves=leaves).depth == depth
    assert (ENSEMBLE.depth, RANKING.depth, FINAL.depth) == (6, 5, 6)


def test_predictions_are_independent_of_core_count(examples, monkeypatch):
    def fit_and_predict(n_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        train_df = repartition_and_store(examples, n_cells=6_000_000)
        return predict_probs(
            examples,
            boosting.fit_all_rounds(train_df, replace(SMALL_BOOSTING, row_sample=0.5)),
        )

    assert fit_and_predict(2).prob.tolist() == pytest.approx(
        fit_and_predict(64).prob.tolist(), rel=1e-9
    )


@pytest.mark.parametrize("hot_label", [-1, 1], ids=["unlabelled", "labelled"])
def test_fold_join_scans_vectors_once_and_avoids_hot_key_skew(spark, hot_label):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    skewed_df = session.range(6000).selectExpr(
        "id AS line_no",
        "IF(id % 2 = 0, 0, id) AS instance_id",
        f"IF(id % 2 = 0, {hot_label}, int(id % 5 = 0)) AS label",
        "id % 2 AS x",
    )
    folds_df = assign_folds(skewed_df.where("label >= 0"), FoldSettings(3, seed=1))
    merged_df = merge_duplicate_rows(assemble_dense_vectors(skewed_df, ["x"]), folds_df)
    assert get_physical_plan(merged_df).count("Range (") == 1
    merged_pdf = merged_df.select(
        "instance_id", "fold", spark_partition_id().alias("task")
    ).toPandas()
    assert len(merged_pdf) == 6000 and merged_pdf.task.value_counts().max() < 700
    fold_by_id = folds_df.toPandas().set_index("instance_id").fold
    assert merged_pdf.fold.astype(float).equals(
        merged_pdf.instance_id.map(fold_by_id).astype(float)
    )


def test_multi_pass_scoring_matches_single_pass(examples, monkeypatch):
    fits = [
        boosting.fit_all_rounds(examples, replace(SMALL_BOOSTING, max_rounds=n))
        for n in (3, 2)
    ]

    def collect_probs():
        scored_df = boosting.with_probs(examples, fits).orderBy("instance_id")
        return np.array([row.probs for row in scored_df.collect()])

    single_pass_probs = collect_probs()
    monkeypatch.setattr(trees, "NODES_PER_PASS", 15)
    batches = list(trees.batch_trees([fit.model for fit in fits]))
    assert len(batches) == 3
    assert all(
        sum(len(tree) for model in batch for tree in model) <= 15 for batch in batches
    )
    np.testing.assert_allclose(collect_probs(), single_pass_probs, rtol=1e-12)


@pytest.mark.parametrize(
    "best, most_rounds", [(250, 400), (350, 1000), (600, 1500), (5000, 2400)]
)
def test_refit_rounds_are_estimated_from_loss_curve(
    examples, monkeypatch, best, most_rounds
):
    loss_curve = [(n - best) ** 2 for n in range(1, 2001)]
    rounds_per_fit = []
    monkeypatch.setattr(
        boosting, "_boost", lambda *args: rounds_per_fit.append(args[-1]) or args[-1]
    )
    monkeypatch.setattr(boosting, "_loss_curve", lambda rounds, _: loss_curve[:rounds])
    monkeypatch.setattr(boosting, "_export", lambda _, rounds: [None] * rounds)
    fit = boosting.fit_and_validate(
        examples, in_holdout(), replace(SMALL_BOOSTING, max_rounds=2000)
    )
    assert len(fit.model) == min(best, 2000) and sum(rounds_per_fit) <= most_rounds


def test_exported_tree_predictions_match_mllib(examples):
    classifier = GBTClassifier(
        maxIter=3, stepSize=0.3, maxDepth=2, maxBins=16, minInstancesPerNode=20
    )
    expected_df = (
        classifier.fit(examples)
        .transform(examples)
        .select(vector_to_array("probability")[1])
    )
    actual_pdf = predict_probs(
        examples, boosting.fit_all_rounds(examples, SMALL_BOOSTING)
    )
    assert actual_pdf.prob.tolist() == pytest.approx(
        [row[0] for row in expected_df.collect()], rel=1e-12
    )


def test_early_stopping_truncates_model_and_reports_best_round_losses(
    examples, monkeypatch
):
    settings = replace(
        SMALL_BOOSTING, max_rounds=40, learning_rate=0.6, patience=2, row_sample=0.8
    )
    monkeypatch.setattr(boosting, "FIRST_FIT_PATIENCES", 1)
    fit = boosting.fit_and_validate(examples, in_holdout(), settings, train_losses=True)
    assert len(fit.valid_losses) == fit.best_round + 2 < 40
    assert fit.valid_loss == min(fit.valid_losses)
    for split_filter, reported_loss in (
        (in_holdout(), fit.valid_loss),
        (~in_holdout(), fit.train_loss),
    ):
        scored_pdf = predict_probs(examples.where(split_filter), fit)
        assert log_loss(scored_pdf.label, scored_pdf.prob) == pytest.approx(
            reported_loss
        )

    monkeypatch.setattr(boosting, "FIRST_FIT_PATIENCES", fit.best_round + 1)
    single_fit = boosting.fit_and_validate(
        examples, in_holdout(), replace(settings, all_trees=True)
    )
    assert (single_fit.best_round, len(single_fit.model)) == (
        len(fit.model),
        len(fit.model) + 2,
    )
    assert single_fit.valid_losses == pytest.approx(fit.valid_losses)


def test_dropping_features_rarer_than_min_leaf_size_preserves_predictions(examples):
    subset_fit = boosting.fit_all_rounds(
        slice_vectors(examples, [0, 1]), SMALL_BOOSTING
    )
    remapped_fit = subset_fit.widened([0, 1])
    full_fit = boosting.fit_all_rounds(examples, SMALL_BOOSTING)
    assert predict_probs(examples, remapped_fit).equals(
        predict_probs(examples, full_fit)
    )
    assert sum(trees.count_splits(full_fit.model).values()) == sum(
        len(tree) // 2 for tree in full_fit.model
    )


def test_model_is_constant_without_features_or_validation_rows(examples):
    featureless_df = slice_vectors(examples, [])
    fit = boosting.fit_and_validate(featureless_df, lit(False), SMALL_BOOSTING)
    assert (fit.best_round, fit.valid_loss, trees.count_splits(fit.model)) == (
        3,
        None,
        {},
    )
    assert predict_probs(featureless_df, fit).prob.nunique() == 1


def test_trees_score_dense_and_sparse_vectors_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(trees, "BLOCK_CELLS", 6)
    tree = trees.build_tree([trees.Node(1, 0, 0.5), trees.Node(2, value=-1.0)])
    vectors = [
        Vectors.dense(0, 0, 1),
        Vectors.sparse(3, {}),
        Vectors.sparse(3, {2: 0.6}),
    ] * 3
    features_df = spark.createDataFrame(zip(vectors), ["features"]).coalesce(1)
    model = trees.remap_feature_indices([tree, tree], [2])
    args = as_sparse(col("features")), [model, [tree]]
    scored_df = features_df.select(
        trees.log_odds(*args), trees.log_odds(*args, only=lit(1))
    )
    all_model_scores, second_model_scores = zip(*scored_df.collect())
    assert list(all_model_scores) == [[0, -1], [-2, -1], [0, -1]] * 3
    np.testing.assert_equal(second_model_scores, [[np.nan, -1]] * 9)


def test_scoring_densifies_only_features_used_by_trees():
    nodes = [
        trees.Node(1, 900_000, 0.5),
        trees.Node(2, value=-1.0),
        trees.Node(3, value=2.0),
    ]
    used_features, ([tree],) = trees._compact_features([[trees.build_tree(nodes)]])
    vectors = pa.array(
        [{"size": 10**6, "indices": [n], "values": [1.0]} for n in (5, 900_000)]
    )
    ((_, block),) = trees._iter_dense_blocks(vectors, used_features)
    assert block.shape == (2, 2) and trees._predict_leaf_values(
        tree, block
    ).tolist() == [-1, 2]
