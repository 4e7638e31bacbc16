"""Tests for sketch estimates and fitted blend weights against brute-force Python references."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from clickmill.operators import sketches
from clickmill.operators.blend_weights import fit_weights
from clickmill.operators.prepare import add_log_date
from clickmill.operators.tags import tokenize
from clickmill.presets import NESTED_PAIRS, SKETCHED_PAIRS, SORTED_CODE_COLUMNS
from clickmill.queries import blends, estimates
from clickmill.queries.inputs import read_prepared_log
from tests.helpers import create_table_df, log_loss


@pytest.fixture(scope="module")
def log(spark, odd_folder):
    return (
        tokenize(add_log_date(read_prepared_log(spark, odd_folder)))
        .toArrow()
        .to_pandas()
    )


def close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_daily_and_cumulative_cardinality(spark, odd_folder, log):
    rows = estimates.approx_cardinality(spark, odd_folder).collect()
    assert len(rows) == len(SORTED_CODE_COLUMNS) * log.log_date.nunique()
    for column, day, daily, cumulative in rows:
        assert close(daily, log[column][log.log_date == day].nunique())
        assert close(cumulative, log[column][log.log_date <= day].nunique())


def test_distinct_counts_per_group(spark, odd_folder, log):
    exact = {
        (group_col, distinct_col, str(value)): (len(group), group.nunique())
        for group_col, distinct_col in NESTED_PAIRS
        for value, group in log.groupby(group_col)[distinct_col]
    }
    rows = estimates.approx_nunique(spark, odd_folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(exact)
    for row in rows:
        assert row.n_rows == exact[row[:3]][0]
        assert close(row.n_distinct, exact[row[:3]][1])


def test_distinct_counts_handle_large_group_and_empty_string(spark):
    df = spark.range(300_001).selectExpr(
        "sign(id) AS a", "IF(id > 0, string(id), '') AS b"
    )
    small_group, large_group = (
        sketches.estimate_distinct_counts(df, [("a", "b")]).orderBy("value_a").collect()
    )
    assert small_group.n_distinct == 1 and close(large_group.n_distinct, 300_000)


def test_pair_frequencies_are_never_underestimated(spark, odd_folder, log):
    actual = (
        estimates.approx_pair_frequency(spark, odd_folder)
        .toPandas()
        .merge(log[log.src == 1])
    )
    assert len(actual) == (log.src == 1).sum()
    for a, b in SKETCHED_PAIRS:
        counts = Counter(zip(log[a][log.src == 0], log[b][log.src == 0]))
        overcount = actual[f"n_{a}_{b}"] - [
            counts[pair] for pair in zip(actual[a], actual[b])
        ]
        assert overcount.between(0, 1).all()


def test_count_min_sketch_bounds_size_and_error_at_high_cardinality(spark):
    n_rows, pairs = 600_000, [("id", "b")]
    df = spark.range(n_rows).withColumn("b", lit("x"))
    sketch = sketches.build_count_min_sketch(df, pairs)
    assert sketch.count() <= sketches.COUNT_MIN_DEPTH * sketches.COUNT_MIN_WIDTH
    actual = (
        sketches.add_pair_estimates(df, sketch, pairs).toArrow()["n_id_b"].to_numpy()
    )
    assert actual.min() >= 1 and actual.max() <= 1 + math.ceil(n_rows / 10_000)


def assert_frequency_estimates_close(estimated, exact, n_rows):
    assert {token for token, n in exact.items() if n >= 0.01 * n_rows} <= set(estimated)
    for token, estimate in estimated.items():
        assert exact[token] >= 0.005 * n_rows
        assert abs(estimate - exact[token]) <= 0.005 * n_rows


def test_frequent_tags(spark, odd_folder, log):
    actual = dict(estimates.approx_frequent_tags(spark, odd_folder).collect())
    assert_frequency_estimates_close(
        actual, Counter(np.concatenate(log.tokens)), len(log)
    )


@pytest.mark.parametrize(
    "max_capacity", [1_000_000, 1000], ids=["one sketch", "several"]
)
def test_frequent_tags_with_long_tail_of_rare_tags(cramped, monkeypatch, max_capacity):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 3)
    monkeypatch.setattr(sketches, "FREQUENT_ITEMS_MAX_CAPACITY", max_capacity)
    n_rows = 60_000
    tags_expr = (
        "concat('own', id, ',common', id % 100, ',scarce', id % 250) AS user_tags"
    )
    actual = sketches.estimate_frequent_tags(
        cramped.range(0, n_rows, 1, 5).selectExpr(tags_expr)
    ).collect()
    assert_frequency_estimates_close(
        dict(actual), Counter({f"common{n}": 600 for n in range(100)}), n_rows
    )


def test_frequent_tags_are_empty_without_valid_tags(cramped):
    assert (
        sketches.estimate_frequent_tags(
            cramped.range(5).selectExpr("'x' AS user_tags")
        ).collect()
        == []
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, odd_folder, tables):
    probs = (
        pd.DataFrame(tables["fold_probs"])
        .query("0 <= prob <= 1")
        .groupby(["run_id", "fold"])
    )
    rows = estimates.approx_score_quantiles(spark, odd_folder).collect()
    assert len(rows) == len(sketches.QUANTILE_PERCENTS) * probs.ngroups
    for run_id, fold, pct, n_values, prob in rows:
        values = np.sort(probs.get_group((run_id, fold)).prob)
        ranks = np.flatnonzero(values == prob) + 1
        assert n_values == len(values)
        assert abs(ranks - pct * n_values / 100).min() <= 0.001 * n_values + 1


def assert_optimal_weights(fitted, predictions, impressions):
    valid = pd.DataFrame(predictions).query("0 <= prob <= 1").drop_duplicates()
    probs = valid.pivot(index="instance_id", columns="run_id", values="prob").dropna()
    clicks = pd.Series({row["instance_id"]: row["click"] for row in impressions})
    probs = probs[probs.index.isin(clicks.index)]
    clicks = clicks[probs.index]
    grid = [(a, b, 50 - a - b) for a in range(51) for b in range(51 - a)]
    best_grid_loss = min(
        log_loss(clicks, probs.values @ weights / 50) for weights in grid
    )
    fitted = fitted.toPandas().sort_values("run_id")
    assert (fitted.weight >= 0).all() and fitted.weight.sum() == pytest.approx(
        1, abs=1e-12
    )
    assert (fitted.n_rows == len(probs)).all()
    assert fitted.log_loss[0] == pytest.approx(
        log_loss(clicks, probs.values @ fitted.weight)
    )
    assert fitted.log_loss[0] <= best_grid_loss * (1 + 1e-5)


def test_fitted_weights_are_no_worse_than_grid_search(spark, odd_folder, tables):
    fitted = blends.fit_blend_weights(spark, odd_folder)
    assert_optimal_weights(
        fitted, tables["validation_probs"], tables["train_impressions"]
    )


@pytest.mark.parametrize("third_run", ["own errors", "a copy", "always sure"])
def test_weights_are_optimal_for_independent_duplicate_or_overconfident_runs(
    spark, third_run
):
    rng = np.random.default_rng(3)
    true_probs = rng.uniform(0.1, 0.9, 500)
    runs = [np.clip(true_probs + rng.normal(0, 0.2, 500), 0, 1) for _ in range(3)]
    runs[2] = {
        "own errors": runs[2],
        "a copy": runs[0],
        "always sure": true_probs.round(),
    }[third_run]
    impressions = [
        {"instance_id": n, "click": int(rng.random() < p)}
        for n, p in enumerate(true_probs)
    ]
    predictions = [
        {"instance_id": n, "run_id": run_id, "fold": 0, "prob": prob}
        for run_id, probs in enumerate(runs)
        for n, prob in enumerate(probs)
    ]
    validation_df = create_table_df(spark, "validation_probs", predictions)
    fitted = fit_weights(
        validation_df, create_table_df(spark, "train_impressions", impressions)
    )
    assert_optimal_weights(fitted, predictions, impressions)


def test_fitted_blend_is_weighted_average_of_complete_runs(spark, odd_folder, tables):
    weights = blends.fit_blend_weights(spark, odd_folder).toPandas().query("weight > 0")
    run_scores = blends.blend_mean(spark, odd_folder).toPandas().dropna().merge(weights)
    expected = {
        instance_id: np.average(runs.predicted_score, weights=runs.weight)
        for instance_id, runs in run_scores.groupby("instance_id")
    }
    actual = (
        blends.blend_with_fitted_weights(spark, odd_folder)
        .toPandas()
        .set_index("instance_id")
    )
    assert len(actual) == len(tables["score_impressions"])
    assert actual.predicted_score.dropna().to_dict() == pytest.approx(expected)
