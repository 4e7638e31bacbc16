"""Conversion of feature matrices to MLlib training examples."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    first,
    lit,
    when,
    xxhash64,
)

from clickmill.functions.vectors import as_sparse, select_sparse_vector
from clickmill.models.settings import BoostingSettings, FoldSettings
from clickmill.operators.sparse import with_cells
from clickmill.operators.splits import add_stratified_fold, in_sample
from clickmill.schema import UNLABELLED
from clickmill.session import checkpoint
from clickmill.sources.local import collect_bounded

# MLlib does not support missing values. This sentinel is below every code, flag and rate, so a
# tree can separate nulls with one split.
NULL_FEATURE = -2.0

MAX_MODEL_FEATURES = 1_000_000

# MLlib stores four bytes per cell, including zeros. Partitions are sized by cell count: small
# enough to fit in task memory, and large enough to justify scheduling a task per tree level.
MAX_PARTITION_CELLS = 50_000_000
MIN_PARTITION_CELLS = 1_000_000

# MLlib samples rows per partition, so the partition count must not depend on the cluster.
PREFERRED_PARTITIONS = 8

# VectorSlicer iterates over all indices for every row. Above this limit, use a lookup instead.
MAX_SLICED_POSITIONS = 2000

# An id is a hot key if it appears in more than 1 / MAX_HOT_IDS of the rows, which bounds the count.
MAX_HOT_IDS = 10_000

_NON_KEY_COLUMNS = ("features", "label", "weight", "fold")


def assemble_dense_vectors(matrix_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the feature columns with a single `features` vector."""
    values_sql = ", ".join(
        f"coalesce(double(`{name}`), {NULL_FEATURE}D)" for name in features
    )
    return matrix_df.withColumn(
        "features", array_to_vector(expr(f"array({values_sql})"))
    ).drop(*features)


def assemble_sparse_vectors(matrix_df: DataFrame, features: Sequence[Row]) -> DataFrame:
    """Replace a sparse matrix's cells with a vector of the given catalog features, in order."""
    slots = pa.array([feature.slot for feature in features], pa.int32())
    vector = select_sparse_vector(col("slots"), col("cells"), slots)
    return (
        with_cells(matrix_df, ones=False)
        .withColumn("features", vector)
        .drop("slots", "cells")
    )


def slice_vectors(examples_df: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Slice `features` to `indices`, or to a single constant feature if `indices` is empty."""
    if not indices:
        return examples_df.withColumn("features", array_to_vector(array(lit(0.0))))
    if len(indices) > MAX_SLICED_POSITIONS:
        vector = as_sparse(col("features"))
        selected_indices = pa.array(indices, pa.int32())
        return examples_df.withColumn(
            "features",
            select_sparse_vector(vector.indices, vector["values"], selected_indices),
        )
    slicer = VectorSlicer(
        inputCol="all_features", outputCol="features", indices=list(indices)
    )
    renamed_df = examples_df.withColumnRenamed("features", "all_features")
    return slicer.transform(renamed_df).drop("all_features")


def is_in_training_sample(n_labelled: int, settings: BoostingSettings) -> Column:
    """Return a predicate that selects the training sample from `n_labelled` labelled rows."""
    return in_sample(settings.max_fit_rows / max(n_labelled, 1))


def find_splittable_keys(
    sample_df: DataFrame, array_col: str, output_col: str, settings: BoostingSettings
) -> DataFrame:
    """Return the feature keys in `array_col` that a tree could split on, as column `output_col`.

    One side of any split contains only non-zero values, so no tree can use a feature with fewer
    non-zero values than the minimum leaf size. Dropping these features does not change the model.
    """
    counts_df = (
        sample_df.select(explode_outer(array_col).alias(output_col))
        .groupBy(output_col)
        .count()
    )
    return counts_df.filter(col("count") >= settings.min_leaf_rows).select(output_col)


def get_splittable_features(
    catalog_df: DataFrame, train_df: DataFrame, settings: BoostingSettings
) -> list[Row]:
    """Return (`slot`, `feature`) rows for the catalog features that pass `find_splittable_keys`."""
    sample_df = train_df.filter(is_in_training_sample(train_df.count(), settings))
    slots_df = find_splittable_keys(with_cells(sample_df), "slots", "slot", settings)
    features_df = catalog_df.join(slots_df, "slot", "left_semi").select(
        "slot", "feature"
    )
    error_context = "features to split on; lower max_fit_rows"
    return sorted(collect_bounded(features_df, MAX_MODEL_FEATURES, error_context))


def assign_folds(labelled_df: DataFrame, fold_settings: FoldSettings) -> DataFrame:
    """Return each distinct `instance_id` with its stratified `fold` and row count, `n_rows`."""
    ids_df = labelled_df.groupBy("instance_id").agg(
        F.max("label").alias("label"), count("*").alias("n_rows")
    )
    return add_stratified_fold(ids_df, fold_settings.count, fold_settings.seed).drop(
        "label"
    )


def with_folds(df: DataFrame, folds_df: DataFrame) -> DataFrame:
    """Add each labelled impression's `fold` from `assign_folds`, using one shuffle equi-join.

    The few hot keys are broadcast. Their rows, and all unlabelled rows, go through the join with a
    salt that never matches, so no id can cause partition skew.
    """
    n_rows = folds_df.agg(F.sum("n_rows")).first()[0] or 0
    hot_keys_df = folds_df.filter(col("n_rows") > max(n_rows / MAX_HOT_IDS, 1))
    is_labelled = col("label") != UNLABELLED
    needs_fold = is_labelled & col("_hot_fold").isNull()
    salt = when(needs_fold, 0).otherwise(xxhash64(*_get_key_columns(df)).bitwiseOR(1))
    hot_folds_df = broadcast(hot_keys_df.selectExpr("instance_id", "fold AS _hot_fold"))
    # Spark would drop a literal salt from the shuffle key. Counts are never negative, so this is 0.
    unsalted_df = folds_df.selectExpr(
        "instance_id", "least(n_rows, 0L) AS _salt", "fold"
    )
    return (
        df.join(hot_folds_df, "instance_id", "left")
        .withColumn("_salt", salt)
        .join(unsalted_df, ["instance_id", "_salt"], "left")
        .select(
            *df.columns, when(is_labelled, coalesce("_hot_fold", "fold")).alias("fold")
        )
    )


def merge_duplicate_rows(
    vectors_df: DataFrame, folds_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate rows, storing the count as `weight`, and add `fold` if `folds_df` is given."""
    merged_df = vectors_df.groupBy(*_get_key_columns(vectors_df), "label").agg(
        first("features").alias("features"), count("*").cast("double").alias("weight")
    )
    return merged_df if folds_df is None else with_folds(merged_df, folds_df)


def build_training_examples(
    merged_df: DataFrame, n_rows: int, n_features: int, settings: BoostingSettings
) -> DataFrame:
    """Select the training sample from `n_rows` deduplicated labelled rows and checkpoint it."""
    sample_df = merged_df.filter(is_in_training_sample(n_rows, settings))
    return repartition_and_store(
        sample_df, min(n_rows, settings.max_fit_rows) * n_features
    )


def repartition_and_store(examples_df: DataFrame, n_cells: int) -> DataFrame:
    """Checkpoint examples in balanced, sorted partitions so MLlib's sampling is deterministic."""
    preferred_partitions = min(PREFERRED_PARTITIONS, n_cells // MIN_PARTITION_CELLS)
    n_partitions = max(
        2, preferred_partitions, math.ceil(n_cells / MAX_PARTITION_CELLS)
    )
    key_columns = _get_key_columns(examples_df)
    return checkpoint(
        examples_df.repartition(n_partitions, *key_columns).sortWithinPartitions(
            *key_columns
        )
    )


def _get_key_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in _NON_KEY_COLUMNS]
