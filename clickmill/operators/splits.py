"""Deterministic holdouts and folds based on ids and a seed, never on row order or partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftrightunsigned, xxhash64

from clickmill.functions.numeric import shuffle_key
from clickmill.operators.numbering import add_row_numbers

HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 2018

_SAMPLE_BUCKETS = 1_000_000


def distinct_labels(labelled_df: DataFrame, label_col: str = "label") -> DataFrame:
    """Return one row per `instance_id` with its label. Duplicates are combined map-side."""
    return labelled_df.groupBy("instance_id").agg(F.max(label_col).alias(label_col))


def in_holdout(fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED) -> Column:
    """Return a predicate matching about `fraction` of instance ids, keeping duplicates together."""
    bucket = pmod(shuffle_key(col("instance_id"), seed), lit(_SAMPLE_BUCKETS))
    return bucket < round(fraction * _SAMPLE_BUCKETS)


def in_sample(fraction: float) -> Column:
    """Return a predicate matching about `fraction` of instance ids, independent of holdout and fold."""
    return (
        shiftrightunsigned(xxhash64(lit("sample"), "instance_id"), 11)
        < fraction * 2.0**53
    )


def add_stratified_fold(
    ids_df: DataFrame,
    n_folds: int,
    seed: int,
    label_col: str = "label",
    name: str = "fold",
) -> DataFrame:
    """Assign distinct ids to stratified folds whose sizes differ by at most one within each label.

    Ids are sorted by label, ordered pseudo-randomly within each label, and assigned round-robin.
    """
    order_by = [label_col, shuffle_key(col("instance_id"), seed), "instance_id"]
    numbered_df = add_row_numbers(ids_df, name, order_by, kind="long")
    return numbered_df.withColumn(name, (col(name) % n_folds).cast("int"))
