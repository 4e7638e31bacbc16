"""Uniform random shuffle into shards of exact sizes (Sanders, 1998; Gustedt, 2003).

The number of rows that each partition sends to each shard is sampled first, from the distribution
that a uniform permutation would give. Each partition then permutes its rows and splits them by
those counts, the rows are exchanged, and each shard permutes the rows it received.

Rows are processed with DataFrame functions only. Partitions are hash buckets of the key and
permutations are sorts by seeded hashes, so the result is independent of file layout, parallelism
and task retries. Each shard is permuted in *segments*, ranges of its sort key, so it never has to
fit in a single task.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from clickmill.llm.expressions import bisect_left_column, row_hash
from clickmill.operators.lookup import ROW_ID, with_row_ids
from clickmill.sources.local import create_local_dataframe

# Caps the count matrix at 32 MiB, which also bounds everything that is collected or broadcast.
MAX_MATRIX_CELLS = 2**22
MIN_PARTITIONS = 512
ROWS_PER_PARTITION = 250_000

_KEY_BITS = 63


def shard_rows(
    rows: DataFrame,
    n_shards: int,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    partition_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Add each row's zero-based `shard` and `slot`, its contiguous zero-based index in the shard.

    Shard sizes differ by at most one, with the larger shards first. Every row gets a unique slot,
    regardless of duplicates, nulls or text length. Rows with equal or null keys start in the same
    partition, ordered by a hash of all columns. If key skew pushes a partition past twice
    `partition_rows`, rows are partitioned by all columns instead. If duplicate rows still cause
    skew, they are salted by row position; only then does the result depend on the input layout.
    """
    if not 1 <= n_shards <= MAX_MATRIX_CELLS // MIN_PARTITIONS:
        raise ValueError(
            f"n_shards must be from 1 to {MAX_MATRIX_CELLS // MIN_PARTITIONS}"
        )
    n_rows = rows.count()
    target_partitions = max(math.ceil(n_rows / partition_rows), MIN_PARTITIONS)
    n_partitions = min(target_partitions, MAX_MATRIX_CELLS // n_shards)
    max_partition_rows = 2 * max(partition_rows, n_rows / n_partitions)
    for keyed_df in _iter_key_fallbacks(rows, key, seed):
        partitioned_df = keyed_df.withColumn(
            "partition", pmod("first_key", n_partitions)
        )
        partition_sizes = dict(
            sorted(partitioned_df.groupBy("partition").count().collect())
        )
        if max(partition_sizes.values(), default=0) <= max_partition_rows:
            break
    boundaries_df = broadcast(
        _compute_shard_boundaries(rows.sparkSession, partition_sizes, n_shards, seed)
    )

    def shard_ordered_by(*order_cols: str) -> DataFrame:
        return _assign_shards(
            partitioned_df, order_cols, boundaries_df, n_shards, n_partitions, seed
        )

    # Tie-breaking reorders rows without changing counts, so segment sizes need only the key columns.
    segment_sizes_df = shard_ordered_by("first_key").groupBy("shard", "segment").count()
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("segment"))
    offsets_df = segment_sizes_df.select(
        "shard", "segment", (running_total - col("count")).alias("offset")
    )
    segment_window = Window.partitionBy("shard", "segment").orderBy(
        "second_key", "partition", "rank"
    )
    numbered_df = (
        shard_ordered_by("first_key", "tie_break")
        .withColumn("place", row_number().over(segment_window) - 1)
        .join(broadcast(offsets_df), ["shard", "segment"])
    )
    row = col("row").withField("shard", col("shard"))
    return numbered_df.select(
        row.withField("slot", expr("offset + place")).alias("row")
    ).select("row.*")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write `shard_rows` output as new Parquet partitioned by shard, each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def draw_counts(partition_sizes: Sequence[int], n_shards: int, seed: int) -> np.ndarray:
    """Sample the communication matrix: the number of rows each partition sends to each shard."""
    rng = np.random.default_rng(seed % 2**64)
    base_size, remainder = divmod(sum(partition_sizes), n_shards)
    free_slots = base_size + (np.arange(n_shards) < remainder)
    matrix = np.zeros((len(partition_sizes), n_shards), np.int64)
    for partition, size in enumerate(partition_sizes):
        matrix[partition] = _sample_hypergeometric(rng, free_slots, size)
        free_slots -= matrix[partition]
    return matrix


def _sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample per-category counts from a multivariate hypergeometric distribution of any size.

    NumPy's sampler is limited to a population of one billion. Bernoulli sampling gives a uniform
    subset of nearly the right size, and the small difference is added or removed the same way.
    """
    counts = np.zeros_like(population)
    while deficit := sample_size - counts.sum():
        pool = population - counts if deficit > 0 else counts
        counts = counts + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return counts


def _iter_key_fallbacks(
    rows: DataFrame, key: Sequence[str], seed: int
) -> Iterator[DataFrame]:
    """Yield the rows with `first_key` hashed from the key, then salted by content, then by row id."""
    keyed_df = rows.select(
        xxhash64(lit(seed), *key).alias("first_key"),
        row_hash(rows).alias("tie_break"),
        struct("*").alias("row"),
    )
    yield keyed_df
    yield keyed_df.withColumn("first_key", xxhash64("first_key", "tie_break"))
    yield with_row_ids(keyed_df).withColumn("first_key", xxhash64("first_key", ROW_ID))


def _compute_shard_boundaries(
    spark: SparkSession, partition_sizes: Mapping[int, int], n_shards: int, seed: int
) -> DataFrame:
    """Compute, for each `partition`, the rank of the last row that it sends to each shard."""
    boundaries = draw_counts(list(partition_sizes.values()), n_shards, seed).cumsum(
        axis=1
    )
    return create_local_dataframe(
        spark, zip(partition_sizes, boundaries), "partition bigint, ends array<bigint>"
    )


def _assign_shards(
    partitioned_df: DataFrame,
    order_cols: Sequence[str],
    boundaries_df: DataFrame,
    n_shards: int,
    n_partitions: int,
    seed: int,
) -> DataFrame:
    """Permute each partition and add the `shard`, `second_key` and `segment` columns."""
    rank = row_number().over(Window.partitionBy("partition").orderBy(*order_cols))
    second_key = shiftrightunsigned(xxhash64(lit(seed), "partition", "rank"), 1)
    segment_bits = max((n_partitions // n_shards).bit_length(), 1)
    return (
        partitioned_df.withColumn("rank", rank)
        .join(boundaries_df, "partition")
        .withColumn("shard", bisect_left_column(col("ends"), col("rank"), n_shards))
        .withColumn("second_key", second_key)
        .withColumn("segment", shiftright("second_key", _KEY_BITS - segment_bits))
    )
