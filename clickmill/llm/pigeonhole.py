"""Find 64-bit fingerprints within a small Hamming distance, without comparing all pairs.

By the pigeonhole principle, if fingerprints are split into k blocks, two that differ in at most d
bits match on at least k - d blocks. They therefore share a *bucket*: the fingerprints with equal
bits in one choice of k - d blocks. An oversized bucket, such as one produced by a large group of
near duplicates, is split recursively by the same rule. Every close pair still shares a bucket,
and bucket sizes are bounded.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    explode,
    xxhash64,
)

from clickmill.llm.expressions import long_array_literal
from clickmill.llm.staging import materialize_and_free_shuffles

FINGERPRINT_BITS = 64
MAX_DISTANCE = 8
DEFAULT_BUCKET_SIZE = 1024

# More blocks give smaller buckets but more of them. Comparing against this many unrelated
# fingerprints costs about as much as shuffling a fingerprint to one more bucket.
_MAX_RANDOM_COLLISIONS = 64


def is_within_hamming_distance(
    left: Column, right: Column, max_distance: int
) -> Column:
    """Check whether two fingerprints differ in at most `max_distance` bits."""
    return bit_count(left.bitwiseXOR(right)) <= max_distance


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build one bitmask per block combination, using the fewest blocks that keep random
    collisions rare. The number of blocks affects the cost of a search, never its result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    n_blocks = max_distance + 1
    while n_fingerprints > _MAX_RANDOM_COLLISIONS * 2 ** (
        FINGERPRINT_BITS * (1 - max_distance / n_blocks)
    ):
        n_blocks += 1
    blocks = [
        sum(map(_bit_mask, range(offset, FINGERPRINT_BITS, n_blocks)))
        for offset in range(n_blocks)
    ]
    return [
        sum(combination)
        for combination in combinations(blocks, n_blocks - max_distance)
    ]


def find_close_bucket_members(
    fingerprints_df: DataFrame,
    max_distance: int,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Return each `fingerprint` with every `bucket` where it has a match within `max_distance`.

    `fingerprints_df` must be distinct and cheap to rescan. Every close pair shares a bucket in the
    result. Pairs are compared inside a semi-join on the bucket key and are never materialized.
    """
    left = col("own.fingerprint")
    right = col("other.fingerprint")
    same_bucket = col("own.bucket") == col("other.bucket")
    join_condition = (
        same_bucket
        & (left != right)
        & is_within_hamming_distance(left, right, max_distance)
    )
    matches_by_depth = [
        members_df.alias("own").join(
            members_df.alias("other").hint("merge"), join_condition, "left_semi"
        )
        for members_df in _iter_bounded_buckets(
            fingerprints_df, max_distance, bucket_size
        )
    ]
    return reduce(DataFrame.unionByName, matches_by_depth)


def _iter_bounded_buckets(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield the members of the buckets within the size limit, one DataFrame per split depth."""
    members_df = _assign_buckets(
        fingerprints_df,
        long_array_literal(build_block_masks(fingerprints_df.count(), max_distance)),
    )
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    # A bucket larger than 2**max_distance has enough varying bits for at least one per block.
    is_oversized = col("size") > max(bucket_size, 2**max_distance)
    while True:
        stats_df = members_df.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized_df = materialize_and_free_shuffles(
            stats_df.filter(is_oversized).drop("size")
        )
        if oversized_df.isEmpty():
            yield members_df
            return
        yield members_df.join(oversized_df, "bucket", "left_anti")
        refined_masks = _refine_masks(col("varying"), max_distance + 1).alias("masks")
        to_split_df = members_df.join(
            oversized_df.select("bucket", refined_masks), "bucket"
        )
        members_df = materialize_and_free_shuffles(
            _assign_buckets(to_split_df, col("masks")).distinct()
        )


def _assign_buckets(fingerprints_df: DataFrame, masks: Column) -> DataFrame:
    bucket = col("fingerprint").bitwiseAND(col("mask")).bitwiseXOR(xxhash64("mask"))
    exploded_df = fingerprints_df.select("fingerprint", explode(masks).alias("mask"))
    return exploded_df.select(bucket.alias("bucket"), "fingerprint")


def _refine_masks(varying_bits: Column, n_blocks: int) -> Column:
    """Build masks that each combine a bucket's constant bits with one block of its varying bits."""
    all_bits = long_array_literal(
        [_bit_mask(place) for place in range(FINGERPRINT_BITS)]
    )
    bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def build_mask(block_index: int) -> Column:
        block = F.filter(bits, lambda _, place: place % n_blocks == block_index)
        return aggregate(
            block, bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(n_blocks)))


def _bit_mask(place: int) -> int:
    """Return a signed 64-bit integer with only the bit at index `place` set."""
    return -(2**place) if place == FINGERPRINT_BITS - 1 else 2**place
