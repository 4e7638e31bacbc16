"""Numeric expressions for derived features."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    rint,
    try_divide,
    try_multiply,
    xxhash64,
)

RATE_SCALE = 100_000
MAX_BUCKET = 100


def rounded_rate(total: Column, count: Column) -> Column:
    """Return `total / count` rounded to five decimal places, or 0 if the count is 0.

    The scaled double is rounded half to even. `round` and `bround` use the decimal representation
    instead, which would give 23/320 a different value and therefore a different category.
    """
    return coalesce(rint(try_divide(total, count) * RATE_SCALE) / RATE_SCALE, lit(0.0))


def rate_to_fixed_point(rate: Column) -> Column:
    """Convert a rounded rate to integer units of 1e-5 for use as a category; null becomes 0."""
    return coalesce(rint(rate * RATE_SCALE), lit(0.0)).cast("long")


def minmax_bucket(value: Column, min_value: Column, max_value: Column) -> Column:
    """Min-max scale `value` to 0..100 and round down. Return 0 if the bounds are equal."""
    scaled = floor(try_divide(value - min_value, max_value - min_value) * MAX_BUCKET)
    return coalesce(scaled, lit(0)).cast("int")


def creative_area(height: Column, width: Column) -> Column:
    """Return the area of an ad creative in pixels, or null on overflow."""
    return try_multiply(height, width)


def shuffle_key(identifier: Column, seed: int) -> Column:
    """Return a deterministic, pseudorandom 64-bit hash of the identifier and seed."""
    return xxhash64(lit(seed), identifier)
