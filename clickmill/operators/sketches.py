"""Approximate aggregations using mergeable sketches, for when exact ones shuffle too much data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    octet_length,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from clickmill.functions.probability import valid_probability
from clickmill.functions.text import tag_tokens

# The HyperLogLog standard error is 0.8% with 2**14 buckets and 1.2% with 2**13.
CARDINALITY_LG_K = 14
PER_VALUE_LG_K = 13

# One count-min row overestimates by more than n_rows / 10,000 with probability at most
# 10,000 / 2**16, so the probability that all four do is below 0.1%.
COUNT_MIN_WIDTH = 2**16
COUNT_MIN_DEPTH = 4

# The error of a frequent-items sketch is at most this factor * input size / capacity.
FREQUENT_ITEMS_ERROR = 3.5
FREQUENT_ITEMS_MAX_CAPACITY = 1_000_000
SKETCHES_PER_MERGE = 256

QUANTILE_ACCURACY = 10_000
QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def estimate_daily_cardinality(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's daily and cumulative distinct count for every `log_date`."""
    # Hash the values first because the sketch ignores empty strings.
    sketches = [hll_sketch_agg(xxhash64(c), CARDINALITY_LG_K).alias(c) for c in columns]
    cumulative_window = Window.partitionBy("column_name").orderBy("log_date")
    return (
        rows.groupBy("log_date")
        .agg(*sketches)
        .unpivot("log_date", list(columns), "column_name", "sketch")
        .select(
            "column_name",
            "log_date",
            hll_sketch_estimate("sketch").alias("n_on_date"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "n_to_date"
            ),
        )
    )


def estimate_distinct_counts(
    rows: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """For each column pair, estimate the second column's distinct count per value of the first."""
    pair_structs = [
        struct(
            col(group_col).cast("string").alias("value_a"),
            lit(pair_idx).alias("pair_no"),
            xxhash64(value_col).alias("part"),
        )
        for pair_idx, (group_col, value_col) in enumerate(pairs)
    ]
    group_cols, value_cols = (lit(list(columns)) for columns in zip(*pairs))
    sketch = hll_sketch_agg("part", PER_VALUE_LG_K)
    return (
        rows.select(inline(array(*pair_structs)))
        .groupBy("value_a", "pair_no")
        .agg(
            count("*").alias("n_rows"), hll_sketch_estimate(sketch).alias("n_distinct")
        )
        .select(
            get(group_cols, "pair_no").alias("column_a"),
            get(value_cols, "pair_no").alias("column_b"),
            "value_a",
            "n_rows",
            "n_distinct",
        )
    )


def build_count_min_sketch(
    rows: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a count-min sketch of value pairs, with at most depth * width rows per column pair."""
    counters = [
        counter
        for pair_counters in _counter_indices(pairs)
        for counter in pair_counters
    ]
    return (
        rows.select(explode(array(*counters)).alias("counter"))
        .groupBy("counter")
        .count()
    )


def add_pair_estimates(
    rows: DataFrame, sketch: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Add `n_<a>_<b>` for each pair: the minimum of the row's counters, never an underestimate.

    `pairs` must match those used to build the sketch. The sketch has a fixed size, so it is
    broadcast, and all joins reuse that broadcast.
    """
    joined_df = rows
    estimates = []
    for (a, b), counters in zip(pairs, _counter_indices(pairs)):
        count_cols = [f"_{a}_{b}_{depth}" for depth in range(len(counters))]
        for name, counter in zip(count_cols, counters):
            renamed_sketch = broadcast(sketch.toDF(f"{name}_counter", name))
            joined_df = joined_df.join(
                renamed_sketch, counter == col(f"{name}_counter"), "left"
            )
        estimates.append(least(*map(zeroifnull, count_cols)).alias(f"n_{a}_{b}"))
    return joined_df.select(*rows.columns, *estimates)


def estimate_frequent_tags(
    rows: DataFrame, min_share: float = 0.01, error: float = 0.005
) -> DataFrame:
    """Find tags in at least `min_share` of the rows, overcounting by at most `error` * row count.

    Sketch capacity depends on the mean tag list length, not on the number of rows or tags.
    Tags are sharded by hash across as many sketches as that capacity requires.
    Sketches are merged in two stages, so no single task reads the sketches of all partitions.
    """
    # Each tag takes at least two characters plus a separator.
    max_tags = floor((octet_length("user_tags") + 1) / 3)
    n_rows, n_tags = rows.agg(count("*"), zeroifnull(F.sum(max_tags))).first()
    tags_per_row = max(n_tags / max(n_rows, 1), 1)
    capacity = math.ceil(
        FREQUENT_ITEMS_ERROR * tags_per_row / min(error, min_share / 2)
    )
    n_shards = math.ceil(capacity / FREQUENT_ITEMS_MAX_CAPACITY)
    counts_df = _sketch_tags(rows, n_shards, min(capacity, FREQUENT_ITEMS_MAX_CAPACITY))
    return counts_df.filter(col("n_rows") / max(n_rows, 1) >= min_share)


def estimate_score_quantiles(
    predictions: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate quantiles of the valid probabilities for each run and fold."""
    quantiles = percentile_approx(
        "prob", [pct / 100 for pct in percents], QUANTILE_ACCURACY
    )
    exploded_quantiles = explode(
        map_from_arrays(lit(list(percents)), "quantiles")
    ).alias("pct", "prob")
    return (
        predictions.filter(valid_probability(col("prob")).isNotNull())
        .groupBy("run_id", "fold")
        .agg(count("*").alias("n_values"), quantiles.alias("quantiles"))
        .select("run_id", "fold", "n_values", exploded_quantiles)
        .select("run_id", "fold", "pct", "n_values", "prob")
    )


def _counter_indices(pairs: Sequence[tuple[str, str]]) -> list[list[Column]]:
    """For each column pair, return the input row's counter index at each depth of the sketch."""

    def counter_index(sketch_row: int, pair: tuple[str, str]) -> Column:
        bucket = pmod(xxhash64(lit(sketch_row), *pair), lit(COUNT_MIN_WIDTH))
        return bucket + sketch_row * COUNT_MIN_WIDTH

    return [
        [
            counter_index(pair_idx * COUNT_MIN_DEPTH + depth, pair)
            for depth in range(COUNT_MIN_DEPTH)
        ]
        for pair_idx, pair in enumerate(pairs)
    ]


def _explode_tags(rows: DataFrame) -> DataFrame:
    return rows.select(explode(tag_tokens(col("user_tags"))).alias("token"))


def _sketch_tags(rows: DataFrame, n_shards: int, capacity: int) -> DataFrame:
    return (
        _explode_tags(rows)
        .withColumn("merge_no", floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy("merge_no", pmod(xxhash64("token"), lit(n_shards)).alias("share"))
        .agg(expr(f"approx_top_k_accumulate(token, {capacity})").alias("sketch"))
        .groupBy("share")
        .agg(expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"))
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {capacity})) AS (token, n_rows)"
        )
    )
