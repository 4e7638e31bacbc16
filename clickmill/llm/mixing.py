"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are aggregated per source on the map side, and the sampling plan is joined back to the
documents as a size-aware lookup, so a source that dominates the corpus does not cause skew.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from clickmill.llm.expressions import unique_column_name, word_count
from clickmill.llm.staging import materialize_and_free_shuffles
from clickmill.operators.lookup import build_lookup, join_lookups

MAX_RATE = 3.0

# Null-safe join key: null is a valid source and must not collide with any source name.
_SOURCE_KEY = "coalesce(concat('=', source), '')"
_PLAN_COLUMNS = ("source_size", "target", "rate")
_DOUBLE_BITS = 53


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_rate: float = MAX_RATE,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability rate - floor(rate).

    `size` is a document's token count and defaults to its word count; null counts as 0. Sampling
    rates come from `plan_mix`. Adds `size`, `source_size`, `target`, `rate`, `n_copies` and a
    zero-based `copy_no`. With `keep_unused`, an unsampled document is returned once, with a null
    `copy_no`.

    The extra copy is sampled by a hash of seed, id and text, so reruns are deterministic and rows
    with a null id are still sampled individually. Duplicate rows each count towards their source's
    size and get the same number of copies. Null and empty texts have size 0 and are sampled at
    their source's rate.
    """
    size = word_count("text") if size is None else coalesce(size.cast("bigint"), lit(0))
    sized_df = docs.withColumn("size", size)
    join_key = unique_column_name(docs, "source")
    plan_df = plan_mix(sized_df, weights, budget_share, max_rate)
    rates_df = plan_df.selectExpr(
        f"{_SOURCE_KEY} AS {join_key}", *_PLAN_COLUMNS, "n_docs"
    )
    lookup = replace(
        build_lookup(rates_df, [join_key], demand="n_docs"), on={join_key: _SOURCE_KEY}
    )
    # Pack the row into a struct so that the lookup's columns cannot collide with input columns.
    joined_df = join_lookups(
        sized_df.select("source", struct("*").alias("row")), lookup
    )

    sample_hash = xxhash64(lit(seed), "row.doc_id", "row.text")
    uniform = shiftrightunsigned(sample_hash, 64 - _DOUBLE_BITS) / 2.0**_DOUBLE_BITS
    base_copies = floor("rate")
    n_copies = (base_copies + (uniform < col("rate") - base_copies).cast("int")).cast(
        "int"
    )
    row = col("row")
    for name in _PLAN_COLUMNS:
        row = row.withField(name, col(name))
    sampled_df = joined_df.select(
        row.withField("n_copies", n_copies).alias("row")
    ).select("row.*")
    copy_numbers = when(col("n_copies") > 0, sequence(lit(0), col("n_copies") - 1))
    return sampled_df.withColumn(
        "copy_no", (explode_outer if keep_unused else explode)(copy_numbers)
    )


def plan_mix(
    sized_df: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """Compute `n_docs`, `source_size`, `target` and `rate` per `source` from each row's `size`.

    The budget, `budget_share` of the total size, is allocated in proportion to each source's
    `weight` in `weights`. Targets are capped at `max_rate` times the source's size; the excess is
    redistributed by weight, and is left unallocated only if every source is capped. Multiple
    weights for one source are summed. A source with size 0, or without a positive finite weight,
    gets rate 0.
    """
    if budget_share < 0 or max_rate <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_rate must be positive"
        )
    totals_df = sized_df.groupBy("source").agg(
        count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    valid_weights_df = (
        weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
        .groupBy(col("source").alias("weighted"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    joined_df = totals_df.join(
        valid_weights_df, col("source").eqNullSafe(col("weighted")), "left"
    )
    sources_df = materialize_and_free_shuffles(
        joined_df.drop("weighted").fillna(0, ["source_size", "weight"])
    )
    cap = col("source_size") * float(max_rate)
    allocation = when(
        col("weight") > 0,
        col("weight") * _solve_size_per_weight(sources_df, cap, budget_share),
    )
    target = least(allocation.otherwise(0.0), cap)
    rate = least(target / greatest("source_size", lit(1)), lit(float(max_rate)))
    return sources_df.withColumns({"target": target, "rate": rate})


def _solve_size_per_weight(
    sources_df: DataFrame, cap: Column, budget_share: float
) -> float:
    """Solve for the size per unit of weight by water-filling, until no more sources are capped."""
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight > cap
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return float("inf")
        next_estimate = (budget_share * total_size - capped_size) / uncapped_weight
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate
