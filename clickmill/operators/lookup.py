"""Skew-resistant many-to-one joins for lookup tables of any size.

Each lookup table is materialized once and its size estimated. All lookups in a join share one
broadcast budget. A table that fits its share is broadcast in full. For a larger table, only the
*head* is broadcast: as many of the most referenced entries as fit. Rows that match the head need
no shuffle. The remaining rows have rare keys, so their shuffle join with the *tail* is not skewed.
"""

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from clickmill.functions.vectors import translate
from clickmill.session import checkpoint, materialize_parquet

BROADCAST_SETTING = "spark.clickmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024**2

# Optional lookup table column: the number of input rows that reference the entry.
REF_COUNT = "_demand"
ROW_ID = "_row_id"

# Whole-stage codegen emits one Java method for a chain of joins, and the JVM does not JIT-compile
# methods over 8,000 bytes. A no-op coalesce ends the method without moving any rows.
JOINS_PER_METHOD = 12
_PARTITION_COUNT_UPPER_BOUND = 10**8

# Entries are added to the head in log-scale buckets of reference count. No 64-bit count can reach
# the bucket reserved for hot keys.
_BUCKETS_PER_DOUBLING = 8
_HOT_KEY_BUCKET = 64 * _BUCKETS_PER_DOUBLING

_ENTRY_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_UNRESOLVED_ID = "_open_id"
_IN_HEAD = "_in_head"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with at most one entry per key, and its estimated size.

    `on` maps each key column of `entries` to the SQL expression for the input row's join key.
    `names` renames the output columns. Several lookups can therefore share the same `entries`
    object, which must then have a `REF_COUNT` column and is broadcast and joined once for all.
    """

    entries: DataFrame
    on: Mapping[str, str]
    n_bytes: int
    names: Mapping[str, str] = field(default_factory=dict)

    @property
    def values(self) -> dict[str, str]:
        """Mapping from each value column of `entries` to its output column name."""
        value_cols = (
            name for name in self.entries.columns if name not in (*self.on, REF_COUNT)
        )
        return {name: self.names.get(name, name) for name in value_cols}


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum total bytes that the lookups in one join may broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_entry_bytes(entries: DataFrame) -> Column:
    """Estimate the hash table memory used by a row of numbers, strings and numeric arrays."""
    size_exprs = [str(_ENTRY_OVERHEAD_BYTES + _FIELD_BYTES * len(entries.columns))]
    for name, dtype in entries.dtypes:
        if dtype == "string":
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"{_FIELD_BYTES} * coalesce(array_size({name}), 0)")
    return expr(" + ".join(size_exprs))


def build_lookup(
    entries: DataFrame, on: Sequence[str], demand: str | None = None
) -> Lookup:
    """Checkpoint a lookup table with join keys `on` and estimate its size.

    `demand` names a column with the number of input rows referencing each entry, which avoids
    recounting them; keys without an entry are then assumed to be rare. It is required for
    streaming input, which cannot be counted.
    """
    entries_df = checkpoint(
        entries.withColumnRenamed(demand, REF_COUNT) if demand else entries
    )
    n_bytes = entries_df.agg(F.sum(estimate_entry_bytes(entries_df))).first()[0] or 0
    return Lookup(entries_df, dict(zip(on, on)), n_bytes)


def join_lookups(
    df: DataFrame, *lookups: Lookup, budget: int | None = None
) -> DataFrame:
    """Left-join each lookup to `df`, returning every input row exactly once.

    A large lookup makes Spark read `df` twice, so it must be deterministic. `budget` overrides
    the session's broadcast budget, for plans that join more than once.
    """
    budget = get_broadcast_budget(df.sparkSession) if budget is None else budget
    lookups_by_table = defaultdict(list)
    for lookup in lookups:
        lookups_by_table[id(lookup.entries)].append(lookup)
    table_budget = compute_fair_share(
        [group[0].n_bytes for group in lookups_by_table.values()], budget
    )
    if large_groups := [
        group for group in lookups_by_table.values() if group[0].n_bytes > table_budget
    ]:
        df = _join_large_lookups(df, large_groups, table_budget)
    return _join_broadcasts(
        df, [lookup for lookup in lookups if lookup.n_bytes <= table_budget]
    )


def compute_fair_share(sizes: Sequence[int], budget: int) -> int:
    """Return the max-min fair size limit per table, redistributing what small tables don't use."""
    remaining = budget
    for n_smaller, size in enumerate(sorted(sizes)):
        if size > (share := remaining // (len(sizes) - n_smaller)):
            return share
        remaining -= size
    return budget


def look_up_elements(
    df: DataFrame,
    keys: Column,
    lookup: Lookup,
    name: str,
    budget: int | None = None,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Add the column `name`: a sorted array of the lookup values for each row's distinct `keys`.

    The lookup must have one key column and one value column. Unmatched keys are skipped. The head
    is applied map-side, and only rows with keys that may be in the tail are shuffled.
    If there is a tail, the rows are materialized once, so list only the needed columns in `keep`.
    """
    budget = get_broadcast_budget(df.sparkSession) if budget is None else budget
    (key_col,), (value_col,) = lookup.on, lookup.values
    head, tail = lookup.entries, None
    if lookup.n_bytes > budget:
        (counted_entries,) = _with_ref_counts(
            [lookup], df.select(explode(keys).alias(key_col))
        )
        head, tail = _split_head_tail(counted_entries, budget)
    mapped_df = df.select(
        *keep, translate(keys, head.select(key_col, value_col)).alias("_answer")
    )
    head_values = col("_answer.found")
    unresolved_keys = col("_answer.unknown")
    if tail is None:
        return mapped_df.withColumn(name, sort_array(head_values)).drop("_answer")
    # Materialize first: otherwise each filter inlines the key expressions and doubles planning time.
    mapped_df = with_row_ids(mapped_df, _UNRESOLVED_ID)
    unresolved_df = mapped_df.filter(F.size(unresolved_keys) > 0)
    tail_values_df = (
        unresolved_df.select(_UNRESOLVED_ID, explode(unresolved_keys).alias(key_col))
        .join(tail.hint("merge"), key_col)
        .groupBy(_UNRESOLVED_ID)
        .agg(collect_list(value_col).alias("_late"))
    )
    return (
        mapped_df.filter(F.size(unresolved_keys) == 0)
        .unionByName(
            unresolved_df.join(tail_values_df, _UNRESOLVED_ID, "left"),
            allowMissingColumns=True,
        )
        .withColumn(
            name, sort_array(coalesce(concat(head_values, "_late"), head_values))
        )
        .drop("_answer", "_late", _UNRESOLVED_ID)
    )


def with_row_ids(df: DataFrame, name: str = ROW_ID) -> DataFrame:
    """Add a unique id to each row, including duplicates, materialized to be stable on retries."""
    return materialize_parquet(df.withColumn(name, monotonically_increasing_id()))


def aggregate_element_lookups(
    df: DataFrame, elements: Column, lookup: Lookup, **aggregations: Column
) -> DataFrame:
    """Look up every element of each row's array, and aggregate the results per row.

    `df` must come from `with_row_ids`. `elements` is a generator such as `explode` that yields the
    join key columns missing from `df`. The result contains the row id and the aggregations.
    """
    joined_df = join_lookups(df.select("*", elements), lookup)
    return joined_df.groupBy(ROW_ID).agg(
        *(agg.alias(name) for name, agg in aggregations.items())
    )


def _left_join(df: DataFrame, lookup: Lookup) -> DataFrame:
    key_aliases = {name: f"_entry_{name}" for name in lookup.on}
    join_condition = " AND ".join(
        f"{key_sql} = {key_aliases[name]}" for name, key_sql in lookup.on.items()
    )
    entries = lookup.entries.withColumnsRenamed(key_aliases | lookup.values)
    return df.join(entries, expr(join_condition), "left").drop(
        REF_COUNT, *key_aliases.values()
    )


def _join_broadcasts(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    for n_joined, lookup in enumerate(lookups):
        if n_joined and n_joined % JOINS_PER_METHOD == 0:
            df = df.coalesce(_PARTITION_COUNT_UPPER_BOUND)
        df = _left_join(df, replace(lookup, entries=broadcast(lookup.entries)))
    return df


def _join_large_lookups(
    df: DataFrame, lookup_groups: Sequence[Sequence[Lookup]], table_budget: int
) -> DataFrame:
    """Broadcast-join the heads, then join only the unresolved rows to the tails."""
    heads, tails = [], []
    for group, entries in zip(
        lookup_groups, _with_ref_counts([first for first, *_ in lookup_groups], df)
    ):
        head, tail = _split_head_tail(entries, table_budget)
        head, tail = head.withColumn(_IN_HEAD, lit(True)), tail.hint("merge")
        tails.append([])
        for lookup in group:
            marker_col = f"{_IN_HEAD}_{len(heads)}"
            not_null_checks = (
                expr(key_sql).isNotNull() for key_sql in lookup.on.values()
            )
            is_unresolved = reduce(
                operator.and_, not_null_checks, col(marker_col).isNull()
            )
            heads.append(
                replace(
                    lookup, entries=head, names={**lookup.names, _IN_HEAD: marker_col}
                )
            )
            tails[-1].append((replace(lookup, entries=tail), is_unresolved))
    joined_df = _join_broadcasts(df, heads)
    any_unresolved = reduce(
        operator.or_, (is_unresolved for group in tails for _, is_unresolved in group)
    )
    tail_joined_df = _join_tails(joined_df.filter(any_unresolved), tails)
    marker_cols = (head.names[_IN_HEAD] for head in heads)
    return (
        joined_df.filter(~any_unresolved).unionByName(tail_joined_df).drop(*marker_cols)
    )


def _with_ref_counts(lookups: Sequence[Lookup], df: DataFrame) -> list[DataFrame]:
    """Return each lookup's entries with reference counts, computing missing counts in one pass.

    Counted keys without an entry get a null-valued one, since they may also be hot.
    """
    tables = [lookup.entries for lookup in lookups]
    uncounted_indices = [
        i for i, entries in enumerate(tables) if REF_COUNT not in entries.columns
    ]
    if not uncounted_indices:
        return tables
    key_exprs = [
        expr(f"IF(_lookup_no = {i}, {key_sql}, NULL)").alias(f"_{i}_{name}")
        for i in uncounted_indices
        for name, key_sql in lookups[i].on.items()
    ]
    exploded_df = df.withColumn("_lookup_no", explode(lit(uncounted_indices)))
    counts_df = exploded_df.groupBy("_lookup_no", *key_exprs).agg(
        count("*").alias(REF_COUNT)
    )
    materialized_df = materialize_parquet(counts_df, partition_by=["_lookup_no"])
    for i in uncounted_indices:
        key_cols = (col(f"_{i}_{name}").alias(name) for name in lookups[i].on)
        ref_counts_df = materialized_df.filter(col("_lookup_no") == i).select(
            *key_cols, REF_COUNT
        )
        tables[i] = checkpoint(
            ref_counts_df.join(tables[i].hint("merge"), list(lookups[i].on), "left")
        )
    return tables


def _split_head_tail(entries: DataFrame, budget: int) -> tuple[DataFrame, DataFrame]:
    """Split the entries into a head that fits the budget and a tail without hot keys.

    An entry is hot, and goes in the head, if its share of all references is at least its share of
    the budget. Reference shares sum to one, so the hot entries always fit. With only a few hot keys
    most of the budget is left over, and is filled bucket by bucket with the next most referenced.
    """
    total_refs = entries.agg(F.sum(REF_COUNT)).first()[0] or 1
    is_hot = col(REF_COUNT) / total_refs * budget >= estimate_entry_bytes(entries)
    ref_count_bucket = floor(_BUCKETS_PER_DOUBLING * log2(col(REF_COUNT) + 1))
    bucket = when(is_hot, _HOT_KEY_BUCKET).otherwise(ref_count_bucket)
    bucket_sizes = (
        entries.groupBy(bucket)
        .agg(F.sum(estimate_entry_bytes(entries)))
        .dropna()
        .collect()
    )
    min_head_bucket = _HOT_KEY_BUCKET
    remaining_bytes = budget
    for bucket_id, n_bytes in sorted(bucket_sizes, reverse=True):
        if (remaining_bytes := remaining_bytes - n_bytes) >= 0:
            min_head_bucket = bucket_id
    in_head = bucket >= min_head_bucket
    return entries.filter(in_head).drop(REF_COUNT), entries.filter(~in_head).drop(
        REF_COUNT
    )


def _join_tails(
    df: DataFrame, tails: Sequence[Sequence[tuple[Lookup, Column]]]
) -> DataFrame:
    """Join the tails to fill in the values that were not found in the heads.

    A row with one rare key may also have a hot one. With multiple lookups, each tail is therefore
    joined only to its unresolved keys, and the results are joined back by row id. The full row is
    shuffled only once.
    """
    lookups = [lookup for group in tails for lookup, _ in group]
    output_cols = [name for lookup in lookups for name in lookup.values.values()]
    if len(lookups) == 1:
        return _left_join(df.drop(*output_cols), *lookups)
    df = with_row_ids(df, _UNRESOLVED_ID)
    match_dfs = [_look_up_tail(df, group) for group in tails]
    tail_aliases = {name: f"_from_tail_{name}" for name in output_cols}
    tail_values_df = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), match_dfs)
        .groupBy(_UNRESOLVED_ID)
        .agg(*(F.max(name).alias(alias) for name, alias in tail_aliases.items()))
    )
    return (
        df.join(tail_values_df, _UNRESOLVED_ID, "left")
        .withColumns(
            {name: coalesce(name, alias) for name, alias in tail_aliases.items()}
        )
        .drop(_UNRESOLVED_ID, *tail_aliases.values())
    )


def _look_up_tail(
    df: DataFrame, tail_lookups: Sequence[tuple[Lookup, Column]]
) -> DataFrame:
    """Look up all unresolved keys for one table in a single join, returning values by row id."""
    key_structs, value_exprs = [], []
    for lookup_idx, (lookup, is_unresolved) in enumerate(tail_lookups):
        key_exprs = (expr(key_sql).alias(name) for name, key_sql in lookup.on.items())
        key_structs.append(
            when(is_unresolved, struct(lit(lookup_idx).alias("_asker_no"), *key_exprs))
        )
        for value_col, name in lookup.values.items():
            value_exprs.append(
                when(col("_asker_no") == lookup_idx, col(value_col)).alias(name)
            )
    tail, _ = tail_lookups[0]
    keys_df = df.select(_UNRESOLVED_ID, inline(array(*key_structs)))
    return keys_df.join(tail.entries, list(tail.on)).select(
        _UNRESOLVED_ID, *value_exprs
    )
