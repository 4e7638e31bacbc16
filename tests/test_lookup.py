"""Tests for joins and row numbering that avoid hot-key skew and single-task bottlenecks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    spark_partition_id,
    when,
)

from clickmill.operators import lookup
from clickmill.operators.keys import aggregate_keys, join_key_table
from clickmill.operators.numbering import add_row_numbers
from clickmill.sources.local import collect_bounded, create_local_dataframe
from tests.helpers import get_physical_plan, collect_sorted_tuples

N_ROWS = 6000


def create_skewed_df(session, hot_key):
    """Create a DataFrame with half its rows on `hot_key`, the rest on 1,500 keys (some unmatched)."""
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 3000).cast("int")
    return session.range(0, N_ROWS, 1, 12).withColumn("key", key)


def create_squares_lookup(session):
    return session.range(2000).selectExpr("id AS key", "id * id AS square")


@pytest.mark.parametrize("hot_key", [4, -7, None], ids=["known", "unknown", "null"])
def test_large_lookup_join_returns_each_row_once(cramped, hot_key):
    df = create_skewed_df(cramped, hot_key)
    table = lookup.build_lookup(create_squares_lookup(cramped), ["key"])
    assert table.n_bytes > lookup.get_broadcast_budget(cramped)
    expected = [
        (n, key, key**2 if key in range(2000) else None)
        for n, key in collect_sorted_tuples(df)
    ]
    assert collect_sorted_tuples(lookup.join_lookups(df, table)) == expected


@pytest.mark.parametrize("hot_key", [4, -7, None], ids=["known", "unknown", "null"])
def test_hot_key_does_not_skew_partitions_when_another_key_forces_shuffle(
    spark, hot_key
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(lookup.BROADCAST_SETTING, "4000")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    id_lookup_df = session.range(N_ROWS).selectExpr("id", "-id AS negated")
    joined_df = lookup.join_lookups(
        create_skewed_df(session, hot_key),
        lookup.build_lookup(id_lookup_df, ["id"]),
        lookup.build_lookup(create_squares_lookup(session), ["key"]),
    )
    # Collect all columns, since Spark would prune a join whose output is unused.
    pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    partition_sizes = pdf.task.value_counts()
    assert (pdf.negated == -pdf.id).all()
    assert pdf.square.astype(float).equals((pdf.key**2).where(pdf.key.between(0, 1999)))
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < N_ROWS / 6


@pytest.mark.parametrize("hot_key", [4, -7, None], ids=["known", "unknown", "null"])
def test_hot_key_is_joined_without_shuffle(cramped, hot_key):
    table = lookup.build_lookup(create_squares_lookup(cramped), ["key"])
    joined_df = lookup.join_lookups(create_skewed_df(cramped, hot_key), table)
    counts_df = joined_df.groupBy("key", spark_partition_id()).count()
    assert counts_df.agg(F.max("count")).first()[0] == N_ROWS / 2 / 12


def test_lookups_share_broadcast_budget_and_key_frequency_scan(cramped, monkeypatch):
    original_broadcast = broadcast
    broadcast_dfs = []
    rows_read = cramped.sparkContext.accumulator(0)
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda table: broadcast_dfs.append(table) or original_broadcast(table),
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = create_skewed_df(cramped, 4).mapInArrow(count_rows, "id long, key int")
    tables = [
        cramped.range(60).selectExpr("id AS key", f"id + {n} AS plus_{n}")
        for n in range(5)
    ]
    lookups = [lookup.build_lookup(table, ["key"]) for table in tables]
    budget = lookup.get_broadcast_budget(cramped)
    assert lookups[0].n_bytes < budget < 2 * lookups[0].n_bytes
    lookup.join_lookups(df, *lookups[:2])
    baseline_scans, broadcast_dfs[:] = rows_read.value / N_ROWS, []
    joined_df = lookup.join_lookups(df, *lookups)
    assert rows_read.value / N_ROWS == 2 * baseline_scans
    heads = [table.select(*table.columns[:2]) for table in broadcast_dfs]
    assert (
        0
        < sum(
            head.agg(F.sum(lookup.estimate_entry_bytes(head))).first()[0]
            for head in heads
        )
        <= budget
    )
    assert all(
        row.plus_3 == (row.key + 3 if row.key < 60 else None)
        for row in joined_df.collect()
    )


@pytest.mark.parametrize(
    "sizes, share", [([], 100), ([30, 70], 100), ([10, 60, 500], 45)]
)
def test_fair_share_reallocates_unused_budget_to_large_tables(sizes, share):
    assert lookup.compute_fair_share(sizes, 100) == share


@pytest.mark.parametrize(
    "budget", [10**6, 150, 0], ids=["whole", "head and tail", "tail"]
)
def test_element_lookup_results_are_independent_of_broadcast_budget(spark, budget):
    rows = [(0, [3, 1, 5000])] * 9 + [(1, [1]), (2, [40, 1, 7]), (3, []), (4, None)]
    df = create_local_dataframe(spark, rows, "n int, keys array<bigint>")
    table = lookup.build_lookup(create_squares_lookup(spark), ["key"])
    actual_df = lookup.look_up_elements(df, col("keys"), table, "squares", budget).drop(
        "keys"
    )
    assert collect_sorted_tuples(actual_df) == [(0, [1, 9])] * 9 + [
        (1, [1]),
        (2, [1, 49, 1600]),
        (3, []),
        (4, []),
    ]


def test_key_table_join_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        "clickmill.operators.keys._key_hash", lambda key_no, values: "7L"
    )
    df = create_local_dataframe(
        spark, [(1, "a"), (1, "b"), (2, None)], "n int, t string"
    )
    joined_df = join_key_table(
        df, aggregate_keys(df, ["n", "t"]), ["n", "t"], "n_rows", "rows_of_{}"
    )
    assert collect_sorted_tuples(joined_df) == [
        (1, "a", 2, 1),
        (1, "b", 2, 1),
        (2, None, 1, None),
    ]


def test_all_keys_of_a_large_key_table_share_one_join(cramped):
    df = create_skewed_df(cramped, 4).withColumn("third", col("id") % 2000)
    joined_df = join_key_table(
        df, aggregate_keys(df, df.columns), df.columns, "n_rows", "n_{}"
    )
    assert get_physical_plan(joined_df).count("SortMergeJoin") == 2
    actual = collect_sorted_tuples(
        joined_df.select("n_id", "n_key", "n_third").distinct()
    )
    assert actual == [(1, 2, 3), (1, N_ROWS / 2, 3)] and joined_df.count() == N_ROWS


def test_small_lookup_needs_no_shuffle(spark):
    table = lookup.build_lookup(create_squares_lookup(spark), ["key"])
    joined_df = lookup.join_lookups(create_skewed_df(spark, 4), table)
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert "hashpartitioning" not in get_physical_plan(joined_df)


def test_elements_of_duplicate_rows_are_aggregated_separately(cramped):
    df = create_local_dataframe(
        cramped, [([1, 2, 5000],)] * 3 + [([3],)], "keys array<int>"
    )
    aggregated_df = lookup.aggregate_element_lookups(
        lookup.with_row_ids(df),
        explode("keys").alias("key"),
        lookup.build_lookup(create_squares_lookup(cramped), ["key"]),
        total=F.sum("square"),
    )
    assert collect_sorted_tuples(aggregated_df.select("total")) == [
        (5,),
        (5,),
        (5,),
        (9,),
    ]


def test_key_table_distinguishes_null_zero_and_empty_string(spark):
    df = create_local_dataframe(
        spark, [(0, ""), (None, None), (0, "0")], "n int, t string"
    )
    assert collect_sorted_tuples(aggregate_keys(df, ["n", "t"])) == [
        ("n", None, None, 1),
        ("n", 0, None, 2),
        ("t", None, None, 1),
        ("t", None, "", 1),
        ("t", None, "0", 1),
    ]


def test_composite_string_keys_do_not_collide(spark):
    df = create_local_dataframe(
        spark, [("a_b", "c"), ("a", "b_c"), ("a", "b_c")], "x string, y string"
    )
    keys = {"pair": ("x", "y")}
    joined_df = join_key_table(df, aggregate_keys(df, keys), keys, "n_rows")
    assert collect_sorted_tuples(joined_df) == [
        ("a", "b_c", 2),
        ("a", "b_c", 2),
        ("a_b", "c", 1),
    ]


def test_rejects_floating_point_keys(spark):
    with pytest.raises(TypeError, match="whole numbers or text"):
        aggregate_keys(create_local_dataframe(spark, [(0.5,)], "x double"), ["x"])


def test_row_numbers_are_consecutive_in_groups_spanning_partitions(cramped):
    df = cramped.range(1000).selectExpr(
        "id", "IF(id % 10 < 8, 'big', string(id % 10)) AS part"
    )
    numbered_df = add_row_numbers(df, "n", [desc("id")], within=["part"], start=1)
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    for _, group in (
        numbered_df.toPandas().sort_values("id", ascending=False).groupby("part")
    ):
        assert group.n.tolist() == list(range(1, len(group) + 1))


def test_row_numbering_treats_null_as_a_group(spark):
    df = spark.range(4).selectExpr("id", "nullif(id % 2, 0) AS part")
    numbered_df = add_row_numbers(df, "n", ["id"], within=["part"])
    assert collect_sorted_tuples(numbered_df) == [
        (0, None, 0),
        (1, 1, 0),
        (2, None, 1),
        (3, 1, 1),
    ]


def test_row_numbering_handles_empty_input(spark):
    assert add_row_numbers(spark.range(0), "n", ["id"]).collect() == []


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
