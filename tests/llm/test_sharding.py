"""Tests for exact shard sizes, uniformity and determinism of the sharded shuffle."""

from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickmill.llm import sharding
from clickmill.llm.sharding import draw_counts, shard_rows, write_shards
from tests.helpers import collect_sorted_tuples
from tests.llm import texts


def group_slots_by_shard(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    return {shard: sorted(slots) for shard, slots in slots_by_shard.items()}


def test_counts_follow_hypergeometric_distribution():
    frequencies = Counter(draw_counts([4, 6], 2, seed)[0, 0] for seed in range(4000))
    for n in range(5):
        probability = comb(5, n) * comb(5, 4 - n) / comb(10, 4)
        assert frequencies[n] / 4000 == pytest.approx(probability, abs=0.025)


def test_counts_are_exact_for_a_hundred_billion_rows():
    partition_sizes = [10**9 + n for n in range(100)] + [0, 3]
    counts = draw_counts(partition_sizes, 40, seed=-1)
    assert counts.sum(axis=1).tolist() == partition_sizes
    assert counts.min() >= 0 and np.ptp(counts.sum(axis=0)) <= 1


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(spark, cramped):
    actual = collect_sorted_tuples(shard_rows(spark.range(20_003).toDF("doc_id"), 7))
    assert actual == collect_sorted_tuples(
        shard_rows(cramped.range(20_003).toDF("doc_id").repartition(11), 7)
    )
    ids, shards, slots = np.array(actual).T
    assert np.bincount(shards).tolist() == [2858] * 4 + [2857] * 3
    assert (
        len(set(zip(shards, slots))) == len(ids)
        and (slots < np.bincount(shards)[shards]).all()
    )
    assert np.abs(np.corrcoef([ids, shards, slots]) - np.eye(3)).max() < 0.03
    reseeded = np.array(
        collect_sorted_tuples(shard_rows(spark.range(20_003).toDF("doc_id"), 7, seed=1))
    )
    assert (reseeded[:, 1] == shards).mean() == pytest.approx(1 / 7, abs=0.02)


def test_edge_case_rows_get_unique_slots_and_can_be_written(spark, tmp_path):
    rows = texts.edge_case_rows()
    sharded_df = shard_rows(
        texts.create_documents_df(spark, rows).withColumn("shard", lit("old")), 4
    )
    actual = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert group_slots_by_shard(actual) == {
        shard: list(range(4 if shard < 3 else 3)) for shard in range(4)
    }
    assert texts.preserves_extra_columns(actual)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert group_slots_by_shard(
        spark.read.parquet(str(tmp_path / "shards")).collect()
    ) == group_slots_by_shard(actual)


@pytest.mark.parametrize("hot_id, hot_text", [("NULL", "string(id)"), ("-1", "'same'")])
def test_skewed_keys_and_duplicate_rows_are_split_across_partitions(
    spark, monkeypatch, hot_id, hot_text
):
    recorded_sizes = []

    def spy_draw_counts(partition_sizes, *args):
        recorded_sizes.extend(partition_sizes)
        return draw_counts(partition_sizes, *args)

    monkeypatch.setattr(sharding, "draw_counts", spy_draw_counts)
    docs_df = spark.range(6000).selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS doc_id",
        f"IF(id % 3 = 0, {hot_text}, '') AS text",
    )
    actual = shard_rows(docs_df, 4, partition_rows=20).collect()
    assert sum(recorded_sizes) == 6000 and max(recorded_sizes) <= 40
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        map(tuple, docs_df.collect())
    )
    assert group_slots_by_shard(actual) == {
        shard: list(range(1500)) for shard in range(4)
    }
