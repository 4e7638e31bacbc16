"""Tests for source mixing: target sizes, sampling rates and upsampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from clickmill.llm.mixing import mix_sources, plan_mix
from clickmill.sources.local import create_local_dataframe
from tests.helpers import collect_sorted_tuples
from tests.llm import texts


def create_weights_df(spark, *weights):
    return create_local_dataframe(spark, weights, "source string, weight double")


def compute_source_targets(spark, sizes, weights, **settings):
    sizes_df = create_local_dataframe(
        spark, sizes.items(), "source string, size bigint"
    )
    plan_df = plan_mix(sizes_df, create_weights_df(spark, *weights), **settings)
    return {row.source: row.target for row in plan_df.collect()}


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 10, "small": 100, None: 890, "blank": 0}
    weights = [
        ("tiny", 5.0),
        ("small", 2.0),
        (None, 1.0),
        ("blank", 5.0),
        ("absent", 9.0),
    ]
    expected = {"tiny": 30, "small": 300, None: 670, "blank": 0}
    assert compute_source_targets(spark, sizes, weights) == pytest.approx(expected)


def test_invalid_weights_yield_zero_targets_and_caps_override_budget(spark):
    sizes = {"a": 10, "negative": 10, "nan": 10, "null": 10, "unlisted": 10}
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        ("negative", -1.0),
        ("nan", float("nan")),
        ("null", None),
    ]
    assert compute_source_targets(
        spark, sizes, weights, budget_share=9
    ) == dict.fromkeys(sizes, 0) | {"a": 30}


def test_sampling_meets_targets_regardless_of_partitioning(spark, cramped):
    def build_mixed_df(session, n_partitions):
        docs_df = session.range(0, 9000, 1, n_partitions).selectExpr(
            "id AS doc_id",
            "repeat('word ', int(id % 7)) AS text",
            "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 2 = 0 THEN '' END AS source",
        )
        mixed_df = mix_sources(
            docs_df, create_weights_df(session, ("hot", 3.0), ("", 4.0), (None, 3.0))
        )
        return mixed_df.select("source", "doc_id", "copy_no", "size", "target", "rate")

    actual = collect_sorted_tuples(build_mixed_df(spark, 2))
    assert actual == collect_sorted_tuples(build_mixed_df(cramped, 5))
    word_counts, copy_counts = Counter(), Counter()
    for source, doc_id, _, size, target, rate in actual:
        word_counts[source, target] += size
        copy_counts[doc_id, rate] += 1
    assert len(word_counts) == 3
    assert all(
        n_words == pytest.approx(target, rel=0.05)
        for (_, target), n_words in word_counts.items()
    )
    assert all(
        n_copies - int(rate) in (0, 1) for (_, rate), n_copies in copy_counts.items()
    )


def test_upsamples_all_edge_case_rows(spark):
    rows = texts.edge_case_rows()
    docs_df = texts.create_documents_df(spark, rows).withColumns(
        {"source": lit("s"), "rate": lit("old")}
    )
    actual = mix_sources(
        docs_df, create_weights_df(spark, ("s", 1.0)), budget_share=2
    ).collect()
    expected = Counter((*row, copy_no) for row in rows for copy_no in (0, 1))
    assert Counter((row.doc_id, row.text, row.copy_no) for row in actual) == expected
    assert texts.preserves_extra_columns(actual) and {row.rate for row in actual} == {
        2.0
    }
