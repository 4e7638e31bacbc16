"""Tests for the predefined queries and the pipeline on synthetic, sample and empty tables."""

import hashlib
import random
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from clickmill.llm import queries
from tests.comparison import assert_same_rows
from tests.helpers import get_physical_plan


@pytest.mark.parametrize("folder_fixture", ["corpus_folder", "sample_folder"])
def test_quality_verdicts_match_reference_sql(spark, request, folder_fixture):
    data_dir = request.getfixturevalue(folder_fixture)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.QUALITY_VERDICTS_SQL).to_arrow_table()
    assert_same_rows(queries.quality_verdicts(spark, data_dir).toArrow(), expected)


def test_toxicity_recall_and_false_positive_rate_on_held_out_sample(spark, samples):
    data_dir = f"{samples}/sf0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    actual = (
        queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in actual
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in actual if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.01
    )


@pytest.mark.parametrize("query", (queries.quality_verdicts, queries.shard_assignment))
def test_plan_has_no_python_udfs_or_cartesian_products(spark, corpus_folder, query):
    plan = get_physical_plan(query(spark, corpus_folder))
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "Cartesian")
    )
