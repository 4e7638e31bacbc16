"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from clickmill.queries import (
    click_rates,
    encodings,
    frequencies,
    preparation,
    saved_models,
)
from tests import made_up
from tests.helpers import get_physical_plan

# The JVM does not JIT-compile methods larger than this.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def folder_of_parts(tables, tmp_path_factory):
    """Write each table as a directory of part files, matching the layout on a cluster."""
    data_dir = tmp_path_factory.mktemp("parts")
    for name, rows in tables.items():
        made_up.write_table(rows, name, data_dir / f"{name}.parquet" / "part-0.parquet")
    return str(data_dir)


def find_shuffles(plan):
    return re.findall(r"Exchange (?:hash|range|RoundRobin|Single)", plan)


def test_value_counts_shuffles_once_and_prunes_columns(spark, folder_of_parts):
    plan = get_physical_plan(frequencies.value_counts(spark, folder_of_parts))
    assert len(find_shuffles(plan)) == 1
    assert "partial_count" in plan and "user_tags" not in plan


@pytest.mark.parametrize(
    "query",
    [
        click_rates.historical_ctr_features,
        click_rates.tag_ctr_features,
        encodings.tag_vectors,
        saved_models.score_with_saved_models,
        saved_models.top_feature_matrix,
    ],
)
def test_impressions_are_not_shuffled(spark, folder_of_parts, query):
    assert find_shuffles(get_physical_plan(query(spark, folder_of_parts))) == []


def test_saved_model_scoring_uses_one_python_eval_node(spark, folder_of_parts):
    plan = get_physical_plan(
        saved_models.score_with_saved_models(spark, folder_of_parts)
    )
    assert plan.count("EvalPython") == 1


def test_source_filter_prunes_prepared_table_partitions(spark, folder_of_parts):
    scoring_df = preparation.prepare_impressions(spark, folder_of_parts).filter(
        "src = 1"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*src#\d+ = 1", get_physical_plan(scoring_df)
    )
