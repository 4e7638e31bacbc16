"""Tests for versioned tables, the feature store, resumable stages and text outputs."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, rand

from clickmill.operators import merges
from clickmill.plans.stages import resume_or_run
from clickmill.session import CHECKPOINT_SETTING, get_shared_folder
from clickmill.sources import versions
from clickmill.sources.local import create_local_dataframe
from clickmill.sources.rankings import RANKING_COLUMNS, read_ranking, write_ranking
from clickmill.sources.versions import VersionedTable
from tests.helpers import create_table_df, collect_sorted_tuples

SUBMISSION_HEADER = ["instance_id", "predicted_score"]


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


def pairs(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, value int")


def with_injected_failure(df):
    """Return a DataFrame that raises an error when evaluated, simulating an interrupted job."""
    return df.repartition(2).filter(assert_true(rand() < 0).isNull())


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=len
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_folder_config():
    assert (
        get_shared_folder(mock_cluster_session({CHECKPOINT_SETTING: "hdfs:/shared/"}))
        == "hdfs:/shared"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_cluster_session({}))


def test_upsert_keeps_latest_value_including_for_null_key(spark, table):
    table.upsert(pairs(spark, ("a", 1), ("b", 1), (None, 1)), ["key"])
    table.upsert(pairs(spark, ("b", 2), ("c", 2), (None, 2)), ["key"])
    table.upsert(pairs(spark, ("c", None)), ["key"])
    assert collect_sorted_tuples(table.read()) == [
        (None, 2),
        ("a", 1),
        ("b", 2),
        ("c", None),
    ]


def test_upserts_are_compacted_into_snapshots(spark, table, monkeypatch):
    monkeypatch.setattr(versions, "COMPACTION_INTERVAL", 2)
    for value in range(5):
        table.upsert(pairs(spark, ("same", value), (f"own{value}", value)), ["key"])
    assert [version.kind for version in table.finished()].count(versions.SNAPSHOT) == 2
    assert collect_sorted_tuples(table.read()) == [
        (f"own{value}", value) for value in range(5)
    ] + [("same", 4)]


def test_interrupted_write_preserves_previous_version(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(with_injected_failure(pairs(spark, ("a", 2))))
    with pytest.raises(InterruptedError), table.writing() as version_dir:
        pairs(spark, ("a", 3)).write.parquet(version_dir)
        raise InterruptedError
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.append(pairs(spark, ("b", 4)))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 4)]


def test_empty_partitioned_table_preserves_columns(spark, tmp_path):
    partitioned_table = VersionedTable(spark, str(tmp_path), partition_by=["key"])
    partitioned_table.append(pairs(spark))
    assert (partitioned_table.read().columns, partitioned_table.read().count()) == (
        ["key", "value"],
        0,
    )


@pytest.mark.parametrize(
    "order", [[[1, 2]], [[2], [1], [2]]], ids=["together", "late and again"]
)
def test_labelled_line_upsert_is_independent_of_arrival_order(spark, table, order):
    existing_rows = [
        {"instance_id": id_, "time": 1, "city": 5, "click": 0} for id_ in (1, 1, 2)
    ]
    merges.init_labelled_log(
        table, create_table_df(spark, "train_impressions", existing_rows)
    )
    lines = [
        (1, 2, 2, 0),
        (2, 2, 2, 1),
        (1, 9, 3, 0),
        (2, 3, 3, 1),
        (2, 4, 3, None),
        (1, 3, 4, 1),
    ]
    incoming_df = create_local_dataframe(
        spark, lines, "file_id long, line_no long, instance_id long, click int"
    )
    accepted_df = incoming_df.to(table.read().drop("action").schema)
    for file_ids in order:
        merges.upsert_labelled_lines(
            table, accepted_df.filter(col("file_id").isin(file_ids))
        )
    assert collect_sorted_tuples(
        table.read().select("instance_id", "city", "click", "file_id", "action")
    ) == [
        (1, 5, 0, None, "kept"),
        (2, None, 1, 2, "replaced"),
        (3, None, 1, 2, "inserted"),
        (4, None, 1, 1, "inserted"),
    ]


def test_reloading_date_overwrites_its_totals_and_updates_later_running_totals(
    spark, table
):
    first_date = date(2024, 1, 1)
    second_date = date(2024, 1, 2)
    batches = [
        [("a", second_date, 1)],
        [("a", first_date, 1), ("gone", first_date, 1)],
        [("a", first_date, 0), ("a", first_date, 0)],
    ]
    for rows in batches:
        batch_df = create_local_dataframe(
            spark, rows, "k string, log_date date, label int"
        )
        merges.merge_click_totals(table, batch_df, ["k"])
    assert collect_sorted_tuples(table.read().drop("key_name", "number")) == [
        ("a", first_date, 2, 0, 0, 0),
        ("a", second_date, 1, 1, 2, 0),
    ]


def test_extend_dictionary_is_idempotent(spark, table):
    merges.save_dictionary(table, pairs(spark, ("b", 10), ("d", 10)), ["key"])
    incoming_df = pairs(spark, ("c", 10), ("a", 2), ("b", 2))
    for _ in range(2):
        merges.extend_dictionary(table, incoming_df, ["key", "value"])
    assert collect_sorted_tuples(table.read()) == [
        ("key", None, "a", 2, True),
        ("key", None, "b", 0, False),
        ("key", None, "c", 3, True),
        ("key", None, "d", 1, False),
        ("value", 2, None, 0, True),
        ("value", 10, None, 1, True),
    ]


def test_commit_markers_are_found_across_pages(spark, tmp_path):
    folder = versions.VersionedFolder(spark, str(tmp_path))
    version_numbers = [0, 255, 256, 10**6]
    for version_number in version_numbers:
        with folder.writing(version_number):
            pass
    assert [version.number for version in folder.finished()] == version_numbers
    assert [version.number for version in folder.after(255)] == [10**6, 256]
    assert folder.has(255) and not folder.has(257) and not folder.has(600)


def test_stage_reruns_when_input_settings_or_output_files_change(spark, tmp_path):
    output_paths = []

    def run_stage(path):
        output_paths.append(path)
        spark.range(1).write.parquet(path)
        return {"run_no": len(output_paths)}

    def resolve_run_no(*args):
        return resume_or_run(spark, str(tmp_path), run_stage, *args).results["run_no"]

    assert [resolve_run_no("x", {"depth": 1}), resolve_run_no("x", {"depth": 1})] == [
        1,
        1,
    ]
    assert [
        resolve_run_no("x", {"depth": 2}, True),
        resolve_run_no("x", {"depth": 2}),
    ] == [1, 2]
    assert resolve_run_no("y", {"depth": 2}, True) == 3
    next(Path(output_paths[-1]).glob("part-*")).unlink()
    assert resolve_run_no("y", {"depth": 2}) == 4


def test_feature_names_round_trip_through_ranking_file(spark, tmp_path):
    names = [
        "a,b",
        '"q"',
        " x ",
        "é禾",
        "",
        "a\nb",
        "a\r\nb",
        "#x",
        'a\\"b',
        "\\",
        "NULL",
        "\t",
    ]
    rows = [(rank, name, 1) for rank, name in enumerate(names, start=1)]
    write_ranking(
        create_local_dataframe(spark, rows, RANKING_COLUMNS), str(tmp_path / "ranking")
    )
    assert collect_sorted_tuples(read_ranking(spark, str(tmp_path / "ranking"))) == rows
