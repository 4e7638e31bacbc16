"""Check that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from clickmill.queries import streams
from clickmill.sources.loaded_log import LoadedLog
from clickmill.sources.log_files import stream_log_folder
from clickmill.sources.tables import stream_table
from clickmill.sources.versions import VersionedTable
from clickmill.streaming import ingest, predictions, totals
from clickmill.streaming.jobs import STATE_STORE_SETTINGS
from tests import made_up
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import create_table_df, collect_sorted_tuples

# Each case is (streaming query, equivalent batch SQL, streaming source tables).
STREAMING_CASES = [
    (
        streams.stream_prepare_impressions,
        streams.DEDUPLICATED_PREPARED_SQL,
        ["train_impressions"],
    ),
    (streams.stream_hourly_ctr, streams.HOURLY_RATES_SQL, ["train_impressions"]),
    (
        streams.stream_ctr_history,
        streams.TRAINING_RATE_TABLE_SQL,
        ["train_impressions"],
    ),
    (streams.stream_count_buckets, streams.TRAINING_BUCKETS_SQL, ["train_impressions"]),
    (
        streams.stream_tag_vocabulary,
        streams.TRAINING_VOCABULARY_SQL,
        ["train_impressions"],
    ),
    (streams.stream_rate_lookup, streams.SERVED_RATES_SQL, ["score_impressions"]),
    (streams.stream_scoring, streams.MEAN_MODEL_SCORES_SQL, ["score_impressions"]),
    (streams.stream_fold_blend, streams.COMPLETE_BLENDS_SQL, ["fold_probs"]),
    (
        streams.stream_log_loss,
        streams.DAILY_LOSS_SQL,
        ["validation_probs", "train_impressions"],
    ),
]


def write_input_part(
    data_dir: Path, table_name: str, part_no: int, rows: list[dict]
) -> None:
    made_up.write_table(
        rows, table_name, data_dir / f"{table_name}.parquet" / f"part-{part_no}.parquet"
    )


def delete_last_commit(job_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = job_dir / "progress" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "query, statement, streamed",
    STREAMING_CASES,
    ids=[query.__name__ for query, *_ in STREAMING_CASES],
)
def test_stream_matches_batch_result_after_restarts_and_replay(
    spark, tables, odd_folder, tmp_path, monkeypatch, query, statement, streamed
):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    monkeypatch.setattr(streams, "scratch_folder", lambda *_: str(job_dir))
    for name in set(tables) - set(streamed):
        write_input_part(data_dir, name, 0, tables[name])
    for part_no in range(3):
        for name in streamed:
            write_input_part(data_dir, name, part_no, tables[name][part_no::3])
        if part_no == 2:
            delete_last_commit(job_dir)
        result_df = query(spark, str(data_dir))
    assert_same_rows(result_df.toArrow(), run_sql(statement, odd_folder))


def test_blend_is_written_once_when_all_folds_arrive(cramped, tmp_path, monkeypatch):
    # Disable read() so that no batch can read the blends written by earlier batches.
    monkeypatch.setattr(VersionedTable, "read", None)
    runs_df = create_table_df(cramped, "model_runs", [{"run_id": 1, "n_folds": 2}])
    ids = range(200)
    for part_no, fold in enumerate([1, 1, 0, 0]):
        rows = [
            {"instance_id": id_, "run_id": 1, "fold": fold, "prob": 0.5} for id_ in ids
        ]
        write_input_part(tmp_path, "fold_probs", part_no, rows)
        stream_df = stream_table(cramped, str(tmp_path), "fold_probs")
        predictions.blend_when_complete(
            stream_df, runs_df, str(tmp_path / "job")
        ).catch_up()
    table = VersionedTable(cramped, str(tmp_path / "job" / "table"))
    assert [table.read_version(version).count() for version in range(4)] == [
        0,
        0,
        len(ids),
        0,
    ]


def test_loss_monitor_recovers_from_failure_before_write(spark, tmp_path, monkeypatch):
    prediction = {"instance_id": 1, "run_id": 1, "fold": 0, "prob": 0.5}
    write_input_part(tmp_path, "validation_probs", 0, [prediction])
    write_input_part(
        tmp_path, "train_impressions", 0, [{"instance_id": 1, "time": 0, "click": 1}]
    )
    input_streams = [
        stream_table(spark, str(tmp_path), name) for name in STREAMING_CASES[-1][2]
    ]
    job = predictions.daily_log_loss(*input_streams, str(tmp_path / "job"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(VersionedTable, "replace")
        job.catch_up()
    assert collect_sorted_tuples(job.drain().select("n_rows", "mean_prob")) == [
        (1, 0.5)
    ]


def test_text_files_are_ingested_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job_dir = tmp_path / "job"
    landing_dir.mkdir()
    job = ingest.ingest_log_files(
        stream_log_folder(spark, str(landing_dir)), str(job_dir)
    )
    # Synthetic input files; one contains a deliberately malformed line.
    (landing_dir / "z.tsv").write_text(
        "instance_id\ttime\tclick\n1\t5\t1\n2\t5\t0\nspoiled\n"
    )
    job.catch_up()
    delete_last_commit(job_dir)
    (landing_dir / "a.tsv").write_text("time\tinstance_id\n\n5\t3\n")
    assert collect_sorted_tuples(job.drain()) == [
        (1, 2, 1, 2, 1),
        (ingest.FILE_IDS_PER_BATCH + 1, 1, 0, 0, 0),
    ]
    loaded_log = LoadedLog(spark, str(job_dir / "table"))
    assert collect_sorted_tuples(
        loaded_log.accepted().select("instance_id", "line_no")
    ) == [(1, 2), (2, 3), (3, 3)]
    (bad_record,) = loaded_log.quarantined().collect()
    assert (Path(bad_record.file_path).name, bad_record.line_no, bad_record.reason) == (
        "z.tsv",
        4,
        "field_count",
    )


def test_running_job_updates_results_and_restores_session_config(spark, tmp_path):
    row = {"instance_id": 1, "time": 3700, "advert_id": 4, "click": 1}
    write_input_part(tmp_path, "train_impressions", 0, [row])
    stream_df = stream_table(spark, str(tmp_path), "train_impressions")
    job = totals.hourly_click_rates(stream_df, str(tmp_path / "job"))
    streaming_query = job.follow("100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        assert collect_sorted_tuples(job.result()) == [(4, 3600, 1, 1, 1.0)]
    finally:
        streaming_query.stop()
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_SETTINGS)
