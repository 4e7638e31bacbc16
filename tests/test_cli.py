"""End-to-end tests for the CLI commands, from arguments to output files."""

import json
import shutil
from pathlib import Path

import numpy as np
import pytest

from clickmill.cli import main
from clickmill.schema import IMPRESSION_SCHEMA, SCORING_SCHEMA
from clickmill.sources.loaded_log import LoadedLog
from clickmill.sources.rankings import read_ranking
from clickmill.sources.versions import VersionedTable
from tests import made_up
from tests.helpers import TIMESTAMP_GLOB, read_part_files

pytestmark = pytest.mark.usefixtures("spark")

TINY_MODEL_ARGS = "--quick --max-rounds 2 --max-depth 2 --folds 2".split()
SUBMISSION_HEADER = ["instance_id", "predicted_score"]


@pytest.fixture(scope="module")
def text_logs(tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("text-logs")
    for name, schema in {"train": IMPRESSION_SCHEMA, "score": SCORING_SCHEMA}.items():
        lines = [
            made_up.to_tsv_line(row, schema.names)
            for row in tables[f"{name}_impressions"]
        ]
        (folder / f"{name}.tsv").write_text(
            "\n".join(["\t".join(schema.names), *lines])
        )
    return folder


@pytest.fixture
def parquet_logs(odd_folder):
    return [
        f"--{name}={odd_folder}/{name}_impressions.parquet"
        for name in ("train", "score")
    ]


def read_job_report(output_dir: Path, job_name: str) -> dict:
    (path,) = output_dir.glob(f"{job_name}_report_{TIMESTAMP_GLOB}.json")
    return json.loads(path.read_text())


def list_finished_versions(output_dir: Path) -> list[Path]:
    return sorted(output_dir.glob("*/_finished/*/[0-9]*"))


def test_baseline_from_text_files(text_logs, tables, tmp_path):
    log_args = [f"--{name}={text_logs}/{name}.tsv" for name in ("train", "score")]
    main(["baseline", *log_args, f"--output={tmp_path}", *TINY_MODEL_ARGS])
    lines = read_part_files(
        tmp_path, f"baseline_{TIMESTAMP_GLOB}.csv", SUBMISSION_HEADER
    )
    expected_ids = [row["instance_id"] for row in tables["score_impressions"]]
    assert sorted(int(id_) for id_, _ in lines) == sorted(expected_ids)
    report = read_job_report(tmp_path, "baseline")
    assert report["training_shape"] == [len(tables["train_impressions"]), 40]
    assert report["mean_prediction"] == pytest.approx(
        np.mean([float(p) for _, p in lines])
    )
    assert all(
        fold["train_loss"] > 0 and fold["valid_loss"] > 0 for fold in report["folds"]
    )


def test_ensemble_submission_is_logit_blend_of_fold_predictions(parquet_logs, tmp_path):
    main(["ensemble", *parquet_logs, f"--output={tmp_path}", *TINY_MODEL_ARGS])

    def read_probs(pattern, column):
        lines = read_part_files(tmp_path, pattern, ["instance_id", column], " ")
        return np.array([float(prob) for _, prob in sorted(lines)])

    fold_0, fold_1 = (
        read_probs(f"ensemble_folds_{TIMESTAMP_GLOB}/fold={n}", f"prob_{n}")
        for n in range(2)
    )
    odds = np.sqrt(fold_0 / (1 - fold_0) * fold_1 / (1 - fold_1))
    assert read_probs(
        f"ensemble_{TIMESTAMP_GLOB}.csv", "predicted_score"
    ) == pytest.approx(odds / (1 + odds))


def test_final_job_reuses_selection_output_without_reading_logs(
    spark, parquet_logs, tmp_path, monkeypatch
):
    main(["select", *parquet_logs, f"--output={tmp_path}", *TINY_MODEL_ARGS])
    selection = read_job_report(tmp_path, "selection")
    saved_versions = list_finished_versions(tmp_path)
    assert selection["selected_width"] == selection["width"] // 2
    assert (
        read_ranking(spark, selection["ranking"]).count() == selection["n_ranked"] >= 2
    )
    assert selection["trials"]

    monkeypatch.delattr("clickmill.cli.read_impressions")
    final_args = ["final", *parquet_logs, f"--output={tmp_path}", *TINY_MODEL_ARGS]
    main([*final_args, "--top-features=best", "--seed=5"])
    assert list_finished_versions(tmp_path) == saved_versions
    assert read_job_report(tmp_path, "final")["scoring_shape"] == [
        80,
        selection["best_count"],
    ]
    assert (
        len(read_part_files(tmp_path, f"final_{TIMESTAMP_GLOB}.csv", SUBMISSION_HEADER))
        == 80
    )
    for changed_arg in (
        "--score=tomorrow.tsv",
        "--zone=Asia/Tokyo",
        "--min-tag-rows=3",
    ):
        with pytest.raises(ValueError, match="--refresh"):
            main([*final_args, changed_arg])


def test_exported_models_score_a_log(spark, parquet_logs, tmp_path):
    main(["export", *parquet_logs, f"--output={tmp_path}", *TINY_MODEL_ARGS])
    models_arg = f"--models={read_job_report(tmp_path, 'export')['models']}"
    main(["score-exported", parquet_logs[1], models_arg, f"--output={tmp_path}"])
    assert spark.read.parquet(f"{tmp_path}/probs").count() == 2 * 80


def test_score_deliveries_needs_only_saved_state(
    text_logs, parquet_logs, tables, tmp_path
):
    main(
        [
            "fit-serving",
            parquet_logs[0],
            f"--output={tmp_path}",
            *TINY_MODEL_ARGS,
            "--top-features=2",
        ]
    )
    assert read_job_report(tmp_path, "serving")["scoring_shape"] == [0, 2]
    serving_dir = tmp_path / "elsewhere"
    shutil.copytree(tmp_path / "state", serving_dir / "state")
    path_args = [f"--fitted={serving_dir}", f"--output={serving_dir}"]
    main(["score-deliveries", f"--lines={text_logs}", *path_args])
    lines = read_part_files(
        serving_dir, f"deliveries_{TIMESTAMP_GLOB}.csv", SUBMISSION_HEADER
    )
    assert [int(id_) for id_, _ in lines] == [
        r["instance_id"] for r in tables["score_impressions"]
    ]


def test_rejects_training_log_without_click_labels(odd_folder, tmp_path):
    unlabelled = f"{odd_folder}/score_impressions.parquet"
    with pytest.raises(ValueError, match="without a click"):
        main(
            [
                "baseline",
                f"--train={unlabelled}",
                f"--score={unlabelled}",
                f"--output={tmp_path}",
            ]
        )


def test_load_lines_from_parquet(spark, odd_folder, tmp_path):
    main(
        [
            "load-lines",
            f"--lines={odd_folder}/log_lines.parquet",
            f"--output={tmp_path}",
        ]
    )
    assert LoadedLog(spark, str(tmp_path)).accepted().count() == 783


def test_stream_and_query_commands(spark, odd_folder, tables, tmp_path):
    main(
        ["stream", "rate-lookup", f"--data={odd_folder}", f"--output={tmp_path}/rates"]
    )
    rates_df = VersionedTable(spark, f"{tmp_path}/rates/table").read()
    assert rates_df.count() == len(tables["score_impressions"])
    main(
        [
            "query",
            "preparation.column_profile",
            f"--data={odd_folder}",
            f"--output={tmp_path}/q",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/q").count() == len(SCORING_SCHEMA)
