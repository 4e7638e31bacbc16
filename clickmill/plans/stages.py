"""Resumable job stages whose output later runs can reuse instead of recomputing it."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from clickmill.sources import files
from clickmill.sources.versions import Version, VersionedFolder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompletedStage:
    """The output location of a completed stage and the small results it returned."""

    version: str
    data_path: str
    results: dict[str, Any]


def resume_or_run(
    spark: SparkSession,
    path: str,
    run_stage: Callable[[str], dict[str, Any]],
    input_version: str,
    settings: dict[str, Any],
    ignore_settings: bool = False,
) -> CompletedStage:
    """Reuse the stage at `path`, or call `run_stage` with a new output path.

    A stage is reused if it completed, its data still has the recorded size, it was built from the
    same `input_version` and, unless `ignore_settings` is set, it used the same settings.
    """
    versions = VersionedFolder(spark, path)
    metadata = _read_valid_record(spark, versions.latest())
    input_matches = metadata is not None and metadata["made_from"] == input_version
    if input_matches and (ignore_settings or metadata["settings"] == settings):
        logger.info("reusing the finished stage in %s", path)
    else:
        with versions.writing() as version_dir:
            results = run_stage(f"{version_dir}/data")
            metadata = {
                "made_from": input_version,
                "settings": settings,
                "bytes": files.size_in_bytes(spark, f"{version_dir}/data"),
                "results": results,
            }
            files.write_json(spark, f"{version_dir}/stage.json", metadata)
    version = versions.latest()
    return CompletedStage(version.name, f"{version.folder}/data", metadata["results"])


def _read_valid_record(
    spark: SparkSession, version: Version | None
) -> dict[str, Any] | None:
    if version is None or not files.exists(spark, f"{version.folder}/stage.json"):
        return None
    metadata = files.read_json(spark, f"{version.folder}/stage.json")
    size_matches = metadata["bytes"] == files.size_in_bytes(
        spark, f"{version.folder}/data"
    )
    return metadata if size_matches else None
