"""Storage for validated log lines, and impression log readers for each input format."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from clickmill.operators.parsing import validate_lines
from clickmill.schema import IMPRESSION_SCHEMA, LOG_LINE_SCHEMA
from clickmill.sources import files
from clickmill.sources.log_files import read_log_folder
from clickmill.sources.versions import VersionedTable

INPUT_FORMATS = ("parquet", "tsv", "table")

logger = logging.getLogger(__name__)


class LoadedLog:
    """Accepted impressions and quarantined lines, stored as two partitions of one table.

    Using one table means lines are parsed once and both partitions are committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, partition_by=["status"])

    def load(
        self, lines: DataFrame, source_metadata: dict[str, Any] | None = None
    ) -> None:
        """Validate numbered lines and replace the table, saving `source_metadata` if given."""
        self.table.replace(self._judge(lines))
        if source_metadata:
            files.write_json(self.table.spark, self._origin_path(), source_metadata)

    def came_from(self, source_metadata: dict[str, Any]) -> bool:
        """Return whether the latest version's metadata matches every `source_metadata` entry."""
        if not (
            self.table.exists() and files.exists(self.table.spark, self._origin_path())
        ):
            return False
        return (
            source_metadata.items()
            <= files.read_json(self.table.spark, self._origin_path()).items()
        )

    def load_more(self, lines: DataFrame, version_number: int | None = None) -> None:
        """Validate numbered lines and append them to the table."""
        self.table.append(self._judge(lines), version_number)

    def accepted(self) -> DataFrame:
        """Return the typed impressions with their source file and line number."""
        return self._read("accepted").drop("reason", "column_name", "raw_line")

    def quarantined(self) -> DataFrame:
        """Return the raw rejected lines with the rejection reason and failing column."""
        return self._read("quarantined").drop(*IMPRESSION_SCHEMA.names)

    def file_summary(self) -> DataFrame:
        """Count accepted, rejected, labelled and clicked lines per file."""
        return (
            self.table.read()
            .groupBy("file_id")
            .agg(
                count("instance_id").alias("n_accepted"),
                count("reason").alias("n_rejected"),
                count("click").alias("n_labelled"),
                count_if(col("click") == 1).alias("n_clicks"),
            )
        )

    def _origin_path(self) -> str:
        return f"{self.table.latest().folder}/_origin.json"

    def _read(self, status: str) -> DataFrame:
        return self.table.read().filter(col("status") == status).drop("status")

    @staticmethod
    def _judge(lines: DataFrame) -> DataFrame:
        status = when(col("reason").isNull(), "accepted").otherwise("quarantined")
        return validate_lines(lines).withColumn("status", status)


def read_lines(
    spark: SparkSession, location: str, input_format: str | None = None
) -> DataFrame:
    """Read numbered log lines from raw files or a table.

    `input_format` is "parquet", "tsv" or "table" (`location` is a catalog table name). By default,
    a location ending in .parquet is read as Parquet, and anything else as TSV with headers.
    """
    if _is_text_format(location, input_format):
        return read_log_folder(spark, location)
    return _read_structured_log(
        spark, location, input_format, LOG_LINE_SCHEMA.names
    ).to(LOG_LINE_SCHEMA)


def read_impressions(
    spark: SparkSession,
    location: str,
    staging_path: str,
    input_format: str | None = None,
) -> DataFrame:
    """Read a log in any supported format with the impression schema. Missing columns are null.

    Text input is validated into a `LoadedLog` at `staging_path`, which quarantines invalid lines.
    """
    if not _is_text_format(location, input_format):
        return _read_structured_log(
            spark, location, input_format, ["instance_id", "time"]
        ).to(IMPRESSION_SCHEMA)
    loaded_log = LoadedLog(spark, staging_path)
    loaded_log.load(read_log_folder(spark, location))
    if n_quarantined := loaded_log.quarantined().count():
        logger.warning(
            "%d lines of %s are quarantined in %s",
            n_quarantined,
            location,
            staging_path,
        )
    return loaded_log.accepted().select(*IMPRESSION_SCHEMA.names)


def _is_text_format(location: str, input_format: str | None) -> bool:
    if input_format not in (None, *INPUT_FORMATS):
        raise ValueError(
            f"unknown input format {input_format!r}; choose from {INPUT_FORMATS}"
        )
    return (
        input_format == "tsv"
        if input_format
        else not location.rstrip("/").endswith(".parquet")
    )


def _read_structured_log(
    spark: SparkSession,
    location: str,
    input_format: str | None,
    required_columns: list[str],
) -> DataFrame:
    df = (
        spark.read.table(location)
        if input_format == "table"
        else spark.read.parquet(location)
    )
    if missing_columns := set(required_columns) - set(df.columns):
        raise ValueError(f"{location} lacks the columns {sorted(missing_columns)}")
    return df
