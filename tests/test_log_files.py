"""Tests for reading raw log files. The data is synthetic, and some is intentionally malformed."""

import gzip

import pytest

from clickmill.operators.parsing import validate_lines
from clickmill.schema import IMPRESSION_SCHEMA, LOG_LINE_SCHEMA
from clickmill.sources.loaded_log import LoadedLog, read_impressions
from clickmill.sources.local import create_local_dataframe
from clickmill.sources.log_files import read_log_folder
from tests.helpers import collect_sorted_tuples

HEADER = "click\tapp_paid\ttime\tinstance_id"
EXPECTED_VALIDATION_RESULTS = {
    "1\tTRUE\t5.0\t9223372036854775807\r": (None, None),
    "NA\t\t-5\t007": (None, None),
    "1\ttrue\t5": ("field_count", None),
    "1\tyes\t5.5\t1": ("bad_type", "app_paid"),
    "1\ttrue\t5\t9223372036854775808": ("bad_type", "instance_id"),
    "1\ttrue\t5\t1\r\r": ("bad_type", "instance_id"),
    HEADER: ("bad_type", "click"),
    "2\ttrue\t\tnull": ("missing_value", "instance_id"),
    "2\ttrue\tN/A\t1": ("missing_value", "time"),
    "-1\ttrue\t5\t1": ("bad_click", "click"),
}


def test_reports_first_validation_error_per_line(spark):
    lines = [
        (1, line_no, line)
        for line_no, line in enumerate(
            [HEADER, *EXPECTED_VALIDATION_RESULTS, ""], start=1
        )
    ]
    validated_df = validate_lines(
        create_local_dataframe(spark, [*lines, (2, 2, "1")], LOG_LINE_SCHEMA)
    )
    rows = validated_df.orderBy("file_id", "line_no").collect()
    results = [(row.reason, row.column_name) for row in rows]
    assert results == [*EXPECTED_VALIDATION_RESULTS.values(), ("no_header", None)]
    assert [
        (row.click, row.app_paid, row.time, row.instance_id, row.make)
        for row in rows[:2]
    ] == [
        (1, True, 5, 2**63 - 1, None),
        (None, None, -5, 7, None),
    ]


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    contents = [
        [f"line {n}\r" if n % 7 else "" for n in range(500)],
        ["禾", "a\rb"],
        ["packed"],
    ]
    (tmp_path / "a b.tsv").write_bytes("\n".join(contents[0]).encode())
    (tmp_path / "b.tsv").write_bytes("\n".join([*contents[1], ""]).encode())
    (tmp_path / "c.tsv.gz").write_bytes(gzip.compress(b"packed\n"))
    assert collect_sorted_tuples(
        read_log_folder(session, str(tmp_path)).drop("file_path")
    ) == [
        (file_id, line_no, line)
        for file_id, lines in enumerate(contents, start=1)
        for line_no, line in enumerate(lines, start=1)
    ]


def test_all_input_formats_conform_to_impression_schema(spark, tmp_path):
    (tmp_path / "log.txt").write_text("time\tinstance_id\n5\t1\nspoiled\n")
    narrow_df = create_local_dataframe(
        spark, [(5, 1, "x")], "time int, instance_id int, other string"
    )
    narrow_df.write.parquet(str(tmp_path / "log.parquet"))
    narrow_df.createOrReplaceTempView("narrow_log")
    loaded_path = str(tmp_path / "loaded")
    formats = {
        f"{tmp_path}/log.txt": None,
        f"{tmp_path}/log.parquet": None,
        "narrow_log": "table",
    }
    for location, input_format in formats.items():
        df = read_impressions(spark, location, loaded_path, input_format)
        assert df.schema.simpleString() == IMPRESSION_SCHEMA.simpleString()
        assert collect_sorted_tuples(df) == [(1, 5, *[None] * 33)]
    assert collect_sorted_tuples(
        LoadedLog(spark, loaded_path).quarantined().select("raw_line")
    ) == [("spoiled",)]


def test_rejects_table_without_instance_id(spark, tmp_path):
    spark.range(1).toDF("time").createOrReplaceTempView("log_without_ids")
    with pytest.raises(ValueError, match="instance_id"):
        read_impressions(spark, "log_without_ids", str(tmp_path), "table")
