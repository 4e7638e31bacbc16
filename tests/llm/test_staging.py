"""Tests for the disk usage of staging tables. All lines are synthetic."""

import random

from clickmill.llm.staging import settled_for_now
from clickmill.sources.local import create_local_dataframe
from tests.llm import texts


def test_large_staging_table_compresses_to_under_a_third_of_raw_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "clickmill.llm.staging.scratch_folder", lambda *_: str(tmp_path / "lines")
    )
    rng = random.Random(3)
    lines = [texts.generate_sentence(rng, 60) for _ in range(3000)]
    with settled_for_now(
        create_local_dataframe(spark, [(line,) for line in lines], "line string")
    ) as staged_df:
        assert sorted(row.line for row in staged_df.collect()) == sorted(lines)
        n_bytes = sum(file.stat().st_size for file in tmp_path.glob("lines/*.parquet"))
    assert 0 < 3 * n_bytes < len("".join(lines).encode())
