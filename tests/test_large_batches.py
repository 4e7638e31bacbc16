"""Tests for appending a batch with too many keys to broadcast."""

from clickmill.sources.versions import VersionedTable
from clickmill.streaming.jobs import append_new_rows
from tests.helpers import get_physical_plan


def test_deduplicates_small_overlap_without_shuffling_batch(
    cramped, tmp_path, monkeypatch
):
    table = VersionedTable(cramped, str(tmp_path), partition_by=["day"])
    df = cramped.range(2000).selectExpr(
        "id", "int(id % 2) AS day", "string(id) AS payload"
    )
    append_new_rows(table, df.filter("id < 1000"), ["id"], 0)
    plans, original_append = [], VersionedTable.append

    def spy_append(self, new_rows_df, version):
        plans.append(get_physical_plan(new_rows_df))
        original_append(self, new_rows_df, version)

    monkeypatch.setattr(VersionedTable, "append", spy_append)
    append_new_rows(table, df.filter("id >= 990"), ["id"], 1)
    append_new_rows(table, df, ["id"], 2)
    assert "hashpartitioning" not in plans[0] and "Broadcast" not in plans[1]
    assert sorted(table.read().collect()) == df.collect()
