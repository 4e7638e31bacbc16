"""Tests for selecting which entries of a large lookup table to broadcast."""

from clickmill.operators.lookup import REF_COUNT, _split_head_tail, estimate_entry_bytes


def test_single_hot_key_does_not_leave_broadcast_budget_unused(spark):
    ref_count_expr = "CASE WHEN id = 0 THEN 1000000 WHEN id < 80 THEN 10 ELSE 1 END"
    entries_df = spark.range(200).selectExpr("id", f"{ref_count_expr} AS {REF_COUNT}")
    head_df, tail_df = _split_head_tail(
        entries_df, 100 * entries_df.select(estimate_entry_bytes(entries_df)).first()[0]
    )
    assert sorted(row.id for row in head_df.collect()) == list(range(80))
    assert sorted(row.id for row in tail_df.collect()) == list(range(80, 200))
