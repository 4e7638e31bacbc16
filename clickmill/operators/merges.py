"""Merge deliveries into versioned tables. Every merge is idempotent and safe to interrupt."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by, struct, when

from clickmill.operators.encode import new_entries, sorted_dictionary
from clickmill.operators.history import sum_preceding
from clickmill.operators.keys import KEY_COLUMNS, aggregate_keys
from clickmill.schema import IMPRESSION_SCHEMA
from clickmill.session import checkpoint
from clickmill.sources.versions import VersionedTable

_LINE_KEY = ("file_id", "line_no")


def init_labelled_log(table: VersionedTable, impressions: DataFrame) -> None:
    """Initialize the log with deduplicated impressions, as the target for later upserts."""
    null_line_key = dict.fromkeys(_LINE_KEY, lit(None).cast("long"))
    deduplicated_df = impressions.select(*IMPRESSION_SCHEMA.names).distinct()
    table.replace(deduplicated_df.withColumns(null_line_key | {"action": lit("kept")}))


def upsert_labelled_lines(table: VersionedTable, accepted_df: DataFrame) -> None:
    """Upsert accepted lines with a non-null `click`, keeping the latest line per impression.

    Each stored row records its source file and line, so deliveries may arrive out of order. Only
    four narrow columns of the stored log are read, and only changed rows are written.
    """
    payload_cols = [name for name in IMPRESSION_SCHEMA.names if name != "instance_id"]
    latest_df = (
        accepted_df.filter(col("click").isNotNull())
        .groupBy("instance_id")
        .agg(
            max_by(struct(*payload_cols, *_LINE_KEY), struct(*_LINE_KEY)).alias("line")
        )
        .select("instance_id", "line.*")
    )
    existing_df = table.read().select(
        "instance_id",
        struct(*_LINE_KEY).alias("stored_line"),
        col("action").alias("stored_action"),
    )
    is_newer = col("stored_line.file_id").isNull() | (
        struct(*_LINE_KEY) > col("stored_line")
    )
    in_initial_log = col("stored_action").isin("kept", "replaced")
    action = when(in_initial_log, "replaced").otherwise("inserted").alias("action")
    updates_df = latest_df.join(existing_df, "instance_id", "left").filter(is_newer)
    table.upsert(updates_df.select(*latest_df.columns, action), ["instance_id"])


def merge_click_totals(
    table: VersionedTable, deliveries: DataFrame, keys: Sequence[str]
) -> None:
    """Store daily totals per key value for the delivered dates and recompute all running totals.

    A delivery contains all rows for one `log_date` and overwrites the stored totals for that date.
    Earlier impressions are not re-read, since their daily totals are sufficient.
    """
    daily_df = aggregate_keys(
        deliveries, keys, by=["log_date"], n_clicks=F.sum("label")
    )
    if table.exists():
        daily_df = checkpoint(daily_df)
        delivered_dates_df = broadcast(daily_df.select("log_date").distinct())
        retained_df = table.read().join(delivered_dates_df, "log_date", "left_anti")
        daily_df = daily_df.unionByName(retained_df.select(*daily_df.columns))
    running_totals = {
        "rows_before": sum_preceding("n_rows", list(KEY_COLUMNS), "log_date"),
        "clicks_before": sum_preceding("n_clicks", list(KEY_COLUMNS), "log_date"),
    }
    table.replace(daily_df.withColumns(running_totals))


def save_dictionary(
    table: VersionedTable, df: DataFrame, columns: Sequence[str]
) -> None:
    """Overwrite the table with the sorted dictionaries for the given columns of `df`."""
    entries = sorted_dictionary(df, columns)
    table.replace(entries.select(*KEY_COLUMNS, "code", lit(False).alias("added")))


def extend_dictionary(
    table: VersionedTable, df: DataFrame, columns: Sequence[str]
) -> None:
    """Append codes for the unseen values in `df`. Existing codes are never rewritten."""
    table.append(new_entries(table.read(), df, columns).withColumn("added", lit(True)))
