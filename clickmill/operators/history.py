"""Historical click rates: the fraction of a key's earlier impressions that were clicked.

Impressions are pre-aggregated per key value and day, so the cumulative window processes one row
per day regardless of how many impressions the value has.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    sequence,
    when,
)

from clickmill.functions.numeric import rounded_rate
from clickmill.functions.probability import clip_probability
from clickmill.operators.keys import Keys, key_columns, build_key_lookups, total_keys
from clickmill.operators.lookup import Lookup, join_lookups
from clickmill.presets import FIRST_PERIOD, LAST_PERIOD
from clickmill.schema import UNLABELLED


@dataclass(frozen=True)
class HistoryWindow:
    """Defines which rows count towards a history. By default, strictly earlier labelled rows.

    time: the column that orders the history.
    first: an initial period with no prior data, which uses its own rows instead.
    last: the last period with rates; later periods get null.
    count_unlabelled: whether to include unlabelled rows, with their label of -1.
    """

    time: str
    first: int | None = None
    last: int | None = None
    count_unlabelled: bool = False


# The window used by the standard feature sets. Its first period leaks its own labels.
WEEKLY_WINDOW = HistoryWindow(
    "period", FIRST_PERIOD, LAST_PERIOD, count_unlabelled=True
)
PRIOR_PERIODS_WINDOW = HistoryWindow("period")
PRIOR_DATES_WINDOW = HistoryWindow("log_date")


def aggregate_click_totals(
    df: DataFrame, keys: Keys, window: HistoryWindow = WEEKLY_WINDOW, **measures: Column
) -> DataFrame:
    """Return a key table by time: row count, plus count and label sum of history-eligible rows."""
    label = col("label")
    eligible_label = (
        label if window.count_unlabelled else when(label != UNLABELLED, label)
    )
    return total_keys(
        df,
        keys,
        by=[window.time],
        n_counted=count(eligible_label),
        label_sum=coalesce(F.sum(eligible_label), lit(0)),
        **measures,
    )


def sum_preceding(column: str, key_cols: list[str], time_col: str) -> Column:
    """Sum `column` over a key's strictly earlier times. Assumes one row per key and time."""
    preceding = (
        Window.partitionBy(*key_cols)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(preceding), lit(0))


def with_historical_rate(
    totals: DataFrame, window: HistoryWindow = WEEKLY_WINDOW
) -> DataFrame:
    """Add the historical row count, `history_rows`, and click `rate` to each row of `totals`."""
    time = col(window.time)

    def sum_over_history(column: str) -> Column:
        prior_sum = sum_preceding(column, key_columns(totals), window.time)
        if window.first is None:
            return prior_sum
        return prior_sum + when(time == window.first, col(column)).otherwise(0)

    with_history = totals.withColumns(
        {
            "history_rows": sum_over_history("n_counted"),
            "history_sum": sum_over_history("label_sum"),
        }
    )
    rate = rounded_rate(col("history_sum"), col("history_rows"))
    return with_history.withColumn(
        "rate", rate if window.last is None else when(time <= window.last, rate)
    )


def rate_column_names(keys: Keys) -> list[str]:
    """Return the names of the columns added by `add_rates`."""
    return [f"{key}_rate" for key in keys]


def build_rate_lookups(
    df: DataFrame, keys: Keys, window: HistoryWindow = WEEKLY_WINDOW
) -> list[Lookup]:
    """Build lookups of historical rates computed from `df`, to be joined back onto it."""
    rates = with_historical_rate(aggregate_click_totals(df, keys, window), window)
    return build_key_lookups(df, rates, keys, "rate", name="{}_rate", by=[window.time])


def add_rates(
    df: DataFrame, keys: Keys, window: HistoryWindow = WEEKLY_WINDOW
) -> DataFrame:
    """Add `<key>_rate` for every key. An empty history gives 0, and a null key gives null."""
    return join_lookups(df, *build_rate_lookups(df, keys, window))


def totals_before(totals: DataFrame, cutoff: int, inclusive: bool = False) -> DataFrame:
    """Return each key value's row count and label sum before `cutoff`, or zeros if it has none."""
    return _sum_history(totals, col("period") < cutoff + inclusive)


def build_rate_table(
    totals: DataFrame, first_period: int = FIRST_PERIOD, last_period: int = LAST_PERIOD
) -> DataFrame:
    """Build the history of every key value for every period, including those where it is absent.

    Use this table for serving rates, since new rows may contain any value in any period.
    """
    exploded = totals.withColumn(
        "target", explode(sequence(lit(first_period), lit(last_period)))
    )
    in_history = col("period") < greatest("target", lit(first_period + 1))
    return _sum_history(exploded, in_history, "target").withColumnRenamed(
        "target", "period"
    )


def compute_rate_log_loss(
    labelled: DataFrame, keys: Keys, window: HistoryWindow = WEEKLY_WINDOW
) -> DataFrame:
    """Compute the log loss per key and time, using the historical rate as the prediction.

    Rows with the same key value and time share a rate, so the totals suffice and no join is needed.
    """
    rates = with_historical_rate(aggregate_click_totals(labelled, keys, window), window)
    n_rows = col("n_rows")
    clicks = col("label_sum")
    prob = clip_probability(col("rate"))
    loss = -clicks * log(prob) - (n_rows - clicks) * log(1 - prob)
    return (
        rates.filter(col("rate").isNotNull())
        .groupBy("key_name", window.time)
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(when(col("history_rows") == 0, n_rows).otherwise(0)).alias("n_cold"),
            (F.sum(n_rows * col("rate")) / F.sum(n_rows)).alias("mean_rate"),
            (F.sum(loss) / F.sum(n_rows)).alias("log_loss"),
        )
    )


def _sum_history(totals: DataFrame, in_history: Column, *by: str) -> DataFrame:
    return (
        totals.groupBy(*key_columns(totals), *by)
        .agg(
            F.sum(when(in_history, col("n_counted")).otherwise(0)).alias("n_rows"),
            F.sum(when(in_history, col("label_sum")).otherwise(0)).alias("label_sum"),
        )
        .withColumn("rate", rounded_rate(col("label_sum"), col("n_rows")))
    )
