"""Features derived from the user's interest tags.

Tag lists are tokenised once, by `tokenize`; the other operators consume its output. The vocabulary
is kept as a DataFrame because rare tags make it grow with the log.
"""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode_outer,
    lit,
    size,
    transform,
    try_divide,
    unix_date,
)

from clickmill.functions.text import batched_tag_tokens, tag_tokens
from clickmill.operators.history import sum_preceding
from clickmill.operators.lookup import build_lookup, look_up_elements
from clickmill.operators.numbering import add_row_numbers
from clickmill.presets import MIN_TAG_ROWS
from clickmill.schema import UNLABELLED


def tokenize(df: DataFrame, batched: bool = False) -> DataFrame:
    """Replace `user_tags` with `tokens`, an array of the row's distinct tags.

    `batched` produces the same tokens faster, but requires Python on the executors.
    """
    tokenizer = batched_tag_tokens if batched else tag_tokens
    return df.withColumn("tokens", tokenizer(col("user_tags"))).drop("user_tags")


def find_frequent_tokens(
    tokenized_df: DataFrame, min_rows: int = MIN_TAG_ROWS, **aggregations: Column
) -> DataFrame:
    """Return the tokens that occur in at least `min_rows` rows, with `n_rows` and `aggregations`.

    Supports streaming DataFrames.
    """
    return (
        tokenized_df.select("*", _explode_tokens())
        .groupBy("token")
        .agg(
            count("token").alias("n_rows"),
            *(agg.alias(name) for name, agg in aggregations.items())
        )
        .filter(col("n_rows") >= max(min_rows, 1))
    )


def build_vocabulary(
    tokenized_df: DataFrame, min_rows: int = MIN_TAG_ROWS
) -> DataFrame:
    """Assign each frequent token a zero-based index, `slot`, in code point order."""
    return add_row_numbers(
        find_frequent_tokens(tokenized_df, min_rows), "slot", ["token"]
    )


def add_tag_indices(
    tokenized_df: DataFrame,
    vocabulary_df: DataFrame,
    output_column: str,
    budget: int | None = None,
) -> DataFrame:
    """Replace `tokens` with `output_column`, their vocabulary indices in ascending order."""
    lookup = build_lookup(
        vocabulary_df.select("token", "slot", "n_rows"), ["token"], demand="n_rows"
    )
    return look_up_elements(
        tokenized_df, col("tokens"), lookup, output_column, budget
    ).drop("tokens")


def build_multi_hot_vectors(
    tokenized_df: DataFrame, min_rows: int = MIN_TAG_ROWS
) -> DataFrame:
    """Multi-hot encode `tokens` using a vocabulary built from the input.

    Replaces `tokens` with their indices, `slots`, and adds the vocabulary size as `width`.
    """
    vocabulary_df = build_vocabulary(tokenized_df, min_rows)
    return add_tag_indices(
        tokenized_df.withColumn("width", lit(vocabulary_df.count())),
        vocabulary_df,
        "slots",
    )


def summarise_tag_rates(
    tokenized_df: DataFrame, min_rows: int = MIN_TAG_ROWS
) -> DataFrame:
    """Replace `tokens` with the count, mean and maximum of their CTRs over prior dates.

    Only frequent tokens are included, and rates are computed from labelled rows only.
    """
    daily_df = (
        tokenized_df.select("log_date", "label", _explode_tokens())
        .groupBy("token", "log_date")
        .agg(
            count("token").alias("n_rows"),
            count_if(col("label") != UNLABELLED).alias("n_labelled"),
            count_if(col("label") == 1).alias("n_clicks"),
        )
    )
    prior_totals = {
        name: sum_preceding(name, ["token"], "log_date")
        for name in ("n_clicks", "n_labelled")
    }
    rates_df = (
        daily_df.withColumns(
            {
                "rate": try_divide(
                    prior_totals["n_clicks"], prior_totals["n_labelled"]
                ),
                "all_rows": F.sum("n_rows").over(Window.partitionBy("token")),
            }
        )
        .filter(col("all_rows") >= min_rows)
        .select(_token_date_key(col("token")).alias("key"), "rate", "n_rows")
    )
    lookup = build_lookup(rates_df, ["key"], demand="n_rows")
    with_rates_df = look_up_elements(
        tokenized_df, transform("tokens", _token_date_key), lookup, "_rates"
    )
    rate_sum = aggregate("_rates", lit(0.0), operator.add)
    summary_columns = {
        "n_tags": size("_rates"),
        "mean_rate": coalesce(try_divide(rate_sum, size("_rates")), lit(0.0)),
        "max_rate": coalesce(array_max("_rates"), lit(0.0)),
    }
    return with_rates_df.withColumns(summary_columns).drop("tokens", "_rates")


def _token_date_key(token: Column) -> Column:
    return concat_ws(" ", token, unix_date("log_date").cast("string"))


def _explode_tokens() -> Column:
    """Explode `tokens` into one row per token, emitting null for rows with no tokens.

    A plain `explode` would make Spark add a filter that tokenises every row a second time.
    """
    return explode_outer("tokens").alias("token")
