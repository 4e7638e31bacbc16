"""Streaming jobs that enrich and score impressions."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit, when

from clickmill.functions.probability import mean_blend
from clickmill.models.saved import load_models, plan_passes
from clickmill.operators.history import aggregate_click_totals, build_rate_table
from clickmill.operators.keys import aggregate_keys, join_key_table
from clickmill.operators.lookup import build_lookup, join_lookups
from clickmill.operators.prepare import derive_label, prepare
from clickmill.presets import DENSE_RATE_KEYS, LAST_PERIOD
from clickmill.sources.versions import VersionedTable
from clickmill.streaming.jobs import (
    StreamJob,
    build_foreach_batch_job,
    build_file_sink_job,
)

# Null-safe join key for the rate table: each value sets either `number` or `text`, never both.
_RATE_JOIN_KEY_EXPRS = {
    "key_name": "key_name",
    "number": "coalesce(number, 0L)",
    "text": "coalesce(text, '')",
    "period": "period",
}


def look_up_rates(
    impressions: DataFrame,
    train: DataFrame,
    output_dir: str,
    keys: Sequence[str] = DENSE_RATE_KEYS,
) -> StreamJob:
    """Append each impression's historical click rates. The training log is read once, at startup.

    The most frequent training values are selected for broadcast. Each batch joins only its distinct
    values, in a single lookup across all keys, so even an unseen hot key adds just one row.
    """
    prepared = prepare(impressions).select("instance_id", "period", *keys)
    rates = build_rate_table(aggregate_click_totals(prepare(derive_label(train)), keys))
    join_key_exprs = [
        f"{expr} AS {name}" for name, expr in _RATE_JOIN_KEY_EXPRS.items()
    ]
    nonzero_rates = rates.filter("rate <> 0").selectExpr(
        *join_key_exprs, "rate", "n_rows"
    )
    lookup = replace(
        build_lookup(nonzero_rates, list(_RATE_JOIN_KEY_EXPRS), demand="n_rows"),
        on=_RATE_JOIN_KEY_EXPRS,
    )
    table = VersionedTable(impressions.sparkSession, f"{output_dir}/table")
    has_history = col("period") <= LAST_PERIOD
    rate_columns = [
        when(has_history, coalesce(f"{key}_rate", lit(0.0))).alias(f"{key}_rate")
        for key in keys
    ]

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        batch_rates = join_lookups(aggregate_keys(batch, keys, by=["period"]), lookup)
        enriched_df = join_key_table(
            batch, batch_rates, keys, "rate", name="{}_rate", by=["period"]
        )
        table.append(
            enriched_df.select("instance_id", "period", *rate_columns), batch_id
        )

    return build_foreach_batch_job(prepared, output_dir, enrich_batch, table)


def score_arrivals(
    impressions: DataFrame, nodes: DataFrame, output_dir: str
) -> StreamJob:
    """Append each impression's mean probability across all saved models to a CSV submission."""
    df = prepare(impressions).withColumn("all_probs", array().cast("array<double>"))
    for scoring_pass in plan_passes(nodes):
        scored_df = load_models(scoring_pass).with_probs(df)
        df = scored_df.withColumn("all_probs", concat("all_probs", "probs")).drop(
            "probs"
        )
    scores = df.select(
        "instance_id", mean_blend(col("all_probs")).alias("predicted_score")
    )
    return build_file_sink_job(scores, output_dir, "csv", header=True)
