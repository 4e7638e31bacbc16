"""SQL fragments shared by the DuckDB versions of the queries."""

from collections.abc import Iterable, Mapping, Sequence

from clickmill.schema import SCORING_SCHEMA, TEXT_COLUMNS


def render_each(
    template: str, items: Iterable[str | Sequence], separator: str = ", "
) -> str:
    """Format the template with each item, unpacking non-string items, and join the results."""
    return separator.join(
        template.format(item) if isinstance(item, str) else template.format(*item)
        for item in items
    )


def render_union(template: str, items: Iterable[str | Sequence]) -> str:
    """Render one SELECT per item and combine them with UNION ALL."""
    return render_each(template, items, "\nUNION ALL ")


def prepared_cte(source: str) -> str:
    """Build the `prepared` CTE, which fills nulls in `source` and adds derived columns."""
    fill_exprs = ", ".join(
        (
            f"coalesce({field.name}, '-1') AS {field.name}"
            if field.name in TEXT_COLUMNS
            else f"coalesce({field.name}::{_NUMERIC_SQL_TYPES[field.dataType.typeName()]}, -1)"
            f" AS {field.name}"
        )
        for field in SCORING_SCHEMA
    )
    return f"""prepared AS (
  SELECT *, {TIME_PARTS}, creative_height * creative_width AS area,
         split_part(advert_industry_inner, '_', 1) AS advert_industry_inner_1
  FROM (SELECT * REPLACE ({fill_exprs}) FROM {source}))"""


def rounded_rate(total: str, count: str) -> str:
    """Return SQL for `total / count` rounded to five decimals, or 0 if there are no rows."""
    return f"coalesce(round_even({total}::DOUBLE / nullif({count}, 0) * 100000, 0) / 100000, 0)"


def history_rate(
    history_table: str, key_columns: Sequence[str], time_filter: str
) -> str:
    """Return a subquery for the click rate of history rows `h` with the outer row `r`'s key."""
    join_condition = render_each("h.{0} = r.{0}", key_columns, " AND ")
    rate = rounded_rate("sum(h.label)", "count(*)")
    return f"(SELECT {rate} FROM {history_table} h WHERE {join_condition} AND {time_filter})"


def weekly_rates(
    history_table: str, keys: Mapping[str, Sequence[str]] | Sequence[str]
) -> str:
    """Return SQL for the `<key>_rate` columns of row `r`, as used in the standard feature sets."""
    columns_by_key = keys if isinstance(keys, Mapping) else {key: [key] for key in keys}
    return ",\n".join(
        f"CASE WHEN r.period <= 34 AND r.{columns[0]} IS NOT NULL"
        f" THEN {history_rate(history_table, columns, 'h.period < greatest(r.period, 28)')}"
        f" END AS {name}_rate"
        for name, columns in columns_by_key.items()
    )


def frequency_bucket(count: str, window: str = "") -> str:
    """Return SQL that min-max scales a count within its window to a bucket from 0 to 100."""
    low = f"min({count}) OVER ({window})"
    high = f"max({count}) OVER ({window})"
    return f"coalesce(floor(({count} - {low})::DOUBLE / nullif({high} - {low}, 0) * 100), 0)::INT"


def bucketed_cte(source: str, keys: Mapping[str, Sequence[str]]) -> str:
    """Build the `bucketed` CTE, which adds a frequency bucket column to `source` for each key."""
    counts = ", ".join(
        f"count(*) OVER (PARTITION BY {', '.join(columns)}) AS {name}"
        for name, columns in keys.items()
    )
    buckets = ", ".join(f"{frequency_bucket(name)} AS {name}" for name in keys)
    return f"bucketed AS (SELECT * REPLACE ({buckets}) FROM (SELECT *, {counts} FROM {source}))"


def clip_probability(prob: str) -> str:
    """Return SQL that clips a probability to [1e-15, 1 - 1e-15]."""
    return f"least(greatest({prob}, 1e-15), 1 - 1e-15)"


def log_loss(label: str, prob: str) -> str:
    """Return an aggregate expression for the mean log loss."""
    return f"avg(-ln(CASE WHEN {label} = 1 THEN {clip_probability(prob)} ELSE 1 - {clip_probability(prob)} END))"


def logit_mean(prob: str) -> str:
    """Return an aggregate expression for the sigmoid of the mean log-odds."""
    return f"1 / (1 + exp(-avg(ln({clip_probability(prob)} / (1 - {clip_probability(prob)})))))"


_NUMERIC_SQL_TYPES = {"long": "BIGINT", "boolean": "INT"}
_TIMESTAMP = "make_timestamp(time * 1000000)"

LOG_DATE = f"{_TIMESTAMP}::DATE"
TIME_PARTS = f"""day({_TIMESTAMP})::INT AS day, hour({_TIMESTAMP})::INT AS hour,
  (day({_TIMESTAMP}) + CASE WHEN day({_TIMESTAMP}) < 27 THEN 31 ELSE 0 END)::INT AS period"""
TOKENS = r"list_distinct(regexp_extract_all(lower(user_tags), '[\p{L}\p{N}_]{2,}'))"

TRAINING_ROWS = "(SELECT * EXCLUDE (click), click AS label FROM train_impressions)"
COMBINED_ROWS = f"""(SELECT 0 AS src, * FROM {TRAINING_ROWS}
  UNION ALL BY NAME SELECT 1 AS src, *, -1 AS label FROM score_impressions)"""
PREPARED_CTE = prepared_cte(COMBINED_ROWS)
PREPARED_TRAINING_CTE = prepared_cte(TRAINING_ROWS)
PREPARED_SCORING_CTE = prepared_cte("score_impressions")
