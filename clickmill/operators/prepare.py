"""Union and clean impression logs. Every step is a narrow transformation and supports streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, dayofmonth, lit, when

from clickmill.functions.clock import (
    hour_of_day,
    log_date,
    unwrap_day_of_month,
    to_local_seconds,
)
from clickmill.functions.numeric import creative_area
from clickmill.functions.text import category_prefix
from clickmill.schema import MISSING, SCORING, TRAINING, UNLABELLED


def union_logs(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    """Union the training and scoring logs, so that statistics and encodings cover both.

    `src` identifies each row's source log, and `label` replaces `click`.
    """
    tagged_train_df = train_df.select(lit(TRAINING).alias("src"), "*")
    tagged_score_df = score_df.drop("click").select(lit(SCORING).alias("src"), "*")
    return derive_label(
        tagged_train_df.unionByName(tagged_score_df, allowMissingColumns=True)
    )


def assign_source_by_click(df: DataFrame) -> DataFrame:
    """Convert one log to the `union_logs` schema: scoring if `click` is null, else training."""
    src = when(col("click").isNotNull(), TRAINING).otherwise(SCORING)
    return derive_label(df.select(src.alias("src"), "*"))


def derive_label(df: DataFrame) -> DataFrame:
    """Replace `click` with `label`, which is -1 where the outcome is unknown."""
    label = coalesce(col("click"), lit(UNLABELLED)).cast("int")
    return df.withColumn("label", label).drop("click")


def split_by_label(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into labelled and unlabelled rows."""
    return df.filter(col("label") != UNLABELLED), df.filter(col("label") == UNLABELLED)


def split_by_source(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training log rows and scoring log rows."""
    return df.filter(col("src") == TRAINING), df.filter(col("src") == SCORING)


def flags_to_int(df: DataFrame) -> DataFrame:
    """Cast every boolean column to a 0/1 integer."""
    flag_cols = [name for name, dtype in df.dtypes if dtype == "boolean"]
    return df.withColumns({name: col(name).cast("int") for name in flag_cols})


def fill_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls with the sentinel -1 or "-1" in the given columns (all by default)."""
    subset = None if columns is None else list(columns)
    return df.fillna(MISSING, subset).fillna(str(MISSING), subset)


def add_time_parts(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add `day` of the month, `hour` and `period` in the time zone `zone`."""
    local_seconds = to_local_seconds(col("time"), zone)
    time_parts = {
        "day": dayofmonth(log_date(local_seconds)),
        "hour": hour_of_day(local_seconds),
    }
    return df.withColumns(time_parts).withColumn(
        "period", unwrap_day_of_month(col("day"))
    )


def add_log_date(df: DataFrame) -> DataFrame:
    """Add `log_date`, the UTC date, which serves as a time axis for logs of any duration."""
    return df.withColumn("log_date", log_date(col("time")))


def prepare(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Fill all nulls, and add the time parts, creative area and top-level industry."""
    area = creative_area(col("creative_height"), col("creative_width"))
    return add_time_parts(fill_missing(flags_to_int(df)), zone).withColumns(
        {
            "area": coalesce(area, lit(MISSING)),
            "advert_industry_inner_1": category_prefix(col("advert_industry_inner")),
        }
    )
