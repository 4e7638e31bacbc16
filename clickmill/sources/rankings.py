"""Read and write feature rankings as CSV files with a header and a rank column."""

from pyspark.sql import DataFrame, SparkSession

RANKING_COLUMNS = "rank int, feature string, importance bigint"
MODEL_RANKING_COLUMNS = f"model_id bigint, {RANKING_COLUMNS}"

# Feature names contain raw device values, so preserve quotes, newlines and surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_ranking(ranking: DataFrame, path: str) -> None:
    """Write a ranking to a new path."""
    ranking.write.options(**_CSV_OPTIONS, quoteAll=True).csv(path)


def read_ranking(
    spark: SparkSession, path: str, schema: str = RANKING_COLUMNS
) -> DataFrame:
    """Read a ranking, validating its header against `schema`."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # The CSV reader parses empty names as null. Feature names are never null, so restore them.
    return reader.csv(path, schema).fillna("", ["feature"])
