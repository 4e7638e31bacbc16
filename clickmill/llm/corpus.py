"""Corpus table readers and document key helpers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from clickmill.llm.expressions import row_hash, unique_column_name
from clickmill.sources.tables import read_parquet

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Composite key that identifies and orders documents even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_rank", "text_hash")

_NULL_ID_RANK = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table."""
    return read_parquet(
        spark, f"{data_dir}/documents.parquet", DOCUMENTS_SCHEMA, spread=True
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table, which covers a subset of the documents."""
    return read_parquet(spark, f"{data_dir}/labels.parquet", LABELS_SCHEMA)


def document_key() -> list[Column]:
    """Return the non-null `DOCUMENT_KEY` columns. Documents with a null id sort last."""
    rank = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_RANK))
    return [
        column.alias(name)
        for name, column in zip(DOCUMENT_KEY, (rank, xxhash64("text")))
    ]


def attach_decision(
    docs_df: DataFrame, decisions_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join each document's `decision` on `DOCUMENT_KEY` and add it as `output_col`.

    Among duplicate rows with the same id and text, only one gets the decision; the rest get null.
    """
    join_keys = [unique_column_name(docs_df, key_col) for key_col in DOCUMENT_KEY]
    lookup_df = decisions_df.select(*DOCUMENT_KEY, "decision").toDF(
        *join_keys, output_col
    )
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy(row_hash(docs_df))
    )
    return (
        docs_df.withColumns(dict(zip(join_keys, document_key())))
        .join(lookup_df, join_keys, "left")
        .withColumn(output_col, when(row_number == 1, col(output_col)))
        .drop(*join_keys)
    )
