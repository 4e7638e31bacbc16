"""Predefined corpus queries, each taking a Spark session and a data directory.

The directory contains `documents.parquet` and `labels.parquet`. Where a query can be expressed in
SQL, a constant next to it holds the equivalent DuckDB query, and the tests compare the results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    size,
)

from clickmill.llm.corpus import read_documents, read_labels
from clickmill.llm.expressions import null_to_empty
from clickmill.llm.line_dedup import dedup_lines
from clickmill.llm.mixing import mix_sources
from clickmill.llm.near_dedup import near_duplicate_groups
from clickmill.llm.pieces import decode_pieces, encode_pieces, read_model
from clickmill.llm.quality import (
    BOILERPLATE_PHRASES,
    LINE_RULES,
    NAVIGATION_CAPTIONS,
    clean_lines,
)
from clickmill.llm.sharding import shard_rows
from clickmill.llm.toxicity import fit_toxicity, score_toxicity
from clickmill.operators.numbering import add_row_numbers

N_SHARDS = 40
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def is_held_out() -> Column:
    """Check whether a document is in the one-third holdout set, which is excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the documents outside the holdout set."""
    return read_labels(spark, data_dir).filter(~is_held_out())


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources, in code point order with nulls last."""
    order = [col("source").asc_nulls_last()]
    numbered_df = add_row_numbers(docs.select("source").distinct(), "place", order)
    weight = get(lit(list(SOURCE_WEIGHTS)), col("place") % len(SOURCE_WEIGHTS))
    return numbered_df.select("source", weight.alias("weight"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_documents(spark, data_dir)
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality filters, with the underlying metrics."""
    return clean_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_share",
    )


QUALITY_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word, lead(word) OVER later AS next, lead(word, 2) OVER later AS last
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)),
twins AS (
    SELECT doc_id, place FROM windows WHERE last IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, next, last) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeated
    FROM twins, range(3) AS steps(step) GROUP BY doc_id),
lines AS (
    SELECT doc_id, line, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word,
           CASE WHEN NOT has_word THEN NULL
                WHEN len(regexp_extract_all(line, ' [|>»›•·] ')) + 1
                     >= greatest(3, length(line) / 30)
                  OR regexp_full_match(lower(line),
                                       '[^\pL\pN_]*({"|".join(NAVIGATION_CAPTIONS)})[^\pL\pN_]*')
                THEN 'navigation'
                WHEN length(line) <= 200
                 AND regexp_matches(lower(line), '{"|".join(BOILERPLATE_PHRASES)}')
                THEN 'boilerplate'
                WHEN len(regexp_extract_all(line, '[!?#*$%&|<>=~^+@]{{2,}}'))
                     >= greatest(2, length(line) / 30)
                  OR NOT regexp_matches(line, '[.!?…]["''”’»)\]]*(\s|$)|[。！？]')
                THEN 'punctuation' END AS rule
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)),
judged AS (
    SELECT doc_id,
           count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
           count(*) FILTER (rule = 'navigation') AS n_navigation_lines,
           count(*) FILTER (rule = 'boilerplate') AS n_boilerplate_lines,
           count(*) FILTER (rule = 'punctuation') AS n_punctuation_lines,
           sum(if(rule IS NULL, 0, length(line))) / greatest(sum(length(line)), 1) AS lost_share
    FROM lines GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols, n_dup_lines,
       coalesce(n_repeated, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND lost_share <= 0.3 AS kept,
       n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_share
FROM texts JOIN judged USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids and whether they round-trip to the original text."""
    model = read_model(spark)
    return encode_pieces(read_documents(spark, data_dir), model).select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("bigint").alias("n_pieces"),
        (decode_pieces("piece_ids", model) == null_to_empty("text")).alias(
            "round_trip"
        ),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    deduped_df = dedup_lines(read_documents(spark, data_dir))
    return deduped_df.select("doc_id", "text", "n_lines_kept", "n_lines_removed")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into equal-count shards."""
    return shard_rows(read_documents(spark, data_dir), N_SHARDS).select(
        "doc_id",
        (octet_length(null_to_empty("text")).cast("bigint") + 16).alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when mixing by `source_weights`."""
    docs = read_documents(spark, data_dir)
    mixed_df = mix_sources(docs, source_weights(docs), keep_unused=True)
    cumulative_copies = coalesce(col("copy_no") + 1, lit(0))
    return mixed_df.filter(cumulative_copies == col("n_copies")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (cumulative_copies * col("size")).alias("taken"),
    )
