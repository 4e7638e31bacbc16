"""Tests for MinHash estimates against exact Jaccard similarity."""

import random
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from clickmill.llm.minhash import MinHashLayout, add_fingerprint, estimate_jaccard
from clickmill.sources.local import create_local_dataframe
from tests.helpers import evaluate_expression
from tests.llm import texts


def shingles(text):
    words = texts.split_words(text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def compute_jaccard_errors(spark, pairs, layout):
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    for column in "ab":
        pairs_df = add_fingerprint(pairs_df, layout, column, f"print_{column}")
    estimates = pairs_df.select(
        "a", "b", estimate_jaccard(col("print_a"), col("print_b"), layout)
    ).collect()
    return [
        estimate - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b, estimate in estimates
    ]


@pytest.mark.parametrize("n_words, bits", [(16, 4), (60, 1), (900, 2), (900, 4)])
def test_jaccard_estimate_is_unbiased_across_shingle_counts(spark, n_words, bits):
    rng = random.Random(n_words)
    originals = [texts.generate_sentence(rng, n_words) for _ in range(80)]
    pairs = [
        (text, texts.replace_random_words(rng, text, n_words // 16))
        for text in originals
    ]
    errors = compute_jaccard_errors(spark, pairs, MinHashLayout(bits_per_bin=bits))
    assert abs(fmean(errors)) < 0.02
    assert max(map(abs, errors)) < 0.2


def test_distinct_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"left {n}", f"right {n}") for n in range(100)]
    assert max(compute_jaccard_errors(spark, pairs, MinHashLayout())) < 0.1


def test_edge_case_fingerprints_map_one_to_one_to_word_sequences(spark):
    rows = texts.edge_case_rows()
    docs_df = texts.create_documents_df(spark, rows).withColumn("fingerprint", lit(1))
    actual = add_fingerprint(docs_df).collect()
    pairs = {(tuple(texts.split_words(row.text)), row.fingerprint) for row in actual}
    assert len(actual) == len(rows) and texts.preserves_extra_columns(actual)
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert all(len(bytes.fromhex(row.fingerprint)) == 128 for row in actual)


def test_jaccard_estimate_for_identical_disjoint_and_null_fingerprints(spark):
    similarity = estimate_jaccard(col("a"), col("b"), MinHashLayout(n_bins=4))
    pairs = [("01af", "01af"), ("01af", "fa10"), ("01af", None)]
    assert evaluate_expression(spark, similarity, "a string, b string", *pairs) == [
        1.0,
        0.0,
        None,
    ]
