"""Tests for held-out accuracy and the counterfactual penalty. All insults are synthetic."""

import random
from dataclasses import replace

import pytest

from clickmill.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from clickmill.sources.local import create_local_dataframe
from tests.llm import texts

SETTINGS = ToxicitySettings(max_iterations=30)


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity terms appear only in toxic examples."""
    rng = random.Random(12)
    insults = ("idiot", "scum", "moron", "trash")
    identity_terms = ("gay", "muslim")
    rows = [(n, texts.generate_document(rng, 2, 10)) for n in range(300)]
    rows += [
        (
            n,
            f"{texts.generate_sentence(rng, 10)} {identity_terms[n % 2]} {insults[n // 2 % 4]}.",
        )
        for n in range(300, 400)
    ]
    labels = [(n, int(n >= 300)) for n in range(400)]
    labels += [(None, 1), (1001, None), (1002, 7), (-5, 0)]
    docs_df = texts.create_documents_df(spark, rows + texts.edge_case_rows())
    return docs_df, create_local_dataframe(spark, labels, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def weights(biased):
    return fit_toxicity(*biased, SETTINGS)


def score_sentences(spark, weights, *sentences):
    scored_df = score_toxicity(
        texts.create_documents_df(spark, enumerate(sentences)), weights
    )
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_insults(
    spark, biased, weights
):
    neutral_sentences = [
        f"My neighbour is {term}." for term in ("gay", "muslim", "straight", "hindu")
    ]
    baseline_weights = fit_toxicity(*biased, replace(SETTINGS, counterfactual_weight=0))
    assert max(score_sentences(spark, baseline_weights, *neutral_sentences)) > 0.5
    debiased_scores = score_sentences(spark, weights, *neutral_sentences)
    assert (
        max(debiased_scores) < 0.05
        and max(debiased_scores) - min(debiased_scores) < 0.01
    )
    assert min(score_sentences(spark, weights, "What an IDIOT.", "Such gay scum")) > 0.7


def test_unseen_inflection_of_insult_scores_as_toxic(spark, weights):
    assert score_sentences(spark, weights, "Morons!") > [0.5]


def test_detects_insult_at_end_of_long_text(spark, weights):
    long_text = texts.generate_sentence(random.Random(13), 5000)
    clean_score, toxic_score = score_sentences(
        spark, weights, long_text, long_text + " Idiot, moron."
    )
    assert clean_score < 0.1 and toxic_score > 0.7


def test_edge_case_rows_are_scored_and_retained(spark, weights):
    docs_df = texts.create_documents_df(
        spark, [*texts.edge_case_rows(), (1, "idiot scum")]
    )
    scored_rows = score_toxicity(docs_df, weights).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id == 1)
        for row in scored_rows
    )
    non_toxic_rows = drop_toxic(
        docs_df.withColumn("score", docs_df.doc_id), weights
    ).collect()
    assert len(non_toxic_rows) == len(scored_rows) - 1 and all(
        row.score == row.doc_id for row in non_toxic_rows
    )
    assert texts.preserves_extra_columns(scored_rows + non_toxic_rows)


def test_fits_without_labels_and_with_one_class(spark, biased):
    docs_df, labels_df = biased
    assert (
        fit_toxicity(docs_df, labels_df, replace(SETTINGS, max_labelled_rows=0)) == {}
    )
    assert score_sentences(spark, {}, "anything") == [0.5]
    assert score_sentences(
        spark, fit_toxicity(docs_df, labels_df.filter("toxic = 0"), SETTINGS), "idiot"
    ) < [0.1]
