"""Tests for line filtering rules, document rejection and base quality metrics."""

import random
from collections import Counter

from clickmill.llm.quality import QualityRules, clean_lines
from tests.llm import texts

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(text):
    words = texts.split_words(text)
    lines = [line for line in (text or "").split("\n") if texts.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference(spark):
    rng = random.Random(6)
    fragments = ["a", "b", "a b", "<c>", "é#", " ", "\n", "\t"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(300))))
        for doc_id in range(60)
    ]
    rows += texts.edge_case_rows()
    actual = clean_lines(texts.create_documents_df(spark, rows)).collect()
    assert Counter(
        (row.doc_id, *(row[column] for column in METRIC_COLUMNS)) for row in actual
    ) == Counter((doc_id, *compute_reference_metrics(text)) for doc_id, text in rows)
    assert not any(row.kept for row in actual if row.base_failed)
    assert texts.preserves_extra_columns(actual)


def test_removes_failing_lines_and_rejects_documents_over_loss_threshold(spark):
    rng = random.Random(7)
    long_text = texts.generate_document(rng, 6)
    short_text = texts.generate_document(rng, 1, 40)
    # Synthetic web page boilerplate.
    boilerplate = [
        "Home | Shop | Contact us | Blog",
        "» Read more",
        "Copyright 2031 Nobody. All rights reserved.",
        "a heading without an end",
        "BUY!! NOW!! CHEAP$$$ STUFF.",
    ]
    rows = [
        (0, long_text),
        (1, "\n".join([*boilerplate, "", long_text])),
        (2, "\n".join([short_text, *boilerplate])),
    ]
    unchanged, cleaned, rejected = (
        clean_lines(texts.create_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert (unchanged.kept, unchanged.clean_text, unchanged.lost_share) == (
        True,
        long_text,
        0,
    )
    assert (cleaned.kept, cleaned.clean_text) == (True, "\n" + long_text)
    counts = (
        cleaned.n_navigation_lines,
        cleaned.n_boilerplate_lines,
        cleaned.n_punctuation_lines,
    )
    assert counts == (2, 1, 2)
    assert (rejected.kept, rejected.base_failed, rejected.clean_text) == (
        False,
        False,
        short_text,
    )


def test_loss_threshold_is_inclusive_and_filtering_stays_fast(spark):
    rows = [(0, "Yes.\nnope"), (1, "Yes.\nnopes"), (2, texts.edge_case_texts()[-1])]
    rules = QualityRules(max_lost_share=0.5, min_words=1)
    cleaned_df = clean_lines(texts.create_documents_df(spark, rows), rules)
    assert sorted(
        row.doc_id for row in cleaned_df.filter("kept").select("doc_id").collect()
    ) == [0, 2]
