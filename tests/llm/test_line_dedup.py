"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql.functions import col

from clickmill.llm import line_candidates
from clickmill.llm.corpus import document_key
from clickmill.llm.expressions import ExpressionBuilder
from clickmill.llm.line_dedup import (
    LineMatchSettings,
    _get_distinct_lines,
    _is_similar,
    dedup_lines,
)
from clickmill.sources.local import create_local_dataframe
from tests.llm import texts


def normalised(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


@cache
def simhash(line):
    return texts.majority_bits(
        [xxhash.xxh64(w, seed=42).intdigest() for w in set(line.split(" "))]
    )


def edit_distance(a, b):
    offsets = np.arange(len(b) + 1)
    b_chars = np.array(list(b))
    distances = offsets
    for i, char in enumerate(a, start=1):
        distances = np.append(
            i, np.minimum(distances[1:] + 1, distances[:-1] + (b_chars != char))
        )
        distances = np.minimum.accumulate(distances - offsets) + offsets
    return distances[-1]


def is_linked(a, b):
    max_edits = max(len(a), len(b)) // 5
    return abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits


def brute_force_line_dedup(rows):
    lines = {
        normalised(line) for _, text in rows for line in (text or "").split("\n")
    } - {""}
    components = texts.find_connected_components(lines, is_linked)
    seen = set()
    results = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        output_lines, n_kept, n_removed = [], 0, 0
        for line in (text or "").split("\n"):
            component = components.get(normalised(line))
            if component and component in seen:
                n_removed += 1
            else:
                output_lines.append(line)
                n_kept += bool(component)
                seen.add(component)
        results.append((doc_id, text and "\n".join(output_lines), n_kept, n_removed))
    return results


def count_result_rows(rows):
    return Counter(
        (row.doc_id, row.text, row.n_lines_kept, row.n_lines_removed) for row in rows
    )


def test_fingerprints_match_reference_for_long_lines_and_many_duplicates(spark):
    lines = [
        " ".join(f"w{n}" for n in range(n_words)) for n_words in (100, 1, 2, 3, 70_000)
    ]
    docs_df = texts.create_documents_df(
        spark, [*enumerate(lines), *[(0, lines[0])] * 3000]
    )
    actual = (
        _get_distinct_lines(docs_df.select(*document_key(), "text"))
        .orderBy("doc_rank")
        .collect()
    )
    assert [row.fingerprint for row in actual] == [
        texts.signed(simhash(line)) for line in lines
    ]


def test_similarity_fast_paths_match_exact_edit_distance(spark):
    rng = random.Random(14)
    pairs = [("abcde", "abcdx"), ("abcd", "abcx"), ("a", "a a")]
    for _ in range(400):
        words = rng.choices(
            texts.SYLLABLES[: rng.choice([2, 13])], k=rng.randint(1, 90)
        )
        edited_words = list(words)
        for _ in range(rng.randint(1, 9)):
            position = rng.randrange(len(edited_words) + 1)
            edited_words[position : position + rng.randint(0, 3)] = words[
                : rng.randint(0, 3)
            ]
        pairs.append((" ".join(words), " ".join(edited_words)))
    builder = ExpressionBuilder(
        create_local_dataframe(spark, pairs, "a string, b string")
    )
    actual = builder.finish(
        similar=_is_similar(builder, col("a"), col("b"), 0.8)
    ).collect()
    for a, b, is_similar in actual:
        assert is_similar == (5 * edit_distance(b, a) <= max(len(a), len(b)))
    assert 100 < sum(row.similar for row in actual) < 300


def test_dedup_lines_matches_brute_force(cramped):
    rng = random.Random(5)
    template = texts.generate_sentence(rng, 70)
    short_line = texts.generate_sentence(rng, 24)
    lines = [texts.replace_random_words(rng, template) for _ in range(120)]
    # All rotations share a fingerprint, but only adjacent ones are similar by edit distance.
    words = short_line.split(" ")
    lines += [" ".join(words[n:] + words[:n]) for n in (0, 1, 2, 3, 4, 5, 12, 13, 14)]
    lines += [
        " ".join(reversed(texts.replace_random_words(rng, template).split(" ")))
        for _ in range(8)
    ]
    lines += ["Home | About", "HOME - about!", "---", ""] * 20
    lines += [texts.generate_sentence(rng, 12) for _ in range(60)]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]
    actual = dedup_lines(
        texts.create_documents_df(cramped, rows), LineMatchSettings(bucket_size=30)
    ).collect()
    assert count_result_rows(actual) == Counter(brute_force_line_dedup(rows))
    n_near_duplicates = len(set(map(normalised, lines)) - {""}) - sum(
        row.n_lines_kept for row in actual
    )
    assert n_near_duplicates > 100


def test_removes_similar_lines_regardless_of_hamming_distance(spark):
    rng = random.Random(21)
    originals = [
        texts.generate_sentence(rng, n_words)
        for n_words in (4, 5, 8, 14, 15, 31, 60, 130) * 20
    ]
    variants = [
        texts.replace_random_words(rng, line, rng.randint(1, 1 + len(line) // 30))
        for line in originals
    ]
    pairs = [(normalised(a), normalised(b)) for a, b in zip(originals, variants)]
    similar_pairs = {
        doc_id: pair
        for doc_id, pair in enumerate(pairs, len(pairs))
        if is_linked(*pair)
    }
    assert (
        sum(
            (simhash(a) ^ simhash(b)).bit_count() > 3 for a, b in similar_pairs.values()
        )
        > 100
    )
    actual = dedup_lines(
        texts.create_documents_df(spark, enumerate(originals + variants))
    ).collect()
    assert {row.doc_id for row in actual if row.n_lines_removed} == set(similar_pairs)


@pytest.mark.parametrize(
    "matching", [LineMatchSettings(), LineMatchSettings(exhaustive_chars=120)]
)
def test_exhaustive_search_finds_evenly_spread_edits(spark, matching):
    # Synthetic lines of random ideographs, with every fifth character replaced or deleted.
    rng, lines = random.Random(22), []
    for n_chars in (*range(1, 31), matching.exhaustive_chars):
        line = "".join(chr(0x20000 + rng.randrange(5000)) for _ in range(n_chars))
        replacement, offset = rng.choice(["", "x"]), rng.randrange(n_chars % 5, 5)
        lines += [
            line,
            "".join(replacement if i % 5 == offset else c for i, c in enumerate(line)),
        ]
    rows = list(enumerate(lines))
    actual = dedup_lines(texts.create_documents_df(spark, rows), matching).collect()
    assert count_result_rows(actual) == Counter(brute_force_line_dedup(rows))
    assert sum(row.n_lines_removed for row in actual) == len(lines) // 2


def test_handles_edge_cases_and_near_duplicate_of_very_long_line(spark):
    rows = texts.edge_case_rows()
    longest_text = max((text or "" for _, text in rows), key=len)
    near_duplicate = (2000, "Extra " * 300 + longest_text + " More")
    actual = dedup_lines(
        texts.create_documents_df(spark, [*rows, near_duplicate])
    ).collect()
    assert count_result_rows(actual) == Counter(
        [*brute_force_line_dedup(rows), (2000, "", 0, 1)]
    )
    assert texts.preserves_extra_columns(actual)


def test_multi_pass_dedup_finds_all_duplicates_and_cleans_up_staging(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_candidates, "_PASS_BYTES", 1)
    monkeypatch.setattr(line_candidates, "_MAX_PASSES", 3)
    monkeypatch.setattr(line_candidates, "_LEADING_KEYS", 0)
    staging_dirs = []

    def fake_scratch_folder(*_):
        staging_dirs.append(tmp_path / str(len(staging_dirs)))
        return str(staging_dirs[-1])

    monkeypatch.setattr("clickmill.llm.staging.scratch_folder", fake_scratch_folder)
    rng = random.Random(23)
    originals = [texts.generate_sentence(rng, n_words) for n_words in (5, 12, 40) * 5]
    rows = list(
        enumerate(
            originals + [texts.replace_random_words(rng, line) for line in originals]
        )
    )
    deduped_df = dedup_lines(texts.create_documents_df(spark, rows))
    assert staging_dirs and not any(path.exists() for path in staging_dirs)
    assert count_result_rows(deduped_df.collect()) == Counter(
        brute_force_line_dedup(rows)
    )


def test_verified_pairs_skip_long_line_similarity_check(spark, monkeypatch):
    monkeypatch.setattr("clickmill.llm.line_dedup._is_similar", None)
    rng = random.Random(24)
    originals = [texts.generate_sentence(rng, n_words) for n_words in (12, 40, 130)]
    rows = list(
        enumerate(
            originals + [texts.replace_random_words(rng, line) for line in originals]
        )
    )
    actual = dedup_lines(texts.create_documents_df(spark, rows)).collect()
    assert count_result_rows(actual) == Counter(brute_force_line_dedup(rows))
    assert sum(row.n_lines_removed for row in actual) == len(originals)
