"""Tests for within-bucket candidate search against brute force. All lines are synthetic."""

import random
from itertools import combinations

import numpy as np

from clickmill.llm import line_sifting
from clickmill.llm.line_hashes import lowest_ngram_hashes
from tests.llm.test_line_dedup import edit_distance, is_linked


def test_ngram_hashes_match_spark_sql(spark):
    hash_exprs = ", ".join(
        f"hash(encode('{ngram}', 'UTF-32'))" for ngram in ("^aé", "aé$", "é$$")
    )
    (expected,) = spark.sql(f"SELECT sort_array(array({hash_exprs}))").first()
    hashes, counts = lowest_ngram_hashes(["xxxxxx", "aé"], 3, 9)
    assert counts.tolist() == [4, 3] and hashes[4:].view(np.int32).tolist() == expected


def test_prefilter_keeps_all_similar_pairs_and_rejects_most_others():
    rng, left, right = random.Random(2), [], []
    for _ in range(200):
        left.append("".join(rng.choices("abcdefg é漢", k=rng.randint(1, 300))))
        edit_rate = rng.random() * 0.6
        edited = (
            rng.choice(["", "z", c + "y"]) if rng.random() < edit_rate else c
            for c in left[-1]
        )
        right.append("".join(edited) or "z")
    is_similar = np.array(list(map(is_linked, left, right)))
    is_candidate = line_sifting.may_be_similar(left, right, 0.8)
    assert (
        is_similar.sum() > 50
        and is_candidate[is_similar].all()
        and is_candidate[~is_similar].mean() < 0.5
    )


def test_edit_distance_threshold_is_exact_and_inclusive():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ("".join(rng.choices("ab é漢", k=rng.randint(1, 90))) for _ in range(2))
        distance = edit_distance(a, b)
        assert line_sifting.edit_verdict(a, b, distance)
        assert not line_sifting.edit_verdict(a, b, distance - 1)


def test_large_buckets_yield_all_cross_group_pairs():
    rng = np.random.default_rng(4)
    members = np.zeros(700, line_sifting.MEMBER_DTYPE)
    members["line_id"], members["n_chars"] = range(700), rng.integers(100, 140, 700)
    members["key"] = rng.choice(4, 700, p=[0.6, 0.35, 0.04, 0.01])
    members["sketch"] = rng.integers(3, size=(700, 1))
    labels = np.zeros(200, line_sifting.LABEL_DTYPE)
    labels["line_id"], labels["root"], labels["size"] = (
        range(200),
        np.arange(200) % 2,
        100,
    )
    pair_batches = line_sifting.pairs_across_groups(
        members, labels, lambda a, b: a[0] == b[0], 0.8
    )
    expected = [
        (a, b)
        for (key_a, a, len_a, sketch_a), (key_b, b, len_b, sketch_b) in combinations(
            members.tolist(), 2
        )
        if key_a == key_b
        and sketch_a[0] == sketch_b[0]
        and 5 * abs(len_a - len_b) <= max(len_a, len_b)
        if b >= 200 or (a - b) % 2
    ]
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == expected


def test_near_duplicates_pair_with_leader_when_first_line_differs_in_length():
    members = np.zeros(501, line_sifting.MEMBER_DTYPE)
    members["key"], members["line_id"] = 2**32 - 1, range(501)
    members["n_chars"] = [2000] + [400] * 500
    actual = line_sifting.find_leader_pairs(members, line_sifting.sketches_overlap, 0.8)
    assert sorted(zip(*actual)) == [(1, line_id) for line_id in range(2, 501)]
