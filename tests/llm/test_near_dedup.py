"""Tests for pigeonhole search, connected components and SimHash grouping against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from clickmill.llm.components import connected_components
from clickmill.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from clickmill.llm.pigeonhole import build_block_masks, find_close_bucket_members
from clickmill.sources.local import create_local_dataframe
from tests.llm import texts


def simhash(text):
    lowercased = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = texts.split_words(lowercased)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    return texts.majority_bits(
        [xxhash.xxh64(" ".join(s), seed=42).intdigest() for s in shingles]
    )


def is_close(a, b):
    return (a ^ b).bit_count() <= 3


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    original = texts.generate_sentence(rng, 300)
    edit_chain = [original]
    for _ in range(40):
        edit_chain.append(texts.replace_random_words(rng, edit_chain[-1]))
    variants = [texts.replace_random_words(rng, original) for _ in range(60)]
    unrelated = [texts.generate_document(rng) for _ in range(20)]
    return [
        *enumerate(variants + edit_chain + [original] * 30 + unrelated),
        *texts.edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [simhash(text) for _, text in rows]
    groups = texts.find_connected_components(fingerprints, is_close)
    doc_ids_by_group = defaultdict(list)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        doc_ids_by_group[groups[fingerprint]] += [] if doc_id is None else [doc_id]
    return [
        (
            doc_id,
            texts.signed(fingerprint),
            min(doc_ids_by_group[groups[fingerprint]], default=None),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize(
    "n_fingerprints, n_masks", [(10, 4), (10**8, 10), (10**11, 20)]
)
def test_fingerprints_within_hamming_distance_share_a_block_at_any_scale(
    n_fingerprints, n_masks
):
    masks = build_block_masks(n_fingerprints, 3)
    assert len(masks) == n_masks
    for bit_positions in combinations(range(64), 3):
        flipped_bits = texts.signed(sum(1 << position for position in bit_positions))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_oversized_buckets_are_split_without_losing_pairs(spark):
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        base_fingerprint ^ sum(1 << n for n in rng.sample(range(44, 64), 3))
        for _ in range(120)
    }
    fingerprints_df = create_local_dataframe(
        spark, zip(map(texts.signed, fingerprints)), "fingerprint bigint"
    )
    buckets = defaultdict(set)
    for bucket, fingerprint in find_close_bucket_members(
        fingerprints_df, 3, bucket_size=20
    ).collect():
        buckets[bucket].add(fingerprint % 2**64)
    assert max(map(len, buckets.values())) <= 20
    candidate_pairs = {
        pair
        for members in buckets.values()
        for pair in combinations(sorted(members), 2)
    }
    assert {
        pair for pair in combinations(sorted(fingerprints), 2) if is_close(*pair)
    } <= candidate_pairs


def test_connected_components_of_chain_star_and_self_loop(cramped):
    chain = random.Random(4).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(100, 400)), (7000, 7000)]
    actual = connected_components(
        create_local_dataframe(cramped, edges * 2, "a bigint, b bigint")
    ).collect()
    expected = [(n, -20) for n in chain] + [(n, 100) for n in (500, *range(100, 400))]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_near_duplicate_groups_match_brute_force(cramped, rows, expected):
    actual = near_duplicate_groups(
        texts.create_documents_df(cramped, rows), bucket_size=40
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 0})
        > 20
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows, expected):
    docs_df = texts.create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    actual = deduped_df.collect()
    representatives = {row for row in expected if row[0] == row[2]}
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, *_ in representatives
    )
    assert deduped_df.columns == docs_df.columns and texts.preserves_extra_columns(
        actual
    )
