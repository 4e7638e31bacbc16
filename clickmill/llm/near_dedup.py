"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Documents whose fingerprints are within a small Hamming distance share an edge, and each connected
component is a near-duplicate group. The search runs on distinct fingerprints, so any number of
exact duplicates costs a single row.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
)

from clickmill.llm.components import connected_components, with_component_root
from clickmill.llm.corpus import DOCUMENT_KEY, attach_decision, document_key
from clickmill.llm.expressions import null_to_empty, unique_column_name
from clickmill.llm.pigeonhole import (
    FINGERPRINT_BITS,
    DEFAULT_BUCKET_SIZE,
    find_close_bucket_members,
)
from clickmill.llm.staging import materialize_and_free_shuffles
from clickmill.operators.lookup import build_lookup, join_lookups

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16
_POPCOUNT_TABLE = np.array([value.bit_count() for value in range(256)], np.uint8)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter
    than `shingle_words` is a single shingle. A null text, or one without words, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(raw.as_py(), shingle_words) for raw in texts], pa.int64()
        )

    return simhash_udf(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its group.

    Texts are never truncated. Null and empty texts form one group. Duplicate rows are preserved.
    Rows with a null id are matched like any other; a group of only such rows has a null
    `component_id`. `bucket_size` bounds per-task memory and does not affect the result.
    """
    components_df = _assign_components(docs, shingle_words, max_distance, bucket_size)
    return components_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Deduplicate each group from `near_duplicate_groups` to the one row with the smallest id.

    Null ids sort last, and content hashes break ties between equal ids.
    """
    components_df = _assign_components(docs, shingle_words, max_distance, bucket_size)
    canonical_df = components_df.groupBy("root").agg(
        F.min(struct(*DOCUMENT_KEY)).alias("first")
    )
    keep_col = unique_column_name(docs, "stays")
    decisions_df = canonical_df.select("first.*", lit(True).alias("decision"))
    return (
        attach_decision(docs, decisions_df, keep_col)
        .filter(col(keep_col))
        .drop(keep_col)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize_and_free_shuffles(
        docs.select("doc_id", *document_key(), fingerprint)
    )
    distinct_df = materialize_and_free_shuffles(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
        )
    )
    edges_df = _build_spanning_edges(
        find_close_bucket_members(distinct_df, max_distance, bucket_size), max_distance
    )
    roots_df = materialize_and_free_shuffles(
        with_component_root(distinct_df, "fingerprint", connected_components(edges_df))
    )
    components_df = roots_df.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_members")
    )
    labeled_df = join_lookups(
        roots_df.drop("first_id"), build_lookup(components_df, ["root"], "n_members")
    )
    return join_lookups(
        fingerprints_df, build_lookup(labeled_df, ["fingerprint"], "n_rows")
    )


def _build_spanning_edges(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Emit one edge per bucket member, giving the same connectivity as all close pairs would."""

    @arrow_udf("array<bigint>")
    def bucket_roots_udf(buckets: pa.Array) -> pa.Array:
        roots = [
            _find_bucket_roots(bucket.values.to_numpy(), max_distance)
            for bucket in buckets
        ]
        return pa.array(roots, pa.list_(pa.int64()))

    buckets_df = members_df.groupBy("bucket").agg(collect_set("fingerprint").alias("a"))
    return buckets_df.withColumn("b", bucket_roots_udf("a")).select(
        inline(arrays_zip("a", "b"))
    )


def _find_bucket_roots(bucket: np.ndarray, max_distance: int) -> np.ndarray:
    """Map each fingerprint to the smallest one in its connected component within the bucket."""
    xor_bytes = (
        (bucket[:, None] ^ bucket).view(np.uint8).reshape(len(bucket), len(bucket), -1)
    )
    adjacency = _POPCOUNT_TABLE[xor_bytes].sum(axis=2, dtype=np.uint8) <= max_distance
    roots = bucket.copy()
    unvisited = np.ones(len(bucket), bool)
    for start in np.argsort(bucket):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = bucket[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _simhash(text_bytes: bytes, shingle_words: int) -> int:
    hashes = map(
        xxhash.xxh64_intdigest,
        _iter_shingles(text_bytes, shingle_words),
        repeat(HASH_SEED),
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(batch)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def _iter_shingles(text_bytes: bytes, shingle_words: int) -> Iterator[bytes]:
    # On bytes, lower() and split() only handle ASCII letters and whitespace.
    words = text_bytes.lower().split()
    return map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
