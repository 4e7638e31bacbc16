"""Generate candidate line pairs for edit-distance verification.

Each line has a few index *entries*, each with blocking `keys` and a 256-bit `sketch`. Two lines
are a candidate pair if their entries share a key and their sketches overlap more than expected by
chance. Buckets are never capped or dropped.

Blocking keys come from character n-grams, since an edit only changes the n-grams around it. For
short lines every n-gram is a key and at least one survives the allowed edits, so similar short
lines always share a bucket. Longer lines use their lowest n-gram hashes, with one key per pair of
adjacent hashes. Similar long lines share a bucket with high probability, but recall drops when
edits are so dense that few n-grams stay intact.

Spark shuffles the records by key, packing many into each row, and `line_sifting` scans the buckets
of each shard. False positives grow quadratically with bucket size but add no shuffle cost.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, floor, sort_array

from clickmill.llm.line_hashes import build_bitsets, lowest_ngram_hashes, concat_ranges
from clickmill.llm.line_sifting import (
    SHORT_LINE_CHARS,
    SHORT_MEMBER_DTYPE,
    LABEL_DTYPE,
    MEMBER_DTYPE,
    SKETCH_BITS,
    Pairs,
    SketchPredicate,
    pairs_across_groups,
    find_leader_pairs,
    sketches_overlap,
    encode_symbols,
)

_NUM_BLOCKING_KEYS = 48
_LEADING_KEYS = 4

# Longer lines share many short n-grams by chance, so they use longer n-grams.
_MAX_GRAM_CHARS = 5
_LONG_GRAM_FACTOR = 1.6

# Large inputs are searched in multiple passes over the key space to limit peak disk usage.
_PASS_BYTES = 200_000_000
_MAX_PASSES = 16
_SHARD_BYTES = 4_000_000

_CHARS_PER_ROW = 2**16
_BATCH_ROWS = 512

# Multiplying by this odd constant distributes keys evenly without introducing collisions.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_BRIEF, _LONG, _CLOSE = range(3)
_RECORD_DTYPES = {_BRIEF: SHORT_MEMBER_DTYPE, _LONG: MEMBER_DTYPE, _CLOSE: MEMBER_DTYPE}

# Each row packs many entries: one record and key count per entry, then their concatenated keys.
_ENTRIES_SCHEMA = "kind long, is_label boolean, n_bytes long, records binary, counts binary, keys binary"
_SHARDED_SCHEMA = "kind long, is_label boolean, shard long, records binary"


def max_edit_distance(n_chars: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between similar lines, given the longer one's length."""
    return floor(n_chars * (1 - min_similarity) + 5e-7).cast("int")


def build_ngram_entries(
    lines: DataFrame, min_similarity: float, exhaustive_chars: int
) -> DataFrame:
    """Build one entry per `line` for each length range the longer line of a pair can fall in.

    If `lines` has the group columns `root` and `size`, build labels instead. Labels propagate a
    line's group to all of its buckets.
    """
    base_ngram_size = int(round(1 / max(1 - min_similarity, 1 / _MAX_GRAM_CHARS), 6))
    max_short_chars = max(exhaustive_chars, SHORT_LINE_CHARS)
    length_ranges = [
        (1, exhaustive_chars, base_ngram_size, _BRIEF),
        (exhaustive_chars + 1, max_short_chars, base_ngram_size, _BRIEF),
        (
            max_short_chars + 1,
            math.inf,
            round(_LONG_GRAM_FACTOR * base_ngram_size),
            _LONG,
        ),
    ]

    def build_row(
        chunk: pa.RecordBatch, is_exhaustive: bool, ngram_size: int, kind: int
    ) -> dict:
        texts = chunk["line"].to_pylist()
        records = _build_records(chunk, kind)
        max_keys = max(map(len, texts)) if is_exhaustive else _NUM_BLOCKING_KEYS
        hashes, counts = lowest_ngram_hashes(texts, ngram_size, max_keys + 1)
        if records.dtype == SHORT_MEMBER_DTYPE:
            records["symbols"] = encode_symbols(texts, SHORT_LINE_CHARS)
        if is_exhaustive:
            return _build_entry_row(kind, records, counts, hashes)
        if records.dtype != LABEL_DTYPE:
            records["sketch"] = build_bitsets(hashes, counts, SKETCH_BITS)
        pair_keys = np.delete(
            hashes[:-1] * _HASH_MULTIPLIER + hashes[1:], counts.cumsum()[:-1] - 1
        )
        return _build_entry_row(kind, records, counts - 1, pair_keys)

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_chars = batch["n_chars"].to_numpy()
            for low, high, ngram_size, kind in length_ranges:
                min_chars = low - math.floor(low * (1 - min_similarity) + 5e-7)
                rows = np.flatnonzero((n_chars >= min_chars) & (n_chars <= high))
                if len(rows) and low <= high:
                    splits = (
                        np.flatnonzero(
                            np.diff(n_chars[rows].cumsum() // _CHARS_PER_ROW)
                        )
                        + 1
                    )
                    chunks = map(batch.take, np.split(rows, splits))
                    yield pa.RecordBatch.from_pylist(
                        [
                            build_row(chunk, high <= exhaustive_chars, ngram_size, kind)
                            for chunk in chunks
                        ]
                    )

    return lines.select(*_get_metadata_columns(lines), "line").mapInArrow(
        build_entries, _ENTRIES_SCHEMA
    )


def build_fingerprint_entries(lines: DataFrame, bucket_members: DataFrame) -> DataFrame:
    """Build an entry (or label) for each line whose `fingerprint` belongs to a `bucket`."""

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = _build_records(batch, _CLOSE)
            keys = batch["keys"]
            if records.dtype != LABEL_DTYPE:
                records["sketch"][:, 0] = (
                    batch["fingerprint"].to_numpy().view(np.uint64)
                )
            counts = keys.value_lengths().to_numpy()
            hashes = keys.flatten().to_numpy()
            row = _build_entry_row(_CLOSE, records, counts, hashes.view(np.uint32))
            yield pa.RecordBatch.from_pylist([row])

    fingerprint_keys = bucket_members.groupBy("fingerprint").agg(
        sort_array(collect_set(F.hash("bucket"))).alias("keys")
    )
    keyed_lines = lines.select(*_get_metadata_columns(lines), "fingerprint").join(
        fingerprint_keys, "fingerprint"
    )
    return keyed_lines.mapInArrow(build_entries, _ENTRIES_SCHEMA)


def find_leader_candidates(
    entries: DataFrame, min_similarity: float, max_distance: int
) -> DataFrame:
    """Pair each line with the leaders (representative lines) of its first few buckets."""

    def select_leading_keys(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return concat_ranges(
            counts.cumsum() - counts, np.minimum(counts, _LEADING_KEYS)
        )

    def find_pairs(
        members: np.ndarray, labels: np.ndarray, predicate: SketchPredicate
    ) -> Iterator[Pairs]:
        yield find_leader_pairs(members, predicate, min_similarity)

    bytes_by_kind = {
        kind: size * _LEADING_KEYS // _NUM_BLOCKING_KEYS
        for kind, size in _get_bytes_by_kind(entries).items()
    }
    return _find_pairs_in_shards(
        _shard_entries(entries, select_leading_keys, bytes_by_kind),
        find_pairs,
        max_distance,
    )


def iter_unresolved_pairs(
    entries: DataFrame, labels: DataFrame, min_similarity: float, max_distance: int
) -> Iterator[DataFrame]:
    """Yield all candidate pairs not already grouped by `labels`, one DataFrame per pass."""
    bytes_by_kind = _get_bytes_by_kind(entries)
    n_passes = min(sum(bytes_by_kind.values()) // _PASS_BYTES + 1, _MAX_PASSES)
    bytes_by_kind = {kind: size // n_passes for kind, size in bytes_by_kind.items()}

    def select_pass_keys(
        pass_idx: int, keys: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        start, end = (2**32 * n // n_passes for n in (pass_idx, pass_idx + 1))
        return np.flatnonzero((keys >= start) & (keys <= end - 1))

    find_pairs = partial(pairs_across_groups, min_similarity=min_similarity)
    for pass_idx in range(n_passes):
        sharded = _shard_entries(
            entries.unionByName(labels),
            partial(select_pass_keys, pass_idx),
            bytes_by_kind,
        )
        yield _find_pairs_in_shards(sharded, find_pairs, max_distance)


def _get_metadata_columns(lines: DataFrame) -> list[str]:
    return [
        name for name in ("line_id", "n_chars", "root", "size") if name in lines.columns
    ]


def _build_records(lines: pa.RecordBatch, kind: int) -> np.ndarray:
    records = np.zeros(
        len(lines),
        LABEL_DTYPE if "root" in lines.schema.names else _RECORD_DTYPES[kind],
    )
    for name in set(records.dtype.names) & set(lines.schema.names):
        records[name] = lines[name].to_numpy()
    return records


def _build_entry_row(
    kind: int, records: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> dict:
    return {
        "kind": kind,
        "is_label": records.dtype == LABEL_DTYPE,
        "n_bytes": len(keys) * records.itemsize,
        "records": records.tobytes(),
        "counts": counts.astype("<i4").tobytes(),
        "keys": (keys * _HASH_MULTIPLIER).astype("<u4").tobytes(),
    }


def _get_bytes_by_kind(entries: DataFrame) -> dict[int, int]:
    """Return the total bytes for each entry kind once exploded to one record per key."""
    return dict(entries.groupBy("kind").sum("n_bytes").collect())


def _unpack_records(
    packed: pa.Array, mask: np.ndarray, dtype: np.dtype | str
) -> np.ndarray:
    return np.frombuffer(
        b"".join(packed[i].as_buffer() for i in np.flatnonzero(mask)), dtype
    )


def _shard_entries(
    entries: DataFrame, select_keys: Callable, bytes_by_kind: dict[int, int]
) -> DataFrame:
    """Emit one record per key index returned by `select_keys`, packed into rows by shard."""
    n_cores = entries.sparkSession.sparkContext.defaultParallelism
    n_shards = {
        kind: max(size // _SHARD_BYTES, n_cores) for kind, size in bytes_by_kind.items()
    }

    def shard_batch(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        kinds = np.array(rows["kind"])
        label_flags = np.array(rows["is_label"])
        for kind, is_label in set(zip(kinds.tolist(), label_flags.tolist())):
            mask = (kinds == kind) & (label_flags == is_label)
            keys = _unpack_records(rows["keys"], mask, "<u4")
            counts = _unpack_records(rows["counts"], mask, "<i4")
            if not len(key_idx := select_keys(keys, counts)):
                continue
            keys = keys[key_idx]
            record_idx = counts.cumsum().searchsorted(key_idx, "right")
            shards = (keys % n_shards[kind]).astype(np.min_scalar_type(n_shards[kind]))
            order = shards.argsort(kind="stable")
            records = _unpack_records(
                rows["records"], mask, LABEL_DTYPE if is_label else _RECORD_DTYPES[kind]
            )
            records = records.take(record_idx[order])
            records["key"] = keys[order]
            shard_ids = np.flatnonzero(n_records := np.bincount(shards))
            offsets = np.append(0, n_records[shard_ids].cumsum() * records.itemsize)
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(records.view(np.uint8)),
            ]
            packed = pa.Array.from_buffers(
                pa.large_binary(), len(shard_ids), buffers
            ).cast(pa.binary())
            columns = [
                np.full(len(shard_ids), kind),
                np.full(len(shard_ids), is_label),
                shard_ids,
                packed,
            ]
            yield pa.record_batch(columns, ["kind", "is_label", "shard", "records"])

    def shard_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                yield from shard_batch(batch.slice(start, _BATCH_ROWS))

    return entries.mapInArrow(shard_partition, _SHARDED_SCHEMA)


def _find_pairs_in_shards(
    sharded: DataFrame, find_pairs: Callable, max_distance: int
) -> DataFrame:
    """Apply `find_pairs` to the members and labels of each shard and return pairs (`a`, `b`)."""

    def within_hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(a[0] ^ b[0]) <= max_distance

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(list(batches))
        kind = shard["kind"][0].as_py()
        is_label = shard["is_label"].to_numpy()
        members = _unpack_records(shard["records"], ~is_label, _RECORD_DTYPES[kind])
        labels = _unpack_records(shard["records"], is_label, LABEL_DTYPE)
        for a, b in find_pairs(
            members,
            labels,
            within_hamming_distance if kind == _CLOSE else sketches_overlap,
        ):
            yield pa.record_batch([a, b], ["a", "b"])

    return sharded.groupBy("kind", "shard").applyInArrow(search_shard, "a long, b long")
