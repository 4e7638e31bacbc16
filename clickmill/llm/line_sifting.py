"""Filter candidate line pairs within a task, so that chance key collisions are never written out.

A *member* is a line's record under one of its blocking keys. A *bucket* is all members of one key.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from os.path import commonprefix

import numpy as np

from clickmill.llm.line_hashes import concat_ranges

SKETCH_BITS = 256
SHORT_LINE_CHARS = 96

_KEY_FIELDS = [("key", "<u4"), ("line_id", "<i8")]
MEMBER_DTYPE = np.dtype(
    [*_KEY_FIELDS, ("n_chars", "<i4"), ("sketch", "<u8", SKETCH_BITS // 64)]
)
SHORT_MEMBER_DTYPE = np.dtype(
    [*MEMBER_DTYPE.descr, ("symbols", "u1", SHORT_LINE_CHARS)]
)
LABEL_DTYPE = np.dtype([*_KEY_FIELDS, ("size", "<i8"), ("root", "<i8")])

# Takes two sketch arrays (64-bit words on the first axis) and returns a mask of matching pairs.
SketchPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Pairs = tuple[np.ndarray, np.ndarray]

_N_SYMBOLS = 32
_WORD_BITS = 63

# These sizes keep working arrays in the CPU cache and do not affect results.
_WORD_BATCH_SIZE = 4096
_PAIR_BATCH_SIZE = 2**16
_TILE_ROWS = 32
_TILING_THRESHOLD = 64

# Longer lines try the linear-time SQL fast paths first.
_MAX_BOUNDED_CHARS = 8192


def sketches_overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Check that the overlap is at least 25% of the way from chance to the smaller bit count."""
    n_a, n_b, n_common = (
        sum(map(np.bitwise_count, words)).astype(np.uint16)
        for words in (a, b, map(np.bitwise_and, a, b))
    )
    return (
        4 * SKETCH_BITS * n_common >= SKETCH_BITS * np.minimum(n_a, n_b) + 3 * n_a * n_b
    )


def encode_symbols(lines: list[str], width: int) -> np.ndarray:
    """Encode each line as a zero-padded row of symbols from a reduced alphabet."""
    code_points = (
        np.array(lines, f"U{width}").view(np.uint32).reshape(len(lines), width)
    )
    return (code_points % (_N_SYMBOLS - 1)).astype(np.uint8) + (code_points > 0)


def may_be_similar(
    left: list[str], right: list[str], min_similarity: float
) -> np.ndarray:
    """Return a mask that is False only for pairs guaranteed to fail the edit-distance check."""
    max_lengths = np.array(
        [max(len(a), len(b), 1) for a, b in zip(left, right)], np.int64
    )
    is_candidate = max_lengths > _MAX_BOUNDED_CHARS
    size_classes = np.ceil(3 * np.log2(max_lengths))
    for size_class in np.unique(size_classes[~is_candidate]):
        rows = np.flatnonzero(size_classes == size_class)
        a, b = (
            encode_symbols([side[i] for i in rows], max_lengths[rows].max())
            for side in (left, right)
        )
        is_candidate[rows] = _lcs_lengths(a, b) >= _min_common_chars(
            max_lengths[rows], min_similarity
        )
    return is_candidate


def edit_verdict(a: str, b: str, max_edits: int) -> bool | None:
    """Return whether the lines are within `max_edits`, or None if the differing span is too long."""
    for _ in ("beginning", "end"):
        n_common = len(commonprefix((a, b)))
        a, b = a[n_common:][::-1], b[n_common:][::-1]
    if (max_length := max(len(a), len(b))) <= max_edits:
        return True
    if max_length > _MAX_BOUNDED_CHARS:
        return None
    return count_edits(a, b) <= max_edits


def count_edits(a: str, b: str) -> int:
    """Compute the Levenshtein distance between lines of any length (bit-parallel; Myers, 1999).

    Bit vectors with one bit per character of `a` hold the positive and negative vertical deltas
    of the current column of the distance matrix.
    """
    char_masks = defaultdict(int)
    for i, char in enumerate(a):
        char_masks[char] |= 1 << i
    full_mask = 2 ** len(a) - 1
    vert_pos, vert_neg = full_mask, 0
    for matches in map(char_masks.__getitem__, b):
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = (vert_neg | (diag_zero | vert_pos) ^ full_mask) << 1 | 1
        vert_pos = (
            (vert_pos & diag_zero) << 1 | (diag_zero | horiz_pos) ^ full_mask
        ) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(b) + vert_pos.bit_count() - vert_neg.bit_count()


def find_leader_pairs(
    members: np.ndarray, predicate: SketchPredicate, min_similarity: float
) -> Pairs:
    """Return line id pairs for the members that match a leader of their bucket.

    The line with the lowest id is the bucket's leader. Each range of similar lengths also has a
    leader, because lines that share a passage can vary widely in length. Range boundaries are
    offset differently for each key.
    """
    members = _drop_singleton_buckets(members)
    ids = members["line_id"]
    keys = members["key"]
    sketches = members["sketch"].T
    bin_width = -np.log(np.clip(min_similarity, 0.01, 0.99))
    length_bins = _pack_sort_keys(
        keys, np.log(members["n_chars"]) / bin_width + keys / 2**32
    )
    pairs = []
    for bucket_ids in (keys, length_bins.searchsorted(length_bins)):
        is_leader = ids == _reduce_by_bucket(np.minimum, ids, bucket_ids)
        leader_idx = _reduce_by_bucket(
            np.maximum, is_leader * np.arange(len(ids)), bucket_ids
        )
        match_idx = np.flatnonzero(
            ~is_leader & predicate(sketches, sketches[:, leader_idx])
        )
        pairs.append(match_idx * len(ids) + leader_idx[match_idx])
    return _prune_pairs(
        members, *np.divmod(np.union1d(*pairs), len(ids)), min_similarity
    )


def pairs_across_groups(
    members: np.ndarray,
    labels: np.ndarray,
    predicate: SketchPredicate,
    min_similarity: float,
) -> Iterator[Pairs]:
    """Yield line ids of all matching pairs in each bucket, except those `labels` already groups.

    Members of a bucket's largest group are never used as probes, so pairs within that group are
    never enumerated.
    """
    members = _drop_singleton_buckets(members)
    group_rank = _rank_groups(members["line_id"], labels)
    in_largest = (group_rank > 0) & (
        group_rank == _reduce_by_bucket(np.maximum, group_rank, members["key"])
    )
    probe_idx = np.flatnonzero(~in_largest)
    largest_idx = np.flatnonzero(in_largest)
    sort_keys = _pack_sort_keys(members["key"], members["n_chars"])
    keys = members["key"][probe_idx]
    n_chars = members["n_chars"][probe_idx]
    lower_bounds = _pack_sort_keys(keys, _min_common_chars(n_chars, min_similarity))
    upper_bounds = _pack_sort_keys(
        keys, np.minimum((n_chars + 1e-6) / max(min_similarity, 1e-12), 2**31)
    )
    probe_sketches = np.ascontiguousarray(members["sketch"][probe_idx].T)
    next_probe = np.arange(1, len(probe_idx) + 1)
    for target_idx, low in (
        (probe_idx, next_probe),
        (largest_idx, sort_keys[largest_idx].searchsorted(lower_bounds)),
    ):
        high = sort_keys[target_idx].searchsorted(upper_bounds, "right")
        target_sketches = np.ascontiguousarray(members["sketch"][target_idx].T)
        for a, b in _batch_pairs(
            _iter_sketch_matches(probe_sketches, target_sketches, low, high, predicate)
        ):
            a, b = probe_idx[a], target_idx[b]
            is_cross_group = (group_rank[a] == 0) | (group_rank[a] != group_rank[b])
            yield _prune_pairs(
                members, a[is_cross_group], b[is_cross_group], min_similarity
            )


def _min_common_chars(n_chars: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the minimum number of unedited characters in the longer of two similar lines."""
    return np.ceil(n_chars * min_similarity - 1e-6).astype(np.int64)


def _pack_sort_keys(keys: np.ndarray, n_chars: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint64) << 32 | n_chars.astype(np.uint64)


def _drop_singleton_buckets(members: np.ndarray) -> np.ndarray:
    """Drop single-member buckets and sort the remaining members by key and length."""
    sort_keys = _pack_sort_keys(members["key"], members["n_chars"])
    order = sort_keys.argsort()
    same_key_as_next = np.diff(sort_keys[order] >> 32) == 0
    return members.take(
        order[np.append(same_key_as_next, False) | np.append(False, same_key_as_next)]
    )


def _reduce_by_bucket(
    reducer: np.ufunc, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    starts = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
    return reducer.reduceat(values, starts).repeat(np.diff(starts, append=len(keys)))


def _rank_groups(line_ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the rank of each line's group by ascending size, or 0 for lines with no group."""
    if not len(labels):
        return np.zeros(len(line_ids), np.int64)
    labels = labels.take(np.lexsort((labels["root"], labels["size"])))
    ranks = np.append(True, np.diff(labels["root"]) != 0).cumsum()
    labelled_ids, first_idx = np.unique(labels["line_id"], return_index=True)
    positions = labelled_ids.searchsorted(line_ids) % len(labelled_ids)
    return np.where(labelled_ids[positions] == line_ids, ranks[first_idx[positions]], 0)


def _iter_sketch_matches(
    probes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    predicate: SketchPredicate,
) -> Iterator[Pairs]:
    """Yield matches between each probe sketch and the targets in [low, high), tiling long ranges."""
    n_targets = high - low
    sparse_idx = np.flatnonzero((n_targets > 0) & (n_targets <= _TILING_THRESHOLD))
    for chunk in np.array_split(
        sparse_idx, len(sparse_idx) * _TILING_THRESHOLD // _PAIR_BATCH_SIZE + 1
    ):
        a = chunk.repeat(n_targets[chunk])
        b = concat_ranges(low[chunk], n_targets[chunk])
        is_match = predicate(probes.take(a, axis=1), targets.take(b, axis=1))
        yield a[is_match], b[is_match]
    dense_idx = np.flatnonzero(n_targets > _TILING_THRESHOLD)
    tile_width = _PAIR_BATCH_SIZE // _TILE_ROWS
    for run in np.split(
        dense_idx, np.flatnonzero(low[dense_idx[1:]] >= high[dense_idx[:-1]]) + 1
    ):
        for chunk in (run[i : i + _TILE_ROWS] for i in range(0, len(run), _TILE_ROWS)):
            for start in range(low[chunk[0]], high[chunk[-1]], tile_width):
                stop = min(start + tile_width, high[chunk[-1]])
                is_match = predicate(
                    probes[:, chunk, None], targets[:, None, start:stop]
                )
                rows, columns = np.divmod(np.flatnonzero(is_match), stop - start)
                a, b = chunk[rows], start + columns
                in_range = (low[a] <= b) & (b < high[a])
                yield a[in_range], b[in_range]


def _batch_pairs(chunks: Iterator[Pairs]) -> Iterator[Pairs]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (n_buffered := n_buffered + len(chunk[0])) >= _PAIR_BATCH_SIZE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _prune_pairs(
    members: np.ndarray, a: np.ndarray, b: np.ndarray, min_similarity: float
) -> Pairs:
    """Return ordered line id pairs that pass the length bound and, if available, the LCS bound."""
    length_a = members["n_chars"][a]
    length_b = members["n_chars"][b]
    max_lengths = np.maximum(length_a, length_b)
    n_common = np.minimum(length_a, length_b)
    if (
        members.dtype == SHORT_MEMBER_DTYPE
        and (fully_encoded := max_lengths <= SHORT_LINE_CHARS).any()
    ):
        symbols = members["symbols"][:, : max_lengths[fully_encoded].max()]
        n_common[fully_encoded] = _lcs_lengths(
            symbols[a[fully_encoded]], symbols[b[fully_encoded]]
        )
    is_candidate = n_common >= _min_common_chars(max_lengths, min_similarity)
    a = members["line_id"][a[is_candidate]]
    b = members["line_id"][b[is_candidate]]
    return np.minimum(a, b), np.maximum(a, b)


def _lcs_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the longest common subsequence (LCS) length for each pair of rows (Hyyrö, 2004).

    Each symbol of `a` maps to one bit. Each machine word needs the previous word's carry, so it
    lags that word by one symbol of `b`, which lets all words advance in the same step.
    """
    n_words = -(-a.shape[1] // _WORD_BITS)
    if len(a) > (batch_size := max(_WORD_BATCH_SIZE // n_words, 1)):
        batches = (
            slice(start, start + batch_size) for start in range(0, len(a), batch_size)
        )
        return np.concatenate([_lcs_lengths(a[batch], b[batch]) for batch in batches])
    a = np.pad(a, ((0, 0), (0, -a.shape[1] % _WORD_BITS))).T.copy()
    b = np.pad(b, ((0, 0), (n_words - 1, n_words - 1))).T.copy()
    table_offsets = np.arange(n_words * a.shape[1]).reshape(n_words, -1) * _N_SYMBOLS
    symbol_masks = np.zeros(table_offsets.size * _N_SYMBOLS, np.uint64)
    for bit in range(_WORD_BITS):
        symbol_masks[table_offsets + a[bit::_WORD_BITS]] |= 1 << bit
    symbol_masks[table_offsets] = 0
    full_mask = np.uint64(2**_WORD_BITS - 1)
    unmatched = np.full(table_offsets.shape, full_mask)
    carries = np.zeros_like(unmatched)
    for start in range(len(b) - n_words + 1):
        matches = unmatched & symbol_masks.take(
            table_offsets + b[start : start + n_words][::-1]
        )
        total = unmatched + matches + carries
        carries[1:] = total[:-1] >> _WORD_BITS
        unmatched = (total | (unmatched - matches)) & full_mask
    return np.bitwise_count(unmatched ^ full_mask).sum(axis=0, dtype=np.int64)
