"""Normalised lines and their hashes, worked out for a whole Arrow batch at a time."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SEED = 42
_SIGN_BIT = np.uint32(2**31)

# Whatever lies between the words of a line, unless it is one space already.
_SEPARATOR_PATTERN = r"[^\pL\pM\pN\n]{2,}|[^\pL\pM\pN\n ]"


def lower_case_words(texts: pa.Array) -> pa.Array:
    """Each text in lower case, with one space for all but letters, digits and line ends."""
    lowered = pa.array([text.lower() for text in texts.to_pylist()], pa.string())
    return pc.replace_substring_regex(lowered, _SEPARATOR_PATTERN, " ")


def word_set_simhashes(lines: pa.Array) -> pa.Array:
    """For each line, the bits that are set in over half the XXH64 hashes of its distinct words."""
    if not len(lines):
        return pa.array([], pa.int64())
    words = pc.split_pattern(lines.cast(pa.large_binary()), " ")
    coded = words.flatten().dictionary_encode()
    vocabulary = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary, repeat(_SEED)), np.uint64
    )
    codes, counts = _distinct_by_line(
        coded.indices.to_numpy(), words.value_lengths().to_numpy()
    )
    votes = hashes[codes]
    starts = counts.cumsum() - counts

    # One 64-bit sum holds as many counters as the line with the most words leaves room for.
    counter = np.min_scalar_type(counts.max())
    ones = np.ones(8 // counter.itemsize, counter).view(np.uint64)
    bits = np.zeros(len(lines), np.uint64)
    counted = np.empty_like(votes)
    for place in range(8 * counter.itemsize):
        sums = np.add.reduceat(np.bitwise_and(votes, ones, out=counted), starts).view(
            counter
        )
        votes >>= 1
        won = sums.reshape(len(lines), -1) > counts[:, None] // 2
        bits |= won.astype(counter).ravel().view(np.uint64) << place
    return pa.array(bits.view(np.int64))


def lowest_ngram_hashes(
    lines: list[str], size: int, n_taken: int
) -> tuple[np.ndarray, np.ndarray]:
    """Line after line, the lowest distinct hashes of its runs of `size` characters, and how many.

    With its padding, a line has one more gram than characters. Values and order are those of
    SQL's `hash` of a gram in UTF-32.
    """
    before = "^" * (size // 2)
    after = "$" * (size - size // 2)
    padded = before + (after + before).join(lines) + after
    hashes = _murmur3_of_windows(np.frombuffer(padded.encode("utf-32-be"), "<u4"), size)
    n_grams = np.fromiter(map(len, lines), np.int64) + 1
    later_starts = (n_grams + size - 1).cumsum()[:-1]
    within_lines = np.delete(
        hashes, (later_starts[:, None] - np.arange(1, size)).ravel()
    )
    grams, counts = _distinct_by_line(within_lines ^ _SIGN_BIT, n_grams)
    taken = np.minimum(counts, n_taken)
    return grams[concat_ranges(counts.cumsum() - counts, taken)] ^ _SIGN_BIT, taken


def build_bitsets(hashes: np.ndarray, counts: np.ndarray, n_bits: int) -> np.ndarray:
    """For each line, 64-bit words with a bit for each of its hashes, chosen by the lowest bits."""
    is_set = np.zeros((len(counts), n_bits), bool)
    is_set[np.arange(len(counts)).repeat(counts), hashes % n_bits] = True
    return np.packbits(is_set, axis=1, bitorder="little").view("<u8")


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    return np.arange(lengths.sum()) + (starts - lengths.cumsum() + lengths).repeat(
        lengths
    )


def _distinct_by_line(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each line's 32-bit values, ascending and without repeats, and how many remain."""
    bounds = np.arange(len(counts) + 1) << 32
    tagged = bounds[:-1].repeat(counts)
    tagged |= values
    tagged.sort()
    distinct = tagged[np.append(True, tagged[1:] != tagged[:-1])]
    return distinct.astype(np.uint32), np.diff(distinct.searchsorted(bounds))


def _murmur3_of_windows(words: np.ndarray, size: int) -> np.ndarray:
    mixed = words * np.uint32(0xCC9E2D51)
    mixed = ((mixed << 15) | (mixed >> 17)) * np.uint32(0x1B873593)
    state = np.full(len(words) - size + 1, _SEED, np.uint32)
    for offset in range(size):
        state ^= mixed[offset : offset + len(state)]
        carried = state >> 19
        state <<= 13
        state |= carried
        state *= 5
        state += 0xE6546B64
    state ^= 4 * size
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        state ^= state >> shift
        state *= factor
    return state ^ (state >> 16)
