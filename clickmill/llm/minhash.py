"""Compute compact one-permutation MinHash fingerprints using only built-in DataFrame functions.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). Empty bins are filled from non-empty ones by optimal densification
(Shrivastava, 2017), and only a few low-order bits of each bin are stored (Li and König, 2010).
Everything is computed per row, so no shuffle is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    coalesce,
    concat,
    conv,
    get,
    greatest,
    lit,
    lower,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickmill.llm.expressions import ExpressionBuilder, long_array_literal, split_words

_HASH_BITS = 63
_BITS_PER_DIGIT = 4
_RANDOM_PROBES = 16


@dataclass(frozen=True)
class MinHashLayout:
    """Fingerprint parameters. The defaults use 128 bytes, with an estimation error of about 0.03."""

    shingle_words: int = 5
    n_bins: int = 256
    bits_per_bin: int = 4
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be at least 1")
        if self.n_bins < _BITS_PER_DIGIT or self.n_bins.bit_count() != 1:
            raise ValueError("n_bins must be a power of two, and at least 4")
        if self.bits_per_bin not in (1, 2, 4):
            raise ValueError("bits_per_bin must be 1, 2 or 4")

    @property
    def n_digits(self) -> int:
        """Fingerprint length in hex digits."""
        return self.n_bins * self.bits_per_bin // _BITS_PER_DIGIT

    @property
    def shifts(self) -> range:
        """Bit offsets of the bins within a hex digit."""
        return range(0, _BITS_PER_DIGIT, self.bits_per_bin)

    @property
    def bin_mask(self) -> int:
        """Mask for the hash bits stored per bin."""
        return 2**self.bits_per_bin - 1


def add_fingerprint(
    docs: DataFrame,
    layout: MinHashLayout = MinHashLayout(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add `output_col` with the hex fingerprint of the lower-cased word shingles of `text_col`.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same
    value. A text with fewer words than the shingle size is treated as a single shingle, and all
    null, empty and blank texts share one fingerprint. Texts are never truncated.
    """
    builder = ExpressionBuilder(docs)
    minima = _bin_minima(builder, builder.bind(split_words(lower(text_col))), layout)
    return builder.finish(
        **{output_col: _packed(builder, _densify_bins(builder, minima, layout), layout)}
    )


def estimate_jaccard(
    left: Column, right: Column, layout: MinHashLayout = MinHashLayout()
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' shingles from their fingerprints.

    The estimate is corrected for bins whose minima differ but whose stored bits collide by chance.
    The result is null if either fingerprint is null.
    """

    def add_matches(acc: Column, pos: Column) -> Column:
        a, b = (
            conv(substring(side, pos, 1), 16, 10).cast("int") for side in (left, right)
        )
        differences = (
            a.bitwiseXOR(b).bitwiseAND(layout.bin_mask << shift)
            for shift in layout.shifts
        )
        return sum(((difference == 0).cast("int") for difference in differences), acc)

    n_matches = aggregate(sequence(lit(1), lit(layout.n_digits)), lit(0), add_matches)
    collision_prob = 2.0**-layout.bits_per_bin
    corrected = greatest(
        (n_matches / layout.n_bins - collision_prob) / (1 - collision_prob), lit(0.0)
    )
    return when(left.isNotNull() & right.isNotNull(), corrected)


def _bin_minima(
    builder: ExpressionBuilder, words: Column, layout: MinHashLayout
) -> Column:
    """Return the minimum shingle hash of each bin, or null for empty bins.

    Each bin's maximum possible value is sorted in with the hashes as a sentinel. Every bin then
    has a first element, which is the sentinel if and only if the bin is empty.
    """
    low_bits = _HASH_BITS - (layout.n_bins.bit_length() - 1)
    sentinels = long_array_literal(
        [((i + 1) << low_bits) - 1 for i in range(layout.n_bins)]
    )
    n_shingles = greatest(size(words) - layout.shingle_words + 1, lit(1))

    def hash_shingle(start: Column) -> Column:
        shingle = array_join(F.slice(words, start, layout.shingle_words), " ")
        return shiftrightunsigned(xxhash64(lit(layout.seed), shingle), 1)

    hashes = builder.bind(transform(sequence(lit(1), n_shingles), hash_shingle))
    sorted_hashes = builder.bind(sort_array(concat(hashes, sentinels)))

    def is_first_in_bin(value: Column, index: Column) -> Column:
        previous = get(sorted_hashes, index - 1)
        return (index == 0) | (shiftright(value.bitwiseXOR(previous), low_bits) != 0)

    first_values = F.filter(sorted_hashes, is_first_in_bin)
    return builder.bind(zip_with(first_values, sentinels, lambda a, b: when(a != b, a)))


def _densify_bins(
    builder: ExpressionBuilder, minima: Column, layout: MinHashLayout
) -> Column:
    """Fill each empty bin from the first non-empty bin in its probe sequence.

    The sequence depends only on the bin index. It starts with independent random probes and then
    visits all bins in a bin-specific order, so it succeeds even if only one bin is non-empty.
    """
    bins = sequence(lit(0), lit(layout.n_bins - 1))
    non_empty_bins = builder.bind(F.filter(bins, lambda i: minima[i].isNotNull()))

    def fill_bin(value: Column, bin_idx: Column) -> Column:
        probes = (
            minima[pmod(F.hash(bin_idx, lit(attempt)), layout.n_bins)]
            for attempt in range(_RANDOM_PROBES)
        )
        fallback_bins = transform(
            non_empty_bins,
            lambda i: struct(xxhash64(bin_idx, i).alias("turn"), i.alias("donor")),
        )
        return coalesce(value, *probes, minima[array_min(fallback_bins)["donor"]])

    return transform(minima, fill_bin)


def _packed(
    builder: ExpressionBuilder, minima: Column, layout: MinHashLayout
) -> Column:
    # Rehash with the bin index so collisions stay independent across bins filled with the same hash.
    bin_bits = builder.bind(
        transform(
            minima, lambda value, i: xxhash64(value, i).bitwiseAND(layout.bin_mask)
        )
    )

    def encode_digit(pos: Column) -> Column:
        first_bin = pos * len(layout.shifts)
        return F.hex(
            sum(
                shiftleft(bin_bits[first_bin + i], shift)
                for i, shift in enumerate(layout.shifts)
            )
        )

    positions = sequence(lit(0), lit(layout.n_digits - 1))
    return lower(array_join(transform(positions, encode_digit), ""))
