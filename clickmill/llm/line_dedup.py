"""Remove exact and near-duplicate lines across a corpus.

Each line is *normalised* to its lower-cased runs of letters and digits, and fingerprinted with the
SimHash of that word set. Lines are compared if they share character n-grams (see
`line_candidates`) or have close fingerprints, and are linked if their edit similarity is high.
Only the first occurrence in each connected component is kept.

Exact duplicates are combined map-side. Each distinct line is first compared with a few likely
matches, which connects large groups of near duplicates at linear cost, and then with every
candidate still in a different group. The resulting groups are the same as if all candidate pairs
had been compared.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    instr,
    least,
    length,
    levenshtein,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from clickmill.llm.components import connected_components
from clickmill.llm.corpus import DOCUMENT_KEY, attach_decision, document_key
from clickmill.llm.expressions import (
    ExpressionBuilder,
    null_to_empty,
    unique_column_name,
)
from clickmill.llm.line_candidates import (
    max_edit_distance,
    build_fingerprint_entries,
    build_ngram_entries,
    find_leader_candidates,
    iter_unresolved_pairs,
)
from clickmill.llm.line_hashes import lower_case_words, word_set_simhashes
from clickmill.llm.line_sifting import count_edits, edit_verdict, may_be_similar
from clickmill.llm.pigeonhole import DEFAULT_BUCKET_SIZE, find_close_bucket_members
from clickmill.llm.staging import materialize_and_free_shuffles, settled_for_now
from clickmill.operators.lookup import get_broadcast_budget

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_WORD_TRIGRAM_PATTERN = r"\G(?=([^ ]*+ [^ ]*+ [^ ]*+))[^ ]*+ "
_POSITION_COLUMNS = (*DOCUMENT_KEY, "line_no")

# Estimated size of one line id in a broadcast hash table.
_ID_BYTES = 48

# Lines are also compared segment by segment, which takes linear time. A segment that needs more
# than `_SEGMENT_EDITS` edits counts as fully rewritten.
_SEGMENT_CHARS = 256
_SEGMENT_EDITS = 48


@dataclass(frozen=True)
class LineMatchSettings:
    """Settings that determine when two normalised lines are duplicates.

    Edit similarity is one minus the Levenshtein distance divided by the longer line's length.
    Similar lines are guaranteed to be found if neither is longer than `exhaustive_chars` (at a
    cost quadratic in the number of such lines), or if their fingerprints differ in at most
    `max_distance` bits. Other similar lines are found with high probability.
    `bucket_size` limits the size of fingerprint buckets without affecting recall.
    """

    max_distance: int = 3
    min_similarity: float = 0.8
    bucket_size: int = DEFAULT_BUCKET_SIZE
    exhaustive_chars: int = 32

    def __post_init__(self):
        if not 0 <= self.min_similarity <= 1:
            raise ValueError("min_similarity must be from 0 to 1")


def dedup_lines(
    docs: DataFrame, settings: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Remove duplicate lines from `text`, and add `n_lines_kept` and `n_lines_removed`.

    The first occurrence is kept, ordered by `doc_id` and then line number. Null ids sort last, and
    a hash of the text breaks ties between equal ids. For duplicate rows, one copy is processed
    normally and the others lose all their lines. Lines without a letter or digit are kept and not
    counted, so null and empty texts are returned unchanged. Lines are never truncated for
    comparison. Each input row produces exactly one output row.
    """
    first_line_nos, duplicate_line_nos = (
        collect_list(when(col("stays") == keep, col("line_no")))
        for keep in (True, False)
    )
    decision = array_except(first_line_nos, duplicate_line_nos).alias("decision")
    distinct_lines = _get_distinct_lines(docs.select(*document_key(), "text"))
    with settled_for_now(
        distinct_lines.withColumn("line_id", monotonically_increasing_id())
    ) as lines:
        near_duplicates = _find_near_duplicate_positions(lines, settings)
        keep_flags = lines.select(
            *_POSITION_COLUMNS, lit(True).alias("stays")
        ).unionByName(
            near_duplicates.select(*_POSITION_COLUMNS, lit(False).alias("stays"))
        )
        decisions = materialize_and_free_shuffles(
            keep_flags.groupBy(*DOCUMENT_KEY).agg(decision)
        )
    kept_col = unique_column_name(docs, "kept")
    return _apply_line_decisions(
        attach_decision(docs, decisions, kept_col), col(kept_col)
    ).drop(kept_col)


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct normalised `line` with `n_chars`, `fingerprint` and first position."""
    normalised = arrow_udf(lower_case_words, "string")(
        make_valid_utf8(null_to_empty("text"))
    )
    exploded_lines = posexplode_outer(split(normalised, "\n")).alias("line_no", "line")
    # Group by hash first: many lines share a prefix, so sorting on the text alone is slower.
    first_occurrences = (
        texts.select(*DOCUMENT_KEY, exploded_lines)
        .withColumn("line", trim("line"))
        .filter("line <> ''")
        .groupBy(xxhash64("line"), "line")
        .agg(F.min(struct(*_POSITION_COLUMNS)).alias("first"))
    )
    fingerprint = arrow_udf(word_set_simhashes, "bigint")("line").alias("fingerprint")
    return first_occurrences.select(
        "first.*", "line", length("line").alias("n_chars"), fingerprint
    )


def _find_near_duplicate_positions(
    lines: DataFrame, settings: LineMatchSettings
) -> DataFrame:
    """Return the positions of distinct lines that are not the first occurrence in their group."""
    grouped_lines = lines.join(
        _cluster_similar_lines(lines, settings).withColumnRenamed("node", "line_id"),
        "line_id",
    )
    first_ids = grouped_lines.groupBy("root").agg(
        min_by("line_id", struct(*_POSITION_COLUMNS)).alias("line_id")
    )
    return grouped_lines.join(first_ids, "line_id", "left_anti").select(
        *_POSITION_COLUMNS
    )


def _cluster_similar_lines(lines: DataFrame, settings: LineMatchSettings) -> DataFrame:
    """Return the id (`node`) and component `root` of every line that has a near duplicate."""
    fingerprint_counts = materialize_and_free_shuffles(
        lines.groupBy("fingerprint").count()
    )
    near_buckets = find_close_bucket_members(
        fingerprint_counts, settings.max_distance, settings.bucket_size
    )
    exact_buckets = fingerprint_counts.filter("count > 1").selectExpr(
        "fingerprint AS bucket", "fingerprint"
    )
    buckets = materialize_and_free_shuffles(near_buckets.unionByName(exact_buckets))
    thresholds = settings.min_similarity, settings.max_distance

    def build_entries(df: DataFrame) -> DataFrame:
        ngram_entries = build_ngram_entries(
            df, settings.min_similarity, settings.exhaustive_chars
        )
        return ngram_entries.unionByName(build_fingerprint_entries(df, buckets))

    with settled_for_now(build_entries(lines)) as entries:
        groups = connected_components(
            _verify_pairs(find_leader_candidates(entries, *thresholds), lines, settings)
        )
        group_sizes = groups.groupBy("root").agg(count("*").alias("size"))
        memberships = groups.join(group_sizes, "root").withColumnRenamed(
            "node", "line_id"
        )
        grouped_lines = materialize_and_free_shuffles(
            _filter_lines_by_id(lines, groups.select("node")).join(
                memberships, "line_id"
            )
        )
        labels = materialize_and_free_shuffles(build_entries(grouped_lines))
        pairs_by_pass = [
            materialize_and_free_shuffles(pairs.distinct())
            for pairs in iter_unresolved_pairs(entries, labels, *thresholds)
        ]
    new_edges = _verify_pairs(
        reduce(DataFrame.unionAll, pairs_by_pass), lines, settings
    )
    return (
        groups
        if new_edges.isEmpty()
        else connected_components(new_edges.unionAll(groups))
    )


def _filter_lines_by_id(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join `lines` to the distinct `ids`, broadcasting small sets to avoid shuffling text."""
    line_ids = ids.toDF("line_id")
    can_broadcast = line_ids.count() * _ID_BYTES <= get_broadcast_budget(
        lines.sparkSession
    )
    return lines.join(
        broadcast(line_ids) if can_broadcast else line_ids, "line_id", "left_semi"
    )


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, settings: LineMatchSettings
) -> DataFrame:
    """Return the ordered pairs whose lines meet the similarity threshold.

    A cheap bound prunes most dissimilar pairs, and the rest are repartitioned evenly before the
    expensive edit-distance check. Only pairs whose differing span is too long for that check fall
    back to the SQL fast paths.
    """
    min_similarity = settings.min_similarity

    @arrow_udf("boolean")
    def passes_prefilter(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            may_be_similar(left.to_pylist(), right.to_pylist(), min_similarity)
        )

    @arrow_udf("boolean")
    def within_edit_distance(
        left: pa.Array, right: pa.Array, max_edits: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (left, right, max_edits))
        return pa.array(list(map(edit_verdict, *columns)), pa.bool_())

    line_cols = col("line_a"), col("line_b")
    max_edits = max_edit_distance(greatest(*map(length, line_cols)), min_similarity)
    distinct_pairs = materialize_and_free_shuffles(pairs.filter("a <> b").distinct())
    ids = materialize_and_free_shuffles(
        distinct_pairs.select("a")
        .distinct()
        .union(distinct_pairs.select("b").distinct())
        .distinct()
    )
    n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with settled_for_now(
        _filter_lines_by_id(lines.select("line_id", "line"), ids)
    ) as texts:

        def join_texts(df: DataFrame) -> DataFrame:
            return df.join(texts.toDF("a", "line_a"), "a").join(
                texts.toDF("b", "line_b"), "b"
            )

        candidates = (
            join_texts(distinct_pairs)
            .filter(passes_prefilter(*line_cols))
            .repartition(n_partitions, "a", "b")
        )
        results = materialize_and_free_shuffles(
            candidates.select(
                "a",
                "b",
                within_edit_distance(*line_cols, max_edits).alias("is_similar"),
            )
        )
        if not (
            undecided := results.filter("is_similar IS NULL").select("a", "b")
        ).isEmpty():
            builder = ExpressionBuilder(
                join_texts(undecided).repartition(n_partitions, "a", "b")
            )
            fallback_results = builder.finish(
                is_similar=_is_similar(builder, *line_cols, min_similarity)
            )
            results = results.unionByName(
                materialize_and_free_shuffles(fallback_results.select(*results.columns))
            )
    return results.filter("is_similar").select("a", "b")


def _is_similar(
    builder: ExpressionBuilder, left: Column, right: Column, min_similarity: float
) -> Column:
    """Check edit similarity exactly, with linear-time fast paths for almost all near duplicates.

    The common prefix and suffix need no edits and are stripped. Two upper bounds are then tried:
    the common-word bound handles long insertions, and the segment bound handles repetitive lines.
    Undecided pairs use a bit-parallel edit distance, since SQL's `levenshtein` computes its table
    one cell at a time.
    """

    @arrow_udf("int")
    def exact_edit_distance(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(
            list(map(count_edits, a.to_pylist(), b.to_pylist())), pa.int32()
        )

    max_length = greatest(length(left), length(right))
    max_edits = builder.bind(max_edit_distance(max_length, min_similarity))
    for _ in ("beginning", "end"):
        n_common = _common_prefix_length(builder, left, right)
        left, right = (
            builder.bind(reverse(substr(s, n_common + 1))) for s in (left, right)
        )
    word_bound = (
        length(left) + length(right) - 2 * _common_word_chars(builder, left, right)
    )
    lengths_compatible = F.abs(length(left) - length(right)) <= max_edits
    accepted_by_bound = (
        least(greatest(length(left), length(right)), word_bound) <= max_edits
    ) | (_segmented_edit_distance(left, right) <= max_edits)
    fast_result = builder.bind(
        when(~lengths_compatible, False).when(accepted_by_bound, True)
    )
    undecided_lines = (
        when(fast_result.isNull(), line).otherwise("") for line in (left, right)
    )
    return coalesce(fast_result, exact_edit_distance(*undecided_lines) <= max_edits)


def _segmented_edit_distance(left: Column, right: Column) -> Column:
    def segment_upper_bound(a: Column, b: Column) -> Column:
        # `levenshtein` returns -1 above the threshold, which `pmod` maps to a full segment length.
        distance = pmod(levenshtein(a, b, _SEGMENT_EDITS), _SEGMENT_CHARS + 1)
        return coalesce(distance, length(a), length(b))

    segment_pattern = lit(f".{{1,{_SEGMENT_CHARS}}}")
    bounds = zip_with(
        *(regexp_extract_all(s, segment_pattern, 0) for s in (left, right)),
        segment_upper_bound,
    )
    return aggregate(bounds, lit(0), operator.add)


def _common_word_chars(
    builder: ExpressionBuilder, left: Column, right: Column
) -> Column:
    """Return the character length of a common subsequence of whole words, including their spaces.

    Each word is identified by the trigram it starts, which is almost always unique within a line.
    The result is 0 if the shared trigrams appear in a different order in the two lines.
    """
    a, b = (
        builder.bind(regexp_extract_all(line, lit(_WORD_TRIGRAM_PATTERN), 1))
        for line in (left, right)
    )
    shared = builder.bind(array_intersect(a, b))
    n_chars = aggregate(shared, lit(0), lambda acc, trigram: acc + instr(trigram, " "))
    return when(shared == array_intersect(b, a), n_chars).otherwise(0)


def _common_prefix_length(
    builder: ExpressionBuilder, left: Column, right: Column
) -> Column:
    min_length = builder.bind(least(length(left), length(right)))

    def extend_prefix(n_common: Column, stride: Column) -> Column:
        new_length = n_common + stride
        prefixes_match = (new_length <= min_length) & (
            F.left(left, new_length) == F.left(right, new_length)
        )
        return when(prefixes_match, new_length).otherwise(n_common)

    return builder.bind(
        aggregate(lit([2**n for n in reversed(range(31))]), lit(0), extend_prefix)
    )


def _apply_line_decisions(docs: DataFrame, decision: Column) -> DataFrame:
    builder = ExpressionBuilder(docs)
    lines = builder.bind(split("text", "\n"))
    kept_line_nos = coalesce(decision, array().cast("array<int>"))
    line_nos = sequence(lit(0), array_size(lines) - 1)
    removed_line_nos = builder.bind(
        F.filter(
            array_except(line_nos, kept_line_nos),
            lambda n: lines[n].rlike(_WORD_PATTERN),
        )
    )
    remaining_lines = transform(
        array_except(line_nos, removed_line_nos), lambda n: lines[n]
    )
    return builder.finish(
        text=array_join(remaining_lines, "\n"),
        n_lines_kept=size(kept_line_nos).cast("bigint"),
        n_lines_removed=coalesce(array_size(removed_line_nos), lit(0)).cast("bigint"),
    )
