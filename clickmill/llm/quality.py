"""Line-level quality filtering, using only DataFrame functions and no shuffle.

Each line is checked against navigation, boilerplate and punctuation rules, and failing lines are
removed. A document is then rejected if too much of its text was removed, or if the original text
was too short or too repetitive.
"""

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrays_zip,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from clickmill.llm.expressions import (
    WORD_PATTERN,
    ExpressionBuilder,
    null_to_empty,
    split_words,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Link and button captions, matched against a whole line.
NAVIGATION_CAPTIONS = (
    "back to top",
    "click here",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal notices, consent banners and page templates.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = " [|>»›•·] "
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？]"""
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&|<>=~^+@]{2,}"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    A line is navigation if it matches a caption, or is a list of at least three items averaging at
    most `max_item_chars` characters. It is boilerplate if it contains one of the phrases and has at
    most `max_notice_chars` characters. It fails the punctuation rule if it has no sentence
    terminator, or if it has at least two punctuation runs such as `!!` and at least one run per
    `min_chars_per_mark_run` characters.
    """

    captions: tuple[str, ...] = NAVIGATION_CAPTIONS
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_item_chars: int = 30
    max_notice_chars: int = 200
    min_chars_per_mark_run: int = 30
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add `clean_text` with failing lines removed, the document's `kept` flag, and quality metrics.

    Metrics are computed on the original text: `n_words`; `word_chars`, the code points in those
    words; `n_symbols`; `n_dup_lines`, non-blank lines that duplicate an earlier line;
    `n_repeat_words`, words covered by a repeated trigram; and `base_failed`, true if there are too
    few words or too many repeated ones. `n_<rule>_lines` counts lines by the first rule they fail,
    and `lost_share` is the fraction of line characters removed. A value equal to a document-level
    threshold passes.

    Blank lines are preserved. A null text is treated as empty, so it has no words and is rejected.
    Texts are never truncated, and rows are evaluated independently, including duplicates and rows
    with a null id.
    """
    builder = ExpressionBuilder(docs)
    text = null_to_empty("text")
    words = builder.bind(split_words(text))
    n_words = builder.bind(size(words).cast("bigint"))
    word_chars = builder.bind(F.length(concat_ws("", words)).cast("bigint"))
    n_repeat_words = builder.bind(_count_repeated_words(builder, words))
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )

    lines = builder.bind(split(text, "\n"))
    nonblank_lines = builder.bind(
        F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    )
    failed_rules = builder.bind(
        transform(lines, lambda line: _first_failed_rule(line, rules))
    )
    valid_lines = builder.bind(F.filter(lines, lambda _, i: failed_rules[i].isNull()))
    chars_before, chars_after = (
        builder.bind(F.length(concat_ws("", part))) for part in (lines, valid_lines)
    )
    lost_share = (chars_before - chars_after) / greatest(chars_before, lit(1))

    def count_failed_lines(rule: str) -> Column:
        return size(
            F.filter(failed_rules, lambda failed_rule: failed_rule == rule)
        ).cast("bigint")

    return builder.finish(
        clean_text=array_join(valid_lines, "\n"),
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=regexp_count(text, lit(_SYMBOL_PATTERN)).cast("bigint"),
        n_dup_lines=(size(nonblank_lines) - size(array_distinct(nonblank_lines))).cast(
            "bigint"
        ),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        **{f"n_{rule}_lines": count_failed_lines(rule) for rule in LINE_RULES},
        lost_share=lost_share,
        kept=~base_failed & (lost_share <= rules.max_lost_share),
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes."""
    length = F.length(line)
    n_items = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)) + 1
    is_menu = n_items >= greatest(lit(3), length / rules.max_item_chars)
    is_caption = line.rlike(
        rf"(?iU)^\W*+{_build_alternation_pattern(rules.captions)}\W*+$"
    )
    has_phrase = line.rlike(rf"(?iu){_build_alternation_pattern(rules.phrases)}")
    n_runs = regexp_count(line, lit(_PUNCTUATION_RUN_PATTERN))
    is_noisy = n_runs >= greatest(lit(2), length / rules.min_chars_per_mark_run)
    failed_rule = (
        when(is_menu | is_caption, "navigation")
        .when((length <= rules.max_notice_chars) & has_phrase, "boilerplate")
        .when(is_noisy | ~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
    )
    return when(line.rlike(WORD_PATTERN), failed_rule)


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _count_repeated_words(builder: ExpressionBuilder, words: Column) -> Column:
    """Count each word covered by a repeated n-gram once, sorting to make duplicates adjacent."""
    n_ngrams = greatest(size(words) - (_WINDOW_WORDS - 1), lit(0))
    fields = [f"word_{n}" for n in range(_WINDOW_WORDS)]
    shifted = [
        F.slice(words, n + 1, n_ngrams).alias(name) for n, name in enumerate(fields)
    ]
    positions = F.slice(sequence(lit(0), n_ngrams), 1, n_ngrams).alias("start")
    ngrams = builder.bind(sort_array(arrays_zip(*shifted, positions)))

    def is_duplicate(ngram: Column, index: Column) -> Column:
        def equals(other: Column) -> Column:
            first, second, third = (ngram[name] == other[name] for name in fields)
            return third & second & first

        return equals(get(ngrams, index - 1)) | equals(get(ngrams, index + 1))

    starts = builder.bind(sort_array(F.filter(ngrams, is_duplicate)["start"]))
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS))
    )
    return aggregate(new_word_counts, lit(0).cast("bigint"), operator.add)
