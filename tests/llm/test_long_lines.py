"""Tests for edit similarity on very long lines, which are synthetic and deliberately corrupted."""

import random

from pyspark.sql.functions import col

from clickmill.llm.expressions import ExpressionBuilder
from clickmill.llm.line_dedup import _is_similar
from clickmill.sources.local import create_local_dataframe


def test_dense_edits_are_counted_exactly_without_full_levenshtein(spark, capsys):
    line = "".join(random.Random(41).choices("abcdeé漢 ", k=10_000))
    line_with_deletions = "".join(char for i, char in enumerate(line) if i % 10)
    pairs = [
        (line, "x" * n_edits + line_with_deletions[n_edits:])
        for n_edits in (1000, 1001)
    ]
    builder = ExpressionBuilder(
        create_local_dataframe(spark, pairs, "a string, b string")
    )
    result_df = builder.finish(similar=_is_similar(builder, col("a"), col("b"), 0.8))
    result_df.explain()
    # The only levenshtein call in the plan compares short substrings.
    assert capsys.readouterr().out.count("levenshtein(") == 1
    assert {row.b.count("x"): row.similar for row in result_df.collect()} == {
        1000: True,
        1001: False,
    }
