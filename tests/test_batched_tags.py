"""Tests that Arrow-batched tag tokenization matches the reference regex."""

import random

from pyspark.sql.functions import col

from clickmill.functions import text
from clickmill.sources.local import create_local_dataframe


def test_batched_tokenizer_matches_regex_tokenizer(spark):
    # Synthetic tag lists; the last one is deliberately invalid UTF-8.
    rng = random.Random(3)
    tag_lists = [None, b"", b",", b"a", b"AB,ab;c,_1 ab", b"ab\x80cd\xff"]
    for alphabet in ("aAb1_,; \n\x00-", "aAİΣé漢😀²́_,"):
        tag_lists += [
            "".join(rng.choices(alphabet, k=rng.randrange(40))).encode()
            for _ in range(300)
        ]
    tags = col("tags").cast("string")
    for inputs in (tag_lists, tag_lists[:2]):
        df = create_local_dataframe(spark, zip(inputs), "tags binary")
        results = df.select(
            text.batched_tag_tokens(tags), text.tag_tokens(tags)
        ).collect()
        assert [actual for actual, _ in results] == [
            expected for _, expected in results
        ]
