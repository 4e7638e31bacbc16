"""Tests for document boundary detection in flat token files across block sizes."""

import random
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pytest

from clickmill.llm.token_counts import count_tokens

SEPARATOR_TOKEN_ID = 0x0102


def iter_document_spans(file_name, tokens):
    start, doc_no = 0, 0
    for position, token in enumerate(tokens):
        if token == SEPARATOR_TOKEN_ID:
            yield file_name, doc_no, start, position - start, True
            start, doc_no = position + 1, doc_no + 1
    if start < len(tokens):
        yield file_name, doc_no, start, len(tokens) - start, False


@pytest.mark.parametrize(
    "token_bytes, block_tokens", [(2, 1), (2, 7), (4, 64), (2, 10**6)]
)
def test_token_counts_match_sequential_scan(spark, tmp_path, token_bytes, block_tokens):
    # When adjacent, the first two IDs contain the separator's bytes at an unaligned offset.
    token_ids = [0x0200, 0x0001, 9, SEPARATOR_TOKEN_ID]
    tokens_by_file = {
        "mixed 100%.bin": random.Random(9).choices(token_ids, [5, 5, 5, 1], k=500),
        "long.bin": [9] * 448 + [SEPARATOR_TOKEN_ID] + [9] * 447 + [SEPARATOR_TOKEN_ID],
        "blank documents.bin": [SEPARATOR_TOKEN_ID] * 15,
        "unfinished.bin": [9] * 20,
        "empty.bin": [],
    }
    for file_name, tokens in tokens_by_file.items():
        np.array(tokens, f"<u{token_bytes}").tofile(tmp_path / file_name)
    token_counts = count_tokens(
        spark, str(tmp_path), SEPARATOR_TOKEN_ID, token_bytes, block_tokens
    ).collect()
    actual = [(unquote(Path(file_uri).name), *rest) for file_uri, *rest in token_counts]
    assert sorted(actual) == sorted(
        row for item in tokens_by_file.items() for row in iter_document_spans(*item)
    )


def test_empty_directory_has_no_documents_and_truncated_file_raises(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID).isEmpty()
    # The file is deliberately truncated mid-token.
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(ValueError, match="cut.bin"):
        count_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID)
