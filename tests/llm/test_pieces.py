"""Tests for streaming tokenisation against brute force and SentencePiece, including round trips."""

from itertools import islice, product, repeat

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm.pieces import decode_pieces, encode_pieces, read_model
from clickmill.llm.viterbi import Lattice
from tests.helpers import evaluate_expression
from tests.llm import texts

MULTI_CHAR_PIECES = [
    "".join(letters) for n in (2, 3, 4) for letters in product("ab", repeat=n)
]
VOCABULARIES = st.dictionaries(
    st.sampled_from(MULTI_CHAR_PIECES), st.integers(-9, -1), min_size=5
).map(lambda scores: scores | {"a": -5, "b": -4})

# Appending this trainer spec field to a serialised model sets its model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model(spark):
    return read_model(spark)


def enumerate_segmentations(text, scores):
    if not text:
        yield []
    for piece in filter(text.startswith, scores):
        yield from (
            [piece, *rest]
            for rest in enumerate_segmentations(text[len(piece) :], scores)
        )


def reference_bpe_encode(text, scores):
    pieces = list(text)
    while merge_positions := [
        i for i in range(len(pieces) - 1) if pieces[i] + pieces[i + 1] in scores
    ]:
        best_position = max(
            merge_positions, key=lambda i: scores[pieces[i] + pieces[i + 1]]
        )
        pieces[best_position : best_position + 2] = [
            pieces[best_position] + pieces[best_position + 1]
        ]
    return pieces


@settings(deadline=None, database=None, derandomize=True)
@given(VOCABULARIES, st.text("ab", min_size=8, max_size=14))
def test_unigram_path_is_highest_scoring_segmentation(scores, text):
    path = list(Lattice(scores, by_merges=False).best_path(text))
    assert "".join(path) == text
    best_score = max(
        sum(map(scores.get, segmentation))
        for segmentation in enumerate_segmentations(text, scores)
    )
    assert sum(map(scores.get, path)) == best_score


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(VOCABULARIES, st.text("aaabbb?", min_size=10, max_size=80))
def test_streaming_bpe_matches_full_text_reference(scores, text):
    assert list(
        Lattice(scores, by_merges=True).best_path(text)
    ) == reference_bpe_encode(text, scores)


def test_best_path_yields_pieces_from_unbounded_input():
    lattice = Lattice({"a": -3, "aa": -1, "aaaa": -2}, by_merges=True)
    assert list(islice(lattice.best_path(repeat("a")), 50)) == ["aaaa"] * 50


def test_piece_ids_match_sentencepiece_and_round_trip(spark, model, monkeypatch):
    monkeypatch.setattr("clickmill.llm.pieces._IDS_PER_BATCH", 20)
    extra_edge_cases = [
        "  two  spaces ",
        " " * 70 + "x",
        "<s> <0x41> </s>",
        "a" * 999,
        "x=1;\ty𝔘\n\n\n",
    ]
    rows = [*texts.edge_case_rows(), *enumerate(extra_edge_cases)]
    encoded_df = encode_pieces(texts.create_documents_df(spark, rows), model)
    actual = encoded_df.withColumn(
        "decoded", decode_pieces("piece_ids", model)
    ).collect()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert len(actual) == len(rows) and texts.preserves_extra_columns(actual)
    for row in actual:
        assert row.piece_ids == processor.encode(row.text or "")
        assert row.decoded == (row.text or "")


def test_unigram_piece_ids_match_sentencepiece(spark, model):
    rows = list(
        enumerate(
            ["Unsegmentable internationalisation", "thermodynamically reorganised"]
        )
    )
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=model + UNIGRAM_MODEL_TYPE_BYTES
    )
    for row in encode_pieces(
        texts.create_documents_df(spark, rows), model + UNIGRAM_MODEL_TYPE_BYTES
    ).collect():
        assert row.piece_ids == processor.encode(row.text)


def test_decode_handles_null_empty_and_invalid_ids(spark, model):
    letter_a_id, invalid_utf8_id = 3 + 0x41, 3 + 0xFF
    rows = [
        (None,),
        ([],),
        ([1, letter_a_id, None, -1, 10**6, 2],),
        ([invalid_utf8_id],),
    ]
    actual = evaluate_expression(
        spark, decode_pieces("ids", model), "ids array<int>", *rows
    )
    assert actual == [None, "", "A", "�"]
