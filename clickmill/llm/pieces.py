"""Shuffle-free SentencePiece encoding and decoding of whole corpora.

The `sentencepiece` package is only used to load the model and normalise text. Texts are tokenised
on Arrow batches by the streaming search in `viterbi`, and decoded with DataFrame functions.
"""

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    transform,
    unhex,
)

from clickmill.llm.expressions import null_to_empty
from clickmill.llm.viterbi import Lattice
from clickmill.sources import files

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and the text that it decodes an unknown piece to.
SPACE_MARKER = "\u2581"
UNKNOWN_TEXT = " \u2047 "

# Frequent words appear early, so a full cache evicts nothing. It is reset after many more misses.
_MAX_CACHED_WORDS = 2**20
_MAX_CACHE_MISSES = 8 * _MAX_CACHED_WORDS
_MAX_CACHED_WORD_CHARS = 32

_IDS_PER_BATCH = 2**20


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a unigram or BPE model from any filesystem; defaults to the one in `TOKENIZER_DIR`."""
    if path is None:
        path = f"file://{os.path.abspath(os.environ[TOKENIZER_FOLDER_VARIABLE])}/{DEFAULT_MODEL}"
    return files.read_bytes(spark, path)


def encode_pieces(
    docs: DataFrame, model: bytes, output_col: str = "piece_ids"
) -> DataFrame:
    """Add `output_col` with the piece ids of each `text`, untruncated and without BOS/EOS tokens.

    Null and empty texts have no pieces. Unknown characters fall back to their UTF-8 bytes if the
    model has byte pieces, and to the unknown piece otherwise. Ties between unigram paths go to the
    longer last piece. User-defined symbols are treated as ordinary pieces. Rows are encoded
    independently, including duplicates and rows with a null id, and the search's memory use does
    not grow with text length.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast({"model": model})

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers keep their copy of a broadcast, so the encoder's cache is reused across tasks.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _CachingEncoder(
                broadcast_state.value["model"]
            )
        encoder = broadcast_state.value["encoder"]
        for texts in batches:
            yield from _iter_list_arrays(encoder.encode(text.as_py()) for text in texts)

    return docs.withColumn(
        output_col, encode_udf(make_valid_utf8(null_to_empty("text")))
    )


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """Decode an array of piece ids to text; a null array decodes to null.

    Control pieces and null or out-of-range ids are skipped, and invalid UTF-8 becomes U+FFFD.
    Decoding returns the normalised text, with U+2581 replaced by a space.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    hex_pieces = ",".join(
        _piece_to_bytes(processor, n).hex() for n in range(len(processor))
    )
    vocab = split(lit(hex_pieces), ",")
    text_bytes = unhex(array_join(transform(ids, lambda n: get(vocab, n)), ""))
    text = make_valid_utf8(text_bytes.cast("string"))
    adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARKER)
    return regexp_replace(text, "^ ", "") if adds_dummy_prefix else text


class _CachingEncoder(dict[str, bytes]):
    """A bounded cache from words to packed piece ids that tokenises a word on a cache miss.

    If no piece spans a word boundary, all lattice paths converge between words, so a word's
    tokenisation does not depend on its context.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            n
            for n in range(len(processor))
            if not any(check(n) for check in special_checks)
        ]
        scores = {processor.id_to_piece(n): processor.get_score(n) for n in normal_ids}
        self._lattice = Lattice(scores, by_merges=not _is_unigram(processor))
        self._packed = {piece: _pack_ids(n) for piece, n in zip(scores, normal_ids)}
        self._byte_ids = [
            processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)
        ]
        self._n_misses = 0
        self._unknown = (
            None
            if processor.is_byte(self._byte_ids[0])
            else _pack_ids(processor.unk_id())
        )
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in scores
        )
        self._word = re.compile(
            "(?s).+"
            if spans_words
            else f"{SPACE_MARKER}+[^{SPACE_MARKER}]*|[^{SPACE_MARKER}]+"
        )

    def encode(self, text: str) -> bytes:
        """Encode a text to piece ids, packed as native-endian 32-bit integers."""
        return b"".join(
            map(self.__getitem__, self._word.findall(self._processor.normalize(text)))
        )

    def __missing__(self, word: str) -> bytes:
        ids = bytearray()
        for piece in self._lattice.best_path(word):
            if packed_id := self._packed.get(piece):
                ids += packed_id
            elif self._unknown is None:
                ids += _pack_ids(*(self._byte_ids[value] for value in piece.encode()))
            elif not ids.endswith(self._unknown):
                ids += self._unknown
        packed = bytes(ids)
        self._n_misses += 1
        if self._n_misses % _MAX_CACHE_MISSES == 0:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_CHARS and len(self) < _MAX_CACHED_WORDS:
            self[word] = packed
        return packed


def _iter_list_arrays(packed_rows: Iterable[bytes]) -> Iterator[pa.Array]:
    """Yield rows of packed ids in small Arrow batches, since ids use more memory than text."""
    ids, offsets = array("i"), [0]
    for packed in packed_rows:
        if len(ids) >= _IDS_PER_BATCH:
            yield _list_array(ids, offsets)
            ids, offsets = array("i"), [0]
        ids.frombytes(packed)
        offsets.append(len(ids))
    yield _list_array(ids, offsets)


def _list_array(ids: array, offsets: list[int]) -> pa.Array:
    values = pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _pack_ids(*ids: int) -> bytes:
    return array("i", ids).tobytes()


def _is_unigram(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the package does not expose model type."""
    try:
        processor.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return False
    return True


def _piece_to_bytes(
    processor: sentencepiece.SentencePieceProcessor, piece_id: int
) -> bytes:
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if processor.is_unknown(piece_id):
        return UNKNOWN_TEXT.encode()
    return (
        b""
        if processor.is_control(piece_id)
        else piece.replace(SPACE_MARKER, " ").encode()
    )
