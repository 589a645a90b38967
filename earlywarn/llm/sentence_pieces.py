"""Shuffle-free SentencePiece encoding and decoding, with the tokenizers library as the backend.

Texts are split into words at boundaries that no piece can span, and each worker encodes each distinct word once, in
multithreaded batches. This makes it cheap enough to verify parity on the whole corpus: every word that a
worker encodes is also encoded by the sentencepiece library, whose ids take precedence on a mismatch.
"""

from contextlib import suppress
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from earlywarn.llm import piece_model
from earlywarn.llm.documents import text, expand_struct
from earlywarn.llm.json_tokenizer import encode_batch
from earlywarn.llm.piece_model import WORD_BOUNDARY_MARKER, SentencePieceModel
from earlywarn.llm.pretokens import (
    SplitRule,
    TokenIdCache,
    Pretokens,
    cut,
    build_utf8_suffix_table,
)
from earlywarn.llm.workers import (
    make_batch_udf,
    from_list_array,
    lengths_to_offsets,
    segment_sums,
    to_list_array,
)

NUM_THREADS = 2

_ENCODED_SCHEMA = (
    "token_ids array<int>, n_tokens bigint, parity boolean, round_trip boolean"
)


def encode_pieces(
    documents: DataFrame, model_path: str, threads: int = NUM_THREADS
) -> DataFrame:
    """Add ``token_ids`` (without BOS or EOS tokens) and ``n_tokens`` for the full text of each document.

    ``parity`` is true if the backend matched the sentencepiece library on every word of the text, and
    ``round_trip`` is true if decoding the ids reproduces the text. The round trip fails if normalisation changes the
    text, or if the text contains the word boundary marker. A null or empty text has no ids. Rows are encoded
    independently, so duplicate rows get identical results, and empty input gives empty output. Each text, however long,
    is encoded by one task, using about thirty times its size in memory. Existing columns with the four output names
    are overwritten; all others are preserved.
    """
    codec = _broadcast_codec(documents, model_path, threads)
    encode_udf = make_batch_udf(
        documents.sparkSession,
        lambda texts: codec.value.encode_checked(texts),
        _ENCODED_SCHEMA,
    )
    return expand_struct(documents, encode_udf(text()))


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column.

    Control pieces are dropped, and invalid UTF-8 bytes become U+FFFD. A null list decodes to an empty string, and
    null or out-of-vocabulary ids are treated as the unknown piece. An existing ``text`` column is overwritten; all
    others are preserved.
    """
    codec = _broadcast_codec(encoded_df, model_path, None)
    decode_udf = make_batch_udf(
        encoded_df.sparkSession, lambda ids: codec.value.decode(ids), "string"
    )
    return encoded_df.withColumn(
        "text", decode_udf(F.col("token_ids").cast("array<int>"))
    )


class SentencePieceCodec:
    """Encodes and decodes text with a SentencePiece model.

    Only the serialised model is broadcast; each worker builds the rest lazily and reuses it across tasks.
    """

    def __init__(self, content: bytes, threads: int | None = None):
        self.content, self.threads = content, threads

    def cut(self, texts: pa.Array) -> Pretokens:
        """Split texts into words, each with a leading space that represents the model's dummy prefix."""
        space = pa.scalar(" ", texts.type)
        separator = pa.scalar("", texts.type)
        return cut(
            pc.binary_join_element_wise(space, texts, separator), self._cut_rules
        )

    def encode(self, words: list[str]) -> list[list[int]]:
        """Encode words from ``cut``. On a backend mismatch, return the reference ids, bitwise inverted as a flag."""
        words = [word[1:] for word in words]
        backend_ids = encode_batch(self._backend, words, self.threads)
        reference_ids = self._library.encode(words, num_threads=1)
        return [
            actual if actual == expected else [~token_id for token_id in expected]
            for actual, expected in zip(backend_ids, reference_ids)
        ]

    def encode_checked(self, texts: pa.Array) -> pa.StructArray:
        flagged_ids, offsets = from_list_array(self._cache.ids(self.cut(texts)))
        is_mismatch = flagged_ids < 0
        ids = to_list_array(np.where(is_mismatch, ~flagged_ids, flagged_ids), offsets)
        columns = [
            ids,
            np.diff(offsets),
            segment_sums(is_mismatch, offsets) == 0,
            pc.equal(self.decode(ids), texts),
        ]
        return pa.StructArray.from_arrays(
            columns, ["token_ids", "n_tokens", "parity", "round_trip"]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode with a vectorised join of piece bytes, falling back to sentencepiece for invalid byte sequences."""
        unk_id = self._library.unk_id()
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, unk_id)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        piece_types = self._kinds[ids]
        if not np.any(
            (piece_types[:-1] == piece_model.CONTROL)
            & (piece_types[1:] == piece_model.BYTE)
        ):
            surfaces = self._surfaces.take(
                ids + len(self._kinds) * self._in_opening(ids, offsets)
            )
            with suppress(pa.ArrowInvalid):
                return pc.binary_join(to_list_array(surfaces, offsets), b"").cast(
                    pa.string()
                )
        return pa.array(
            map(self._library.decode, to_list_array(ids, offsets).to_pylist()),
            pa.string(),
        )

    def _in_opening(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a 0/1 mask of the leading ids of each text: those decoded before any output has been emitted."""
        is_leading = np.zeros(len(ids), np.int32)
        for start, end in pairwise(offsets.tolist()):
            for i in range(start, end):
                is_leading[i] = 1
                if self._ends_opening[ids[i]]:
                    break
        return is_leading

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.array([piece.kind for piece in self._model.pieces], np.uint8)

    @cached_property
    def _model(self) -> SentencePieceModel:
        return piece_model.parse_model(self.content)

    @cached_property
    def _backend(self) -> Tokenizer:
        return piece_model.build_tokenizer(self._model)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def _cache(self) -> TokenIdCache:
        return TokenIdCache(self.encode)

    @cached_property
    def _cut_rules(self) -> list[SplitRule]:
        """Rules that split before a space; empty if the model has no dummy prefix or has multi-word pieces."""
        pieces = self._model.texts(piece_model.NORMAL, piece_model.USER_DEFINED)
        if not self._model.add_prefix or any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        ):
            return []
        # A character map may normalise any character to a space, and runs of spaces must not be split.
        if self._model.character_map and not self._model.squeeze_spaces:
            return [
                SplitRule(" ", build_utf8_suffix_table(map(chr, range(0x21, 0x7F))))
            ]
        return [SplitRule(" ", ~build_utf8_suffix_table(" " + WORD_BOUNDARY_MARKER))]

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes of every piece, followed by every piece's variant for the start of a text."""
        prefix = (
            WORD_BOUNDARY_MARKER
            if self._model.add_prefix or self._model.squeeze_spaces
            else ""
        )
        return pa.array(
            [
                self._surface(piece, prefix_to_strip)
                for prefix_to_strip in ("", prefix)
                for piece in self._model.pieces
            ]
        )

    @cached_property
    def _ends_opening(self) -> list[bool]:
        skipped_text = WORD_BOUNDARY_MARKER if self._model.squeeze_spaces else None
        return [
            piece.kind != piece_model.CONTROL and piece.text != skipped_text
            for piece in self._model.pieces
        ]

    def _surface(self, piece: piece_model.Piece, prefix_to_strip: str) -> bytes:
        match piece.kind:
            case piece_model.CONTROL:
                return b""
            case piece_model.UNKNOWN:
                return self._model.unknown_surface.encode()
            case piece_model.BYTE:
                return bytes.fromhex(piece.text[3:5])
        return (
            piece.text.removeprefix(prefix_to_strip)
            .replace(WORD_BOUNDARY_MARKER, " ")
            .encode()
        )


def _broadcast_codec(df: DataFrame, model_path: str, threads: int | None):
    content = Path(model_path).read_bytes()
    # Fail fast on the driver if the model is unsupported, rather than in every task.
    piece_model.parse_model(content)
    return df.sparkSession.sparkContext.broadcast(SentencePieceCodec(content, threads))
