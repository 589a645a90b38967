"""Parse a SentencePiece model file and convert it to a tokenizer for the tokenizers library."""

import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

WORD_BOUNDARY_MARKER = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class SentencePieceModel:
    """The model fields needed for encoding and decoding. A piece's id is its index in ``pieces``."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_prefix: bool
    squeeze_spaces: bool

    def texts(self, *piece_types: int) -> list[str]:
        return [piece.text for piece in self.pieces if piece.kind in piece_types]


def parse_model(content: bytes) -> SentencePieceModel:
    """Parse a serialised model. The literals below are the protobuf field numbers and their defaults."""
    model_proto = _parse_protobuf_message(content)
    trainer_spec = _parse_protobuf_message(b"".join(model_proto[2]))
    normaliser_spec = _parse_protobuf_message(b"".join(model_proto[3]))
    pieces = tuple(
        Piece(
            _get_last_value(piece, 1, b"").decode(),
            *struct.unpack("<f", _get_last_value(piece, 2, bytes(4))),
            _get_last_value(piece, 3, NORMAL),
        )
        for piece in map(_parse_protobuf_message, model_proto[1])
    )
    algorithm = _get_last_value(trainer_spec, 3, UNIGRAM)
    marks_word_starts = _get_last_value(normaliser_spec, 5, 1) and not _get_last_value(
        trainer_spec, 24, 0
    )
    if algorithm not in (UNIGRAM, BPE) or not marks_word_starts:
        raise ValueError(
            "only unigram and BPE models that mark the starts of words are supported"
        )
    return SentencePieceModel(
        pieces,
        algorithm,
        byte_fallback=bool(_get_last_value(trainer_spec, 35, 0)),
        unknown_surface=_get_last_value(trainer_spec, 44, " ⁇ ".encode()).decode(),
        character_map=_get_last_value(normaliser_spec, 2, b""),
        add_prefix=bool(_get_last_value(normaliser_spec, 3, 1)),
        squeeze_spaces=bool(_get_last_value(normaliser_spec, 4, 1)),
    )


def build_tokenizer(model: SentencePieceModel) -> Tokenizer:
    """Build a tokenizer with the model's normalisation, word boundary marker, scores, byte fallback and ids."""
    (unk_token,) = (_name(piece) for piece in model.pieces if piece.kind == UNKNOWN)
    vocab = {_name(piece): token_id for token_id, piece in enumerate(model.pieces)}
    pre_tokenizer_steps = [
        pre_tokenizers.Metaspace(
            WORD_BOUNDARY_MARKER, prepend_scheme="never", split=False
        )
    ]
    if model.algorithm == BPE:
        # Split out user-defined pieces first and look them up whole, so they never merge with adjacent pieces.
        if user_defined := model.texts(USER_DEFINED):
            pre_tokenizer_steps.append(
                pre_tokenizers.Split(_longest_match_regex(user_defined), "isolated")
            )
        fallback_options = {
            "unk_token": unk_token,
            "fuse_unk": True,
            "byte_fallback": model.byte_fallback,
        }
        subword_model = models.BPE(
            vocab,
            _derive_bpe_merges(model),
            cache_capacity=0,
            ignore_merges=bool(user_defined),
            **fallback_options,
        )
    else:
        subword_model = models.Unigram(
            list(_unigram_scores(model)), vocab[unk_token], model.byte_fallback
        )

    normaliser_steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.squeeze_spaces:
        normaliser_steps += [
            normalizers.Replace(Regex(rf"\A +|[ {WORD_BOUNDARY_MARKER}]+\z"), ""),
            normalizers.Replace(Regex(" {2,}"), " "),
        ]
    if model.add_prefix:
        # Prepend explicitly, because Metaspace omits the prefix when a text starts with a space.
        normaliser_steps.append(normalizers.Prepend(WORD_BOUNDARY_MARKER))
    tokenizer = Tokenizer(subword_model)
    tokenizer.normalizer = normalizers.Sequence(normaliser_steps)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(pre_tokenizer_steps)
    return tokenizer


def _name(piece: Piece) -> str:
    """Return the vocabulary key for a piece.

    Special pieces get a leading space so they never match input text, whose spaces are replaced by the boundary marker.
    """
    return (
        piece.text if piece.kind in (NORMAL, USER_DEFINED, BYTE) else f" {piece.text}"
    )


def _longest_match_regex(texts: list[str]) -> Regex:
    return Regex("|".join(map(re.escape, sorted(texts, key=len, reverse=True))))


def _unigram_scores(model: SentencePieceModel) -> Iterator[tuple[str, float]]:
    """Yield (token, score) pairs, giving user-defined pieces top priority.

    Byte fallback needs byte pieces under their original names, so a very low score keeps them from matching as text.
    """
    for piece in model.pieces:
        yield _name(piece), {NORMAL: piece.score, BYTE: -1e4}.get(piece.kind, 0.0)


def _derive_bpe_merges(model: SentencePieceModel) -> list[tuple[str, str]]:
    """Return every pair of pieces that concatenates to another piece, highest score first.

    SentencePiece breaks score ties by taking the leftmost merge, which keeps extending the leftmost piece. Sorting
    longer left parts first reproduces this, and determines how runs of spaces are split.
    """
    scores = {piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL}
    splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    return sorted(merges, key=lambda merge: (-scores["".join(merge)], -len(merge[0])))


def _parse_protobuf_message(content: bytes) -> dict[int, list]:
    """Map each protobuf field number to its values: ints for varints, and bytes for other wire types."""
    fields, offset = defaultdict(list), 0
    while offset < len(content):
        tag, offset = _read_varint(content, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(content, offset)
        elif tag & 7 in (1, 2, 5):
            size, offset = (
                _read_varint(content, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = content[offset : offset + size]
            offset = offset + size
        else:
            raise ValueError("not a SentencePiece model")
        fields[tag >> 3].append(value)
    return fields


def _read_varint(content: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(content[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model")


def _get_last_value(message: dict[int, list], field_number: int, default):
    return message[field_number][-1] if message[field_number] else default
