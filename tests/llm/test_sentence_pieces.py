import struct
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from earlywarn.llm import jobs
from earlywarn.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    parse_model,
    build_tokenizer,
)
from earlywarn.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_pieces,
    encode_pieces,
)
from earlywarn.operators.reshape import create_local_table
from tests.llm.corpus import (
    edge_case_text_strategy,
    collect_multiset,
    documents,
    make_edge_case_rows,
    stored,
)

USER_PIECES = ["<|endoftext|>", "s1", "s1.", "1a", "▁Z", "\n", "漢"]


def encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def build_synthetic_model(
    algorithm: int, byte_fallback: bool, normalizer_spec: bytes = b"", more=()
) -> bytes:
    """Build a serialized SentencePiece model from a hard-coded vocabulary and any extra pieces in `more`."""
    texts = [
        "▁",
        "▁the",
        "a",
        "b",
        "ab",
        "▁a",
        "ba",
        "aba",
        "t",
        "h",
        "e",
        "he",
        "▁t",
        "é",
        "s",
        ".",
    ]
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        *more,
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [
        (text, -2.0 - index**1.5 / 7, NORMAL) for index, text in enumerate(texts)
    ]
    messages = (
        encode_protobuf_field(1, text.encode())
        + encode_protobuf_field(2, score)
        + encode_protobuf_field(3, piece_type)
        for text, score, piece_type in pieces
    )
    serialized_pieces = b"".join(
        encode_protobuf_field(1, message) for message in messages
    )
    return (
        serialized_pieces
        + encode_protobuf_field(
            2,
            encode_protobuf_field(3, algorithm)
            + encode_protobuf_field(35, byte_fallback),
        )
        + encode_protobuf_field(3, normalizer_spec)
    )


@cache
def loaded(name: str) -> tuple[SentencePieceCodec, SentencePieceProcessor]:
    model_bytes = {
        "published": lambda: Path(
            jobs.get_tokenizer_path(jobs.SENTENCEPIECE_MODEL)
        ).read_bytes(),
        "unigram": lambda: build_synthetic_model(UNIGRAM, True),
        "no prefix": lambda: build_synthetic_model(
            BPE, False, encode_protobuf_field(3, 0) + encode_protobuf_field(4, 0)
        ),
        "user-defined": lambda: build_synthetic_model(
            BPE, True, more=[(text, 0.0, USER_DEFINED) for text in USER_PIECES]
        ),
        "normalising": lambda: build_synthetic_model(
            UNIGRAM,
            False,
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec(),
        ),
    }[name]()
    return SentencePieceCodec(model_bytes), SentencePieceProcessor(
        model_proto=model_bytes
    )


MODELS = ["published", "unigram", "no prefix", "user-defined", "normalising"]


@pytest.mark.parametrize("name", MODELS)
@settings(deadline=None, database=None, derandomize=True)
@given(texts=strategies.lists(edge_case_text_strategy, min_size=1, max_size=6))
def test_encoding_matches_sentencepiece(name, texts):
    codec, reference = loaded(name)
    for text, row in zip(texts, codec.encode_checked(pa.array(texts)).to_pylist()):
        assert row["token_ids"] == reference.encode(text)
        assert row["round_trip"] == (reference.decode(row["token_ids"]) == text)
        # The two libraries apply a character map to combining marks differently.
        assert row["parity"] or name == "normalising" and "́" in text


@pytest.mark.parametrize("name", MODELS)
@settings(deadline=None, database=None, derandomize=True)
@given(
    lists=strategies.lists(
        strategies.lists(strategies.integers(0, 4) | strategies.integers(0, 280)),
        min_size=1,
    )
)
def test_decoding_matches_sentencepiece(name, lists):
    codec, reference = loaded(name)
    lists = [[token_id % reference.vocab_size() for token_id in ids] for ids in lists]
    assert codec.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids) for ids in lists
    ]


def test_converted_tokenizer_matches_sentencepiece_on_full_texts():
    codec, reference = loaded("published")
    tokenizer = build_tokenizer(parse_model(codec.content))
    for text in [text or "" for _, text in make_edge_case_rows()] + [
        f"a{' ' * n}b" for n in range(40)
    ]:
        assert tokenizer.encode(text).ids == reference.encode(text)


def test_user_defined_pieces_use_longest_match_and_are_not_merged():
    codec, reference = loaded("user-defined")
    tokenizer = build_tokenizer(parse_model(codec.content))
    for text in ["abs1.ab", "s1a 1ab", "a Z<|endoftext|><s>\n漢漢 the", "s1<unk>s1"]:
        assert tokenizer.encode(text).ids == reference.encode(text)


def test_parity_mismatch_is_flagged_and_falls_back_to_sentencepiece():
    model_bytes = build_synthetic_model(BPE, True, more=[("[sep]", 0.0, USER_DEFINED)])
    literal_byte_text = "ab [sep]<0x41>"
    rows = (
        SentencePieceCodec(model_bytes)
        .encode_checked(pa.array([literal_byte_text, "ab [sep]", "ab"]))
        .to_pylist()
    )
    assert [row["parity"] for row in rows] == [False, True, True]
    assert rows[0]["token_ids"] == SentencePieceProcessor(
        model_proto=model_bytes
    ).encode(literal_byte_text)


def test_parse_model_rejects_unsupported_algorithm():
    with pytest.raises(ValueError, match="only unigram and BPE"):
        parse_model(build_synthetic_model(3, False))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_encode_decode_round_trip(spark, rows):
    model_path = jobs.get_tokenizer_path(jobs.SENTENCEPIECE_MODEL)
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, rows), model_path).drop("text"), model_path
    )
    expected = Counter(
        (doc_id, (text or "").replace("▁", " "), True, "▁" not in (text or ""))
        for doc_id, text in rows
    )
    assert (
        collect_multiset(decoded_df, "doc_id", "text", "parity", "round_trip")
        == expected
    )


def test_decoding_handles_null_and_unknown_ids(spark):
    token_ids_df = create_local_table(
        spark, [(None,), ([],), ([1, None, -1, 10**6, 2],)], "token_ids array<int>"
    )
    decoded_df = decode_pieces(
        token_ids_df, jobs.get_tokenizer_path(jobs.SENTENCEPIECE_MODEL)
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", " ⁇ " * 3]


def test_job_matches_sentencepiece(spark, data_folder):
    _, reference = loaded("published")
    ids_by_doc = {
        doc_id: reference.encode(text)
        for doc_id, text in stored(data_folder, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, token_ids, len(token_ids), True, True)
        for doc_id, token_ids in ids_by_doc.items()
    ]
    assert sorted(jobs.sentence_piece_ids(spark, data_folder).collect()) == sorted(
        expected
    )
