"""Single-pass, shuffle-free BPE encoding and decoding using a tokenization automaton.

The driver compiles the merges of a ``tokenizer.json`` and broadcasts the resulting tables, whose size depends only
on the vocabulary. The tokenizers library is used only for normalization and pre-tokenization. Each worker runs
those steps and the automaton once per distinct pre-token.
"""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from earlywarn.llm.documents import text
from earlywarn.llm.json_tokenizer import JsonTokenizer
from earlywarn.llm.merge_automaton import MergeAutomaton
from earlywarn.llm.pretokens import TokenIdCache
from earlywarn.llm.workers import make_batch_udf, lengths_to_offsets, to_list_array

# With these settings, the merge rules alone no longer determine the tokenization.
UNSUPPORTED_MODEL_SETTINGS = (
    "dropout",
    "continuing_subword_prefix",
    "fuse_unk",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_SETTINGS = ("single_word", "lstrip", "rstrip")

# In a byte-level vocabulary these bytes map to their own code points; the rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode_texts(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the ``token_ids`` of each text, matching the tokenizers library with ``add_special_tokens=False``.

    Special token strings in the text are encoded as special tokens, and nothing is truncated or padded. Null or empty
    text yields no ids. Rows, including duplicates, are encoded independently, and empty input gives empty output. A
    very long text is encoded by a single task, using about thirty times its size in memory. An existing ``token_ids``
    column is overwritten; all other columns are preserved.
    """
    spark = documents_df.sparkSession
    encoder_bc = spark.sparkContext.broadcast(
        BpeEncoder(_load_tokenizer_config(tokenizer_path))
    )
    encode_udf = make_batch_udf(
        spark, lambda texts: encoder_bc.value.encode(texts), "array<int>"
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each downstream Python UDF that reads the ids.
    return documents_df.withColumn("token_ids", encode_udf.asNondeterministic()(text()))


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, matching the tokenizers library with special tokens kept.

    Null and unknown ids are skipped, and a row without ids yields an empty string. Rows of any length are decoded
    independently, and empty input gives empty output. An existing ``decoded`` column is overwritten; all other
    columns are preserved.
    """
    decoder_bc = df.sparkSession.sparkContext.broadcast(
        BpeDecoder(_load_tokenizer_config(tokenizer_path))
    )
    decode_udf = make_batch_udf(
        df.sparkSession, lambda ids: decoder_bc.value.decode(ids), "string"
    )
    return df.withColumn("decoded", decode_udf(F.col("token_ids")))


class BpeEncoder:
    def __init__(self, settings: dict):
        model = settings["model"]
        added_tokens = settings["added_tokens"]
        unsupported = [name for name in UNSUPPORTED_MODEL_SETTINGS if model.get(name)]
        for name in (
            *UNSUPPORTED_TOKEN_SETTINGS,
            *(["normalized"] if settings["normalizer"] else []),
        ):
            unsupported += [
                f"{name} on {token['content']}" for token in added_tokens if token[name]
            ]
        if unsupported:
            raise ValueError(
                f"cannot compile a tokenizer with {', '.join(unsupported)}"
            )

        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self.automaton = MergeAutomaton(model["vocab"], merges)
        self._vocabulary = model["vocab"]
        self._unknown = model["vocab"].get(model.get("unk_token"))
        self._word_end = model.get("end_of_word_suffix") or ""
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._without_model = json.dumps(
            settings | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text in a batch. Texts must not be null."""
        return self._cache.ids(self._cutter.cut(texts))

    def _encode_pieces(self, pretokens: list[str]) -> list[list[int]]:
        normalizer = self._front_end.normalizer
        pre_tokenizer = self._front_end.pre_tokenizer
        encoded = []
        for pretoken in pretokens:
            encoded.append(ids := [])
            for segment in filter(None, self._added_pattern.split(pretoken)):
                if segment in self._added:
                    ids.append(self._added[segment])
                    continue
                normalized = (
                    normalizer.normalize_str(segment) if normalizer else segment
                )
                for word, _ in (
                    pre_tokenizer.pre_tokenize_str(normalized)
                    if pre_tokenizer
                    else [(normalized, None)]
                ):
                    ids += self.automaton.encode(self._symbols(word))
        return encoded

    def _symbols(self, word: str) -> list[int]:
        """Map characters to ids. Out-of-vocabulary ones become the unknown token, or are dropped if there is none."""
        characters = [*word[:-1], word[-1] + self._word_end] if word else []
        return [
            symbol
            for c in characters
            if (symbol := self._vocabulary.get(c, self._unknown)) is not None
        ]

    @cached_property
    def _front_end(self) -> Tokenizer:
        return Tokenizer.from_str(self._without_model)

    @cached_property
    def _cutter(self) -> JsonTokenizer:
        return JsonTokenizer(self._without_model)

    @cached_property
    def _cache(self) -> TokenIdCache:
        return TokenIdCache(self._encode_pieces)


class BpeDecoder:
    """Decodes ids to their transition labels. Labels do not depend on the state, so any id sequence can be decoded."""

    def __init__(self, settings: dict):
        self._byte_level = settings["decoder"] is not None
        if self._byte_level and settings["decoder"]["type"] != "ByteLevel":
            raise ValueError(
                f"cannot decode as {settings['decoder']['type']}; only as ByteLevel, or with no decoder"
            )
        id_to_token = {
            token_id: token for token, token_id in settings["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }

        non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }

        def token_to_bytes(token: str) -> bytes:
            is_byte_encoded = self._byte_level and char_to_byte.keys() >= set(token)
            return (
                bytes(map(char_to_byte.get, token))
                if is_byte_encoded
                else token.encode()
            )

        labels = [
            token_to_bytes(id_to_token[token_id]) if token_id in id_to_token else None
            for token_id in range(max(id_to_token) + 2)
        ]
        self._labels = pa.array(labels, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode a batch of id lists, replacing invalid UTF-8 with U+FFFD.

        If no decoder is configured, tokens are joined with spaces, as in the tokenizers library.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        null_index = len(self._labels) - 1
        labels = self._labels.take(
            np.where((flat_ids < 0) | (flat_ids > null_index), null_index, flat_ids)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if labels.null_count:
            labels, offsets = (
                labels.drop_null(),
                lengths_to_offsets(labels.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        joined = pc.binary_join(
            to_list_array(labels, offsets), b"" if self._byte_level else b" "
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [content.decode(errors="replace") for content in joined.to_pylist()],
                pa.string(),
            )


def _load_tokenizer_config(tokenizer_path: str) -> dict:
    settings = json.loads(Path(tokenizer_path).read_text("utf-8"))
    if "merges" not in settings["model"]:
        raise ValueError(f"{tokenizer_path} is not a BPE tokenizer")
    return settings
