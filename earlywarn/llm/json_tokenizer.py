"""Wrapper for a Hugging Face ``tokenizers`` JSON file, with rules for safely splitting texts before encoding."""

import json
import os
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from tokenizers import Tokenizer

from earlywarn.llm.pretokens import (
    STRINGS_PER_CALL,
    SplitRule,
    Pretokens,
    cut,
    build_utf8_suffix_table,
)

# Pre-tokenizer patterns that put a token boundary between a word and a following space or punctuation mark.
WORD_PATTERNS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)

# Normalisers whose effects never cross such a boundary.
LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class JsonTokenizer:
    """Encode text without adding special tokens, truncating or padding.

    Special-token strings in the input are still encoded as special tokens. Only the JSON definition is
    serialized to the workers, each of which builds the tokenizer once.
    """

    def __init__(self, definition: str):
        self.definition = definition

    def encode(self, strings: list[str]) -> list[list[int]]:
        return encode_batch(self._tokenizer, strings)

    def cut(self, texts: pa.Array) -> Pretokens:
        return cut(texts, self.cut_rules)

    @cached_property
    def cut_rules(self) -> list[SplitRule]:
        """Split rules that preserve the encoding. Empty for unrecognised tokenizers, whose texts are left unsplit."""
        config = json.loads(self._tokenizer.to_str())
        normalisers = _steps(config["normalizer"], "normalizers")
        pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
        if not all(
            step in LOCAL_NORMALISERS for step in normalisers
        ) or not _splits_at_word_boundaries(pre_tokenizers):
            return []

        normalise = self._tokenizer.normalizer.normalize_str if normalisers else str
        whitespace_table = build_utf8_suffix_table(
            filter(str.isspace, map(chr, range(0x3001)))
        )
        letter_table = build_utf8_suffix_table(
            character
            for character in map(chr, range(0x800))
            if normalise(character).isalpha()
        )
        rules = [SplitRule(" \n", ~whitespace_table), SplitRule(".,;:!?", letter_table)]

        added_tokens = config["added_tokens"]
        context_sensitive = any(
            t["lstrip"]
            or t["rstrip"]
            or t["single_word"]
            or t["normalized"]
            and normalisers
            for t in added_tokens
        )
        added_token_splits = cut(
            pa.array([f"  {token['content']}_" for token in added_tokens], pa.string()),
            rules,
        )
        return (
            []
            if context_sensitive or np.any(np.diff(added_token_splits.offsets) > 1)
            else rules
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def encode_batch(
    tokenizer: Tokenizer, strings: list[str], num_threads: int | None = None
) -> list[list[int]]:
    """Encode strings on ``num_threads`` threads, by default one per task CPU.

    The thread pool is created once per process, so later calls cannot resize it.
    """
    task_context = TaskContext.get()
    if task_context:
        num_threads = num_threads or task_context.cpus()
        os.environ.update(
            TOKENIZERS_PARALLELISM=str(num_threads > 1).lower(),
            RAYON_NUM_THREADS=str(num_threads),
        )
    batches = batched(strings, STRINGS_PER_CALL)
    return [
        encoding.ids
        for batch in batches
        for encoding in tokenizer.encode_batch_fast(
            list(batch), add_special_tokens=False
        )
    ]


def _steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _splits_at_word_boundaries(pre_tokenizers: list[dict]) -> bool:
    match pre_tokenizers:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": behavior,
                "invert": invert,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern in WORD_PATTERNS and (behavior, invert) in (
                ("Removed", True),
                ("Isolated", False),
            )
    return False
