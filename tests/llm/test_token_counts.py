import json
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from earlywarn.llm import jobs, token_counts
from earlywarn.llm.json_tokenizer import JsonTokenizer
from earlywarn.llm.pretokens import HashTable, TokenIdCache
from earlywarn.llm.token_counts import (
    TokenCounter,
    count_tokens,
    build_frequent_count_cache,
)
from tests.llm.corpus import (
    edge_case_text_strategy,
    collect_multiset,
    documents,
    make_edge_case_rows,
    stored,
)


@cache
def library(name: str):
    path = jobs.get_tokenizer_path(name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def own(name: str) -> JsonTokenizer:
    return JsonTokenizer(Path(jobs.get_tokenizer_path(name)).read_text("utf-8"))


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, jobs.BINARY_TOKENIZER])
@settings(deadline=None, database=None, derandomize=True)
@given(
    batches=strategies.lists(
        strategies.lists(edge_case_text_strategy, max_size=5), max_size=4
    )
)
def test_pretokenization_and_cache_overflow_preserve_tokens(name, batches):
    tokenizer = own(name)
    assert tokenizer.cut_rules
    id_cache = TokenIdCache(tokenizer.encode, entries=8)
    counter = TokenCounter(tokenizer, HashTable(0, np.uint8), 8)
    for texts in batches + batches:
        expected = list(map(library(name), texts))
        sliced_texts = pa.array(["before", *texts])[1:]
        assert id_cache.ids(tokenizer.cut(sliced_texts)).to_pylist() == expected
        assert counter.count(sliced_texts).tolist() == list(map(len, expected))


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}},
        {"pre_tokenizer": None},
        {"added_tokens": [{"id": 50_257, "content": "two words", "special": True}]},
    ],
)
def test_splitting_is_disabled_for_tokenizers_that_cross_word_boundaries(change):
    for token in change.get("added_tokens", []):
        token |= dict.fromkeys(["single_word", "lstrip", "rstrip", "normalized"], False)
    assert (
        JsonTokenizer(
            json.dumps(json.loads(own(jobs.BINARY_TOKENIZER).definition) | change)
        ).cut_rules
        == []
    )


def test_broadcast_cache_contains_most_frequent_pretokens(spark):
    tokenizer = own(jobs.BINARY_TOKENIZER)
    count_cache = build_frequent_count_cache(
        documents(spark, [(1, " often" * 9 + " seldom" * 2)]), tokenizer, entries=1
    )
    counts, cache_misses = count_cache.get(
        tokenizer.cut(pa.array([" often seldom"])).keys
    )
    assert counts[0] == 1 and cache_misses.tolist() == [1]


def test_broadcast_cache_samples_long_texts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "SAMPLE_TEXTS", 40)
    tokenizer = own(jobs.BINARY_TOKENIZER)
    long_texts_df = spark.range(400, numPartitions=4).selectExpr(
        "repeat(if(id < 200, ' early', ' late'), 5000) AS text"
    )
    _, cache_misses = build_frequent_count_cache(
        long_texts_df, tokenizer, entries=50
    ).get(tokenizer.cut(pa.array([" early late"])).keys)
    assert cache_misses.tolist() == []


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, jobs.SENTENCEPIECE_MODEL])
@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_counts_match_reference_tokenizer(spark, name, rows):
    counts_df = count_tokens(
        documents(spark, rows), jobs.get_tokenizer_path(name), frequent_entries=50
    )
    expected = Counter(
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in rows
    )
    assert collect_multiset(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


def test_job_counts_tokens_without_shuffle(spark, data_folder):
    encode = library(jobs.COUNTING_TOKENIZER)
    counts = {
        doc_id: len(encode(text))
        for doc_id, text in stored(data_folder, "documents", "doc_id", "text")
    }
    result_df = jobs.token_counts(spark, data_folder)
    assert collect_multiset(result_df, "doc_id", "n_tokens", "over_limit") == Counter(
        (doc_id, n, n > 2048) for doc_id, n in counts.items()
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("apply(") == 1
