"""Exact token counts using a two-tier map-side cache; neither texts nor pre-tokens are shuffled.

The first tier is a broadcast hash table of token counts for frequent pre-tokens, at nine bytes per slot.
The second is a cache in each Python worker that persists across tasks. The tokenizer only runs when both tiers
miss. Frequent pre-tokens are chosen from a sample, which affects performance but never the counts.
"""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlywarn.llm.documents import text
from earlywarn.llm.json_tokenizer import JsonTokenizer
from earlywarn.llm.pretokens import CACHE_ENTRIES, MAX_TOKENS_PER_PRETOKEN, HashTable
from earlywarn.llm.sentence_pieces import SentencePieceCodec
from earlywarn.llm.workers import make_batch_udf, segment_sums
from earlywarn.operators.sampling import DEFAULT_SEED

# Capacity of the broadcast table, which takes 1.2 MB at this size.
FREQUENT_CACHE_ENTRIES = 96_000

# Sample up to EXCERPT_LENGTH code points from each of SAMPLE_TEXTS texts, which caps the sample at 32 MB.
SAMPLE_TEXTS = 4_000
EXCERPT_LENGTH = 2_000

AnyTokenizer = JsonTokenizer | SentencePieceCodec


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    frequent_entries: int = FREQUENT_CACHE_ENTRIES,
    cache_entries: int = CACHE_ENTRIES,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns for each full text, excluding BOS, EOS and other added tokens.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file, and the counts match those of
    the corresponding library. Both columns are 0 for null or empty texts. Rows, including duplicates, are processed
    independently, and empty input returns no rows. A very long text is counted by a single task, using about 30 times
    its size in memory. Existing ``n_bytes`` and ``n_tokens`` columns are overwritten; all others are preserved.
    """
    spark = documents.sparkSession
    path = Path(tokenizer_path)
    tokenizer = (
        SentencePieceCodec(path.read_bytes())
        if path.suffix == ".model"
        else JsonTokenizer(path.read_text("utf-8"))
    )
    frequent_cache = build_frequent_count_cache(documents, tokenizer, frequent_entries)
    broadcast_counter = spark.sparkContext.broadcast(
        TokenCounter(tokenizer, frequent_cache, cache_entries)
    )
    count_udf = make_batch_udf(
        spark, lambda texts: pa.array(broadcast_counter.value.count(texts)), "bigint"
    )
    return documents.withColumns(
        {"n_bytes": F.octet_length(text()).cast("long"), "n_tokens": count_udf(text())}
    )


class TokenCounter:
    def __init__(
        self,
        tokenizer: AnyTokenizer,
        frequent_cache: HashTable,
        cache_entries: int = CACHE_ENTRIES,
    ):
        self.tokenizer = tokenizer
        self.frequent = frequent_cache
        self.cache_entries = cache_entries

    def count(self, texts: pa.Array) -> np.ndarray:
        pretokens = self.tokenizer.cut(texts)
        token_counts, broadcast_misses = self.frequent.get(pretokens.keys)
        token_counts[broadcast_misses], local_misses = self._cache.get(
            pretokens.keys[broadcast_misses]
        )
        uncached = broadcast_misses[local_misses]
        token_counts[uncached] = [
            len(ids) for ids in self.tokenizer.encode(pretokens.strings(uncached))
        ]
        cacheable = uncached[token_counts[uncached] <= MAX_TOKENS_PER_PRETOKEN]
        self._cache.put(pretokens.keys[cacheable], token_counts[cacheable])
        return segment_sums(token_counts[pretokens.occurrences], pretokens.offsets)

    @cached_property
    def _cache(self) -> HashTable:
        return HashTable(self.cache_entries, np.uint8)


def build_frequent_count_cache(
    documents: DataFrame, tokenizer: AnyTokenizer, entries: int
) -> HashTable:
    """Build the first-tier cache: token counts for the ``entries`` most repeated pre-tokens in a bounded sample."""
    pretokens = tokenizer.cut(_sample_excerpts(documents))
    frequencies = np.bincount(pretokens.occurrences)
    top_indices = np.argsort(-frequencies, kind="stable")[
        : min(entries, np.count_nonzero(frequencies > 1))
    ]
    token_counts = np.array(
        [len(ids) for ids in tokenizer.encode(pretokens.strings(top_indices))], np.int64
    )
    cache = HashTable(entries, np.uint8)
    is_cacheable = token_counts <= MAX_TOKENS_PER_PRETOKEN
    cache.put(pretokens.keys[top_indices[is_cacheable]], token_counts[is_cacheable])
    return cache


def _sample_excerpts(documents: DataFrame) -> pa.Array:
    """Sample texts uniformly, regardless of length, and return an excerpt from a pseudorandom offset in each."""
    fraction = SAMPLE_TEXTS / max(documents.count(), SAMPLE_TEXTS)
    sample_df = documents.select(text().alias("text")).sample(fraction, DEFAULT_SEED)
    start_expr = (
        f"1 + pmod(hash(text), greatest(length(text) - {EXCERPT_LENGTH - 1}, 1))"
    )
    excerpts = sample_df.selectExpr(
        f"substring(text, {start_expr}, {EXCERPT_LENGTH})"
    ).take(SAMPLE_TEXTS)
    return pa.array([excerpt for (excerpt,) in excerpts], pa.string())
