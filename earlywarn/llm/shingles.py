"""Word shingling, and a prefilter for documents with too many unique shingles to have a near-duplicate."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlywarn.llm.parcels import (
    MAX_DIRECT_BUCKETS,
    HASH_MULTIPLIER,
    VALUES_PER_SHUFFLE_BATCH,
    BucketShuffler,
)
from earlywarn.llm.pretokens import split_words
from earlywarn.llm.workers import (
    from_list_array,
    coalesce_batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from earlywarn.operators.skew import get_shuffle_partitions

# Target amount of input text whose shingles are counted by a single task.
TEXT_BYTES_PER_BUCKET = 48 << 20

_DOCUMENT_FIELDS = {"keys": "bigint", "sizes": "bigint", "owners": "bigint"}
_SHINGLE_FIELDS = _DOCUMENT_FIELDS | {"lone": "int", "common": "int"}
_COUNT_FIELDS = _DOCUMENT_FIELDS | {"counts": "int"}


def compute_shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, plus the per-text offsets into that array.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``words`` words has one
    shingle, and a text with no words has none.
    """
    tokenized = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(tokenized.offsets)
    padding = words - 1
    padded = np.insert(
        tokenized.keys[tokenized.occurrences],
        np.repeat(tokenized.offsets[1:], padding),
        0,
    )
    window_hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
    for position in range(words):
        window_hashes += padded[position : position + len(window_hashes)]
        window_hashes *= HASH_MULTIPLIER
        window_hashes ^= window_hashes >> 32

    lengths = np.where(word_counts > 0, np.maximum(word_counts - padding, 1), 0)
    hashes = window_hashes[
        concat_ranges(
            tokenized.offsets[:-1] + padding * np.arange(len(word_counts)), lengths
        )
    ].view(np.int64)
    offsets = lengths_to_offsets(lengths)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def count_unique_shingles(
    texts_df: DataFrame,
    words: int,
    share: float,
    direct_buckets: int = MAX_DIRECT_BUCKETS,
) -> DataFrame:
    """Return the row count (``rows``), ``n_shingles`` and ``unique`` for each ``key`` in ``texts_df``.

    ``unique`` is a lower bound on the number of shingles that occur in no other row. Only the fraction ``share``
    of the hash range is sampled (the same range for all documents), and hashes are truncated to 32 bits within
    each bucket. Both optimizations can only lower the count. Shingles are shuffled as packed arrays, and repeated
    shingles are deduplicated on the map side.
    """
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffler = BucketShuffler(
        max(get_shuffle_partitions(texts_df), text_bytes // TEXT_BYTES_PER_BUCKET),
        direct_buckets,
    )
    shingles_df = map_batches(
        texts_df,
        partial(_partition_shingles, words, share, shuffler),
        shuffler.sent_schema(_SHINGLE_FIELDS),
    )
    by_shingle = shuffler.deliver(shingles_df, _SHINGLE_FIELDS).groupBy("bucket")
    counts_df = by_shingle.applyInArrow(
        lambda rows: _count_unique_in_bucket(shuffler, rows),
        shuffler.sent_schema(_COUNT_FIELDS),
    )
    by_document = shuffler.deliver(counts_df, _COUNT_FIELDS).groupBy("bucket")
    return by_document.applyInArrow(
        _sum_unique_counts, "key bigint, rows bigint, n_shingles bigint, unique bigint"
    )


def _partition_shingles(
    words: int, share: float, post: BucketShuffler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def sample_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = compute_shingle_sets(batch["text"], words)
        is_sampled = hashes.view(np.uint64) >> 48 < share * (1 << 16)
        hash_lists = to_list_array(
            hashes[is_sampled], lengths_to_offsets(is_sampled)[offsets]
        )
        return pa.record_batch(
            {"key": batch["key"], "size": np.diff(offsets), "hashes": hash_lists}
        )

    for coalesced in coalesce_batches(
        map(sample_shingles, batches),
        VALUES_PER_SHUFFLE_BATCH,
        lambda batch: len(batch) + len(batch[2].values),
    ):
        keys, (hashes, offsets) = coalesced["key"].to_numpy(), from_list_array(
            coalesced["hashes"]
        )
        is_singleton = _occurs_once(hashes)
        singleton_keys = np.repeat(keys, np.diff(offsets))[is_singleton]
        singleton_hashes = hashes[is_singleton]
        repeated_hashes = pc.unique(hashes[~is_singleton]).to_numpy()
        yield post.send(
            post.deal(keys, {"keys": keys, "sizes": coalesced["size"].to_numpy()})
            | post.deal(
                singleton_hashes >> 32,
                {"owners": singleton_keys, "lone": singleton_hashes.astype(np.int32)},
            )
            | post.deal(
                repeated_hashes >> 32, {"common": repeated_hashes.astype(np.int32)}
            )
        )


def _count_unique_in_bucket(post: BucketShuffler, rows: pa.Table) -> pa.Table:
    """Count one bucket's unique shingles per document, and partition the counts by document key."""
    keys, sizes, singleton_keys, singleton_hashes, repeated_hashes = _flatten_columns(
        rows, "keys", "sizes", "owners", "lone", "common"
    )
    singleton_keys, counts = np.unique(
        singleton_keys[
            _occurs_once(np.concatenate([singleton_hashes, repeated_hashes]))[
                : len(singleton_hashes)
            ]
        ],
        return_counts=True,
    )
    shuffle_batch = post.send(
        post.deal(keys, {"keys": keys, "sizes": sizes})
        | post.deal(
            singleton_keys,
            {"owners": singleton_keys, "counts": counts.astype(np.int32)},
        )
    )
    return pa.Table.from_batches([shuffle_batch])


def _sum_unique_counts(rows: pa.Table) -> pa.Table:
    keys, sizes, count_keys, counts = _flatten_columns(
        rows, "keys", "sizes", "owners", "counts"
    )
    keys, first_indices, row_counts = np.unique(
        keys, return_index=True, return_counts=True
    )
    unique_counts = np.bincount(
        np.searchsorted(keys, count_keys), counts, len(keys)
    ).astype(np.int64)
    return pa.table(
        {
            "key": keys,
            "rows": row_counts,
            "n_shingles": sizes[first_indices],
            "unique": unique_counts,
        }
    )


def _occurs_once(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    return ~pc.is_in(values, pa.array(duplicates)).to_numpy(zero_copy_only=False)


def _flatten_columns(rows: pa.Table, *columns: str) -> list[np.ndarray]:
    return [pc.list_flatten(rows[column]).to_numpy() for column in columns]
