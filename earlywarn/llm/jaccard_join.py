"""Near-duplicate detection by an exact Jaccard similarity join on word shingles.

Each document is represented by its set of distinct ``words``-word shingles, or by its whole word sequence if it is
shorter. A null or blank text has an empty set and matches nothing. Every row is a separate document, even if its
id is null or duplicated. Shingles are compared by 64-bit hash; nothing else is approximate, and nothing is capped.

Most documents have too many unique shingles to match any other, and a cheap prefilter rules them out. The remaining
sets are deduplicated and then joined using a token-group matrix (``group_matrix``).
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from earlywarn.llm.components import connected_components
from earlywarn.llm.documents import filter_by_decisions, row_key_columns, text
from earlywarn.llm.group_matrix import (
    MAX_GROUP_MEMBERS,
    SKETCH_TOKENS,
    SetSimilarityJoin,
)
from earlywarn.llm.shingles import count_unique_shingles, compute_shingle_sets
from earlywarn.llm.workers import map_batches, to_list_array
from earlywarn.operators.skew import broadcast_or_salted_join, prepare_build_side
from earlywarn.sources.storage import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# The prefilter samples this multiple of the largest fraction of unique shingles that still allows a match.
PREFILTER_MARGIN = 1.6

_NULL_ID_SENTINEL = -(1 << 63)


class _ShingleSets(NamedTuple):
    """Documents ruled out by the prefilter, the remaining candidates, and the first candidate per distinct set."""

    alone: DataFrame
    candidates: DataFrame
    firsts: DataFrame

    def distinct(self) -> DataFrame:
        return self.candidates.join(
            prepare_build_side(self.firsts.select("first.node")), "node", "left_semi"
        )


def cluster_near_duplicates(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    ``component_id`` is null only if every id in the component is null. Empty input returns no rows, and other columns
    are ignored. A very long text is shingled by a single task, using about 30 times its size in memory.
    """
    sets = _build_shingle_sets(documents, words, threshold)
    clustered = _assign_representatives(
        sets, SetSimilarityJoin(_to_exact_fraction(threshold), False, group_members)
    )
    singletons = sets.alone.selectExpr("doc_id", "n_shingles", "doc_id AS component_id")
    return singletons.union(clustered.select("doc_id", "size", "keeper.doc_id"))


def drop_near_duplicates(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all input columns regardless of name."""
    clustered = _assign_representatives(
        _build_shingle_sets(documents, words, threshold),
        SetSimilarityJoin(_to_exact_fraction(threshold), False, group_members),
    )
    return filter_by_decisions(
        documents,
        clustered.selectExpr("doc_id", "text_hash", "node = keeper.node AS kept"),
    )


def find_similar_pairs(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Return every similar pair as ``doc_id``, a smaller ``other_id``, and their ``jaccard`` similarity.

    Documents with identical sets are paired only with the first of them, which represents them in all other pairs.
    Distinct near duplicates of one text still produce quadratically many pairs; ``cluster_near_duplicates`` avoids this.
    """
    sets = _build_shingle_sets(documents, words, threshold)
    edges = materialize(
        SetSimilarityJoin(_to_exact_fraction(threshold), True, group_members).links(
            sets.distinct()
        ),
        "pairs",
    )
    id_lookup = sets.firsts.select("first.node", "first.doc_id")
    edges_with_ids = broadcast_or_salted_join(
        broadcast_or_salted_join(edges, id_lookup, "node"),
        id_lookup.toDF("other", "other_id"),
        "other",
    )
    duplicates = broadcast_or_salted_join(
        sets.candidates, sets.firsts, "digest"
    ).filter("node <> first.node")
    pairs = edges_with_ids.select("doc_id", "other_id", "jaccard").union(
        duplicates.selectExpr("doc_id", "first.doc_id", "1D")
    )
    ordered = pairs.select(
        F.sort_array(F.array("doc_id", "other_id")).alias("ids"), "jaccard"
    )
    return ordered.selectExpr("ids[1] AS doc_id", "ids[0] AS other_id", "jaccard")


def _build_shingle_sets(
    documents: DataFrame, words: int, threshold: float
) -> _ShingleSets:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be at least 1, and threshold above 0 and at most 1"
        )
    keyed_df = documents.select(*row_key_columns(), text().alias("text")).withColumn(
        "key", F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL))
    )
    max_distance = 1 - _to_exact_fraction(threshold)
    is_singleton = f"rows = 1 AND key <> {_NULL_ID_SENTINEL}L AND unique * {max_distance.denominator} > n_shingles * {max_distance.numerator}"
    counts = count_unique_shingles(
        keyed_df.select("key", "text"), words, PREFILTER_MARGIN * max_distance
    )
    prefilter_flags = materialize(
        counts.selectExpr("key", "n_shingles", f"{is_singleton} AS alone"), "sieve"
    )

    candidate_docs = keyed_df.join(
        prepare_build_side(prefilter_flags.filter("NOT alone").select("key")),
        "key",
        "left_semi",
    ).drop("key")
    schema = "doc_id bigint, text_hash bigint, size bigint, digest string, tokens array<bigint>"
    shingled = map_batches(
        candidate_docs, partial(_add_shingle_sets, words), schema
    ).withColumns(
        {
            "node": F.monotonically_increasing_id(),
            "sketch": F.slice("tokens", 1, SKETCH_TOKENS),
        }
    )
    sort_key_expr = "struct(doc_id IS NULL AS anonymous, doc_id, node) AS claim"
    candidates = materialize(shingled, "sets").selectExpr("*", sort_key_expr)
    first_per_digest = materialize(
        candidates.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("claim").alias("first")),
        "firsts",
    )
    return _ShingleSets(
        prefilter_flags.filter("alone").selectExpr("key AS doc_id", "n_shingles"),
        candidates,
        first_per_digest,
    )


def _assign_representatives(
    sets: _ShingleSets, similarity_join: SetSimilarityJoin
) -> DataFrame:
    """Return the candidates, each with the representative of its connected component as ``keeper``."""
    roots = connected_components(similarity_join.links(sets.distinct()))
    with_roots = broadcast_or_salted_join(
        sets.firsts.selectExpr("*", "first.node"), roots, "node"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    representatives = materialize(
        with_roots.groupBy("root").agg(F.min("first").alias("keeper")), "keepers"
    )
    by_digest = materialize(
        broadcast_or_salted_join(with_roots, representatives, "root").select(
            "digest", "keeper"
        ),
        "classes",
    )
    return broadcast_or_salted_join(sets.candidates, by_digest, "digest").withColumn(
        "keeper", F.coalesce("keeper", "claim")
    )


def _add_shingle_sets(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, offsets = compute_shingle_sets(batch["text"], words)
        digests = pa.array(
            [xxh3_128_hexdigest(hashes[start:end]) for start, end in pairwise(offsets)],
            pa.string(),
        )
        columns = [
            batch["doc_id"],
            batch["text_hash"],
            np.diff(offsets),
            digests,
            to_list_array(hashes, offsets),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "text_hash", "size", "digest", "tokens"]
        )


def _to_exact_fraction(threshold: float) -> Fraction:
    """Convert the threshold to the fraction it denotes, so boundary cases are compared exactly in integers."""
    return Fraction(threshold).limit_denominator(1_000_000)
