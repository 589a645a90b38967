"""Tests for templated pages, skewed join keys and large bucket counts. All texts are synthetic."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from earlywarn.llm import group_matrix
from earlywarn.llm.jaccard_join import find_similar_pairs
from earlywarn.llm.parcels import BucketShuffler
from earlywarn.llm.shingles import count_unique_shingles
from earlywarn.llm.tiles import TILE_COLUMNS, JoinSide, add_tile_columns
from earlywarn.llm.token_groups import TokenGroup
from earlywarn.operators import skew
from earlywarn.operators.reshape import create_local_table
from tests.llm.corpus import collect_multiset, documents, generate_text


def make_templated_pages(count: int) -> list[list[str]]:
    """Generate lightly edited copies of a 200-word template, with similarities above and below the threshold."""
    rng = random.Random(1)
    template = generate_text(1, 200).split()
    edits = [
        {rng.randrange(200): f"own{rng.randrange(2)}" for _ in range(2 + page % 6)}
        for page in range(count)
    ]
    return [
        [page_edits.get(index, word) for index, word in enumerate(template)]
        for page_edits in edits
    ]


def test_finds_all_similar_templated_pages_when_tokens_and_targets_are_tiled(
    spark, monkeypatch
):
    for name, size in {"TARGET_GROUPS": 3, "QUERY_GROUPS": 4, "TOKEN_TILE": 5}.items():
        monkeypatch.setattr(group_matrix, name, size)
    pages = make_templated_pages(150)
    shingle_sets = [set(zip(*(page[offset:] for offset in range(5)))) for page in pages]
    similarity = {
        (j, i): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
    }
    expected = Counter(
        (*pair, jaccard) for pair, jaccard in similarity.items() if jaccard >= 0.75
    )
    pairs_df = find_similar_pairs(
        documents(spark, list(enumerate(map(" ".join, pages)))), group_members=8
    )
    assert 100 < len(expected) < len(similarity) / 4
    assert collect_multiset(pairs_df, "doc_id", "other_id", "jaccard") == expected


def test_qualifying_filters_members_by_similarity_bound():
    group = TokenGroup.of(
        [1, 2, 3], [np.arange(0, 14), np.arange(1, 15), np.arange(3, 17)]
    )
    queries = group.qualifying(np.array([0, 1, 2]), Fraction(3, 4))
    assert queries.nodes.tolist() == [2, 3] and queries.sizes.tolist() == [14, 14]
    assert queries.tokens.tolist() == list(range(3, 17))


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, -1])
def test_tiled_join_emits_each_pair_once_and_bounds_tile_size(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    sizes = {
        "crowded": (200, 100),
        "plain": (2, 3),
        "left only": (50, 0),
        "right only": (0, 50),
    }
    sides = [
        [(key, n) for key, row_counts in sizes.items() for n in range(row_counts[side])]
        for side in (0, 1)
    ]
    left, right = (
        JoinSide(create_local_table(spark, rows, f"key string, {name} int"), name, 20)
        for rows, name in zip(sides, "ab")
    )
    left, right = add_tile_columns("key", left, right)
    joined_df = left.join(right, ["key", *TILE_COLUMNS])
    assert collect_multiset(joined_df, "key", "a", "b") == Counter(
        (key, a, b)
        for key, a in sides[0]
        for right_key, b in sides[1]
        if right_key == key
    )
    assert max(collect_multiset(joined_df, "key", *TILE_COLUMNS).values()) < 3 * 20 * 20


def test_bucket_shuffler_bounds_row_count_with_two_million_buckets():
    shuffler = BucketShuffler(2_000_000)
    values = np.random.default_rng(1).integers(1 << 62, size=1_000_000)
    bucketed = shuffler.deal(values, {"values": values})
    packed_batch = shuffler.send(bucketed)
    assert len(packed_batch) < 1_500

    (relayed_batch,) = shuffler.relay(
        ["values"], iter([packed_batch.slice(7, 1)] * 1_000)
    )
    assert len(relayed_batch) <= shuffler.span
    for row in relayed_batch.slice(0, 50).to_pylist():
        assert row["values"] == bucketed["values"][row["bucket"]].as_py() * 1_000


@pytest.mark.parametrize("count", [40, 0])
def test_unique_shingle_counts_match_for_direct_and_relayed_shuffles(spark, count):
    rows = [
        (n, f"{generate_text(n % 7, 40)} {generate_text(100 + n, n)}" if n else "")
        for n in range(count)
    ]
    texts_df = create_local_table(
        spark, rows + rows[:2], "key bigint, text string"
    ).repartition(3)
    direct_df = count_unique_shingles(texts_df, 5, 1.0)
    relayed_df = count_unique_shingles(texts_df, 5, 1.0, direct_buckets=1)
    assert (
        sorted(relayed_df.collect()) == sorted(direct_df.collect())
        and direct_df.count() == count
    )
