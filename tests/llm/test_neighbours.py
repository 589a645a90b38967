import math
from itertools import product

import numpy as np
import pytest

from earlywarn.llm import jobs
from earlywarn.llm.neighbours import (
    find_exact_neighbours,
    measure_recall,
    find_nearest_neighbours,
    compute_scan_fraction,
)
from earlywarn.llm.stable_hashing import (
    HashFamily,
    get_bucket_regions,
    tune_hash_family,
)
from earlywarn.operators.reshape import create_local_table
from tests.llm.corpus import stored


def make_vectors_df(spark, rows):
    df = create_local_table(spark, rows, "vec_id bigint, embedding array<float>")
    return df.selectExpr(
        "*", "'x' AS vector", "'x' AS norm", "'x' AS score", "'x' AS cell"
    )


def brute_force_knn(rows, query_ids, k):
    """Return each query's exact top k by inner product, as (query id, rank, neighbour id, score) tuples."""
    vec_ids = [vec_id for vec_id, _ in rows]
    matrix = np.array([vector for _, vector in rows], np.float32).astype(float)
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * matrix[vec_ids.index(query_id)], axis=1)[:, -1]
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in zip(vec_ids, scores)
            if vec_id != query_id
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return neighbours


def assert_neighbour_quality(actual, rows, query_ids, k):
    ground_truth = {
        (query_id, vec_id): (rank, score)
        for query_id, rank, vec_id, score in brute_force_knn(rows, query_ids, len(rows))
    }
    actual = sorted(actual)
    assert [row[:2] for row in actual] == list(
        product(sorted(query_ids), range(1, k + 1))
    )
    assert all(
        ground_truth[query_id, vec_id][1] == score
        for query_id, _, vec_id, score in actual
    )
    true_ranks = [
        (query_id, ground_truth[query_id, vec_id][0])
        for query_id, _, vec_id, _ in actual
    ]
    assert true_ranks == sorted(set(true_ranks))
    assert np.mean([rank <= k for _, rank in true_ranks]) >= 0.9


def test_probes_start_at_query_bucket_and_are_ordered_by_boundary_distance():
    family = HashFamily(
        np.eye(2)[None], np.zeros((1, 2)), np.array([[100, 1]]), probes=20
    )
    (sequence,) = family.probe_sequences(np.array([[5.1, 7.7]]))[0].tolist()
    assert sequence[:4] == [507, 407, 508, 408]
    assert sorted(sequence) == [100 * x + y for x in (4, 5, 6) for y in (6, 7, 8)]


def test_job_meets_recall_target_with_exact_scores(spark, data_folder):
    rows = stored(data_folder, "embeddings", "vec_id", "embedding")
    neighbours_df = jobs.embedding_neighbours(spark, data_folder)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_neighbour_quality(
        neighbours_df.collect(),
        rows,
        [vec_id for vec_id, _ in rows if vec_id % 20 == 0],
        20,
    )


def test_search_handles_varying_norms_and_duplicate_vectors_across_tiles(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(30, 12))[rng.integers(30, size=1_500)] + 0.3 * rng.normal(
        size=(1_500, 12)
    )
    points *= rng.uniform(0.5, 2, (1_500, 1))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    queries_df = vectors_df.filter("vec_id < 400")
    approx_df = find_nearest_neighbours(vectors_df, queries_df, 5, tile_rows=150)
    assert_neighbour_quality(approx_df.collect(), rows, range(400), 5)

    exact_df = find_exact_neighbours(vectors_df, queries_df, 5, tile_rows=150)
    assert sorted(exact_df.collect()) == brute_force_knn(rows, range(400), 5)
    assert 0.9 <= measure_recall(approx_df, exact_df) <= 1


@pytest.mark.parametrize("stretch", [10, 100])
def test_large_norm_outlier_does_not_force_full_scan(spark, stretch, caplog):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(200, 32))[
        rng.integers(200, size=8_000)
    ] + 0.2 * rng.normal(size=(8_000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[77] *= stretch
    rows = list(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    queries_df = vectors_df.filter("vec_id < 40")
    assert compute_scan_fraction(vectors_df, queries_df, 10) < 0.1
    assert_neighbour_quality(
        find_nearest_neighbours(vectors_df, queries_df, 10).collect(),
        rows,
        range(40),
        10,
    )
    assert "answered exactly" not in caplog.text


def test_tuning_increases_bucket_width_to_recall_distant_neighbour():
    queries = np.eye(20)
    neighbours = np.vstack([queries[:-1], -queries[-1]])
    family = tune_hash_family(
        queries,
        np.arange(20),
        neighbours,
        queries,
        population=20,
        tables=1,
        recall=1,
        seed=1,
    )
    assert family.shifts.size > 0
    assert (
        (family.buckets(neighbours)[..., None] == family.probe_sequences(queries))
        .any(axis=(1, 2))
        .all()
    )


def test_buckets_with_same_hash_prefix_share_a_region():
    family = HashFamily.draw(
        6, tables=1, functions=5, width=1.0, probes=200, seed=1
    ).in_regions(1)
    (sequence,) = family.probe_sequences(np.ones((1, 6)))[0]
    assert len(set(sequence)) == 200 and len(set(get_bucket_regions(sequence))) == 3


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.5, 9.0]), (4, [0.5, -9.0])]
    invalid_rows = [
        (10, None),
        (11, [0.0, 0.0]),
        (12, [1.0, None]),
        (13, [math.nan, 1]),
        (14, [math.inf, 1]),
        (15, []),
    ]
    vectors_df = make_vectors_df(
        spark,
        [
            *valid_rows,
            *invalid_rows,
            (None, [1.0, 1.0]),
            valid_rows[0],
            (1, [2.0, 0.0]),
            (5, [3.0]),
        ],
    )
    expected = brute_force_knn([*valid_rows, (5, [3, 0])], range(1, 6), 20)
    assert (
        sorted(find_nearest_neighbours(vectors_df, vectors_df, 20).collect())
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert (
        find_nearest_neighbours(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows), 3
        ).collect()
        == []
    )
