"""Approximate nearest neighbour search by inner product, using multi-probe p-stable LSH.

Vectors are split into bands of similar norm (Yan et al., 2018), so that a few large norms do not force all other
vectors into the same buckets. Each band is scaled into the unit ball and augmented with one coordinate that gives every
vector unit norm, which reduces maximum inner product to minimum Euclidean distance. Every vector is indexed in its
band's hash tables, whose buckets are partitioned into cells, with nearby buckets co-located. A query is routed to each
cell that contains a bucket it probes; each such (query, cell) pair is a "visit". The vectors in the probed buckets are
scored exactly, and the top results are merged across visits. Cells with too many vectors or queries are split into
tiles, so a skewed bucket is searched in full across many tasks.

A visit only emits scores that reach a tuned threshold (``floor``), so the candidates per query do not grow with the
number of cells, and bands whose norms are too small to reach it are skipped. Queries left with too few results are
retried without the threshold, so it does not affect the output.

Inputs have ``vec_id`` and ``embedding`` columns. Rows are dropped if the id is null, or if the vector is null,
zero, or has a null or non-finite component. Shorter vectors are zero-padded. A query never matches its own id, and
duplicate ids are deduplicated to the vector that sorts first. Ties are broken by the smaller id. Other columns are
ignored, and the result is empty if either input is empty.
"""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from earlywarn.llm.stable_hashing import (
    HashFamily,
    get_bucket_regions,
    tune_hash_family,
)
from earlywarn.llm.workers import (
    from_list_array,
    map_batches,
    concat_ranges,
    to_list_array,
)
from earlywarn.operators.reshape import union_all
from earlywarn.operators.sampling import DEFAULT_SEED, uniform_sample
from earlywarn.operators.skew import broadcast_or_salted_join, prepare_build_side
from earlywarn.sources.storage import materialize

NUM_HASH_TABLES = 4
TARGET_RECALL = 0.96

# Maximum sample sizes for index tuning: queries (with their exact neighbours) and background vectors.
TUNING_QUERIES = 200
TUNING_VECTORS = 4_000

# Maximum rows per task, applied separately to vectors and queries.
TILE_ROWS = 20_000

# Number of bands per doubling of the norm. Small bands use a single bucket, as brute force is cheaper than probing.
BANDS_PER_DOUBLING = 2
BRUTE_FORCE_THRESHOLD = 32

# Fallback (hash functions, slot width, probes), used when all tuning neighbours are in brute-force bands.
DEFAULT_LSH_PARAMS = 8, 2.0, 16

_QUERIES_PER_BATCH = 256
_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    tables: int = NUM_HASH_TABLES,
    tile_rows: int = TILE_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are exact, in double precision. The hash functions and the number of probes are the cheapest that
    reach ``recall`` on the tuning queries. Queries whose probes find fewer than ``k`` vectors fall back to
    brute-force search, and their count is logged as a warning.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    search, pending_df = _Search.over(vectors, queries, k, tile_rows)
    if search.population <= k or pending_df.isEmpty():
        return search.run(pending_df)

    tuned_search = search.tuned(pending_df, tables, recall, seed)
    results = []
    for attempt in (tuned_search, replace(tuned_search, floor=-np.inf)):
        neighbours_df = materialize(attempt.run(pending_df), "neighbours")
        completed_df = neighbours_df.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id"
        )
        pending_df = materialize(
            pending_df.join(prepare_build_side(completed_df), "vec_id", "left_anti"),
            "short",
        )
        if pending_df.isEmpty():
            return union_all([*results, neighbours_df])
        results.append(
            neighbours_df.join(
                prepare_build_side(pending_df.selectExpr("vec_id AS query_id")),
                "query_id",
                "left_anti",
            )
        )
    logging.getLogger(__name__).warning(
        "%d queries found too few neighbours and are answered exactly",
        pending_df.count(),
    )
    return union_all([*results, search.run(pending_df)])


def compute_scan_fraction(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    tables: int = NUM_HASH_TABLES,
) -> float:
    """Return the mean fraction of vectors that ``find_nearest_neighbours`` scores per query, counting repeats."""
    search, queries_df = _Search.over(vectors, queries, k, TILE_ROWS)
    if search.population <= k or queries_df.isEmpty():
        return 1.0
    members, visits = search.tuned(queries_df, tables, recall, DEFAULT_SEED).meetings(
        queries_df
    )
    probes_df = visits.selectExpr("cell", "explode(buckets) AS bucket")
    bucket_sizes, probe_counts = (
        df.groupBy("cell", "bucket").count() for df in (members, probes_df)
    )
    (num_scored,) = (
        bucket_sizes.join(probe_counts.hint("merge"), ["cell", "bucket"])
        .agg(F.sum(bucket_sizes["count"] * probe_counts["count"]))
        .first()
    )
    return (num_scored or 0) / queries_df.count() / search.population


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the ground truth for ``find_nearest_neighbours``, using a tiled brute-force search."""
    search, queries_df = _Search.over(vectors, queries, k, tile_rows)
    return search.run(queries_df)


def measure_recall(approx_df: DataFrame, exact_df: DataFrame) -> float | None:
    """Return the fraction of exact neighbours present in ``approx_df``, or None if ``exact_df`` is empty."""
    hits_df = approx_df.selectExpr("query_id", "vec_id", "1 AS hit")
    joined_df = exact_df.join(hits_df.hint("merge"), ["query_id", "vec_id"], "left")
    return joined_df.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]


@dataclass(frozen=True)
class _NormBand:
    """Hash tables for vectors of similar norm. ``radius`` is the maximum norm in the band."""

    family: HashFamily
    radius: float
    cells_per_table: int = 1

    def cells(self, band_id: int, buckets: np.ndarray) -> np.ndarray:
        """Map ``buckets``, indexed by (point, table, probe), to cell ids in band ``band_id``."""
        table_ids = np.arange(buckets.shape[1])[:, None]
        return (
            (band_id << 40)
            + table_ids * self.cells_per_table
            + get_bucket_regions(buckets) % self.cells_per_table
        )


@dataclass(frozen=True)
class _LshIndex:
    """Assigns vectors and query probes to cells and buckets."""

    bands: Mapping[int, _NormBand]
    dimensions: int

    def stored_points(self, vectors: pa.ListArray, radius: float) -> np.ndarray:
        points = _to_matrix(vectors, self.dimensions) / radius
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))]
        )

    def query_points(self, vectors: pa.ListArray) -> np.ndarray:
        points = _to_matrix(vectors, self.dimensions + 1)
        return points / np.linalg.norm(points, axis=1, keepdims=True)

    def store(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append each vector's cell and bucket for every hash table in its band."""
        for batch in batches:
            for band_id in batch["band"].unique().to_pylist():
                band = self.bands[band_id]
                band_rows = batch.filter(batch["band"].to_numpy() == band_id)
                buckets = band.family.buckets(
                    self.stored_points(band_rows["vector"], band.radius)
                )[..., None]
                offsets = np.arange(len(band_rows) + 1) * buckets.shape[1]
                band_rows = band_rows.append_column(
                    "cell", to_list_array(band.cells(band_id, buckets).ravel(), offsets)
                )
                yield band_rows.append_column(
                    "bucket", to_list_array(buckets.ravel(), offsets)
                )

    def visit(
        self, floor: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per (query, cell) pair, listing the buckets to probe in that cell."""
        chunks = (
            b.slice(start, _QUERIES_PER_BATCH)
            for b in batches
            for start in range(0, len(b), _QUERIES_PER_BATCH)
        )
        eligible_bands = {
            band_id: band
            for band_id, band in self.bands.items()
            if band.radius >= floor
        }
        for batch in chunks:
            for band_id, band in eligible_bands.items():
                buckets = band.family.probe_sequences(
                    self.query_points(batch["vector"])
                )
                cells = band.cells(band_id, buckets).reshape(len(batch), -1)
                order = np.argsort(cells, axis=1, kind="stable")
                cells, buckets = (
                    np.take_along_axis(a.reshape(order.shape), order, axis=1)
                    for a in (cells, buckets)
                )
                starts = np.flatnonzero(np.diff(cells, axis=1, prepend=-1))
                visits = batch.take(starts // cells.shape[1]).append_column(
                    "cell", pa.array(cells.ravel()[starts])
                )
                yield visits.append_column(
                    "buckets",
                    to_list_array(buckets.ravel(), np.append(starts, buckets.size)),
                )


@dataclass(frozen=True)
class _Search:
    """A top-k search over indexed vectors. ``floor`` is the minimum score emitted for a unit-norm query."""

    stored: DataFrame
    population: int
    hashing: _LshIndex
    k: int
    tile_rows: int
    floor: float = -np.inf

    @staticmethod
    def over(
        vectors: DataFrame, queries: DataFrame, k: int, tile_rows: int
    ) -> tuple["_Search", DataFrame]:
        """Return a brute-force search and the valid queries.

        Identical vectors are limited to the first ``k + 1`` ids, since no others can rank in the top ``k``.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        vectors_df = materialize(
            _limit_per_key(_filter_valid_vectors(vectors), "vector", "vec_id", k + 1),
            "vectors",
        )
        queries_df = materialize(_filter_valid_vectors(queries), "queries")
        num_vectors, radius, max_dimensions = vectors_df.selectExpr(
            "count(*)", "max(norm)", "max(size(vector))"
        ).first()
        dimensions = max(
            max_dimensions or 1, queries_df.agg(F.max(F.size("vector"))).first()[0] or 1
        )
        lsh_index = _LshIndex(
            {0: _NormBand(_single_bucket_family(dimensions), radius or 1.0)}, dimensions
        )
        return _Search(
            vectors_df.withColumn("band", F.lit(0)),
            num_vectors,
            lsh_index,
            k,
            tile_rows,
        ), queries_df.drop("norm")

    def tuned(
        self, queries_df: DataFrame, tables: int, recall: float, seed: int
    ) -> "_Search":
        lsh_index = self.hashing
        vectors_df = self.stored.withColumn(
            "band", F.expr(f"int(round({BANDS_PER_DOUBLING} * log2(norm)))")
        )
        query_sample = (
            uniform_sample(
                queries_df, ["vec_id"], TUNING_QUERIES, queries_df.count(), seed
            )
            .toArrow()
            .sort_by("vec_id")
        )
        vector_sample = uniform_sample(
            vectors_df, ["vec_id"], TUNING_VECTORS, self.population, seed
        ).toArrow()
        query_ids = query_sample["vec_id"].to_numpy()
        query_points = lsh_index.query_points(query_sample["vector"].combine_chunks())

        # Set the score threshold so that every tuning query retains twice the neighbours it needs.
        num_candidates = min(2 * self.k, self.population - 1)
        local_top_k = partial(_partition_top_k, query_ids, query_points, num_candidates)
        candidates_df = map_batches(
            vectors_df,
            local_top_k,
            f"{vectors_df.schema.toDDL()}, query_id bigint, score double",
        )
        nearest = _rank_top_k(candidates_df, num_candidates).toArrow()
        ground_truth = nearest.filter(nearest["rank"].to_numpy() <= self.k)
        floor = np.nextafter(
            nearest["score"].to_numpy().astype(np.float32).min(), -np.inf
        )

        band_stats = (
            vectors_df.groupBy("band").agg(F.count("*"), F.max("norm")).collect()
        )
        brute_force_families = {
            band_id: _single_bucket_family(lsh_index.dimensions)
            for band_id, size, _ in band_stats
            if size <= BRUTE_FORCE_THRESHOLD
        }
        tuned_families = {}
        for band_id, size, radius in (
            row for row in band_stats if row[0] not in brute_force_families
        ):
            band_neighbours, band_sample = (
                rows.filter(rows["band"].to_numpy() == band_id)
                for rows in (ground_truth, vector_sample)
            )
            if len(band_neighbours):
                vector_arrays = (
                    rows["vector"].combine_chunks()
                    for rows in (band_neighbours, band_sample or band_neighbours)
                )
                augmented_points = [
                    lsh_index.stored_points(vectors, radius)
                    for vectors in vector_arrays
                ]
                query_indices = np.searchsorted(
                    query_ids, band_neighbours["query_id"].to_numpy()
                )
                tuned_families[band_id] = tune_hash_family(
                    query_points,
                    query_indices,
                    *augmented_points,
                    size,
                    tables,
                    recall,
                    seed,
                )

        bands = {}
        available_families = tuned_families or {
            0: HashFamily.draw(
                lsh_index.dimensions + 1, tables, *DEFAULT_LSH_PARAMS, seed
            )
        }
        for band_id, size, radius in band_stats:
            # A band with no ground-truth neighbours reuses the hash family of the closest tuned band.
            family = (
                brute_force_families.get(band_id)
                or available_families[
                    min(
                        sorted(available_families),
                        key=lambda other_id: abs(other_id - band_id),
                    )
                ]
            )
            num_cells = 2 * size // self.tile_rows + 1
            bands[band_id] = _NormBand(
                family.in_regions(num_cells.bit_length() + 1), radius, num_cells
            )
        return replace(
            self,
            stored=vectors_df,
            hashing=replace(lsh_index, bands=bands),
            floor=float(floor),
        )

    def meetings(self, queries_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the indexed vectors and the query visits, both keyed by ``cell``."""
        vectors_df = self.stored.drop("norm")
        index_schema = (
            f"{vectors_df.schema.toDDL()}, cell array<bigint>, bucket array<bigint>"
        )
        index_df = materialize(
            map_batches(vectors_df, self.hashing.store, index_schema), "index"
        )
        visits_schema = (
            f"{queries_df.schema.toDDL()}, cell bigint, buckets array<bigint>"
        )
        visits = materialize(
            map_batches(
                queries_df, partial(self.hashing.visit, self.floor), visits_schema
            ),
            "visits",
        )
        return (
            index_df.selectExpr("vec_id", "vector", "inline(arrays_zip(cell, bucket))"),
            visits,
        )

    def run(self, queries_df: DataFrame) -> DataFrame:
        members, visits = self.meetings(queries_df)

        def count_splits(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                F.ceil(F.count("*") / self.tile_rows).alias(output_col)
            )

        def group_by_tile(
            df: DataFrame, split_col: str, replicate_col: str
        ) -> GroupedData:
            tile_cols = {
                split_col: F.pmod(F.xxhash64("vec_id"), split_col),
                replicate_col: F.expr(f"explode(sequence(0L, {replicate_col} - 1))"),
            }
            return (
                broadcast_or_salted_join(df, split_counts_df, "cell")
                .withColumns(tile_cols)
                .groupBy("cell", "part", "block")
            )

        split_counts_df = materialize(
            count_splits(members, "part").join(
                count_splits(visits, "block").hint("merge"), "cell"
            ),
            "tiles",
        )
        tiles = group_by_tile(members, "part", "block").cogroup(
            group_by_tile(visits, "block", "part")
        )
        rerank = partial(_rerank, self.hashing.dimensions, self.k, self.floor)
        candidates_df = tiles.applyInArrow(
            lambda tile_members, tile_visits: rerank(tile_members, tile_visits),
            _CANDIDATE_SCHEMA,
        )
        return (
            _rank_top_k(candidates_df, self.k)
            .distinct()
            .select("query_id", "rank", "vec_id", "score")
        )


def _single_bucket_family(dimensions: int) -> HashFamily:
    return HashFamily.draw(
        dimensions + 1, tables=1, functions=0, width=1.0, probes=1, seed=0
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector_type = (
        "array<float>"
        if dict(df.select("embedding").dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    vectors_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(embedding AS {vector_type}) AS vector"
    )
    with_norm_df = vectors_df.withColumn(
        "norm",
        F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"),
    )
    valid_df = with_norm_df.filter(
        "vec_id IS NOT NULL AND norm > 0 AND norm < double('inf')"
    )
    return _limit_per_key(valid_df, "vec_id", "vector", 1)


def _limit_per_key(
    df: DataFrame, key_col: str, order_col: str, limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows per key.

    Spark also applies the limit before the shuffle, so a hot key does not overload one task.
    """
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(order_col))
    return (
        df.withColumn("place", row_number).filter(F.col("place") <= limit).drop("place")
    )


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` candidates per query. Uses dense rank, as several hash tables may return the same vector."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _rerank(
    dimensions: int, k: int, floor: float, members: pa.Table, visits: pa.Table
) -> pa.Table:
    """For each visit, return the top ``k`` vectors in its probed buckets that reach the score threshold."""
    members = members.sort_by("bucket")
    buckets = members["bucket"].to_numpy()
    vec_ids = members["vec_id"].to_numpy()
    vectors = _to_matrix(members["vector"].combine_chunks(), dimensions)
    max_norm = np.linalg.norm(vectors, axis=1).max(initial=0)
    queries = _to_matrix(visits["vector"].combine_chunks(), dimensions)

    results = [(vec_ids[:0], vec_ids[:0], np.zeros(0))]
    for query_id, query, probed_buckets in zip(
        visits["vec_id"].to_numpy(), queries, visits["buckets"]
    ):
        starts, ends = (
            np.searchsorted(buckets, probed_buckets.values.to_numpy(), side)
            for side in ("left", "right")
        )
        candidates = concat_ranges(starts, ends - starts)
        candidates = candidates[vec_ids[candidates] != query_id]
        # Rounding in a matrix product depends on row position, so use it only to prefilter candidates.
        approx_scores = vectors[candidates] @ query
        query_norm = np.linalg.norm(query)
        if len(candidates) > k:
            candidates = candidates[
                approx_scores
                >= max(np.partition(approx_scores, -k)[-k], floor * query_norm)
                - 1e-12 * max_norm * query_norm
            ]
        scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
        top_indices = np.lexsort((vec_ids[candidates], -scores))[
            : min(k, np.count_nonzero(scores >= floor * query_norm))
        ]
        results.append(
            (
                np.full(len(top_indices), query_id),
                vec_ids[candidates[top_indices]],
                scores[top_indices],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _partition_top_k(
    names: np.ndarray, queries: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top ``k`` rows for each of a small set of queries, whose ids are given in ``names``."""
    top_rows, result = [], []
    for batch in batches:
        rows = pa.concat_batches([*top_rows, batch]).sort_by("vec_id")
        scores = queries @ _to_matrix(rows["vector"], queries.shape[1]).T
        scores[names[:, None] == rows["vec_id"].to_numpy()] = -np.inf
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        top_rows = [rows.take(np.unique(top_indices))]
        matches = rows.take(top_indices.ravel()).append_column(
            "query_id", pa.array(np.repeat(names, top_indices.shape[1]))
        )
        result = [
            matches.append_column(
                "score",
                pa.array(np.take_along_axis(scores, top_indices, axis=1).ravel()),
            )
        ]
    yield from result


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    values, offsets = from_list_array(vectors)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix
