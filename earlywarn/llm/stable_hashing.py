"""Multi-probe p-stable LSH for Euclidean distance (Datar et al., 2004; Lv et al., 2007).

Each hash function projects a point onto a Gaussian direction and quantizes the result into equal-width slots; a
table's bucket combines the slots of several functions. A neighbour outside the query's bucket has most likely
crossed the slot boundaries closest to the query, so buckets are probed in ascending order of the sum of squared
distances to the crossed boundaries.
"""

import heapq
from dataclasses import dataclass, replace
from functools import cache
from operator import itemgetter
from typing import Self

import numpy as np

# Tuning search space: probes and hash functions per table, and slot widths as multiples of a typical neighbour
# distance. If no combination reaches the target recall, the widths are doubled until one does.
MAX_TUNING_PROBES = 1024
HASH_FUNCTION_COUNTS = (1, 2, 4, 6, 8, 10, 12, 16, 20, 24, 32)
SLOT_WIDTHS = (2.0, 3.0, 5.0)

# Approximate cost of probing one bucket, relative to scoring one candidate.
PROBE_COST = 2

# Number of low bits of a bucket ID that identify its region.
_REGION_BITS = 24


@dataclass(frozen=True)
class HashFamily:
    """LSH parameters, indexed by table and hash function. ``directions`` are already divided by the slot width."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    probes: int

    @classmethod
    def draw(
        cls,
        dimensions: int,
        tables: int,
        functions: int,
        width: float,
        probes: int,
        seed: int,
    ) -> Self:
        rng = np.random.default_rng(seed)
        shape = (tables, functions)
        directions = rng.standard_normal((*shape, dimensions)) / width
        return cls(
            directions, rng.random(shape), rng.integers(1 << 63, size=shape) | 1, probes
        )

    def in_regions(self, functions: int) -> Self:
        """Return a copy with bucket IDs remapped so that buckets matching on the first ``functions`` hashes share a region."""
        multipliers = self.multipliers.copy()
        multipliers[:, functions:] <<= _REGION_BITS
        return replace(self, multipliers=multipliers)

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the 64-bit bucket ID of each point in each table."""
        return self._name(np.floor(self._project(points)))

    def probe_sequences(self, points: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per point and table: the point's own, then the perturbed ones, best first."""
        slots, slot_offsets = np.divmod(self._project(points), 1)
        boundary_order = np.argsort(
            np.concatenate([slot_offsets, 1 - slot_offsets], axis=-1), axis=-1
        )
        id_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=-1)[None]
        sorted_deltas = np.pad(
            np.take_along_axis(id_deltas, boundary_order, axis=-1),
            ((0, 0), (0, 0), (0, 1)),
        )
        perturbation_sets = perturbations(self.shifts.shape[1], self.probes)
        return sum(
            (sorted_deltas[..., column] for column in perturbation_sets.T),
            self._name(slots)[..., None],
        )

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, (1, 2)) + self.shifts

    def _name(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) * self.multipliers).sum(axis=-1)


def get_bucket_regions(bucket_ids: np.ndarray) -> np.ndarray:
    return bucket_ids & (1 << _REGION_BITS) - 1


@cache
def perturbations(functions: int, count: int) -> np.ndarray:
    """Return up to ``count`` perturbation sets (boundaries to cross) by ascending expected cost, padded with -1.

    Boundaries are indexed by distance from the query, so ``j`` and ``2 * functions - 1 - j`` are the two sides
    of one slot and are mutually exclusive. Costs are the second moments of uniform order statistics.
    """
    rank = np.arange(1, functions + 1)
    near_costs = rank * (rank + 1) / (4 * (functions + 1) * (functions + 2))
    costs = [*near_costs, *(1 - rank / (functions + 1) + near_costs)[::-1]]

    perturbation_sets = [()]
    heap = [(costs[0], (0,))] if functions else []
    while heap and len(perturbation_sets) < count:
        cost, boundaries = heapq.heappop(heap)
        *prefix, last = boundaries
        is_valid = len(costs) - 1 - last not in prefix
        if is_valid:
            perturbation_sets.append(boundaries)
        if last + 1 < len(costs):
            heapq.heappush(
                heap, (cost - costs[last] + costs[last + 1], (*prefix, last + 1))
            )
            if is_valid:
                heapq.heappush(heap, (cost + costs[last + 1], (*boundaries, last + 1)))
    max_length = max(1, *map(len, perturbation_sets))
    return np.array(
        [
            boundaries + (-1,) * (max_length - len(boundaries))
            for boundaries in perturbation_sets
        ]
    )


def tune_hash_family(
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
    population: int,
    tables: int,
    recall: float,
    seed: int,
) -> HashFamily:
    """Return the lowest-cost hash family that reaches the target ``recall`` on the queries' true ``neighbours``.

    Neighbour ``i`` belongs to query ``query_indices[i]``. Cost is estimated on ``sample``, drawn from ``population``
    points. Any recall is reachable with wide enough slots.
    """
    base_width = max(
        float(
            np.quantile(
                np.linalg.norm(neighbours - queries[query_indices], axis=-1), 0.9
            )
        ),
        1e-3,
    )
    feasible_families = []
    while not feasible_families:
        for width in SLOT_WIDTHS:
            for functions in HASH_FUNCTION_COUNTS:
                family = HashFamily.draw(
                    queries.shape[1],
                    tables,
                    functions,
                    width * base_width,
                    MAX_TUNING_PROBES,
                    seed,
                )
                sequences = family.probe_sequences(queries)
                neighbour_buckets = family.buckets(neighbours)[..., None]
                hits = np.vstack(
                    [
                        (neighbour_buckets[query_indices == i] == sequence).any(axis=1)
                        for i, sequence in enumerate(sequences)
                    ]
                )
                recalls = np.logical_or.accumulate(hits, axis=-1).mean(axis=0)
                if recalls[-1] < recall:
                    break
                probes = int(np.argmax(recalls >= recall)) + 1
                num_candidates = 0
                for sample_buckets, probed_buckets in zip(
                    np.sort(family.buckets(sample).T),
                    sequences[..., :probes].swapaxes(0, 1),
                ):
                    num_candidates += np.sum(
                        np.searchsorted(sample_buckets, probed_buckets, "right")
                        - np.searchsorted(sample_buckets, probed_buckets)
                    )
                cost = PROBE_COST * tables * probes + num_candidates / len(
                    queries
                ) * population / len(sample)
                feasible_families.append((cost, replace(family, probes=probes)))
        base_width *= 2
    return min(feasible_families, key=itemgetter(0))[1]
