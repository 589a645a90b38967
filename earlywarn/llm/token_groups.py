"""One group of a token-group matrix: a few hundred token sets, dictionary-encoded against their union."""

from dataclasses import dataclass, fields
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np

from earlywarn.llm.workers import lengths_to_offsets, segment_sums

GROUP_COLUMNS = "nodes array<bigint>, sizes array<bigint>, tokens array<bigint>, offsets array<bigint>, cells array<int>"

_MAX_CELLS_PER_MATMUL = 1 << 21


class SimilarityEdges(NamedTuple):
    node: np.ndarray
    other: np.ndarray
    jaccard: np.ndarray


EMPTY_EDGES = SimilarityEdges(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


@dataclass(frozen=True)
class TokenGroup:
    """Token sets in CSR layout: member ``i`` has ID ``nodes[i]`` and tokens ``tokens[cells[offsets[i]:offsets[i + 1]]]``.

    ``tokens`` is the sorted union. Tokens that cannot affect the result may be pruned; ``sizes`` still counts them.
    """

    nodes: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, nodes: list[int], token_sets: list[np.ndarray]) -> Self:
        sizes = np.array([len(token_set) for token_set in token_sets])
        tokens, cells = np.unique(np.concatenate(token_sets), return_inverse=True)
        return cls(
            np.array(nodes),
            sizes,
            tokens,
            lengths_to_offsets(sizes),
            cells.astype(np.int32),
        )

    @classmethod
    def from_record(cls, record) -> Self:
        return cls(*(record[field.name].values.to_numpy() for field in fields(cls)))

    def inner_links(self, threshold: Fraction) -> SimilarityEdges:
        """Return the similarity edges between members of this group."""
        if len(self.nodes) < 2:
            return EMPTY_EDGES
        edges = self._links(self, self.tokens[np.bincount(self.cells) > 1], threshold)
        return SimilarityEdges(*(column[edges.node > edges.other] for column in edges))

    def outward(self, shared_tokens: np.ndarray, threshold: Fraction) -> Self:
        """Prune to ``shared_tokens``, the only ones found in other groups, and to members with enough of them to match."""
        is_shared = np.isin(self.tokens, shared_tokens, assume_unique=True)
        return self._part(
            self._holdings(is_shared) >= _ceil_fraction(threshold, self.sizes),
            is_shared,
        )

    def probes(self, group_counts: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return each member's rarest tokens as a prefix filter: a candidate group's union must contain at least one.

        ``group_counts`` gives the number of groups that contain each token.
        """
        lengths = np.diff(self.offsets)
        max_misses = lengths - self._needs(threshold)
        member_indices = np.repeat(np.arange(len(lengths)), lengths)
        rarest_first = self.cells[
            np.lexsort((self.cells, group_counts[self.cells], member_indices))
        ]
        rank = np.arange(len(member_indices)) - self.offsets[member_indices]
        return self.tokens[np.unique(rarest_first[rank <= max_misses[member_indices]])]

    def qualifying(self, absent_tokens: np.ndarray, threshold: Fraction) -> Self:
        """Drop ``absent_tokens`` and keep the members that can still reach the threshold against a union without them."""
        may_overlap = ~np.isin(self.tokens, absent_tokens, assume_unique=True)
        return self._part(
            self._holdings(may_overlap) >= self._needs(threshold), may_overlap
        )

    def search(self, other: Self, threshold: Fraction) -> SimilarityEdges:
        """Return the edges from members to larger members of ``other``. For equal sizes, the higher ID counts as larger.

        A query's overlap with the union is an upper bound on its overlap with any member, so exact similarities are
        only computed for queries whose bound is high enough.
        """
        in_union = np.isin(self.tokens, other.tokens, assume_unique=True)
        is_candidate = self._holdings(in_union) >= self._needs(threshold)
        if not is_candidate.any():
            return EMPTY_EDGES
        queries = self._part(is_candidate, in_union)
        return queries._links(other, queries.tokens, threshold, upward=True)

    def _needs(self, threshold: Fraction) -> np.ndarray:
        """Return the minimum overlap each member needs to match a set of equal or larger size."""
        return _ceil_fraction(2 * threshold / (1 + threshold), self.sizes)

    def _holdings(self, token_mask: np.ndarray) -> np.ndarray:
        return segment_sums(token_mask[self.cells], self.offsets)

    def _part(self, member_mask: np.ndarray, token_mask: np.ndarray) -> Self:
        cell_mask = token_mask[self.cells] & np.repeat(
            member_mask, np.diff(self.offsets)
        )
        token_indices, cells = np.unique(self.cells[cell_mask], return_inverse=True)
        offsets = lengths_to_offsets(self._holdings(token_mask)[member_mask])
        return TokenGroup(
            self.nodes[member_mask],
            self.sizes[member_mask],
            self.tokens[token_indices],
            offsets,
            cells.astype(np.int32),
        )

    def _links(
        self,
        other: Self,
        common_tokens: np.ndarray,
        threshold: Fraction,
        upward: bool = False,
    ) -> SimilarityEdges:
        """Return pairs whose exact Jaccard similarity meets ``threshold``, via incidence matrices over ``common_tokens``."""
        overlap = np.zeros((len(self.nodes), len(other.nodes)), np.int64)
        chunk_size = max(_MAX_CELLS_PER_MATMUL // max(overlap.shape), 1)
        for start in range(0, len(common_tokens), chunk_size):
            tokens = common_tokens[start : start + chunk_size]
            overlap += (self._incidence(tokens) @ other._incidence(tokens).T).astype(
                np.int64
            )
        union_sizes = self.sizes[:, None] + other.sizes - overlap
        is_match = overlap >= _ceil_fraction(threshold, union_sizes)
        if upward:
            is_match &= 2 * self.sizes[:, None] < 2 * other.sizes + (
                self.nodes[:, None] < other.nodes
            )
        self_indices, other_indices = np.nonzero(is_match)
        return SimilarityEdges(
            self.nodes[self_indices],
            other.nodes[other_indices],
            overlap[is_match] / union_sizes[is_match],
        )

    def _incidence(self, tokens: np.ndarray) -> np.ndarray:
        column_indices = np.full(len(self.tokens), len(tokens))
        column_indices[np.searchsorted(self.tokens, tokens)] = np.arange(len(tokens))
        matrix = np.zeros((len(self.nodes), len(tokens) + 1), np.float32)
        matrix[
            np.repeat(np.arange(len(self.nodes)), np.diff(self.offsets)),
            column_indices[self.cells],
        ] = 1
        return matrix[:, :-1]


def _ceil_fraction(fraction: Fraction, sizes: np.ndarray) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)
