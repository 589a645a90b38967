"""Append leaves to a Merkle tree while incrementally maintaining each leaf's witness (inclusion proof).

A witness has one step per level: the hex digests of the siblings ``before`` and ``after`` the leaf's ancestor.
Hashing the concatenation of the three gives the next ancestor, and ultimately the root.
"""

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from earlywarn.llm.workers import to_list_array

WITNESS_TYPE = "array<struct<before: string, after: string>>"

_WITNESS_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})


class _Subtree(NamedTuple):
    digest: str
    first_leaf: int
    end_leaf: int


class TreeAppender:
    """An append-only Merkle tree of height ``levels`` that holds up to ``arity ** levels`` leaves, left to right.

    Each level stores only its open subtrees, whose sibling group is still incomplete. Their leaves have partial
    witnesses. When a group completes, each of those witnesses gains a step and the group's hash is appended to the
    parent level.
    """

    def __init__(self, arity: int, levels: int):
        self.arity = arity
        self.levels = levels
        self.leaves = 0
        self._open: list[list[_Subtree]] = [[] for _ in range(levels + 1)]
        # All leaves of a subtree share the same step, so witnesses store indices into this list.
        self._steps: list[tuple[str, str]] = []
        self._witnesses = np.zeros((arity**levels, levels), np.int32)

    def append(self, digest: str) -> None:
        self.leaves += 1
        self._place(_Subtree(digest, self.leaves - 1, self.leaves), 0)

    def seal(self) -> str:
        """Finalize all partial sibling groups, including those with a single subtree, and return the root digest."""
        for level in range(self.levels):
            if self._open[level]:
                self._complete(level)
        return self._open[self.levels][0].digest

    def witnesses(self, root_witness: pa.Array) -> pa.ListArray:
        """Return the leaf witnesses of a sealed tree, each extended with the root's witness in an enclosing tree."""
        steps = pa.concat_arrays(
            [
                pa.array(self._steps, _WITNESS_STEP_TYPE),
                root_witness.cast(_WITNESS_STEP_TYPE),
            ]
        )
        root_step_indices = np.tile(
            np.arange(len(self._steps), len(steps)), (self.leaves, 1)
        )
        step_indices = np.hstack([self._witnesses[: self.leaves], root_step_indices])
        return to_list_array(
            steps.take(step_indices.ravel()),
            np.arange(self.leaves + 1) * step_indices.shape[1],
        )

    def _place(self, subtree: _Subtree, level: int) -> None:
        self._open[level].append(subtree)
        if len(self._open[level]) == self.arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings, self._open[level] = self._open[level], []
        digests = [subtree.digest for subtree in siblings]
        for index, subtree in enumerate(siblings):
            self._witnesses[subtree.first_leaf : subtree.end_leaf, level] = len(
                self._steps
            )
            self._steps.append(
                ("".join(digests[:index]), "".join(digests[index + 1 :]))
            )
        parent_digest = sha256("".join(digests).encode()).hexdigest()
        self._place(
            _Subtree(parent_digest, siblings[0].first_leaf, siblings[-1].end_leaf),
            level + 1,
        )
