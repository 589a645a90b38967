"""Vectorized predictions and SHAP values for one decision tree on one Arrow batch of applicants.

A tree is an array of ``NODE_DTYPE`` records with the root first. ``values`` has one row per feature
and one column per applicant, with NaN for a missing value. This module is serialized to the
executors with each task, so it imports nothing from the rest of the library.
"""

from collections.abc import Iterator

import numpy as np

LEAF = -1

NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("if_less", "i4"),
        ("if_not_less", "i4"),
        ("if_null", "i4"),
        ("leaf_value", "f8"),
        ("cover", "f8"),
    ]
)


def predict_leaf_values(tree: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the value of the leaf that each applicant reaches."""
    return tree["leaf_value"][leaves(tree, values)]


def leaves(tree: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each applicant reaches."""

    def traverse(index: int):
        node = tree[index]
        if node["feature"] == LEAF:
            return np.int32(index)
        left_leaves = traverse(node["if_less"])
        right_leaves = traverse(node["if_not_less"])
        return right_leaves + _goes_left(node, values) * (left_leaves - right_leaves)

    return np.broadcast_to(traverse(0), values.shape[1])


def expected_value(tree: np.ndarray, index: int = 0) -> float:
    """Return the tree's expected output: the cover-weighted mean of its leaf values."""
    node = tree[index]
    if node["feature"] == LEAF:
        return float(node["leaf_value"])
    return float(
        sum(
            cover_fraction * expected_value(tree, child)
            for child, cover_fraction in _branches(tree, node)
        )
    )


def add_shapley_values(
    tree: np.ndarray, values: np.ndarray, shap_values: np.ndarray
) -> None:
    """Add the tree's exact path-dependent Shapley values in place to ``shap_values``, shaped like ``values``.

    Follows the definition of Lundberg, Erion and Lee (arXiv:1802.03888). A leaf's contribution to a
    feature depends only on which path features have their split conditions satisfied by the
    applicant, so it is computed once per such bitmask and then looked up for the whole batch.
    """
    for leaf_value, path in _iter_leaf_paths(tree, values, 0, {}):
        if not path:
            continue
        cover_fractions = np.array(
            [cover_fraction for cover_fraction, _ in path.values()]
        )
        bitmask_indices = sum(
            matches.astype(np.intp) << bit
            for bit, (_, matches) in enumerate(path.values())
        )
        if 1 << len(path) <= max(len(bitmask_indices), 256):
            bitmasks = np.arange(1 << len(path))
        else:
            bitmasks, bitmask_indices = np.unique(bitmask_indices, return_inverse=True)
        for feature, contributions in zip(
            path, leaf_value * _leaf_shapley_values(cover_fractions, bitmasks)
        ):
            shap_values[feature] += contributions[bitmask_indices]


def _leaf_shapley_values(
    cover_fractions: np.ndarray, bitmasks: np.ndarray
) -> np.ndarray:
    """Return the Shapley values, by feature and bitmask, of the probability of reaching one leaf.

    That probability is a product in which feature j contributes its cover fraction z if unknown, and
    its match indicator a (0 or 1) if known. The Shapley value of feature i is then (a_i - z_i) times
    the integral over t in [0, 1] of the product of z_j + t (a_j - z_j) over the other features.
    """
    depth = len(cover_fractions)
    deltas = ((bitmasks >> np.arange(depth)[:, None]) & 1) - cover_fractions[:, None]
    points, weights = _get_quadrature(depth)
    factors = cover_fractions[:, None, None] + deltas[:, :, None] * points
    return deltas * (factors.prod(axis=0) / factors * weights).sum(axis=2)


_QUADRATURE_CACHE: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _get_quadrature(depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1], exact for polynomials of degree below ``depth``."""
    if depth not in _QUADRATURE_CACHE:
        points, weights = np.polynomial.legendre.leggauss((depth + 1) // 2)
        _QUADRATURE_CACHE[depth] = (points + 1) / 2, weights / 2
    return _QUADRATURE_CACHE[depth]


def _iter_leaf_paths(
    tree: np.ndarray, values: np.ndarray, index: int, path: dict
) -> Iterator[tuple]:
    """Yield each leaf's value and path, as ``{feature: (cover fraction, mask of matching applicants)}``."""
    node = tree[index]
    feature = int(node["feature"])
    if feature == LEAF:
        yield node["leaf_value"], path
        return
    path_fraction, path_matches = path.get(feature, (1.0, True))
    left_mask = _goes_left(node, values)
    for (child, cover_fraction), matches in zip(
        _branches(tree, node), (left_mask, ~left_mask)
    ):
        child_path = path | {
            feature: (path_fraction * cover_fraction, path_matches & matches)
        }
        yield from _iter_leaf_paths(tree, values, child, child_path)


def _branches(tree: np.ndarray, node: np.void) -> Iterator[tuple[int, float]]:
    children = [node["if_less"], node["if_not_less"]]
    covers = tree["cover"][children]
    return zip(children, covers / covers.sum())


def _goes_left(node: np.void, values: np.ndarray) -> np.ndarray:
    feature_values = values[node["feature"]]
    if node["if_null"] == node["if_less"]:
        return ~(feature_values >= node["threshold"])
    return feature_values < node["threshold"]
