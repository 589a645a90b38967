import random

import numpy as np
import pytest
from earlywarn.models.inference import (
    compute_shap_values,
    predict_out_of_fold_margins,
    predict_margins,
)
from earlywarn.models.trees import read_models, tree_table
from tests import brute_force
from tests.helpers import assert_same_rows, collect_column, table

FEATURES = list("abcdefghijk")
LAYOUT = {"id": "int", "fold": "int", **dict.fromkeys(FEATURES, "double")}


def make_random_tree(
    rng: random.Random, features: list[str], max_depth: int, chain: bool = False
) -> list[dict]:
    """Generate a random decision tree in which a path may split on the same feature more than once.

    If ``chain`` is true, build a single chain of splits with a different feature at each level.
    """
    nodes = []

    def build_subtree(depth: int, can_split: bool) -> dict:
        node = dict.fromkeys(
            ("feature", "threshold", "if_less", "if_not_less", "if_null", "leaf_value")
        )
        node["node"] = len(nodes)
        nodes.append(node)
        if depth == max_depth or not can_split:
            node.update(leaf_value=rng.gauss(0, 1), cover=float(rng.randint(1, 99)))
            return node
        left = build_subtree(depth + 1, chain or rng.random() < 0.8)
        right = build_subtree(depth + 1, not chain and rng.random() < 0.6)
        node.update(
            feature=features[depth] if chain else rng.choice(features),
            threshold=float(rng.randint(1, 4)),
            if_less=left["node"],
            if_not_less=right["node"],
            if_null=rng.choice([left, right])["node"],
            cover=left["cover"] + right["cover"],
        )
        return node

    build_subtree(0, True)
    return nodes


@pytest.fixture(scope="module")
def forests():
    rng = random.Random(5)
    return {
        1: [make_random_tree(rng, FEATURES[:4], depth) for depth in (0, 1, 3, 7)],
        2: [make_random_tree(rng, FEATURES[2:9], 5) for _ in range(3)]
        + [make_random_tree(rng, FEATURES, 10, chain=True)],
        3: [make_random_tree(rng, [], 0) for _ in range(4)],
    }


@pytest.fixture(scope="module")
def stored(spark, forests):
    trees = [(fold, nodes) for fold, forest in forests.items() for nodes in forest]
    rows = [
        {"tree_id": i, "expert": "x", "fold": fold, "nodes": nodes}
        for i, (fold, nodes) in enumerate(trees)
    ]
    return table(spark, "expert_trees", rows[::-1])


@pytest.fixture(scope="module")
def applicants():
    rng = random.Random(6)
    values = [None, 0.0, 1.0, 2.0, 3.0, 4.0]
    return [
        {"id": i, "fold": i % 3 + 1, **{name: rng.choice(values) for name in FEATURES}}
        for i in range(200)
    ]


def evaluate_per_applicant(spark, applicants, expr) -> np.ndarray:
    return np.array(
        collect_column(
            table(spark, LAYOUT, applicants).select("id", expr.alias("result")),
            "result",
            "id",
        )
    )


def test_models_round_trip_through_tree_table(spark, stored):
    assert_same_rows(tree_table(spark, read_models(stored)), stored)


def test_margins_respect_split_thresholds_and_null_branches(
    spark, stored, forests, applicants
):
    feature_arrays = brute_force.to_feature_arrays(applicants, FEATURES)
    expected = np.array(
        [brute_force.margins(forest, feature_arrays) for forest in forests.values()]
    ).T
    np.testing.assert_array_equal(
        evaluate_per_applicant(spark, applicants, predict_margins(read_models(stored))),
        expected,
    )


def test_out_of_fold_margins_use_model_matching_row_fold(
    spark, stored, forests, applicants
):
    feature_arrays = brute_force.to_feature_arrays(applicants, FEATURES)
    margins_by_fold = {
        fold: brute_force.margins(forest, feature_arrays)
        for fold, forest in forests.items()
    }
    models = read_models(stored)
    expected = [[margins_by_fold[row["fold"]][row["id"]]] for row in applicants]
    np.testing.assert_array_equal(
        evaluate_per_applicant(
            spark, applicants, predict_out_of_fold_margins(models, "fold")
        ),
        expected,
    )


@pytest.mark.parametrize(
    "fold", [1, 2, 3], ids=["repeated features", "deep trees", "only leaves"]
)
def test_attributions_are_exact_shapley_values(
    spark, stored, forests, applicants, fold
):
    model = read_models(stored)[fold - 1]
    feature_arrays = brute_force.to_feature_arrays(applicants, FEATURES)
    actual = evaluate_per_applicant(
        spark, applicants, compute_shap_values(model, FEATURES)
    )
    expected = brute_force.compute_shapley_values(forests[fold], feature_arrays)
    np.testing.assert_allclose(
        actual, np.array([expected[name] for name in FEATURES]).T, atol=1e-12
    )
    np.testing.assert_allclose(
        model.base_value + actual.sum(axis=1),
        brute_force.margins(forests[fold], feature_arrays),
    )
    assert not actual[:, [name not in model.features for name in FEATURES]].any()
