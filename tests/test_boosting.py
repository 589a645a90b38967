"""Boosting and tuning tests on synthetic applicants whose label depends on an external score, its missingness and the late-payment ratio."""

import json
import math

import numpy as np
import pytest

from earlywarn.cli import main
from earlywarn.features.store import write_feature_store
from earlywarn.models.trees import to_node_records
from tests import brute_force
from tests.helpers import assert_row_contains, index_by_key, table

FEATURES = ("ext_source_mean", "income_total", "recent_late_ratio")


@pytest.fixture(scope="module")
def applicants(spark):
    def uniform_expr(salt: int) -> str:
        return f"pmod(xxhash64(id, {salt}), 1000) / 1000"

    return spark.range(1_503).selectExpr(
        "'train' AS dataset",
        "id AS sk_id_curr",
        f"if({uniform_expr(1)} < 0.2, NULL, {uniform_expr(2)}) AS ext_source_mean",
        f"1e6 * ({uniform_expr(3)} - 0.5) AS income_total",
        f"round({uniform_expr(4)}, 1) AS recent_late_ratio",
        f"int(nvl(ext_source_mean, 1) + recent_late_ratio + {uniform_expr(5)} > 2.1) AS target",
    )


@pytest.fixture(scope="module")
def store(applicants, tmp_path_factory):
    write_feature_store(applicants, store_dir := str(tmp_path_factory.mktemp("store")))
    return store_dir


def extract_trees(fit_result) -> list[list[dict]]:
    return [
        [{"feature": None} | node for node in to_node_records(tree, FEATURES)]
        for tree in fit_result.tried.trees
    ]


def assert_newton_leaves(
    trees, rows, base_margin, learning_rate, l1=0.1, l2=1.0, min_samples_leaf=50
):
    """Check each tree's leaf values and covers against those recomputed from all earlier trees' log-odds, with fold 5 held out."""
    train_rows = [row for row in rows if row["fold"] != 5]
    features = brute_force.to_feature_arrays(train_rows, FEATURES)
    labels = np.array([row["target"] for row in train_rows])
    num_positives = sum(row["target"] for row in rows)
    weights = np.where(labels == 1, (len(rows) - num_positives) / num_positives, 1)
    for tree_index, nodes in enumerate(trees):
        probs = brute_force.sigmoid(
            base_margin + brute_force.margins(trees[:tree_index], features)
        )
        leaf_ids = brute_force.margins(
            [[node | {"leaf_value": node["node"]} for node in nodes]], features
        )
        for node in (node for node in nodes if node["feature"] is None):
            leaf_mask = leaf_ids == node["node"]
            gradient = (weights * (labels - probs))[leaf_mask].sum()
            hessian = (weights * probs * (1 - probs))[leaf_mask].sum()
            newton_step = (
                np.sign(gradient) * max(abs(gradient) - l1, 0) / (hessian + l2)
            )
            assert_row_contains(
                node,
                leaf_value=learning_rate * newton_step,
                cover=weights[leaf_mask].sum(),
            )
            assert leaf_mask.sum() >= min_samples_leaf


class TestTuning:

    def test_selects_first_candidate_on_tie_and_overwrites_output_on_rerun(
        self, spark, store, tmp_path
    ):
        for num_candidates in (1, 2):
            (tmp_path / "candidates.json").write_text(
                json.dumps([{"tree_limit": 1, "max_depth": 1}] * num_candidates)
            )
            main(
                [
                    "tune",
                    store,
                    str(tmp_path),
                    "--candidates",
                    str(tmp_path / "candidates.json"),
                ]
            )
        result = index_by_key(
            spark.read.parquet(str(tmp_path / "comparison")), "expert", "candidate"
        )
        assert len(result) == 4 and all(
            row["is_best"] == (row["candidate"] == 1) for row in result.values()
        )
