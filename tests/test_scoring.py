"""Test the jobs that use the serving models against brute-force results computed from the reference SQL features."""

import numpy as np
import pytest

from earlywarn.features.routing import EXPERTS, route_features
from earlywarn.features.store import FEATURES
from earlywarn.models.calibration import fit_calibration
from earlywarn.models.scoring import risk_tier, search_blend_weights
from earlywarn.plans.evaluation import jobs as evaluation_jobs
from earlywarn.plans.scoring import jobs
from tests import brute_force
from tests.helpers import (
    assert_row_contains,
    assert_same_rows,
    collect_column,
    run_reference_sql,
    index_by_key,
    collect_rows,
    table,
)

ROUTING = route_features(FEATURES)


class ReferenceAttributions:
    """Applicants from one dataset and their brute-force Shapley values for both serving models."""

    def __init__(self, duck, dataset: str):
        self.applicants = [
            row
            for row in run_reference_sql(duck, "build_feature_store")
            if row["dataset"] == dataset
        ]
        feature_arrays = brute_force.to_feature_arrays(self.applicants, FEATURES)
        last_fold_query = "SELECT expert, nodes FROM expert_trees QUALIFY fold = max(fold) OVER (PARTITION BY expert)"
        tree_rows = duck.sql(last_fold_query).fetchall()
        self.trees = {
            expert: [nodes for tree_expert, nodes in tree_rows if tree_expert == expert]
            for expert in EXPERTS
        }
        self.shapley = {
            expert: brute_force.compute_shapley_values(
                self.trees[expert], feature_arrays
            )
            for expert in EXPERTS
        }
        behavioral_shap = self.shapley["behavioral"]
        self.drivers = {
            applicant["sk_id_curr"]: brute_force.get_top_three_features(
                behavioral_shap, ROUTING["behavioral"], applicant, row_index
            )
            for row_index, applicant in enumerate(self.applicants)
        }


@pytest.fixture(scope="module")
def waiting(duck):
    return ReferenceAttributions(duck, "test")


@pytest.fixture(scope="module")
def labelled(duck):
    return ReferenceAttributions(duck, "train")


@pytest.fixture(scope="module")
def scores(duck):
    return index_by_key(
        run_reference_sql(duck, "score_portfolio"), "dataset", "sk_id_curr"
    )


def test_feature_attributions_match_reference(spark, data_folder, waiting):
    expected = []
    for expert, trees in waiting.trees.items():
        base_value = brute_force.base_value(trees)
        expected += [
            {
                "sk_id_curr": applicant["sk_id_curr"],
                "expert": expert,
                "feature": name,
                "feature_value": (
                    None if applicant[name] is None else float(applicant[name])
                ),
                "attribution": float(waiting.shapley[expert][name][row_index]),
                "base_value": base_value,
            }
            for name in {node["feature"] for nodes in trees for node in nodes} - {None}
            for row_index, applicant in enumerate(waiting.applicants)
        ]
    assert_same_rows(jobs.feature_attributions(spark, data_folder), expected)


def test_top_risk_drivers_match_reference(spark, data_folder, waiting):
    actual = index_by_key(
        jobs.top_risk_drivers(spark, data_folder), "sk_id_curr", "driver_rank"
    )
    assert len(actual) == 3 * len(waiting.applicants)
    for (applicant_id, rank), row in actual.items():
        expected = waiting.drivers[applicant_id][rank - 1]
        assert_row_contains(
            row,
            feature=expected["feature"],
            importance=expected["importance"],
            feature_value=expected["value"],
        )


def test_exact_and_sampled_feature_importance_match_reference(
    spark, data_folder, labelled
):
    exact = index_by_key(
        jobs.feature_importance(spark, data_folder), "expert", "feature"
    )
    sampled = index_by_key(
        jobs.sampled_feature_importance(spark, data_folder), "expert", "feature"
    )
    sample_size = min(2_000, len(labelled.applicants))
    assert len(exact) == len(sampled) == 104
    for expert, feature_names in ROUTING.items():
        abs_shap = {
            name: np.abs(labelled.shapley[expert][name]) for name in feature_names
        }
        for rank, name in enumerate(
            sorted(feature_names, key=lambda name: (-abs_shap[name].mean(), name)),
            start=1,
        ):
            mean = float(abs_shap[name].mean())
            std = float(abs_shap[name].std())
            assert_row_contains(
                exact[expert, name],
                shap_mean=mean,
                shap_std=std,
                importance_rank=rank,
                top_ten=rank <= 10,
            )
            assert sampled[expert, name]["sample_size"] == sample_size
            assert sampled[expert, name]["shap_mean"] == pytest.approx(
                mean, abs=6 * std / sample_size**0.5 + 1e-9
            )


def test_approximate_auc_matches_reference_for_all_features(
    spark, data_folder, labelled
):
    actual = index_by_key(
        evaluation_jobs.approximate_signal_auc(spark, data_folder), "feature"
    )
    labels = [row["target"] for row in labelled.applicants]
    assert sorted(actual) == sorted(FEATURES)
    for name, row in actual.items():
        values = [
            None if applicant[name] is None else round(applicant[name], 10)
            for applicant in labelled.applicants
        ]
        assert row["positives"] == sum(
            label for value, label in zip(values, labels) if value is not None
        )
        assert row["auc"] == pytest.approx(
            brute_force.pairwise_auc(values, labels), abs=0.01
        )


class TestCalibration:

    @pytest.mark.parametrize(
        "cells",
        [
            [],
            [(0.1, 0), (0.2, 0)],
            [(0.3, 0), (0.3, 1)],
            [(0.1, 1), (0.2, 0)],
            [(0.1, 0), (0.2, 0), (0.2, 1), (0.3, 1)],
        ],
        ids=["empty", "one class", "constant", "separated", "touching"],
    )
    def test_returns_none_without_class_overlap(self, spark, cells):
        schema = {"score": "double", "target": "int"}
        assert (
            fit_calibration(
                table(spark, schema, [dict(zip(schema, row)) for row in cells]), "score"
            )
            is None
        )


def test_risk_tier_lower_bounds_are_inclusive(spark):
    df = table(
        spark,
        {"score": "double"},
        [{"score": s} for s in (0.19999, 0.2, 0.4, 0.59996, 0.6)],
    )
    tiers = collect_column(
        df.selectExpr("score", f"{risk_tier('score')} AS tier"), "tier", "score"
    )
    assert tiers == ["LOW", "MEDIUM", "HIGH", "HIGH", "CRITICAL"]


@pytest.mark.parametrize(
    ("labels", "best"), [([0, 1, 0, 1], 10), ([0, 0, 0, 0], 50), ([], 50)]
)
def test_blend_weight_search_handles_tied_or_undefined_auc(spark, labels, best):
    schema = {"target": "int", "risk_hist": "double", "risk_beh": "double"}
    df = table(
        spark,
        schema,
        [dict(zip(schema, (label, i / 9, i / 9))) for i, label in enumerate(labels)],
    )
    result = collect_rows(search_blend_weights(df))
    assert len(result) == 17 and [
        row["historian_percent"] for row in result if row["is_best"]
    ] == [best]
