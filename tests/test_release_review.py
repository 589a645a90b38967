"""Tests for evaluating a saved release and for risk tier migration between months."""

import numpy as np
import pytest

from earlywarn.features.store import read_feature_store, write_feature_store
from earlywarn.models.review import evaluate_release
from earlywarn.plans.evaluation import jobs
from tests import brute_force
from tests.helpers import (
    assert_row_contains,
    assert_same_rows,
    connect_duckdb,
    index_by_key,
    make_decision_stumps,
    table,
    write_input_tables,
)

TIERS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")


def calibrate_scores(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a maximum-likelihood logistic regression with Newton's method and return the fitted probabilities."""
    design_matrix = np.stack([np.ones_like(scores), scores], axis=1)
    coefs = np.zeros(2)
    for _ in range(50):
        probs = brute_force.sigmoid(design_matrix @ coefs)
        coefs += np.linalg.solve(
            design_matrix.T * (probs * (1 - probs)) @ design_matrix,
            design_matrix.T @ (labels - probs),
        )
    return probs


@pytest.fixture(scope="module")
def reviewed(spark, data_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("reviewed")
    return (
        index_by_key(
            jobs.evaluate_saved_release(spark, data_folder, str(folder)),
            "model",
            "risk_tier",
        ),
        folder,
    )


def test_evaluation_writes_reports_and_scores_for_all_applicants(spark, reviewed):
    _, folder = reviewed
    expected_reports = {
        "tier_review",
        "scores",
        "tier_distribution",
        "defaulter_capture",
        "segment_performance",
    }
    assert {path.name for path in (folder / "review").iterdir()} == expected_reports
    scores_df = spark.read.parquet(str(folder / "review/scores")).filter(
        "calibrated_probability BETWEEN 0 AND 1"
    )
    assert (
        scores_df.count() == read_feature_store(spark, str(folder / "features")).count()
    )


def test_missing_feature_raises_before_writing_output(spark, reviewed, tmp_path):
    _, folder = reviewed
    store_path = str(tmp_path / "store")
    output_path = tmp_path / "output"
    write_feature_store(
        read_feature_store(spark, str(folder / "features")).drop("age_years"),
        store_path,
    )
    with pytest.raises(ValueError, match="lacks the feature.*age_years"):
        evaluate_release(
            spark,
            store_path,
            str(folder / "models"),
            table(spark, "application_train", []),
            str(output_path),
        )
    assert not output_path.exists()


def test_tier_migration_includes_payments_through_cutoff_date(spark, tmp_path):
    """Cover three synthetic applicants: late payment on the cutoff date, late payment a day later, and no installments."""
    payment_days = {1: -30.0, 2: -29.0}
    input_folder = write_input_tables(
        tmp_path,
        application_test=[{"sk_id_curr": i} for i in (1, 2, 3)],
        installments_payments=[
            {
                "sk_id_curr": i,
                "days_instalment": -50,
                "days_entry_payment": payment_days[i],
            }
            for i in payment_days
        ],
        expert_trees=make_decision_stumps(
            historian=("age_years", 1, 0.1, 0.1),
            behavioral=("inst_mean_delay", 10, 0.1, 0.9),
        ),
    )
    migrations = index_by_key(
        jobs.risk_tier_migration(spark, input_folder, months_back=1), "sk_id_curr"
    )
    assert_row_contains(
        migrations[1], earlier_score=0.82, tier_change=0, newly_flagged=False
    )
    assert_row_contains(
        migrations[2],
        earlier_score=0.1,
        score_change=0.72,
        tier_change=3,
        newly_flagged=True,
    )
    assert_row_contains(
        migrations[3],
        earlier_tier="LOW",
        risk_tier="LOW",
        score_change=0,
        newly_flagged=False,
    )
