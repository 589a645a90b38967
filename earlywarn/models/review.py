"""Evaluate a saved release against a stored feature table, without reading history tables or training trees."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from earlywarn.concurrency import run_concurrently
from earlywarn.features.store import NON_FEATURE_COLUMNS, read_feature_store
from earlywarn.functions.sql import derive_columns, literal, lookup, to_agg_columns
from earlywarn.models import evaluation
from earlywarn.models.bundle import (
    ENSEMBLE,
    ModelBundle,
    load_bundle,
    get_next_release_path,
    require_features,
    save_bundle,
)
from earlywarn.models.calibration import (
    Calibration,
    calibrated_probability_expr,
    fit_calibration,
)
from earlywarn.models.scoring import (
    SCORE_COLUMNS,
    SCORE_OUTPUT_COLUMNS,
    TIER_THRESHOLDS,
    make_blend_weights,
    risk_tier,
    score_applicants,
    search_blend_weights,
)
from earlywarn.operators.auc import roc_auc
from earlywarn.operators.reshape import ensure_groups
from earlywarn.sources.schemas import DATASET, LABEL, TRAIN
from earlywarn.sources.storage import materialize, write_tables
from earlywarn.sources.tables import filter_dataset

BLEND = "blend"
MODEL_SCORE_COLUMNS = {**SCORE_COLUMNS, BLEND: "risk_score"}


def import_models(
    labelled_df: DataFrame, bundle: ModelBundle, model_folder: str
) -> None:
    """Save externally trained models as a new release, with the blend weights that maximize AUC on ``labelled_df``."""
    spark = labelled_df.sparkSession
    (best_blend,) = (
        search_blend_weights(score_applicants(labelled_df, bundle))
        .filter("is_best")
        .collect()
    )
    tuned_bundle = replace(
        bundle, weights=make_blend_weights(best_blend.historian_percent)
    )
    # The holdout rows of imported models are unknown, so there is no out-of-fold AUC to record.
    save_bundle(
        spark,
        tuned_bundle,
        dict.fromkeys([*SCORE_COLUMNS, ENSEMBLE]),
        get_next_release_path(spark, model_folder),
    )


def evaluate_release(
    spark: SparkSession,
    store_folder: str,
    model_folder: str,
    applications_df: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Score the feature store once with the current release, write the evaluation tables and return ``tier_review``.

    The other tables describe the blend: calibrated ``scores`` for all applicants, ``tier_distribution``,
    ``defaulter_capture`` and ``segment_performance``, whose segment names come from the labelled ``applications_df``.
    Nothing is written if the release is missing an expert or the store is missing a feature listed in the release.
    """
    bundle = load_bundle(spark, model_folder)
    features_df = read_feature_store(spark, store_folder)
    require_features(
        set().union(*bundle.routing.values()),
        features_df.columns,
        f"the feature store {store_folder}",
    )

    scores_df = materialize(
        score_applicants(features_df, bundle).select(
            *NON_FEATURE_COLUMNS, *SCORE_OUTPUT_COLUMNS
        ),
        "scores",
    )
    labelled_df = filter_dataset(scores_df, TRAIN)
    fitted_calibrations = run_concurrently(
        spark,
        lambda score_col: fit_calibration(labelled_df, score_col),
        MODEL_SCORE_COLUMNS.values(),
    )
    calibrations = dict(zip(MODEL_SCORE_COLUMNS, fitted_calibrations))
    output_tables = {
        "tier_review": tier_review(labelled_df, bundle, calibrations),
        "scores": derive_columns(
            scores_df,
            {
                "calibrated_probability": calibrated_probability_expr(
                    "risk_score", calibrations[BLEND]
                )
            },
        ),
        "tier_distribution": evaluation.tier_distribution(scores_df, DATASET),
        "defaulter_capture": evaluation.defaulter_capture(labelled_df),
        "segment_performance": evaluation.category_performance(
            labelled_df, applications_df
        ),
    }
    return write_tables(output_tables, output_folder)["tier_review"]


def tier_review(
    labelled_df: DataFrame, bundle: ModelBundle, calibrations: dict[str, Calibration]
) -> DataFrame:
    """Return observed and predicted default rates per model and risk tier (twelve rows).

    Each expert and the blend is tiered by its own score. Rates are null for an empty tier. ``auc`` is
    computed per model across all tiers, and is null if either class is missing.
    """
    stack_args = ", ".join(
        f"{literal(model)}, {score_col}, {calibrated_probability_expr(score_col, calibrations[model])}"
        for model, score_col in MODEL_SCORE_COLUMNS.items()
    )
    scores_df = labelled_df.selectExpr(
        LABEL,
        f"stack({len(MODEL_SCORE_COLUMNS)}, {stack_args}) AS (model, score, calibrated)",
    )
    tiered_df = ensure_groups(
        derive_columns(scores_df, {"risk_tier": risk_tier("score")}),
        model=MODEL_SCORE_COLUMNS,
        risk_tier=TIER_THRESHOLDS,
    )
    metric_exprs = {
        "weight": lookup("model", {**bundle.weights, BLEND: 1.0}),
        "applicants": "count(score)",
        "defaulters": f"count_if({LABEL} = 1)",
        "default_rate": "try_divide(defaulters, applicants)",
        "mean_score": "avg(score)",
        "mean_calibrated": "avg(calibrated)",
    }
    auc_df = roc_auc(scores_df, "score", LABEL, ["model"]).select("model", "auc")
    return (
        tiered_df.groupBy("model", "risk_tier")
        .agg(*to_agg_columns(metric_exprs))
        .join(auc_df, "model", "left")
    )
