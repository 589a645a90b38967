"""Compute the two experts' default probabilities, the blended score and the risk tier from features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from earlywarn.features.routing import BEHAVIORAL, EXPERTS, HISTORIAN
from earlywarn.functions.numeric import sum_terms, sigmoid
from earlywarn.functions.sql import derive_columns, literal, literal_list
from earlywarn.models.bundle import ModelBundle, require_features
from earlywarn.models.inference import predict_margins
from earlywarn.models.trees import TreeModel
from earlywarn.operators.auc import roc_auc
from earlywarn.operators.reshape import create_local_table
from earlywarn.sources.schemas import LABEL

SCORE_COLUMNS = {HISTORIAN: "risk_hist", BEHAVIORAL: "risk_beh"}
SCORE_OUTPUT_COLUMNS = (*SCORE_COLUMNS.values(), "risk_score", "risk_tier")

# Minimum score of each tier, in descending order of risk, and the tiers that trigger an intervention.
TIER_THRESHOLDS = {"CRITICAL": 0.6, "HIGH": 0.4, "MEDIUM": 0.2, "LOW": 0.0}
FLAGGED_TIERS = ("CRITICAL", "HIGH")
IS_FLAGGED = f"risk_tier IN ({literal_list(FLAGGED_TIERS)})"

HISTORIAN_PERCENTS = range(10, 91, 5)
EVEN_BLEND_PERCENT = 50


def score_applicants(
    features_df: DataFrame, bundle: ModelBundle, all_folds: bool = False
) -> DataFrame:
    """Add ``SCORE_OUTPUT_COLUMNS`` using the serving models, or the mean over all folds if ``all_folds`` is set."""
    models = (
        bundle.models if all_folds else [bundle.serving(expert) for expert in EXPERTS]
    )
    return with_blend(with_expert_scores(features_df, models), bundle.weights)


def with_expert_scores(
    features_df: DataFrame, models: Sequence[TreeModel]
) -> DataFrame:
    """Add each expert's probability of default, averaged over its models."""
    probability_exprs: dict[str, list[str]] = {}
    for index, model in enumerate(models):
        require_features(model.features, features_df.columns, "the feature table")
        probability_exprs.setdefault(model.expert, []).append(
            sigmoid(f"_margins[{index}]")
        )
    mean_exprs = {
        SCORE_COLUMNS[expert]: f"{sum_terms(exprs)} / {len(exprs)}"
        for expert, exprs in probability_exprs.items()
    }
    return derive_columns(
        features_df.withColumn("_margins", predict_margins(models)), mean_exprs
    ).drop("_margins")


def with_blend(scores_df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add ``risk_score``, the weighted mean of the experts' scores, and its ``risk_tier``."""
    return derive_columns(
        scores_df,
        {
            "risk_score": blend_expr(weights),
            "risk_tier": risk_tier(blend_expr(weights)),
        },
    )


def blend_expr(weights: Mapping[str, float]) -> str:
    return sum_terms(
        f"{literal(weights[expert])} * {score_col}"
        for expert, score_col in SCORE_COLUMNS.items()
    )


def risk_tier(score_expr: str) -> str:
    *upper_tiers, lowest_tier = TIER_THRESHOLDS
    when_clauses = " ".join(
        f"WHEN {score_expr} >= {literal(TIER_THRESHOLDS[tier])} THEN '{tier}'"
        for tier in upper_tiers
    )
    return f"CASE {when_clauses} WHEN {score_expr} IS NOT NULL THEN '{lowest_tier}' END"


def make_blend_weights(historian_percent: int) -> dict[str, float]:
    return {
        HISTORIAN: historian_percent / 100,
        BEHAVIORAL: (100 - historian_percent) / 100,
    }


def search_blend_weights(scores_df: DataFrame) -> DataFrame:
    """Grid-search seventeen blends of labelled scores, returning each one's exact AUC and flagging the best.

    Ties go to the lowest historian weight. If either class is missing, AUC is undefined and the
    equal-weight blend is flagged.
    """
    stack_args = ", ".join(
        f"{percent}, {blend_expr(make_blend_weights(percent))}"
        for percent in HISTORIAN_PERCENTS
    )
    candidates_df = scores_df.selectExpr(
        LABEL, f"stack({len(HISTORIAN_PERCENTS)}, {stack_args}) AS (share, score)"
    )
    auc_by_percent = {
        row.share: row.auc
        for row in roc_auc(candidates_df, "score", LABEL, ["share"]).collect()
    }

    valid_percents = [
        percent
        for percent in HISTORIAN_PERCENTS
        if auc_by_percent.get(percent) is not None
    ]
    best_percent = max(
        valid_percents, key=auc_by_percent.get, default=EVEN_BLEND_PERCENT
    )
    return create_local_table(
        scores_df.sparkSession,
        [
            (
                p,
                *make_blend_weights(p).values(),
                auc_by_percent.get(p),
                p == best_percent,
            )
            for p in HISTORIAN_PERCENTS
        ],
        "historian_percent int, historian_weight double, behavioral_weight double, auc double, "
        "is_best boolean",
    )
