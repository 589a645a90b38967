"""Batch and streaming jobs that score applicants and explain scores using serving models or saved artifacts."""

from pyspark.sql import DataFrame, SparkSession

from earlywarn.features.routing import BEHAVIORAL, EXPERTS
from earlywarn.features.store import NON_FEATURE_COLUMNS
from earlywarn.models import explain, serving
from earlywarn.models.calibration import fit_calibration, with_calibration
from earlywarn.models.scoring import SCORE_OUTPUT_COLUMNS, score_applicants
from earlywarn.plans.inputs import Saved, read_requested_ids
from earlywarn.plans.outputs import (
    resolve_output_folder,
    publish,
    resolve_stream_folders,
)
from earlywarn.sources.schemas import CUSTOMER_KEY, DATASET, DATASETS, TEST, TRAIN
from earlywarn.sources.tables import Tables, filter_dataset
from earlywarn.streaming.applications import ApplicationScorer
from earlywarn.streaming.requests import ScoringRequestHandler
from earlywarn.streaming.runner import replay_table

# Features returned by a customer lookup.
HEADLINE_FEATURES = (
    "ext_source_mean",
    "bureau_credit_count",
    "inst_late_ratio",
    "cc_avg_utilization",
    "pos_dpd_max",
    "risk_zone",
    "stress_score",
)


def score_portfolio(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    saved: Saved = Saved(),
) -> DataFrame:
    """Score every applicant with both serving models, blend the scores and assign a risk tier."""
    scored_df = score_applicants(
        *saved.scoring_inputs(Tables(spark, data_folder), DATASETS)
    )
    return publish(
        scored_df.select(*NON_FEATURE_COLUMNS, *SCORE_OUTPUT_COLUMNS),
        output_folder,
        "scores",
    )


def fold_mean_scores(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    saved: Saved = Saved(),
) -> DataFrame:
    """Score test applicants by averaging the predictions of each expert's stored fold models."""
    scored_df = score_applicants(
        *saved.scoring_inputs(Tables(spark, data_folder), [TEST]), all_folds=True
    )
    return publish(
        scored_df.select(CUSTOMER_KEY, *SCORE_OUTPUT_COLUMNS),
        output_folder,
        "test_predictions",
    )


def calibrate_risk_scores(
    spark: SparkSession, data_folder: str, saved: Saved = Saved()
) -> DataFrame:
    """Turn risk scores into probabilities that match the training applicants' default rate."""
    scores_df = score_portfolio(spark, data_folder, saved=saved)
    curve = fit_calibration(filter_dataset(scores_df, TRAIN), "risk_score")
    return with_calibration(
        scores_df.select(DATASET, CUSTOMER_KEY, "risk_score"), "risk_score", curve
    )


def recommend_interventions(
    spark: SparkSession, data_folder: str, saved: Saved = Saved()
) -> DataFrame:
    """Return the recommended action and outreach draft for each test applicant, based on risk tier."""
    scored_df = score_applicants(
        *saved.scoring_inputs(Tables(spark, data_folder), [TEST])
    )
    return serving.with_interventions(
        scored_df.select(CUSTOMER_KEY, "risk_score", "risk_tier")
    )


def list_customers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the first 20 customer IDs available for scoring."""
    return serving.list_customers(Tables(spark, data_folder).raw("application_test"))


def lookup_customers(
    spark: SparkSession, data_folder: str, saved: Saved = Saved()
) -> DataFrame:
    """Look up the headline features for each requested customer ID and flag unknown IDs."""
    tables = Tables(spark, data_folder)
    features_df = saved.features(tables, [TEST], HEADLINE_FEATURES)
    return serving.look_up(
        read_requested_ids(tables), features_df.select(CUSTOMER_KEY, *HEADLINE_FEATURES)
    )


def answer_score_requests(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    saved: Saved = Saved(),
) -> DataFrame:
    """Return the score, tier, top three risk drivers and recommended action for each request."""
    tables = Tables(spark, data_folder)
    features_df, bundle = saved.scoring_inputs(
        tables, [TEST], with_lists_of=[BEHAVIORAL]
    )
    return serving.serve(
        read_requested_ids(tables),
        features_df,
        bundle,
        resolve_output_folder(spark, output_folder),
    )


def stream_score_requests(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
    saved: Saved = Saved(),
) -> DataFrame:
    """Process score requests as a stream and return the score, tier and action for each."""
    tables = Tables(spark, data_folder)
    output_path, checkpoint_path = resolve_stream_folders(
        spark, output_folder, checkpoint_folder
    )
    handler = ScoringRequestHandler(*saved.scoring_inputs(tables, [TEST]), output_path)
    replay_table(tables.raw("score_requests"), "request_id", handler, checkpoint_path)
    return handler.answers.read()


def score_delivered_applications(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Score new and corrected applications as branch files arrive, maintaining each applicant's tier and action."""
    tables = Tables(spark, data_folder)
    output_path, checkpoint_path = resolve_stream_folders(
        spark, output_folder, checkpoint_folder
    )
    scorer = ApplicationScorer(
        tables,
        Saved(model_folder=model_folder).models(tables),
        output_path,
        checkpoint_path,
    )
    replay_table(tables.raw("application_files"), "file_id", scorer, checkpoint_path)
    return scorer.scores.read()


def feature_attributions(
    spark: SparkSession, data_folder: str, saved: Saved = Saved()
) -> DataFrame:
    """Compute per-feature attributions for each test applicant and serving model."""
    features_df, bundle = saved.scoring_inputs(Tables(spark, data_folder), [TEST])
    return explain.attribution_rows(
        features_df, [bundle.serving(expert) for expert in EXPERTS]
    )


def top_risk_drivers(
    spark: SparkSession, data_folder: str, saved: Saved = Saved()
) -> DataFrame:
    """Return the three behavioral features that increase each test applicant's risk the most."""
    features_df, bundle = saved.scoring_inputs(
        Tables(spark, data_folder), [TEST], with_lists_of=[BEHAVIORAL]
    )
    drivers_df = explain.with_risk_drivers(features_df, bundle).selectExpr(
        CUSTOMER_KEY, "posexplode(top_risk_drivers) AS (place, entry)"
    )
    return drivers_df.selectExpr(
        CUSTOMER_KEY,
        "place + 1 AS driver_rank",
        "entry.feature",
        "entry.importance",
        "entry.value AS feature_value",
    )


def feature_importance(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    saved: Saved = Saved(),
) -> DataFrame:
    """Rank each serving model's features by mean absolute attribution over all training rows."""
    importance_df = explain.feature_importance(
        *saved.scoring_inputs(Tables(spark, data_folder), [TRAIN])
    )
    return publish(
        importance_df, output_folder, "importance", partition_by="expert"
    ).drop("sample_size")


def sampled_feature_importance(
    spark: SparkSession, data_folder: str, saved: Saved = Saved()
) -> DataFrame:
    """Estimate the same ranking from a sample of 2,000 training applicants."""
    features_df, bundle = saved.scoring_inputs(Tables(spark, data_folder), [TRAIN])
    importance_df = explain.feature_importance(
        explain.explanation_sample(features_df), bundle
    )
    return importance_df.select(
        "expert", "feature", "sample_size", "shap_mean", "importance_rank"
    )
