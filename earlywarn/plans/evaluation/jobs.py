"""Evaluation jobs that measure how well individual features and the production models predict default."""

from pyspark.sql import DataFrame, SparkSession

from earlywarn.features import early_warning
from earlywarn.features.application import EXTERNAL_SCORES
from earlywarn.features.routing import BEHAVIORAL
from earlywarn.features.store import (
    FEATURES,
    build_features,
    read_feature_store,
    write_feature_store,
)
from earlywarn.models import evaluation
from earlywarn.models.explain import with_risk_drivers
from earlywarn.models.migration import MONTHS_BACK, compute_tier_migration
from earlywarn.models.review import import_models, evaluate_release
from earlywarn.models.scoring import score_applicants, search_blend_weights
from earlywarn.operators.auc import roc_auc, approx_roc_auc
from earlywarn.operators.reshape import ensure_groups
from earlywarn.plans.inputs import Saved
from earlywarn.plans.outputs import resolve_output_folder, publish
from earlywarn.sources.schemas import DATASET, DATASETS, LABEL, TEST, TRAIN
from earlywarn.sources.tables import Tables, filter_dataset


def external_score_auc(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the ROC AUC of each external credit score, as a baseline for the models."""
    applicants = Tables(spark, data_folder).applicants([TRAIN])
    # Spark reuses a shuffle downstream of stack(), but would recompute it downstream of unpivot().
    stack_args = ", ".join(f"'{name}', {name}" for name in EXTERNAL_SCORES)
    scores_df = applicants.selectExpr(
        LABEL, f"stack({len(EXTERNAL_SCORES)}, {stack_args}) AS (score_name, safety)"
    )
    return roc_auc(
        ensure_groups(scores_df, score_name=EXTERNAL_SCORES),
        "-safety",
        LABEL,
        ["score_name"],
    )


def approximate_signal_auc(
    spark: SparkSession, data_folder: str, saved: Saved = Saved()
) -> DataFrame:
    """Estimate the univariate ROC AUC of each of the 101 features."""
    return approx_roc_auc(
        saved.features(Tables(spark, data_folder), [TRAIN]), FEATURES, LABEL
    )


def fold_model_auc(
    spark: SparkSession, data_folder: str, saved: Saved = Saved()
) -> DataFrame:
    """Compute the ROC AUC of each saved fold model on the labelled applicants."""
    features_df, bundle = saved.scoring_inputs(Tables(spark, data_folder), [TRAIN])
    return evaluation.model_aucs(features_df, bundle.models)


def blend_weight_search(
    spark: SparkSession, data_folder: str, saved: Saved = Saved()
) -> DataFrame:
    """Grid-search 17 blend weights for the serving models and flag the one with the highest AUC."""
    return search_blend_weights(
        score_applicants(*saved.scoring_inputs(Tables(spark, data_folder), [TRAIN]))
    )


def tier_distribution(
    spark: SparkSession, data_folder: str, saved: Saved = Saved()
) -> DataFrame:
    """Count applicants by dataset and risk tier."""
    scored_df = score_applicants(
        *saved.scoring_inputs(Tables(spark, data_folder), DATASETS)
    )
    return evaluation.tier_distribution(scored_df, DATASET)


def defaulter_capture(
    spark: SparkSession, data_folder: str, saved: Saved = Saved()
) -> DataFrame:
    """Report the distribution of defaulters across risk tiers and the capture rate of the top two tiers."""
    scored_df = score_applicants(
        *saved.scoring_inputs(Tables(spark, data_folder), [TRAIN])
    )
    return evaluation.defaulter_capture(scored_df)


def served_versus_batch_tiers(
    spark: SparkSession, data_folder: str, saved: Saved = Saved()
) -> DataFrame:
    """Report how often the serving score and the mean score across folds yield different risk tiers."""
    return evaluation.served_versus_batch(
        *saved.scoring_inputs(Tables(spark, data_folder), [TEST])
    )


def segment_performance(
    spark: SparkSession, data_folder: str, saved: Saved = Saved()
) -> DataFrame:
    """Compare flag rates and ranking quality across gender, family status and other segments."""
    tables = Tables(spark, data_folder)
    scored_df = score_applicants(*saved.scoring_inputs(tables, [TRAIN]))
    return evaluation.category_performance(scored_df, tables.raw("application_train"))


def evaluate_saved_release(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    saved: Saved = Saved(),
) -> DataFrame:
    """Evaluate a saved release on stored features: ranking, tiers and calibration of both experts and their blend.

    Artifacts missing from ``saved`` are written first: the feature store, and the production trees with their
    best blend weight.
    """
    tables = Tables(spark, data_folder)
    output_root = resolve_output_folder(spark, output_folder)
    store_folder = saved.store_folder or f"{output_root}/features"
    model_folder = saved.model_folder or f"{output_root}/models"
    if saved.store_folder is None:
        write_feature_store(build_features(tables), store_folder)
    if saved.model_folder is None:
        import_models(
            filter_dataset(read_feature_store(spark, store_folder), TRAIN),
            saved.models(tables),
            model_folder,
        )
    return evaluate_release(
        spark,
        store_folder,
        model_folder,
        tables.raw("application_train"),
        f"{output_root}/review",
    )


def risk_tier_migration(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    model_folder: str | None = None,
    months_back: int = MONTHS_BACK,
) -> DataFrame:
    """Rescore applicants as of ``months_back`` months ago to find those who have since moved into a flagged tier."""
    tables = Tables(spark, data_folder)
    migration_df = compute_tier_migration(
        tables, Saved(model_folder=model_folder).models(tables), months_back
    )
    return publish(migration_df, output_folder, "tier_migration")


def tier_driver_summary(
    spark: SparkSession, data_folder: str, saved: Saved = Saved()
) -> DataFrame:
    """Report which behavioural features are most often the top risk driver in each tier."""
    features_df, bundle = saved.scoring_inputs(
        Tables(spark, data_folder), [TEST], with_lists_of=[BEHAVIORAL]
    )
    return evaluation.tier_driver_summary(
        with_risk_drivers(score_applicants(features_df, bundle), bundle)
    )


def bill_drift_watchlist(spark: SparkSession, data_folder: str) -> DataFrame:
    """List the 20 customers whose payment delay has increased most relative to their own baseline."""
    payments = Tables(spark, data_folder).clean("installments_payments")
    return early_warning.build_bill_drift_watchlist(payments)


def bill_drift_backtest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Backtest the payment trend at earlier cutoff dates to measure its warning lead time."""
    tables = Tables(spark, data_folder)
    payments = tables.clean("installments_payments")
    labelled_df = tables.raw("application_train")
    return early_warning.bill_drift_backtest(payments, labelled_df)


def zone_default_rates(
    spark: SparkSession, data_folder: str, saved: Saved = Saved()
) -> DataFrame:
    """Compute the applicant count and observed default rate for each of the nine risk zones."""
    labelled_df = saved.features(
        Tables(spark, data_folder), [TRAIN], ["risk_zone", "stress_score"]
    )
    return early_warning.compute_zone_default_rates(labelled_df)


def stress_ranking(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    saved: Saved = Saved(),
) -> DataFrame:
    """Rank the whole portfolio by stress score, with the cumulative defaulters captured at each rank."""
    features_df = saved.features(Tables(spark, data_folder), DATASETS, ["stress_score"])
    return publish(
        early_warning.rank_by_stress(features_df), output_folder, "stress_ranking"
    )
