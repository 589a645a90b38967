"""Risk tier migration: compare current scores with scores as of an earlier month."""

from pyspark.sql import DataFrame

from earlywarn.concurrency import run_concurrently
from earlywarn.features.store import build_features
from earlywarn.functions.sql import derive_columns, literal_list, lookup
from earlywarn.models.bundle import ModelBundle
from earlywarn.models.scoring import (
    FLAGGED_TIERS,
    IS_FLAGGED,
    TIER_THRESHOLDS,
    score_applicants,
)
from earlywarn.sources.as_of import PointInTimeTables
from earlywarn.sources.schemas import CUSTOMER_KEY, DATASET
from earlywarn.sources.tables import Tables

MONTHS_BACK = 3

_TIER_LEVELS = {tier: level for level, tier in enumerate(reversed(TIER_THRESHOLDS))}


def compute_tier_migration(
    tables: Tables, bundle: ModelBundle, months_back: int = MONTHS_BACK
) -> DataFrame:
    """Score every applicant on their full history and as of ``months_back`` months earlier, and compare the results.

    Scaling bounds are fitted separately for the point-in-time features, so later data cannot leak into the earlier score.
    """

    def score_tables(source_tables: Tables) -> DataFrame:
        return score_applicants(
            build_features(source_tables, features=bundle.inputs), bundle
        )

    as_of_tables = PointInTimeTables(tables.spark, tables.folder, months_back)
    return compare_scores(
        *run_concurrently(tables.spark, score_tables, [as_of_tables, tables])
    )


def compare_scores(earlier_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Join each applicant's earlier and current scores, and add the change in score and in tier level.

    ``newly_flagged`` is true when the current tier requires an intervention and the earlier tier did not.
    """
    join_keys = [DATASET, CUSTOMER_KEY]
    baseline_df = earlier_df.selectExpr(
        *join_keys, "risk_score AS earlier_score", "risk_tier AS earlier_tier"
    )
    change_exprs = {
        "score_change": "risk_score - earlier_score",
        "tier_change": f"{lookup('risk_tier', _TIER_LEVELS)} - {lookup('earlier_tier', _TIER_LEVELS)}",
        "newly_flagged": f"{IS_FLAGGED} AND earlier_tier NOT IN ({literal_list(FLAGGED_TIERS)})",
    }
    return derive_columns(
        baseline_df.join(
            current_df.select(*join_keys, "risk_score", "risk_tier").hint("merge"),
            join_keys,
        ),
        change_exprs,
    )
