"""Prioritize customers by their trend signals, without a model, and evaluate the signals against defaults."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlywarn.features.composites import GRID_SIZE, risk_acceleration_expr
from earlywarn.features.installments import installment_features
from earlywarn.functions.sql import to_select_exprs, literal, to_agg_columns
from earlywarn.operators.ranking import with_running_totals, rank_top_n
from earlywarn.operators.reshape import ensure_groups
from earlywarn.sources.as_of import get_payments_as_of
from earlywarn.sources.schemas import CUSTOMER_KEY, DATASET, LABEL

WATCHLIST_SIZE = 20
BACKTEST_CUTOFFS = (0, -30, -90, -180, -365)

# Round scores to this precision before ranking so that floating-point noise does not break ties.
DRIFT_DECIMALS = 9
STRESS_DECIMALS = 6
MIN_DRIFT = 1e-9


def build_bill_drift_watchlist(
    payments_df: DataFrame, size: int = WATCHLIST_SIZE
) -> DataFrame:
    """Return the ``size`` customers whose recent payment delay has increased most over their lifetime average."""
    trends_df = installment_features(payments_df)
    drift_df = trends_df.filter("bill_drift_velocity IS NOT NULL").selectExpr(
        CUSTOMER_KEY,
        "inst_mean_delay",
        "recent_mean_delay",
        "bill_drift_velocity",
        f"{risk_acceleration_expr(trends_df.columns)} AS risk_acceleration",
    )
    order_by = [F.round("bill_drift_velocity", DRIFT_DECIMALS).desc(), CUSTOMER_KEY]
    return rank_top_n(drift_df, order_by, size, "drift_rank")


def bill_drift_backtest(
    payments_df: DataFrame,
    labelled_df: DataFrame,
    cutoffs: Sequence[int] = BACKTEST_CUTOFFS,
) -> DataFrame:
    """Measure how many eventual defaulters a rising payment delay would have flagged at each cutoff day.

    Features are point-in-time: only installments due by the cutoff are included, and those paid after it
    are treated as unpaid.
    """
    exploded_df = payments_df.selectExpr(
        "*", f"explode({literal(cutoffs)}) AS cutoff_day"
    )
    trends_df = installment_features(
        get_payments_as_of(exploded_df, "cutoff_day"), keys=[CUSTOMER_KEY, "cutoff_day"]
    )
    warnings_df = trends_df.join(
        labelled_df.select(CUSTOMER_KEY, LABEL).hint("merge"), CUSTOMER_KEY
    ).selectExpr(
        "cutoff_day", LABEL, f"bill_drift_velocity > {literal(MIN_DRIFT)} AS is_warned"
    )
    aggs = {
        "customers": f"count({LABEL})",
        "defaulters": f"count_if({LABEL} = 1)",
        "warned": "count_if(is_warned)",
        "warned_defaulters": f"count_if(is_warned AND {LABEL} = 1)",
        "capture_rate": "try_divide(warned_defaulters, defaulters)",
        "warned_default_rate": "try_divide(warned_defaulters, warned)",
    }
    return (
        ensure_groups(warnings_df, cutoff_day=cutoffs)
        .groupBy("cutoff_day")
        .agg(*to_agg_columns(aggs))
    )


def compute_zone_default_rates(labelled_df: DataFrame) -> DataFrame:
    """Compute applicant counts and observed default rates for all nine risk zones, including empty ones."""
    aggs = {
        "applicants": f"count({LABEL})",
        "defaulters": f"count_if({LABEL} = 1)",
        "default_rate": f"avg({LABEL})",
        "mean_stress_score": "avg(stress_score)",
    }
    padded_df = ensure_groups(
        labelled_df.select("risk_zone", LABEL, "stress_score"),
        risk_zone=range(GRID_SIZE**2),
    )
    zone_stats_df = padded_df.groupBy("risk_zone").agg(*to_agg_columns(aggs))
    overall_rate_expr = "try_divide(sum(defaulters) OVER (), sum(applicants) OVER ())"
    return zone_stats_df.selectExpr(
        "risk_zone",
        f"int(risk_zone DIV {GRID_SIZE}) AS velocity_level",
        f"risk_zone % {GRID_SIZE} AS acceleration_level",
        "applicants",
        "defaulters",
        "default_rate",
        f"try_divide(default_rate, {overall_rate_expr}) AS lift",
        "mean_stress_score",
    )


def rank_by_stress(features_df: DataFrame) -> DataFrame:
    """Rank applicants in each dataset by descending stress score, with the cumulative count and share of defaulters."""
    order_by = [F.round("stress_score", STRESS_DECIMALS).desc(), CUSTOMER_KEY]
    scores_df = features_df.select(DATASET, CUSTOMER_KEY, LABEL, "stress_score")
    ranked_df = with_running_totals(
        scores_df, [DATASET], order_by, {"place": "1", "reached": LABEL}
    )
    rank_exprs = {
        "stress_rank": "place",
        "stress_decile": "int((place - 1) * 10 DIV place_overall) + 1",
        "defaulters_reached": f"if({LABEL} IS NULL, NULL, reached)",
        "defaulter_share": "try_divide(defaulters_reached, reached_overall)",
    }
    return ranked_df.selectExpr(
        DATASET, CUSTOMER_KEY, "stress_score", *to_select_exprs(rank_exprs)
    )
