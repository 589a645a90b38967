"""Four composite scores that summarize an applicant's trends: velocity, acceleration, zone and stress.

Missing signal columns are skipped: velocity averages the remaining signals, and the stress score omits the
missing terms without renormalizing its weights.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earlywarn.functions.numeric import sum_terms, flag, or_zero
from earlywarn.functions.sql import ColumnExprs, derive_columns, literal, to_agg_columns
from earlywarn.operators.scaling import Bounds, fit_bounds, min_max_scale_expr
from earlywarn.sources.schemas import DATASET

# Trend signals used in risk velocity, mapped to their scaled column names.
VELOCITY_SIGNALS = {
    "bill_drift_velocity": "bill_drift_scaled",
    "credit_exhaust_velocity": "credit_exhaust_scaled",
    "credit_util_risk_velocity": "overdue_scaled",
    "dpd_velocity": "dpd_scaled",
}

# The weight of each scaled signal in the stress score.
STRESS_WEIGHTS = {
    "inst_late_ratio": 0.20,
    "bureau_overdue_ratio": 0.20,
    "cc_avg_utilization": 0.15,
    "bill_drift_velocity": 0.15,
    "risk_velocity": 0.15,
    "dpd_velocity": 0.10,
    "credit_exhaust_velocity": 0.05,
}

# Thresholds that velocity and acceleration must exceed to reach levels 1 and 2 of the risk grid.
VELOCITY_THRESHOLDS = (0.33, 0.66)
ACCELERATION_THRESHOLDS = (0.0, 0.05)
GRID_SIZE = 3

FEATURES = ("risk_velocity", "risk_acceleration", "risk_zone", "stress_score")
SCALED_SIGNALS = tuple(
    name for name in VELOCITY_SIGNALS | STRESS_WEIGHTS if name not in FEATURES
)
INPUT_COLUMNS = (*SCALED_SIGNALS, "recent_late_ratio")


def scaled_trend_exprs(bounds: Bounds, dataset_expr: str = DATASET) -> ColumnExprs:
    """Return expressions for the min-max scaled components of risk velocity."""
    return {
        name: min_max_scale_expr(signal, bounds, dataset_expr)
        for signal, name in VELOCITY_SIGNALS.items()
        if signal in bounds
    }


def risk_velocity(bounds: Bounds, dataset_expr: str = DATASET) -> str:
    """Return SQL for the mean scaled trend, which measures how fast behaviour worsens relative to other applicants."""
    trend_exprs = scaled_trend_exprs(bounds, dataset_expr)
    return f"{sum_terms(trend_exprs.values())} / {max(len(trend_exprs), 1)}"


def risk_acceleration_expr(columns: Sequence[str]) -> str:
    """Return SQL for the recent late-payment ratio minus the lifetime ratio, or 0 if there are no payments."""
    ratio_cols = ("recent_late_ratio", "inst_late_ratio")
    return " - ".join(or_zero(name) if name in columns else "0D" for name in ratio_cols)


def risk_zone_expr(velocity: str, acceleration: str) -> str:
    """Return SQL for the cell index (0 to 8) in the grid of velocity level by acceleration level."""

    def level_expr(value_expr: str, thresholds: Sequence[float]) -> str:
        return sum_terms(
            flag(f"{value_expr} > {literal(threshold)}") for threshold in thresholds
        )

    velocity_level = level_expr(velocity, VELOCITY_THRESHOLDS)
    acceleration_level = level_expr(acceleration, ACCELERATION_THRESHOLDS)
    return f"{GRID_SIZE} * {velocity_level} + {acceleration_level}"


def stress_score(bounds: Bounds, dataset_expr: str = DATASET) -> str:
    return sum_terms(
        f"{literal(weight)} * {min_max_scale_expr(signal, bounds, dataset_expr)}"
        for signal, weight in STRESS_WEIGHTS.items()
        if signal in bounds
    )


def fit_composite_bounds(signals_df: DataFrame) -> Bounds:
    """Fit min-max bounds per dataset. Risk velocity depends on the scaled signals, so it needs a second pass."""
    bounds = fit_bounds(
        signals_df,
        [name for name in SCALED_SIGNALS if name in signals_df.columns],
        DATASET,
    )
    velocity_df = signals_df.selectExpr(
        DATASET, f"{risk_velocity(bounds)} AS risk_velocity"
    )
    return bounds | fit_bounds(velocity_df, ["risk_velocity"], DATASET)


def add_composite_scores(
    signals_df: DataFrame, bounds: Bounds, scale_as: str | None = None
) -> DataFrame:
    """Add the four composite score columns.

    By default, each row is scaled with the bounds of its own dataset. If ``scale_as`` is set, that dataset's
    bounds apply to all rows, which makes an applicant's scores independent of the rest of the batch.
    """
    if scale_as and scale_as not in bounds.get("risk_velocity", {}):
        raise ValueError(
            f"there are no scaling bounds for '{scale_as}': the dataset is empty"
        )
    dataset_expr = literal(scale_as) if scale_as else DATASET
    score_exprs = {
        "risk_velocity": risk_velocity(bounds, dataset_expr),
        "risk_acceleration": risk_acceleration_expr(signals_df.columns),
        "risk_zone": risk_zone_expr("risk_velocity", "risk_acceleration"),
        "stress_score": stress_score(bounds, dataset_expr),
    }
    return derive_columns(signals_df.drop(*FEATURES), score_exprs)


def build_bounds_table(signals_df: DataFrame, bounds: Bounds) -> DataFrame:
    """Build a table of the bounds, zero-filled null count and scaled mean for each dataset and feature."""
    stack_args = ", ".join(
        f"'{name}', {name}, {min_max_scale_expr(name, bounds, DATASET)}"
        for name in bounds
    )
    unpivoted_df = add_composite_scores(signals_df, bounds).selectExpr(
        DATASET, f"stack({len(bounds)}, {stack_args}) AS (feature, value, scaled)"
    )
    aggs = {
        "zero_filled": "count_if(value IS NULL)",
        "min_value": f"min({or_zero('value')})",
        "max_value": f"max({or_zero('value')})",
        "scaled_mean": "avg(scaled)",
    }
    return unpivoted_df.groupBy(DATASET, "feature").agg(*to_agg_columns(aggs))


def read_bounds(bounds_df: DataFrame) -> Bounds:
    """Collect the stored output of ``build_bounds_table`` to the driver. It has only eight rows per dataset."""
    bounds: Bounds = {}
    for row in bounds_df.collect():
        bounds.setdefault(row.feature, {})[row[DATASET]] = (
            row.min_value,
            row.max_value,
        )
    return bounds
