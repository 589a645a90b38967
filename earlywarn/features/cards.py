"""The 17 features derived from monthly credit card records: balances, utilization, cash advances and delinquency."""

from pyspark.sql import DataFrame

from earlywarn.functions.numeric import flag, smoothed_ratio, sum_or_zero
from earlywarn.functions.sql import derive_columns
from earlywarn.operators.recency import RecencyWindow, aggregate_lifetime_and_recent
from earlywarn.sources.schemas import CUSTOMER_KEY

RECENT_CARD_MONTHS = RecencyWindow(
    rows=6,
    time="months_balance",
    ties=(
        "sk_id_prev",
        "amt_balance",
        "amt_credit_limit_actual",
        "amt_drawings_current",
        "amt_drawings_atm_current",
        "amt_inst_min_regularity",
        "sk_dpd",
    ),
)

CARD_RATIOS = {
    "utilization_rate": smoothed_ratio("amt_balance", "amt_credit_limit_actual"),
    "atm_ratio": smoothed_ratio("amt_drawings_atm_current", "amt_drawings_current"),
    "dpd_flag": flag("sk_dpd > 0"),
}

# cc_count counts monthly records, not distinct cards.
LIFETIME_AGGS = {
    "cc_count": "count(sk_id_prev)",
    "cc_avg_balance": "avg(amt_balance)",
    "cc_max_balance": "max(amt_balance)",
    "cc_min_balance": "min(amt_balance)",
    "cc_avg_utilization": "avg(utilization_rate)",
    "cc_max_utilization": "max(utilization_rate)",
    "cc_balance_std": "stddev_samp(amt_balance)",
    "cc_total_drawings": sum_or_zero("amt_drawings_current"),
    "cc_atm_drawings_ratio": "avg(atm_ratio)",
    "cc_dpd_count": sum_or_zero("dpd_flag"),
    "cc_max_dpd": "max(sk_dpd)",
    "cc_avg_min_payment": "avg(amt_inst_min_regularity)",
}

RECENT_AGGS = {
    "recent_avg_util": "avg(utilization_rate)",
    "recent_dpd_count": sum_or_zero("dpd_flag"),
    "recent_avg_bal": "avg(amt_balance)",
}

# liquidity_momentum ranges from -1 to 0 and decreases as the mean balance approaches the maximum.
TREND_EXPRS = {
    "credit_exhaust_velocity": "recent_avg_util - cc_avg_utilization",
    "liquidity_momentum": smoothed_ratio(
        "cc_min_balance - cc_avg_balance", "cc_max_balance - cc_min_balance"
    ),
}

FEATURES = (*LIFETIME_AGGS, *RECENT_AGGS, *TREND_EXPRS)


def card_features(
    months: DataFrame, recency: RecencyWindow = RECENT_CARD_MONTHS
) -> DataFrame:
    """Return one row of features per cardholder, aggregated across all their cards."""
    summary_df = aggregate_lifetime_and_recent(
        months, [CUSTOMER_KEY], recency, CARD_RATIOS, LIFETIME_AGGS, RECENT_AGGS
    )
    return derive_columns(summary_df, TREND_EXPRS)
