"""Monthly balances of point-of-sale (POS) and cash loans: 11 features on delinquency and completion."""

from pyspark.sql import DataFrame

from earlywarn.functions.numeric import flag, sum_or_zero
from earlywarn.functions.sql import derive_columns
from earlywarn.operators.recency import RecencyWindow, aggregate_lifetime_and_recent
from earlywarn.sources.schemas import CUSTOMER_KEY

RECENT_LOAN_MONTHS = RecencyWindow(
    rows=6, time="months_balance", ties=("sk_id_prev", "sk_dpd")
)

# Flags for past due, past due excluding small debts, and paid off.
POS_FLAGS = {
    "dpd_flag": flag("sk_dpd > 0"),
    "dpd_def_flag": flag("sk_dpd_def > 0"),
    "completed": flag("name_contract_status = 'Completed'"),
}

# pos_count counts loan months, not loans.
LIFETIME = {
    "pos_count": "count(sk_id_prev)",
    "pos_dpd_mean": "avg(sk_dpd)",
    "pos_dpd_max": "max(sk_dpd)",
    "pos_dpd_count": sum_or_zero("dpd_flag"),
    "pos_dpd_def_count": sum_or_zero("dpd_def_flag"),
    "pos_completed_ratio": "avg(completed)",
    "pos_future_inst_max": "max(cnt_instalment_future)",
    "pos_future_inst_mean": "avg(cnt_instalment_future)",
}

RECENT = {
    "pos_recent_dpd_mean": "avg(sk_dpd)",
    "pos_recent_dpd_count": sum_or_zero("dpd_flag"),
}

# Positive when days past due (DPD) are increasing.
TRENDS = {"dpd_velocity": "pos_recent_dpd_mean - pos_dpd_mean"}

FEATURES = (*LIFETIME, *RECENT, *TRENDS)


def pos_features(
    months: DataFrame, recency: RecencyWindow = RECENT_LOAN_MONTHS
) -> DataFrame:
    """Aggregate monthly balances into one row per customer with POS or cash loans, across all those loans."""
    agg_df = aggregate_lifetime_and_recent(
        months, [CUSTOMER_KEY], recency, POS_FLAGS, LIFETIME, RECENT
    )
    return derive_columns(agg_df, TRENDS)
