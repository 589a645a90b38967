"""Installment payments on previous loans: 18 features on payment delays and underpayment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earlywarn.functions.numeric import flag, or_zero, sum_or_zero
from earlywarn.functions.sql import derive_columns
from earlywarn.operators.recency import RecencyWindow, aggregate_lifetime_and_recent
from earlywarn.sources.schemas import CUSTOMER_KEY

RECENT_PAYMENTS = RecencyWindow(
    rows=12,
    time="days_instalment",
    ties=("sk_id_prev", "days_entry_payment", "amt_instalment", "amt_payment"),
)

# Delay and shortfall are signed. A row without a payment is neither late nor underpaid.
PAYMENT_FLAGS = {
    "payment_delay": "days_entry_payment - days_instalment",
    "paid_late": flag("payment_delay > 0"),
    "paid_early": flag("payment_delay < 0"),
    "payment_shortfall": "amt_instalment - amt_payment",
    "underpaid": flag("payment_shortfall > 0"),
}

LIFETIME = {
    "inst_count": "count(sk_id_prev)",
    "inst_mean_delay": "avg(payment_delay)",
    "inst_max_delay": "max(payment_delay)",
    "inst_std_delay": "stddev_samp(payment_delay)",
    "inst_late_count": sum_or_zero("paid_late"),
    "inst_late_ratio": "avg(paid_late)",
    "inst_early_ratio": "avg(paid_early)",
    "inst_underpaid_count": sum_or_zero("underpaid"),
    "inst_underpaid_ratio": "avg(underpaid)",
    "inst_shortfall_sum": sum_or_zero("payment_shortfall"),
    "inst_shortfall_mean": "avg(payment_shortfall)",
    "inst_amt_payment_sum": sum_or_zero("amt_payment"),
    "inst_amt_instalment_sum": sum_or_zero("amt_instalment"),
    "payment_timing_erraticism": or_zero("stddev_samp(payment_delay)"),
}

RECENT = {
    "recent_mean_delay": "avg(payment_delay)",
    "recent_late_ratio": "avg(paid_late)",
    "recent_underpaid_r": "avg(underpaid)",
}

# Days by which the recent mean delay exceeds the customer's lifetime mean.
TREND_EXPRS = {"bill_drift_velocity": "recent_mean_delay - inst_mean_delay"}

FEATURES = (*LIFETIME, *RECENT, *TREND_EXPRS)


def installment_features(
    payments: DataFrame,
    recency: RecencyWindow = RECENT_PAYMENTS,
    keys: Sequence[str] = (CUSTOMER_KEY,),
) -> DataFrame:
    """Aggregate payments across all loans into one row per customer with payments."""
    agg_df = aggregate_lifetime_and_recent(
        payments, keys, recency, PAYMENT_FLAGS, LIFETIME, RECENT
    )
    return derive_columns(agg_df, TREND_EXPRS)
