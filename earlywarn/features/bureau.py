"""Credit bureau features: aggregate monthly balances per credit, then credits into 17 features per customer."""

from pyspark.sql import DataFrame

from earlywarn.functions.numeric import flag, smoothed_ratio, sum_or_zero
from earlywarn.functions.sql import derive_columns, to_agg_columns
from earlywarn.operators.recency import RecencyWindow, aggregate_lifetime_and_recent
from earlywarn.operators.skew import salted_lookup_join
from earlywarn.sources.schemas import CUSTOMER_KEY

CREDIT = "sk_id_bureau"

RECENT_MONTHS = RecencyWindow(rows=6, time="months_balance", ties=("status",))

# Statuses 1 to 5 are increasingly severe delinquency buckets; any other value is neither overdue nor bad.
STATUS_FLAGS = {
    "status_overdue": flag("status IN ('1', '2', '3', '4', '5')"),
    "status_bad": flag("status IN ('3', '4', '5')"),
}

MONTHLY_LIFETIME_AGGS = {
    "overdue_months": sum_or_zero("status_overdue"),
    "bad_months": sum_or_zero("status_bad"),
    "total_months": "count(months_balance)",
    "overdue_ratio": smoothed_ratio(
        sum_or_zero("status_overdue"), "count(months_balance)"
    ),
}

MONTHLY_RECENT_AGGS = {"recent_overdue_months": sum_or_zero("status_overdue")}

CREDIT_FLAGS = {
    "credit_utilization": smoothed_ratio("amt_credit_sum_debt", "amt_credit_sum"),
    "overdue_flag": flag("credit_day_overdue > 0"),
    "is_active": flag("credit_active = 'Active'"),
    "is_closed": flag("credit_active = 'Closed'"),
}

PROFILE_AGGS = {
    "bureau_credit_count": "count(*)",
    "bureau_active_count": sum_or_zero("is_active"),
    "bureau_closed_count": sum_or_zero("is_closed"),
    "bureau_avg_overdue_days": "avg(credit_day_overdue)",
    "bureau_max_overdue_days": "max(credit_day_overdue)",
    "bureau_total_overdue": sum_or_zero("overdue_flag"),
    "bureau_max_amt_overdue": "max(amt_credit_max_overdue)",
    "bureau_sum_debt": sum_or_zero("amt_credit_sum_debt"),
    "bureau_avg_credit_util": "avg(credit_utilization)",
    "bureau_max_credit_util": "max(credit_utilization)",
    "bureau_overdue_ratio": "avg(overdue_ratio)",
    "bureau_recent_overdue_months": sum_or_zero("recent_overdue_months"),
    "bureau_bad_months": sum_or_zero("bad_months"),
    "bureau_prolong_count": sum_or_zero("cnt_credit_prolong"),
    "bureau_avg_days_credit": "avg(days_credit)",
    "bureau_credit_enddate_mean": "avg(days_credit_enddate)",
}

# Recent overdue months per active credit. Despite its name, this feature does not use utilization.
TREND_EXPRS = {
    "credit_util_risk_velocity": smoothed_ratio(
        "bureau_recent_overdue_months", "bureau_active_count"
    )
}

FEATURES = (*PROFILE_AGGS, *TREND_EXPRS)


def aggregate_monthly_balances(
    months: DataFrame, recency: RecencyWindow = RECENT_MONTHS
) -> DataFrame:
    """Aggregate delinquency per credit over its full history and over its most recent monthly records."""
    return aggregate_lifetime_and_recent(
        months,
        [CREDIT],
        recency,
        STATUS_FLAGS,
        MONTHLY_LIFETIME_AGGS,
        MONTHLY_RECENT_AGGS,
    )


def build_credit_history(credits: DataFrame, months: DataFrame) -> DataFrame:
    """Add flags and monthly aggregates to each credit. The aggregates are null if it has no monthly records."""
    return derive_columns(
        salted_lookup_join(credits, aggregate_monthly_balances(months), CREDIT),
        CREDIT_FLAGS,
    )


def bureau_features(credits: DataFrame, months: DataFrame) -> DataFrame:
    """Return one row of features for each customer with credits at other lenders."""
    return derive_columns(
        build_credit_history(credits, months)
        .groupBy(CUSTOMER_KEY)
        .agg(*to_agg_columns(PROFILE_AGGS)),
        TREND_EXPRS,
    )
