"""Backtest how often, and how early, the alert rules would have fired before a customer's first bounced debit.

Only a rule's first alert per customer matters, so all thresholds are evaluated together and histories are reduced
before the shuffle: to one row per day for salaries and bills, and to the first few withdrawals.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from earlywarn.functions.sql import derive_columns, literal, lookup, to_agg_columns
from earlywarn.functions.times import MICROS_PER_DAY, utc_date, whole_days_between
from earlywarn.operators.ranking import with_running_totals
from earlywarn.operators.reshape import create_local_table, union_all
from earlywarn.sources.storage import materialize, write_table
from earlywarn.streaming.ledger import CUSTOMER_ID
from earlywarn.streaming.rules import RULE_FILTERS, RuleThresholds

DRIFT_RULES = ("salary_drift", "utility_drift")
CASH_RULE = "cash_hoarding"

# Drift rules: the whole days a payment gap must exceed. Cash rule: the withdrawal count that triggers the alert.
CANDIDATE_THRESHOLDS = {
    "salary_drift": range(30, 41),
    "utility_drift": range(30, 41),
    CASH_RULE: range(1, 11),
}

_TRIAL_KEYS = ("rule", "threshold")


def backtest_rules(
    archive: DataFrame,
    thresholds: Mapping[str, Collection[int]],
    output_folder: str,
    current_rules: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Overwrite and return the ``rule_backtest`` table, with one row per rule and threshold.

    Events are applied in event-time order and are not deduplicated. A customer is ``warned`` if the rule fires
    strictly before their first bounce, or at any time if they have none. ``capture_rate`` (recall) is the share of
    ``bounced`` customers who were warned, ``warned_bounce_rate`` (precision) is the share of warned customers who
    bounced, and ``median_lead_days`` is the exact median time from alert to bounce.
    """
    spark = archive.sparkSession
    candidates = _validate_thresholds(thresholds)
    first_bounce_agg = {
        "bounced_at": f"min(if({RULE_FILTERS['failed_debit']}, event_time, NULL))"
    }
    outcomes = materialize(
        archive.groupBy(CUSTOMER_ID).agg(*to_agg_columns(first_bounce_agg)), "bounces"
    )
    customer_count, bounced_count = outcomes.selectExpr(
        "count(*)", "count(bounced_at)"
    ).first()

    first_alerts = _first_drift_alerts(archive, candidates).unionByName(
        _first_hoarding_alerts(archive, candidates[CASH_RULE])
    )
    lead_times = first_alerts.join(
        outcomes.filter("bounced_at IS NOT NULL").hint("merge"), CUSTOMER_ID, "left"
    ).selectExpr(
        *_TRIAL_KEYS,
        CUSTOMER_ID,
        "unix_micros(bounced_at) - unix_micros(fired_at) AS lead",
    )
    warnings = materialize(lead_times.filter("lead IS NULL OR lead > 0"), "warnings")

    current_thresholds = dict.fromkeys(
        DRIFT_RULES, current_rules.tolerated_gap_days
    ) | {CASH_RULE: current_rules.hoarding_withdrawals}
    summary_aggs = {
        "in_service": f"threshold = {lookup('rule', current_thresholds)}",
        "customers": f"{customer_count}L",
        "bounced": f"{bounced_count}L",
        "warned": f"count({CUSTOMER_ID})",
        "warned_bounced": "count(lead)",
        "capture_rate": "try_divide(warned_bounced, bounced)",
        "warned_bounce_rate": "try_divide(warned_bounced, warned)",
        "median_lead_days": f"avg(middle_lead) / {MICROS_PER_DAY}",
    }
    trials = create_local_table(
        spark,
        [(rule, n) for rule in candidates for n in candidates[rule]],
        "rule string, threshold int",
    )
    result = (
        union_all([trials, warnings, _median_lead_times(warnings)])
        .groupBy(*_TRIAL_KEYS)
        .agg(*to_agg_columns(summary_aggs))
    )
    return write_table(result, f"{output_folder}/rule_backtest")


def _validate_thresholds(
    thresholds: Mapping[str, Collection[int]],
) -> dict[str, list[int]]:
    if unknown_rules := sorted(thresholds.keys() - CANDIDATE_THRESHOLDS.keys()):
        raise ValueError(
            f"cannot backtest {', '.join(unknown_rules)}; the rules are {', '.join(CANDIDATE_THRESHOLDS)}"
        )
    for rule, values in thresholds.items():
        min_value = int(rule == CASH_RULE)
        if not all(isinstance(value, int) and value >= min_value for value in values):
            raise ValueError(
                f"the thresholds of {rule} must be whole numbers from {min_value} up"
            )
    return {
        rule: sorted(set(thresholds.get(rule, ()))) for rule in CANDIDATE_THRESHOLDS
    }


def _first_drift_alerts(
    archive: DataFrame, thresholds: Mapping[str, list[int]]
) -> DataFrame:
    """Return each customer's first drift alert per rule and threshold.

    Aggregating by day is safe: a gap of a day or more always runs from one day's last payment to a later day's first.
    """
    rule_expr = f"CASE {' '.join(f'WHEN {RULE_FILTERS[name]} THEN {literal(name)}' for name in DRIFT_RULES)} END"
    payments = archive.filter(" OR ".join(RULE_FILTERS[name] for name in DRIFT_RULES))
    grouped_by_day = derive_columns(
        payments, {"rule": rule_expr, "day": utc_date("event_time")}
    ).groupBy(CUSTOMER_ID, "rule", "day")
    daily_bounds = grouped_by_day.agg(
        *to_agg_columns({"earliest": "min(event_time)", "latest": "max(event_time)"})
    )
    previous_payment_expr = (
        f"lag(latest) OVER (PARTITION BY {CUSTOMER_ID}, rule ORDER BY day)"
    )
    gaps = derive_columns(
        daily_bounds, {"gap": whole_days_between(previous_payment_expr, "earliest")}
    )
    threshold_expr = (
        f"explode(CAST({lookup('rule', thresholds)} AS array<int>)) AS threshold"
    )
    breaches = gaps.selectExpr("*", threshold_expr).filter("gap > threshold")
    return breaches.groupBy(CUSTOMER_ID, *_TRIAL_KEYS).agg(
        *to_agg_columns({"fired_at": "min(earliest)"})
    )


def _first_hoarding_alerts(archive: DataFrame, thresholds: list[int]) -> DataFrame:
    """Return each customer's cash hoarding alert per threshold.

    The explicit upper bound on the row number is what lets Spark drop later withdrawals before the shuffle.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {CUSTOMER_ID} ORDER BY event_time) AS threshold"
    withdrawals = archive.filter(RULE_FILTERS[CASH_RULE]).selectExpr(
        CUSTOMER_ID, "event_time AS fired_at", row_number_expr
    )
    first_withdrawals = withdrawals.filter(f"threshold <= {max(thresholds, default=0)}")
    return derive_columns(
        first_withdrawals.filter(first_withdrawals["threshold"].isin(thresholds)),
        {"rule": literal(CASH_RULE)},
    )


def _median_lead_times(warnings: DataFrame) -> DataFrame:
    """Return the one or two middle lead times per rule and threshold, whose average is the median."""
    ranked_df = with_running_totals(
        warnings.filter("lead IS NOT NULL"),
        _TRIAL_KEYS,
        ["lead", CUSTOMER_ID],
        {"rank": "1"},
    )
    return ranked_df.filter("2 * rank - rank_overall BETWEEN 0 AND 2").selectExpr(
        *_TRIAL_KEYS, "lead AS middle_lead"
    )
