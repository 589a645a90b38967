"""Batch jobs over the archive of account events."""

from pyspark.sql import DataFrame

from earlywarn.functions.sql import derive_columns, to_agg_columns
from earlywarn.functions.times import utc_date
from earlywarn.operators.recency import RecencyWindow, get_latest_rows
from earlywarn.operators.skew import coalesce_for_sketching
from earlywarn.sources.schemas import TRANSACTION_SCHEMA
from earlywarn.sources.storage import materialize
from earlywarn.streaming.ledger import (
    ARRIVAL_ORDER,
    EVENT_TIME_ORDER,
    CUSTOMER_ID,
    build_ledger,
    get_closing_states,
)
from earlywarn.streaming.rules import ANY_RULE_FILTER, RULE_FILTERS, RuleThresholds
from earlywarn.streaming.views import (
    ALERT_CONDITION,
    alert_log,
    build_customer_histories,
)

SIGNAL_FILTERS = {
    "active": "true",
    "cash": RULE_FILTERS["cash_hoarding"],
    "failed_debit": RULE_FILTERS["failed_debit"],
}

# 2^14 registers give a standard error below 1%.
SKETCH_BITS = 14

_DRIFT_DAYS_EXPR = "salary_drift_total + utility_drift_total"


def rebuild_states(
    archive: DataFrame, rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Rebuild each customer's state and alerts by replaying the archive in event-time order."""
    ledger = build_ledger(
        archive.filter(ANY_RULE_FILTER), order=EVENT_TIME_ORDER, rules=rules
    )
    filtered_ledger = materialize(
        ledger.filter(f"closes_batch OR {ALERT_CONDITION}"), "ledger"
    )
    latest_events = get_latest_rows(
        archive,
        [CUSTOMER_ID],
        RecencyWindow(rows=1, time="event_time", ties=("event_id DESC",)),
    )
    states = (
        latest_events.selectExpr(CUSTOMER_ID, "balance_after AS current_balance")
        .join(
            get_closing_states(filtered_ledger).drop("current_balance").hint("merge"),
            CUSTOMER_ID,
            "left",
        )
        .fillna(0, ["atm_count", "failed_emi"])
    )
    return build_customer_histories(states, alert_log(filtered_ledger))


def compute_late_event_impact(
    archive: DataFrame, rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Compare each customer's live (arrival-order) results with the results on clean data.

    Clean data is deduplicated and in event-time order. Totals and zones never decrease, so
    ``max`` gives a customer's final values.
    """
    live_exprs = {
        "live_drift_days": _DRIFT_DAYS_EXPR,
        "live_alerts": "alerts_raised",
        "live_zone": "stream_zone",
    }
    dedup_aggs = {
        "event_id": "min(event_id)",
        "deliveries": "count(*)",
        # If an event's first delivery is late, so are all of its redeliveries.
        "came_late": "every(event_time < latest_event_time)",
        **{name: f"max({expr})" for name, expr in live_exprs.items()},
    }
    dedup_keys = [name for name in TRANSACTION_SCHEMA if name != "event_id"]
    live_ledger = build_ledger(archive, order=ARRIVAL_ORDER, rules=rules)
    deduplicated_df = materialize(
        live_ledger.groupBy(dedup_keys).agg(*to_agg_columns(dedup_aggs)), "events"
    )

    customer_aggs = {
        "events": "sum(deliveries)",
        "redelivered_events": "sum(deliveries - 1)",
        "late_events": "count_if(came_late)",
        **{name: f"max({name})" for name in live_exprs},
        "clean_drift_days": f"max({_DRIFT_DAYS_EXPR})",
        "clean_alerts": "max(alerts_raised)",
        "clean_zone": "max(stream_zone)",
    }
    clean_ledger = build_ledger(deduplicated_df, order=EVENT_TIME_ORDER, rules=rules)
    comparison_df = clean_ledger.groupBy(CUSTOMER_ID).agg(
        *to_agg_columns(customer_aggs)
    )
    return derive_columns(
        comparison_df, {"zone_differs": "live_zone IS DISTINCT FROM clean_zone"}
    )


def estimate_affected_customers(archive: DataFrame) -> DataFrame:
    """Count events and estimate distinct customers for each signal, by month and overall.

    The overall estimate merges the monthly HyperLogLog sketches, so the archive is scanned only once.
    """
    signal_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in SIGNAL_FILTERS.items()
    )
    signals_df = coalesce_for_sketching(archive).selectExpr(
        f"trunc({utc_date('event_time')}, 'month') AS month",
        f"xxhash64({CUSTOMER_ID}) AS customer",
        f"explode(array({signal_exprs})) AS signal",
    )
    monthly_aggs = {
        "events": "count(*)",
        "sketch": f"hll_sketch_agg(customer, {SKETCH_BITS})",
    }
    period_aggs = {
        "events": "sum(events)",
        "customers": "hll_sketch_estimate(hll_union_agg(sketch))",
    }
    return (
        signals_df.filter("signal IS NOT NULL")
        .groupBy("month", "signal")
        .agg(*to_agg_columns(monthly_aggs))
        .selectExpr(
            "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
        )
        .groupBy("period", "signal")
        .agg(*to_agg_columns(period_aggs))
    )
