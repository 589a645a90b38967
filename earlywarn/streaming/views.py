"""Views derived from the ledger: alerts, zone changes and customer histories."""

from pyspark.sql import DataFrame

from earlywarn.functions.sql import derive_columns, lookup, to_agg_columns
from earlywarn.functions.times import whole_days_between
from earlywarn.operators.reshape import union_all
from earlywarn.streaming.ledger import CUSTOMER_ID
from earlywarn.streaming.rules import (
    ALERT_MESSAGES,
    RECURRING_PAYMENT_FILTERS,
    SEVERITIES,
)

ALERT_CONDITION = (
    "coalesce(salary_drift, utility_drift) IS NOT NULL OR hoards_cash OR debit_failed"
)

ALERTS_PER_CHUNK = 10_000


def get_event_zones(ledger: DataFrame) -> DataFrame:
    """Return every event with the resulting running totals and risk zone."""
    return ledger.selectExpr(
        "event_id",
        CUSTOMER_ID,
        "events_applied AS event_no",
        "salary_drift_total",
        "utility_drift_total",
        "atm_count",
        "failed_emi",
        "current_balance",
        "stream_zone",
    )


def zone_notices(ledger: DataFrame) -> DataFrame:
    """Return the risk zone after each event, omitting events where the customer has no zone."""
    return ledger.filter("stream_zone IS NOT NULL").select(
        "event_id", CUSTOMER_ID, "event_time", "stream_zone"
    )


def zone_escalations(ledger: DataFrame) -> DataFrame:
    """Return the events that move a customer into a higher risk zone."""
    return ledger.filter("stream_zone IS DISTINCT FROM previous_zone").selectExpr(
        CUSTOMER_ID,
        "stream_zone AS to_zone",
        "previous_zone AS from_zone",
        "event_id",
        "event_time",
        "salary_drift_total + utility_drift_total AS total_drift_days",
        "failed_emi",
        "if(debit_failed, 'failed_debit', 'drift') AS cause",
    )


def alert_log(ledger: DataFrame) -> DataFrame:
    """Return one row per alert, numbered per customer. If an event raises two, the failed debit comes second."""
    category_rule_expr = """
        CASE
            WHEN salary_drift IS NOT NULL THEN 'salary_drift'
            WHEN utility_drift IS NOT NULL THEN 'utility_drift'
            WHEN hoards_cash THEN 'cash_hoarding'
        END"""
    unpivot_expr = f"""
        stack(2,
            alerts_raised - int(debit_failed), {category_rule_expr}, coalesce(salary_drift, utility_drift),
            alerts_raised, if(debit_failed, 'failed_debit', NULL), NULL
        ) AS (alert_no, rule, drift_days)"""
    alerts = ledger.filter(ALERT_CONDITION).selectExpr(
        CUSTOMER_ID, "event_id", "event_time", "stream_zone", unpivot_expr
    )
    return alerts.filter("rule IS NOT NULL").selectExpr(
        CUSTOMER_ID,
        "alert_no",
        "event_id",
        "event_time",
        "rule",
        f"{lookup('rule', SEVERITIES)} AS severity",
        "drift_days",
        "stream_zone",
    )


def readable_alerts(ledger: DataFrame) -> DataFrame:
    """Return the ``alert_log`` with a human-readable ``message`` column."""
    templates = {
        rule: f"{SEVERITIES[rule]}: {text}" for rule, text in ALERT_MESSAGES.items()
    }
    return derive_columns(
        alert_log(ledger),
        {"message": f"format_string({lookup('rule', templates)}, drift_days)"},
    )


def salary_drift_alerts(ledger: DataFrame) -> DataFrame:
    return _get_drift_alerts(ledger, "salary")


def utility_drift_alerts(ledger: DataFrame) -> DataFrame:
    return _get_drift_alerts(ledger, "utility")


def cash_hoarding_alerts(ledger: DataFrame) -> DataFrame:
    return ledger.filter("hoards_cash").selectExpr(
        CUSTOMER_ID, "event_id", "event_time", "first_atm_event_id AS first_event_id"
    )


def failed_debit_alerts(ledger: DataFrame) -> DataFrame:
    return ledger.filter("debit_failed").select(
        "event_id",
        CUSTOMER_ID,
        "event_time",
        "merchant_category",
        "amount",
        "balance_after",
        "failed_emi",
    )


def build_customer_histories(
    states: DataFrame,
    alerts: DataFrame,
    alerts_per_chunk: int = ALERTS_PER_CHUNK,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return each customer's state with arrays of their drift days and alert severities, in alert order.

    To limit skew, alerts are sorted in chunks and compacted to one digit per severity plus the non-null drifts. Only
    the compacted chunks are merged in a single task, however many alerts an account has. If ``earlier`` histories are
    given, ``alerts`` must contain only the alerts raised since.
    """
    severity_to_digit = {
        severity: str(index) for index, severity in enumerate(SEVERITIES.values())
    }
    decode_severity_expr = lookup(
        "digit", {digit: severity for severity, digit in severity_to_digit.items()}
    )
    encoding_exprs = {
        "chunk": f"alert_no DIV {alerts_per_chunk}",
        "digit": lookup("severity", severity_to_digit),
        **{
            kind: f"if(rule = '{kind}_drift', drift_days, NULL)"
            for kind in RECURRING_PAYMENT_FILTERS
        },
    }
    chunk_aggs = {
        "raised": f"sort_array(collect_list(struct(alert_no, digit, {', '.join(RECURRING_PAYMENT_FILTERS)})))"
    }
    chunks = (
        derive_columns(alerts, encoding_exprs)
        .groupBy(CUSTOMER_ID, "chunk")
        .agg(*to_agg_columns(chunk_aggs))
    )

    drift_fields = ", ".join(
        f"array_compact(raised.{kind}) AS {kind}" for kind in RECURRING_PAYMENT_FILTERS
    )
    customer_aggs = {
        "chunks": f"sort_array(collect_list(struct(chunk, array_join(raised.digit, '') AS digits, {drift_fields})))"
    }
    customer_chunks = chunks.groupBy(CUSTOMER_ID).agg(*to_agg_columns(customer_aggs))
    severities_expr = f"transform(split(array_join(chunks.digits, ''), ''), digit -> {decode_severity_expr})"
    history_exprs = {
        f"{kind}_drift_days": f"coalesce(flatten(chunks.{kind}), array())"
        for kind in RECURRING_PAYMENT_FILTERS
    }
    history_exprs["risk_alerts"] = f"coalesce({severities_expr}, array())"

    joined_df = states.join(customer_chunks.hint("merge"), CUSTOMER_ID, "left")
    if earlier is not None:
        previous_histories = earlier.selectExpr(
            CUSTOMER_ID, f"struct({', '.join(history_exprs)}) AS told"
        )
        joined_df = joined_df.join(
            previous_histories.hint("merge"), CUSTOMER_ID, "left"
        )
        history_exprs = {
            name: f"concat(coalesce(told.{name}, array()), {expr})"
            for name, expr in history_exprs.items()
        }
    return derive_columns(joined_df, history_exprs).select(
        CUSTOMER_ID,
        "last_salary_date",
        "salary_drift_days",
        "last_utility_date",
        "utility_drift_days",
        "atm_count",
        "failed_emi",
        "current_balance",
        "risk_alerts",
        "stream_zone",
    )


def get_reconciliation_counts(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize the written events and alerts per customer, to reconcile with the source after an outage."""
    agg_exprs = {
        "events_applied": "count(event_id)",
        "alerts": "count(alert_no)",
        "last_event_id": "max(event_id)",
        "total_drift_days": "max_by(salary_drift_total + utility_drift_total, event_id)",
        "atm_count": "max_by(atm_count, event_id)",
        "failed_emi": "max_by(failed_emi, event_id)",
        "current_balance": "max_by(current_balance, event_id)",
        "stream_zone": "max_by(stream_zone, event_id)",
    }
    combined_df = union_all([ledger, alerts.select(CUSTOMER_ID, "alert_no")])
    return combined_df.groupBy(CUSTOMER_ID).agg(*to_agg_columns(agg_exprs))


def _get_drift_alerts(ledger: DataFrame, kind: str) -> DataFrame:
    return ledger.filter(f"{kind}_drift IS NOT NULL").selectExpr(
        "event_id",
        CUSTOMER_ID,
        "event_time",
        f"previous_{kind}_date AS previous_time",
        f"{whole_days_between('previous_time', 'event_time')} AS gap_days",
        f"{kind}_drift AS drift_days",
    )
