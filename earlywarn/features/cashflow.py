"""Monthly cash flow per customer, computed from the transaction archive and the subsequent feed."""

from pyspark.sql import DataFrame

from earlywarn.functions.numeric import or_zero
from earlywarn.functions.sql import derive_columns, literal, to_agg_columns
from earlywarn.functions.times import utc_date
from earlywarn.operators.cleaning import nullify_non_finite
from earlywarn.sources.schemas import TRANSACTION_SCHEMA
from earlywarn.sources.storage import materialize, write_tables
from earlywarn.sources.transaction_feed import (
    accepted_events,
    check_lines,
    rejected_lines,
)
from earlywarn.streaming.ledger import CUSTOMER_ID
from earlywarn.streaming.rules import RULE_FILTERS

# Components of net flow that indicate financial stress, mapped to their merchant categories.
FLOW_CATEGORIES = {
    "salary_flow": "SALARY",
    "cash_flow": "ATM_WITHDRAWAL",
    "lending_app_flow": "LENDING_APP_REPAYMENT",
    "dining_flow": "DINING",
}

_PAYLOAD_COLUMNS = [name for name in TRANSACTION_SCHEMA if name != "event_id"]
_NOT_FAILED_DEBIT = f"({RULE_FILTERS['failed_debit']}) IS NOT TRUE"
_MONTHLY_AGGS = {
    "events": "count(*)",
    "failed_debits": f"count_if({RULE_FILTERS['failed_debit']})",
    "net_flow": f"sum(if({_NOT_FAILED_DEBIT}, amount, NULL))",
    **{
        name: f"sum(if({_NOT_FAILED_DEBIT} AND merchant_category = {literal(category)}, amount, NULL))"
        for name, category in FLOW_CATEGORIES.items()
    },
}


def build_cashflow(
    archive_df: DataFrame, feed_df: DataFrame, output_folder: str
) -> DataFrame:
    """Write and return ``cashflow_signals``, and write invalid feed lines to ``quarantine``. Both are overwritten."""
    validated_df = materialize(check_lines(feed_df), "lines")
    signals_df = aggregate_monthly_cashflow(archive_df, accepted_events(validated_df))
    tables = {
        "cashflow_signals": signals_df,
        "quarantine": rejected_lines(validated_df),
    }
    return write_tables(tables, output_folder)["cashflow_signals"]


def aggregate_monthly_cashflow(
    archive_df: DataFrame, feed_events_df: DataFrame
) -> DataFrame:
    """Return one row per customer and UTC month from their first event to their last, including inactive months.

    Redelivered events are deduplicated, and NaN and infinite values are treated as null. Failed debits are excluded
    from flow amounts. ``closing_balance`` is the latest non-null balance; timestamp ties go to the later arrival,
    with all archive events ordered before the feed. ``salary_change`` and ``balance_change`` are month over month.
    Events are pre-aggregated by month before the window functions move each customer's rows into a single task.
    """
    event_date = utc_date("event_time")
    events_df = derive_columns(
        _deduplicate_events(archive_df, feed_events_df),
        {"month": f"12 * year({event_date}) + month({event_date}) - 1"},
    )
    balance_agg = {
        "balance": "max_by(balance_after, struct(event_time, arrival)) FILTER (WHERE balance_after IS NOT NULL)"
    }
    monthly_df = events_df.groupBy(CUSTOMER_ID, "month").agg(
        *to_agg_columns(_MONTHLY_AGGS | balance_agg)
    )

    window = f"OVER (PARTITION BY {CUSTOMER_ID} ORDER BY month)"
    window_exprs = {
        "closing_balance": f"last(balance) IGNORE NULLS {window}",
        "next_active": f"lead(month) {window}",
    }
    gap_fill_expr = (
        "explode(sequence(0, coalesce(next_active - month - 1, 0))) AS quiet"
    )
    gap_filled_df = derive_columns(
        derive_columns(monthly_df, window_exprs).selectExpr("*", gap_fill_expr),
        {
            "month": "month + quiet",
            **{name: f"if(quiet = 0, {or_zero(name)}, 0)" for name in _MONTHLY_AGGS},
        },
    )
    return gap_filled_df.selectExpr(
        CUSTOMER_ID,
        "add_months(DATE '2000-01-01', month - 12 * 2000) AS month_start",
        *_MONTHLY_AGGS,
        "closing_balance",
        f"salary_flow - lag(salary_flow) {window} AS salary_change",
        f"closing_balance - lag(closing_balance) {window} AS balance_change",
    )


def _deduplicate_events(archive_df: DataFrame, feed_events_df: DataFrame) -> DataFrame:
    """Deduplicate events by payload, keeping the earliest ``arrival``.

    ``arrival`` is a sequence number, offset so that every feed line sorts after the archive.
    """
    archive_arrivals_df = archive_df.selectExpr(
        *_PAYLOAD_COLUMNS, "CAST(event_id AS decimal(21, 0)) AS arrival"
    )
    feed_arrivals_df = feed_events_df.selectExpr(
        *_PAYLOAD_COLUMNS, f"line_id + {1 << 64} AS arrival"
    )
    return (
        nullify_non_finite(archive_arrivals_df.unionByName(feed_arrivals_df))
        .groupBy(_PAYLOAD_COLUMNS)
        .agg(*to_agg_columns({"arrival": "min(arrival)"}))
    )
