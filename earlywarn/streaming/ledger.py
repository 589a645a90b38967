"""Apply the alert rules to a batch of live or archived transactions.

The result is a ledger: one row per event, with the customer's state after that event. Although the
rules look sequential, any run of consecutive events reduces to a partial aggregate (a *span*), and
spans can be merged with cumulative window functions. A single event, a stored state and a whole
segment of a history are all spans. This lets a skewed account be split across many tasks: each
segment is aggregated, a prefix scan over those aggregates gives each segment's starting state, and
the segments are then processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earlywarn.functions.numeric import sum_terms, flag, or_zero
from earlywarn.functions.sql import derive_columns
from earlywarn.operators.reshape import union_all
from earlywarn.operators.skew import segment_histories
from earlywarn.streaming.rules import (
    RECURRING_PAYMENT_FILTERS,
    RULE_FILTERS,
    RuleThresholds,
)

CUSTOMER_ID = "customer_id"

ARRIVAL_ORDER = ("event_id",)
EVENT_TIME_ORDER = ("event_time", "event_id")

# Average rows per segment. A batch with only a few segments is faster to process without splitting.
SEGMENT_ROWS = 25_000
MIN_BOUNDARIES = 4

# Per-customer state schema. State size is constant regardless of history length.
STATE = {
    "last_event_id": "bigint",
    "events_applied": "bigint",
    "last_salary_date": "timestamp",
    "salary_drift_total": "bigint",
    "last_utility_date": "timestamp",
    "utility_drift_total": "bigint",
    "atm_count": "bigint",
    "failed_emi": "bigint",
    "current_balance": "double",
    "stream_zone": "int",
    "drift_alerts": "bigint",
    "first_atm_event_id": "bigint",
    "latest_event_time": "timestamp",
}

_EVENT_SPAN_EXPRS = {
    "last_event_id": "event_id",
    "events_applied": "1L",
    **{
        f"first_{kind}_date": f"if({condition}, event_time, NULL)"
        for kind, condition in RECURRING_PAYMENT_FILTERS.items()
    },
    **{
        f"last_{kind}_date": f"if({condition}, event_time, NULL)"
        for kind, condition in RECURRING_PAYMENT_FILTERS.items()
    },
    "salary_drift_total": "0L",
    "utility_drift_total": "0L",
    "drift_alerts": "0L",
    "atm_count": f"bigint({flag(RULE_FILTERS['cash_hoarding'])})",
    "first_atm_event_id": f"if({RULE_FILTERS['cash_hoarding']}, event_id, NULL)",
    "failed_emi": f"bigint({flag(RULE_FILTERS['failed_debit'])})",
    "current_balance": "balance_after",
    "latest_event_time": "event_time",
}


def build_ledger(
    events: DataFrame,
    initial_states: DataFrame | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
    rules: RuleThresholds = RuleThresholds(),
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Build the ledger by applying each customer's ``events`` in ``order``, starting from ``initial_states``.

    In addition to the event and ``STATE`` columns, each row has:

    - ``previous_salary_date`` and ``salary_drift`` (null unless the event raises that alert),
      and the equivalent columns for utilities;
    - ``hoards_cash`` and ``debit_failed``, true if the event raises those alerts;
    - ``alerts_raised``, the customer's running alert count, and their ``previous_zone``;
    - ``closes_batch``, true on the customer's last event.
    """
    event_count = events.count()
    num_boundaries = event_count // segment_rows
    start_states = (
        []
        if initial_states is None
        else [derive_columns(initial_states, {"segment": "0"})]
    )
    if num_boundaries < MIN_BOUNDARIES:
        spans = derive_columns(
            events, {"segment": "0", "last_segment": "0", **_EVENT_SPAN_EXPRS}
        )
    else:
        spans = derive_columns(
            segment_histories(events, CUSTOMER_ID, order, num_boundaries, event_count),
            _EVENT_SPAN_EXPRS,
        )
        start_states = [
            _compute_segment_start_states(spans, start_states, order, rules)
        ]

    # A starting state has a null event ID and time, so it sorts before the events in its segment.
    accumulated_df = _accumulate_spans(
        union_all([spans, *start_states]), [CUSTOMER_ID, "segment"], order, rules
    )
    event_rows = accumulated_df.filter("event_id IS NOT NULL")
    drift_total = "salary_drift_total + utility_drift_total"
    output_exprs = {
        "hoards_cash": f"({RULE_FILTERS['cash_hoarding']}) IS TRUE AND atm_count = {rules.hoarding_withdrawals}",
        "debit_failed": f"({RULE_FILTERS['failed_debit']}) IS TRUE",
        "alerts_raised": f"drift_alerts + failed_emi + int(atm_count >= {rules.hoarding_withdrawals})",
        "stream_zone": rules.zone(drift_total, "failed_emi"),
        "previous_zone": rules.zone(
            f"{drift_total} - coalesce(salary_drift, utility_drift, 0)",
            "failed_emi - int(debit_failed)",
        ),
        "closes_batch": "closes_window AND segment = last_segment",
    }
    temp_columns = (
        "window_hash",
        "segment",
        "last_segment",
        "closes_window",
        "first_salary_date",
        "first_utility_date",
    )
    return derive_columns(event_rows, output_exprs).drop(*temp_columns)


def get_closing_states(ledger: DataFrame) -> DataFrame:
    """Return each customer's ``STATE`` after their last event in a single batch's ledger."""
    return ledger.filter("closes_batch").selectExpr(CUSTOMER_ID, *STATE)


def _compute_segment_start_states(
    spans: DataFrame,
    initial_states: Sequence[DataFrame],
    order: Sequence[str],
    rules: RuleThresholds,
) -> DataFrame:
    """Compute each segment's starting state by merging the initial state with all preceding segments."""
    multi_segment_spans = spans.filter("last_segment > 0")
    within_segment_df = _accumulate_spans(
        multi_segment_spans, [CUSTOMER_ID, "segment"], order, rules
    )
    segment_summaries = within_segment_df.filter("closes_window").selectExpr(
        CUSTOMER_ID, "segment AS turn", *_EVENT_SPAN_EXPRS
    )
    # An initial state has a null turn, so it sorts first. If no summary follows it, it is assigned to segment 0.
    window_spec = _build_window_spec([CUSTOMER_ID], ["turn"])
    next_segment_expr = f"coalesce(lead(turn) OVER ({window_spec}), if(turn IS NULL, 0, NULL)) AS segment"
    cumulative_df = _accumulate_spans(
        union_all([segment_summaries, *initial_states]), [CUSTOMER_ID], ["turn"], rules
    )
    return cumulative_df.selectExpr(
        CUSTOMER_ID, next_segment_expr, *_EVENT_SPAN_EXPRS
    ).filter("segment IS NOT NULL")


def _accumulate_spans(
    spans: DataFrame, keys: Sequence[str], order: Sequence[str], rules: RuleThresholds
) -> DataFrame:
    """Merge each span with all preceding spans in its window partition.

    Totals are cumulative and include any drift between the last payment before a span and the first one within it.
    """
    # Lead with a hash: Spark's prefix sort uses the first eight bytes of the first key, which account numbers often share.
    spans = derive_columns(spans, {"window_hash": f"xxhash64({', '.join(keys)})"})
    window_spec = _build_window_spec(keys, order)
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    over_cumulative = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"

    previous_date_exprs = {}
    drift_exprs = {}
    running_exprs = {}
    for kind in RECURRING_PAYMENT_FILTERS:
        first_col = f"first_{kind}_date"
        last_col = f"last_{kind}_date"
        total_col = f"{kind}_drift_total"
        previous_date_exprs[f"previous_{kind}_date"] = (
            f"last({last_col}) IGNORE NULLS {over_preceding}"
        )
        drift_exprs[f"{kind}_drift"] = drift = rules.drift(
            f"previous_{kind}_date", first_col
        )
        running_exprs[first_col] = f"first({first_col}) IGNORE NULLS {over_cumulative}"
        running_exprs[last_col] = f"last({last_col}) IGNORE NULLS {over_cumulative}"
        running_exprs[total_col] = (
            f"sum({total_col} + {or_zero(drift)}) {over_cumulative}"
        )

    new_alerts = sum_terms(
        f"int({drift} IS NOT NULL)" for drift in drift_exprs.values()
    )
    running_exprs |= {
        **{
            name: f"sum({name}) {over_cumulative}"
            for name in ("events_applied", "atm_count", "failed_emi")
        },
        "drift_alerts": f"sum(drift_alerts + {new_alerts}) {over_cumulative}",
        "first_atm_event_id": f"first(first_atm_event_id) IGNORE NULLS {over_cumulative}",
        "latest_event_time": f"max(latest_event_time) {over_cumulative}",
        "closes_window": f"lead(events_applied) OVER ({window_spec}) IS NULL",
    }
    return derive_columns(
        derive_columns(spans, previous_date_exprs), running_exprs | drift_exprs
    )


def _build_window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY window_hash, {', '.join(keys)} ORDER BY {', '.join(order)}"
