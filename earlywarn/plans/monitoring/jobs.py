"""Jobs that monitor account transactions.

The streaming jobs replay a stored table in arrival order through the same handlers used for live streams,
and return the stream's output. When rerun with the same folders, a job processes only new rows.
"""

from pyspark.sql import DataFrame, SparkSession

from earlywarn.features.cashflow import build_cashflow
from earlywarn.plans.outputs import (
    resolve_output_folder,
    publish,
    resolve_stream_folders,
)
from earlywarn.sources.tables import Tables
from earlywarn.sources.transaction_feed import check_lines, rejected_lines
from earlywarn.streaming import archive, views
from earlywarn.streaming.backtest import CANDIDATE_THRESHOLDS, backtest_rules
from earlywarn.streaming.daily_alerts import DailyAlertAggregator
from earlywarn.streaming.event_time import EventTimeMonitor
from earlywarn.streaming.feed import FeedIngestor, FeedMonitor, read_feed_stream
from earlywarn.streaming.inbox import AlertInbox
from earlywarn.streaming.monitor import ALL_EVENTS_FILTER, TransactionMonitor, View
from earlywarn.streaming.rules import ANY_RULE_FILTER, RULE_FILTERS
from earlywarn.streaming.runner import (
    catch_up,
    deliver,
    get_inbox_pattern,
    replay_table,
    wait_until_idle,
)

# Late-event handling only has an effect across micro-batches, so the event-time job uses more of them.
EVENT_TIME_DELIVERIES = 8

POLLING_INTERVAL = "200 milliseconds"


def parse_transaction_feed(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Parse the stream of raw JSON lines into a typed transaction table."""
    output_path, checkpoint_path = resolve_stream_folders(
        spark, output_folder, checkpoint_folder
    )
    stream_df = read_feed_stream(
        spark, get_inbox_pattern(checkpoint_path), numbered=True
    )
    ingestor = FeedIngestor(spark, output_path, checkpoint_path)
    for _ in deliver(
        _read_feed(spark, data_folder), "line_id", checkpoint_path, file_format="json"
    ):
        catch_up(stream_df, ingestor, checkpoint_path)
    return ingestor.transactions.read()


def transaction_feed_rejects(
    spark: SparkSession, data_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Quarantine invalid feed lines, each with its rejection reason."""
    rejected_df = rejected_lines(check_lines(_read_feed(spark, data_folder)))
    return publish(rejected_df, output_folder, "quarantine")


def monitor_transaction_feed(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Apply all four alert rules to the raw feed and publish each customer's final risk state."""
    folders = resolve_stream_folders(spark, output_folder, checkpoint_folder)
    return _run_feed_monitor(
        _read_feed(spark, data_folder), folders, history=None
    ).publish_states()


def monitor_alert_inbox(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Publish each feed alert as a message with the customer's current state while the monitor is still running."""
    output_path, checkpoint_path = resolve_stream_folders(
        spark, output_folder, checkpoint_folder
    )
    feed_monitor = FeedMonitor(
        spark,
        get_inbox_pattern(checkpoint_path),
        output_path,
        checkpoint_path,
        numbered=True,
    )
    query = feed_monitor.start(POLLING_INTERVAL, states_every=0)
    try:
        for _ in deliver(
            _read_feed(spark, data_folder),
            "line_id",
            checkpoint_path,
            file_format="json",
        ):
            wait_until_idle(query)
        return publish(
            AlertInbox(spark, output_path).messages(), output_path, "alert_inbox"
        )
    finally:
        query.stop()


def monitor_warm_start(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Bootstrap the monitor's state from the transaction archive and return the alerts raised by the feed."""
    folders = resolve_stream_folders(spark, output_folder, checkpoint_folder)
    alerts_df = _run_feed_monitor(
        _read_feed(spark, data_folder),
        folders,
        history=_read_transactions(spark, data_folder),
    ).alerts()
    return alerts_df.selectExpr(
        "event_id AS line_id",
        "rule",
        "customer_id",
        "event_time",
        "severity",
        "drift_days",
        "stream_zone",
    )


def stream_event_zones(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Emit every transaction with the customer's running drift, counters, balance and zone."""
    folders = resolve_stream_folders(spark, output_folder, checkpoint_folder)
    monitor = _replay_through_monitor(
        _read_transactions(spark, data_folder), folders, record=ALL_EVENTS_FILTER
    )
    return views.get_event_zones(monitor.ledger.read())


def stream_salary_drift(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Alert when a salary payment arrives more than 31 days after the previous one."""
    folders = resolve_stream_folders(spark, output_folder, checkpoint_folder)
    return _run_stream_view(
        _read_transactions(spark, data_folder),
        folders,
        RULE_FILTERS["salary_drift"],
        views.salary_drift_alerts,
    )


def stream_utility_drift(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Alert when a utility payment is made more than 31 days after the previous one."""
    folders = resolve_stream_folders(spark, output_folder, checkpoint_folder)
    return _run_stream_view(
        _read_transactions(spark, data_folder),
        folders,
        RULE_FILTERS["utility_drift"],
        views.utility_drift_alerts,
    )


def stream_cash_hoarding(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Alert once, on a customer's third cash withdrawal."""
    folders = resolve_stream_folders(spark, output_folder, checkpoint_folder)
    return _run_stream_view(
        _read_transactions(spark, data_folder),
        folders,
        RULE_FILTERS["cash_hoarding"],
        views.cash_hoarding_alerts,
    )


def stream_failed_debits(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Alert on every failed debit, with the customer's running count of failures."""
    folders = resolve_stream_folders(spark, output_folder, checkpoint_folder)
    return _run_stream_view(
        _read_transactions(spark, data_folder),
        folders,
        RULE_FILTERS["failed_debit"],
        views.failed_debit_alerts,
    )


def stream_alert_log(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Apply all four alert rules and log each customer's alerts in the order they were raised."""
    folders = resolve_stream_folders(spark, output_folder, checkpoint_folder)
    return _run_stream_view(
        _read_transactions(spark, data_folder),
        folders,
        ANY_RULE_FILTER,
        views.alert_log,
    ).drop("stream_zone")


def stream_zone_escalations(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Notify only when a customer escalates to zone 7 or zone 9."""
    folders = resolve_stream_folders(spark, output_folder, checkpoint_folder)
    return _run_stream_view(
        _read_transactions(spark, data_folder),
        folders,
        ANY_RULE_FILTER,
        views.zone_escalations,
    )


def stream_state_upsert(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Upsert one row of current risk state per customer as transactions stream in."""
    folders = resolve_stream_folders(spark, output_folder, checkpoint_folder)
    states_df = _replay_through_monitor(
        _read_transactions(spark, data_folder), folders
    ).state.read()
    return states_df.drop("drift_alerts", "first_atm_event_id", "latest_event_time")


def stream_daily_alerts(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Maintain daily alert counts per rule, updating earlier days when late events arrive."""
    output_path, checkpoint_path = resolve_stream_folders(
        spark, output_folder, checkpoint_folder
    )
    aggregator = DailyAlertAggregator(spark, output_path, checkpoint_path)
    replay_table(
        _read_transactions(spark, data_folder).filter(ANY_RULE_FILTER),
        "event_id",
        aggregator,
        checkpoint_path,
    )
    return aggregator.counts.read()


def stream_event_time_monitor(
    spark: SparkSession,
    data_folder: str,
    output_folder: str | None = None,
    checkpoint_folder: str | None = None,
) -> DataFrame:
    """Apply the alert rules in event-time order, with an allowed lateness of one week."""
    output_path, checkpoint_path = resolve_stream_folders(
        spark, output_folder, checkpoint_folder
    )
    monitor = EventTimeMonitor(spark, output_path, checkpoint_path)
    replay_table(
        _read_transactions(spark, data_folder),
        "event_id",
        monitor,
        checkpoint_path,
        EVENT_TIME_DELIVERIES,
    )
    return monitor.alerts()


def backfill_customer_state(
    spark: SparkSession, data_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Backfill every customer's risk state from the archive in one batch, in event-time order."""
    states_df = archive.rebuild_states(_read_transactions(spark, data_folder))
    return publish(states_df, output_folder, "customer_states")


def late_event_impact(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find customers whose live drift or zone is incorrect because of late or duplicate events."""
    return archive.compute_late_event_impact(_read_transactions(spark, data_folder))


def approximate_affected_customers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate how many distinct customers were active, withdrew cash or had a failed debit, per month and overall."""
    return archive.estimate_affected_customers(_read_transactions(spark, data_folder))


def backtest_alert_rules(
    spark: SparkSession, data_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Backtest how often and how early each rule predicts a first failed debit, at current and candidate thresholds."""
    return backtest_rules(
        _read_transactions(spark, data_folder),
        CANDIDATE_THRESHOLDS,
        resolve_output_folder(spark, output_folder),
    )


def build_cashflow_signals(
    spark: SparkSession, data_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Compute each customer's monthly cash flows, closing balance and their changes from the archive and feed."""
    return build_cashflow(
        _read_transactions(spark, data_folder),
        _read_feed(spark, data_folder),
        resolve_output_folder(spark, output_folder),
    )


def _read_transactions(spark: SparkSession, data_folder: str) -> DataFrame:
    return Tables(spark, data_folder).raw("bank_transactions")


def _read_feed(spark: SparkSession, data_folder: str) -> DataFrame:
    return Tables(spark, data_folder).raw("transaction_feed")


def _replay_through_monitor(
    events: DataFrame, folders: tuple[str, str], **options
) -> TransactionMonitor:
    output_path, checkpoint_path = folders
    monitor = TransactionMonitor(
        events.sparkSession, output_path, checkpoint_path, **options
    )
    replay_table(events, "event_id", monitor, checkpoint_path)
    return monitor


def _run_stream_view(
    events: DataFrame, folders: tuple[str, str], event_filter: str, view: View
) -> DataFrame:
    return _replay_through_monitor(
        events.filter(event_filter), folders, views={"notices": view}
    ).read("notices")


def _run_feed_monitor(
    feed_df: DataFrame, folders: tuple[str, str], history: DataFrame | None
) -> FeedMonitor:
    output_path, checkpoint_path = folders
    feed_monitor = FeedMonitor(
        feed_df.sparkSession,
        get_inbox_pattern(checkpoint_path),
        output_path,
        checkpoint_path,
        numbered=True,
    )
    if history is not None:
        feed_monitor.monitor.warm_start(history)
    for _ in deliver(feed_df, "line_id", checkpoint_path, file_format="json"):
        feed_monitor.catch_up()
    return feed_monitor
