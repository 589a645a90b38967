"""Tests that the feed monitor's work scales with batch size, not history. All accounts and malformed lines are synthetic."""

import json
import re
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from earlywarn.operators import skew
from earlywarn.sources.storage import SUCCESS_MARKER
from earlywarn.streaming import feed as feed_module
from earlywarn.streaming.feed import FeedMonitor
from earlywarn.streaming.inbox import AlertInbox
from earlywarn.streaming.ledger import build_ledger, get_closing_states
from earlywarn.streaming.monitor import TransactionMonitor
from earlywarn.streaming.published import (
    CustomerHistoryTable,
    update_customer_histories,
)
from earlywarn.streaming.views import alert_log, build_customer_histories
from tests import brute_force
from tests.helpers import assert_same_rows, collect_column, collect_rows, table
from tests.test_monitor import (
    ALERT_COLUMNS,
    FAILED_DEBIT,
    make_event,
    numbered,
    make_random_events,
    transactions,
)


def fill_null_fields(events: list[dict]) -> list[dict]:
    """Replace null or missing fields with defaults, since the feed rejects nulls."""
    defaults = {
        "merchant_category": "DINING",
        "txn_type": "DEBIT",
        "balance_after": 0.0,
        "amount": 1.0,
    }
    return [
        defaults | {name: value for name, value in record.items() if value is not None}
        for record in events
    ]


def make_feed_lines(events: list[dict]) -> list[dict]:
    def serialize_payload(record: dict) -> str:
        feed_fields = {
            "timestamp": record["event_time"].strftime("%Y-%m-%dT%H:%M:%SZ"),
            "type": record["txn_type"],
        }
        return json.dumps(record | feed_fields, default=str)

    return [
        {"line_id": record["event_id"], "payload": serialize_payload(record)}
        for record in fill_null_fields(events)
    ]


def make_feed_monitor(spark, base_dir, **options) -> FeedMonitor:
    (base_dir / "inbox").mkdir(exist_ok=True)
    return FeedMonitor(
        spark,
        *(str(base_dir / name) for name in ("inbox", "output", "checkpoint")),
        **options
    )


def crash(*_, **__):
    raise RuntimeError("made-up outage")


@pytest.mark.parametrize(
    "enveloped", [True, False], ids=["numbered lines", "bare lines"]
)
def test_backlog_is_parsed_in_bounded_chunks_in_arrival_order(
    spark, tmp_path, monkeypatch, enveloped
):
    events = fill_null_fields(make_random_events(240, seed=12))
    # Numbered lines are written to the file in reverse arrival order.
    raw_lines = [
        json.dumps(line) if enveloped else line["payload"]
        for line in make_feed_lines(events)
    ]
    failing_feed = make_feed_monitor(
        spark, tmp_path, numbered=enveloped, part_lines=100
    )
    (tmp_path / "inbox/backlog.json").write_text(
        "\n".join([*(raw_lines[::-1] if enveloped else raw_lines), "{cut off"])
    )

    chunk_sizes = []
    original_check_lines = feed_module.check_lines

    def check_lines_spy(lines_df):
        chunk_sizes.append(lines_df.count())
        return crash() if len(chunk_sizes) == 2 else original_check_lines(lines_df)

    monkeypatch.setattr(feed_module, "check_lines", check_lines_spy)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        failing_feed.catch_up()
    assert (
        failing_feed.alerts().count()
        == len(brute_force.alerts(events[: chunk_sizes[0] - enveloped]))
        > 0
    )

    resumed_feed = make_feed_monitor(spark, tmp_path, numbered=enveloped, part_lines=7)
    resumed_feed.catch_up()
    assert (
        len(chunk_sizes) == 2 + 3
        and max(chunk_sizes) <= 100
        and sum(chunk_sizes[2:]) == 241
    )
    first_line_id = 0 if enveloped else 1
    expected = [
        alert | {"event_id": alert["event_id"] + first_line_id}
        for alert in brute_force.alerts(events)
    ]
    assert_same_rows(resumed_feed.alerts().select(*ALERT_COLUMNS), expected)
    assert [
        row["payload"] for row in collect_rows(resumed_feed.intake.quarantine.read())
    ] == ["{cut off"]


def test_history_snapshot_requires_only_previous_snapshot_and_new_alerts(
    spark, tmp_path
):
    events = fill_null_fields(make_random_events(300, seed=13))
    inbox = AlertInbox(spark, str(tmp_path / "output"))
    feed = make_feed_monitor(spark, tmp_path)
    for batch_id in range(3):
        feed(
            table(
                spark,
                "transaction_feed",
                make_feed_lines(events[100 * batch_id : 100 * batch_id + 100]),
            ),
            batch_id,
        )
        feed.publish_states()
        for name in ("ledger", "alerts"):
            for path in (tmp_path / "output" / name).rglob("*.parquet"):
                path.write_bytes(b"unreadable")
    ledger_df = build_ledger(transactions(spark, events))
    expected = collect_rows(
        build_customer_histories(get_closing_states(ledger_df), alert_log(ledger_df))
    )
    assert_same_rows(inbox.stories(), expected)
    assert sorted(
        path.name for path in tmp_path.glob("output/customer_states/step=*")
    ) == ["step=2", "step=3"]

    uncommitted_dir = tmp_path / "output/customer_states/step=4"
    inbox.stories().limit(1).write.parquet(str(uncommitted_dir))
    (uncommitted_dir / SUCCESS_MARKER).unlink()
    assert_same_rows(inbox.stories(), expected)


def test_updates_only_active_customer_histories_without_reading_state(
    spark, tmp_path, monkeypatch
):
    first_batch = [
        make_event(0, "SALARY"),
        make_event(40, "SALARY"),
        make_event(1, None, FAILED_DEBIT, "quiet"),
    ]
    second_batch = [
        make_event(80, "SALARY", balance_after=1.0),
        make_event(81, None, FAILED_DEBIT, "new"),
    ]
    third_batch = [
        make_event(2, "DINING", balance_after=2.0),
        make_event(82, None, FAILED_DEBIT, "new"),
    ]
    events = numbered(first_batch + second_batch + third_batch)
    monitor = TransactionMonitor(
        spark, str(tmp_path / "output"), str(tmp_path / "checkpoint")
    )
    history_table = CustomerHistoryTable(spark, str(tmp_path / "output"))

    monitor(transactions(spark, events[:3]), 0)
    previous_df = history_table.publish(monitor)
    monitor(transactions(spark, events[3:5]), 1)
    monitor(transactions(spark, events[5:]), 2)
    for path in (tmp_path / "checkpoint/customers").rglob("*.parquet"):
        path.write_bytes(b"unreadable")

    ledger_df = build_ledger(transactions(spark, events))
    changes_df = monitor.recorded(range(1, 3))
    expected = collect_rows(
        build_customer_histories(get_closing_states(ledger_df), alert_log(ledger_df))
    )
    assert_same_rows(history_table.publish(monitor), expected)
    plan = (
        update_customer_histories(previous_df, changes_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert sorted(re.findall(r"BroadcastHashJoin .*(LeftAnti|LeftSemi)", plan)) == [
        "LeftAnti",
        "LeftSemi",
    ]

    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    assert_same_rows(update_customer_histories(previous_df, changes_df), expected)


def test_recent_alerts_use_partition_pruning_and_retried_batch_keeps_its_date(
    spark, tmp_path
):
    inbox = AlertInbox(spark, str(tmp_path / "output"))

    def run_batch(batch_id: int, day: int, should_fail: bool = False) -> None:
        feed = make_feed_monitor(spark, tmp_path)
        feed.alert_log.today = lambda: date(2025, 3, day)
        if should_fail:
            feed.monitor.state.upsert = crash
        feed(
            table(
                spark,
                "transaction_feed",
                make_feed_lines(
                    numbered([make_event(-batch_id, None, FAILED_DEBIT)], batch_id)
                ),
            ),
            batch_id,
        )

    run_batch(0, day=1)
    with pytest.raises(RuntimeError, match="made-up outage"):
        run_batch(1, day=2, should_fail=True)
    assert collect_column(inbox.messages(), "line_id", "alert_no") == [0]
    run_batch(1, day=3)
    run_batch(2, day=3)

    assert collect_column(inbox.messages(), "line_id", "alert_no") == [0, 1, 2]
    recent_df = inbox.messages(since=date(2025, 3, 3))
    assert [(row["line_id"], row["failed_emi"]) for row in collect_rows(recent_df)] == [
        (2, 3)
    ]
    alert_files = [name for name in recent_df.inputFiles() if "/alerts/" in name]
    assert alert_files and all(
        "raised_on=2025-03-03/step=2/" in name for name in alert_files
    )
    assert inbox.messages(since=date(2025, 3, 4)).count() == 0
