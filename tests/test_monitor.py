"""Tests for the alert rules in batch and streaming modes. All accounts are synthetic."""

import json
import os
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from earlywarn.plans.monitoring import jobs
from earlywarn.streaming import runner, views
from earlywarn.streaming.archive import compute_late_event_impact, rebuild_states
from earlywarn.streaming.daily_alerts import DailyAlertAggregator
from earlywarn.streaming.event_time import EventTimeMonitor
from earlywarn.streaming.feed import FeedMonitor
from earlywarn.streaming.inbox import AlertInbox
from earlywarn.streaming.ledger import (
    ARRIVAL_ORDER,
    EVENT_TIME_ORDER,
    build_ledger,
    get_closing_states,
)
from earlywarn.streaming.monitor import (
    ALL_EVENTS_FILTER,
    TransactionMonitor,
    monitor_folder,
)
from earlywarn.streaming.rules import SEVERITIES
from tests import brute_force
from tests.helpers import (
    assert_row_contains,
    assert_same_rows,
    collect_column,
    index_by_key,
    collect_rows,
    table,
    write_input_tables,
)

START = datetime(2024, 1, 1, tzinfo=UTC)
FAILED_DEBIT = "DEBIT_FAILED_NSF"
ALERT_COLUMNS = ("customer_id", "alert_no", "event_id", "rule", "drift_days")
ONE_SECOND_IN_DAYS = 1 / 86_400


def make_event(
    day: float,
    category: str | None,
    txn_type: str | None = "DEBIT",
    customer: str = "A",
    **overrides,
) -> dict:
    event_time = START + timedelta(seconds=round(day * 86_400))
    return {
        "customer_id": customer,
        "event_time": event_time,
        "merchant_category": category,
        "txn_type": txn_type,
        **overrides,
    }


def numbered(events: list[dict], first: int = 0) -> list[dict]:
    return [record | {"event_id": first + index} for index, record in enumerate(events)]


def transactions(spark, events: list[dict]):
    return table(spark, "bank_transactions", events)


def make_random_events(count: int, seed: int) -> list[dict]:
    """Generate skewed events (about half from one account) with late arrivals, tied timestamps and nulls."""
    rng = random.Random(seed)
    categories = [
        "SALARY",
        "UTILITIES",
        "ATM_WITHDRAWAL",
        "salary",
        "DINING",
        "DINING",
        "DINING",
        None,
    ]
    return numbered(
        [
            make_event(
                3 * (index // 2) - rng.choice([0, 0, 0, 0, 70]),
                rng.choice(categories),
                rng.choice([FAILED_DEBIT, None] + ["DEBIT"] * 40),
                rng.choice(["pooled"] * 20 + [f"own {number}" for number in range(20)]),
                balance_after=rng.choice([None, float(index)]),
            )
            for index in range(count)
        ]
    )


class TestRules:
    def ledger(self, spark, events):
        return build_ledger(transactions(spark, numbered(events)))

    def test_rebuilds_states_for_healthy_and_stressed_customers(self, spark):
        schedules = {
            "healthy": {
                "SALARY": [1, 31, 61],
                "UTILITIES": [5, 35, 65],
                "DINING": range(7, 90, 7),
            },
            "stressed": {
                "SALARY": [1, 35, 69],
                "UTILITIES": [5, 42, 79],
                "ATM_WITHDRAWAL": [8, 12, 18, 38, 84],
            },
        }
        events = [
            make_event(day, category, customer=customer)
            for customer, schedule in schedules.items()
            for category, days in schedule.items()
            for day in days
        ]
        events.append(
            make_event(
                88, "EMI_AUTO_DEBIT", FAILED_DEBIT, "stressed", balance_after=9_800.0
            )
        )
        states = index_by_key(
            rebuild_states(transactions(spark, numbered(events[::-1]))), "customer_id"
        )
        assert_row_contains(
            states["healthy"],
            salary_drift_days=[],
            utility_drift_days=[],
            risk_alerts=[],
            stream_zone=None,
        )
        assert_row_contains(
            states["stressed"],
            last_salary_date=START + timedelta(69),
            salary_drift_days=[4, 4],
            utility_drift_days=[7, 7],
            atm_count=5,
            failed_emi=1,
            current_balance=9_800,
            risk_alerts=[
                "METRIC",
                "EXCEPTION",
                "WARNING",
                "EXCEPTION",
                "WARNING",
                "CRITICAL",
            ],
            stream_zone=9,
        )

    def test_drift_requires_gap_of_at_least_32_full_days(self, spark):
        days = [0, 31, 63 - ONE_SECOND_IN_DAYS, 95 - ONE_SECOND_IN_DAYS]
        ledger_df = self.ledger(spark, [make_event(day, "SALARY") for day in days])
        assert collect_column(ledger_df, "salary_drift", "event_id") == [
            None,
            None,
            None,
            2,
        ]

    def test_zone_escalates_above_5_and_15_drift_days(self, spark):
        events = [
            make_event(day, "UTILITIES", customer=f"{n:02}")
            for n in (5, 6, 15, 16)
            for day in (0, 30 + n)
        ]
        assert collect_column(
            get_closing_states(self.ledger(spark, events)), "stream_zone", "customer_id"
        ) == [None, 7, 7, 9]

    def test_one_event_can_raise_two_alerts(self, spark):
        events = [
            make_event(0, "UTILITIES"),
            make_event(40, "UTILITIES", FAILED_DEBIT),
            make_event(41, None, FAILED_DEBIT),
        ]
        ledger_df = self.ledger(spark, events)
        assert collect_column(views.alert_log(ledger_df), "rule", "alert_no") == [
            "utility_drift",
            "failed_debit",
            "failed_debit",
        ]
        (escalation,) = collect_rows(views.zone_escalations(ledger_df))
        assert_row_contains(
            escalation,
            from_zone=None,
            to_zone=9,
            total_drift_days=10,
            cause="failed_debit",
        )

    def test_late_salary_event_inflates_next_gap_only_in_arrival_order(self, spark):
        events = numbered([make_event(day, "SALARY") for day in (30, 0, 60, 0)])
        (impact,) = collect_rows(compute_late_event_impact(transactions(spark, events)))
        assert_row_contains(
            impact,
            events=4,
            redelivered_events=1,
            late_events=1,
            live_drift_days=30,
            live_zone=9,
        )
        assert_row_contains(
            impact,
            clean_drift_days=0,
            clean_alerts=0,
            clean_zone=None,
            zone_differs=True,
        )

    @pytest.mark.parametrize(
        "order", [ARRIVAL_ORDER, EVENT_TIME_ORDER], ids=["by arrival", "by time"]
    )
    def test_segmenting_skewed_account_preserves_ledger(self, spark, order):
        events = sorted(
            make_random_events(1_500, seed=8),
            key=lambda record: [record[name] for name in order],
        )
        expected_df = build_ledger(transactions(spark, events), order=order)
        assert_same_rows(
            views.alert_log(expected_df).select(*ALERT_COLUMNS),
            brute_force.alerts(events),
        )
        segmented_df = build_ledger(
            transactions(spark, events), order=order, segment_rows=50
        )
        assert_same_rows(segmented_df.select(expected_df.columns), expected_df)

        previous_df = build_ledger(transactions(spark, events[:400]), order=order)
        initial_state_df = spark.createDataFrame(
            get_closing_states(previous_df).toArrow()
        )
        incremental_df = build_ledger(
            transactions(spark, events[400:]).repartition(5),
            initial_state_df,
            order,
            segment_rows=7,
        )
        new_event_ids = {record["event_id"] for record in events[400:]}
        assert_same_rows(
            incremental_df.select(expected_df.columns),
            [
                row
                for row in collect_rows(expected_df)
                if row["event_id"] in new_event_ids
            ],
        )

    def test_builds_customer_histories_from_chunks(self, spark):
        events = make_random_events(1_500, seed=11)
        for record in events[::2]:
            record["txn_type"] = (
                FAILED_DEBIT if record["customer_id"] == "pooled" else None
            )
        ledger_df = build_ledger(transactions(spark, events))
        histories = index_by_key(
            views.build_customer_histories(
                get_closing_states(ledger_df), views.alert_log(ledger_df), 7
            ),
            "customer_id",
        )
        alerts = brute_force.alerts(events)
        assert len(histories["pooled"]["risk_alerts"]) > len(alerts) / 2
        for customer, history in histories.items():
            customer_alerts = [
                alert for alert in alerts if alert["customer_id"] == customer
            ]
            assert history["risk_alerts"] == [
                SEVERITIES[alert["rule"]] for alert in customer_alerts
            ]
            for rule in ("salary_drift", "utility_drift"):
                assert history[f"{rule}_days"] == [
                    alert["drift_days"]
                    for alert in customer_alerts
                    if alert["rule"] == rule
                ]

    def test_reconciliation_counts_written_rows_including_duplicates(self, spark):
        events = [
            make_event(0, "SALARY"),
            make_event(38, "SALARY", FAILED_DEBIT, balance_after=5.0),
            make_event(1, None, customer="B"),
        ]
        ledger_df = self.ledger(spark, events)
        with_duplicate_df = ledger_df.union(ledger_df.filter("event_id = 2"))
        counts = index_by_key(
            views.get_reconciliation_counts(
                with_duplicate_df, views.alert_log(ledger_df)
            ),
            "customer_id",
        )
        assert_row_contains(
            counts["A"],
            events_applied=2,
            alerts=2,
            last_event_id=1,
            total_drift_days=8,
            current_balance=5,
        )
        assert_row_contains(
            counts["B"], events_applied=2, alerts=0, failed_emi=0, stream_zone=None
        )


class TestRestart:
    EVENTS = make_random_events(300, seed=9)

    @pytest.mark.parametrize("fails_at", ["alerts", "state", "commit"])
    def test_processes_events_exactly_once_after_mid_batch_crash(
        self, spark, tmp_path, fails_at
    ):
        input_dir, output_dir, checkpoint_dir = (
            str(tmp_path / name) for name in ("inbox", "output", "checkpoint")
        )

        def crash(*_, **__):
            raise RuntimeError("made-up outage")

        def append_events(events):
            transactions(spark, events).write.parquet(input_dir, mode="append")

        append_events(self.EVENTS[:150])
        failing_monitor = TransactionMonitor(
            spark,
            output_dir,
            checkpoint_dir,
            {"alerts": views.alert_log},
            ALL_EVENTS_FILTER,
        )
        if fails_at == "alerts":
            failing_monitor.tables["alerts"].append = crash
        elif fails_at == "state":
            failing_monitor.state.upsert = crash
        stream_df = spark.readStream.schema(transactions(spark, []).schema).parquet(
            input_dir
        )
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            runner.catch_up(
                stream_df,
                lambda batch_df, batch_id: crash(failing_monitor(batch_df, batch_id)),
                checkpoint_dir,
            )

        append_events(self.EVENTS[150:])
        monitor_folder(spark, input_dir, output_dir, checkpoint_dir)
        idle_monitor = monitor_folder(spark, input_dir, output_dir, checkpoint_dir)
        assert idle_monitor.ledger.steps() == [0, 1]
        assert collect_column(
            idle_monitor.ledger.read(), "event_id", "event_id"
        ) == list(range(300))
        assert_same_rows(
            idle_monitor.read("alerts").select(*ALERT_COLUMNS),
            brute_force.alerts(self.EVENTS),
        )

    def test_rejects_new_checkpoint_for_existing_output_dir(self, spark, tmp_path):
        input_dir = str(tmp_path / "inbox")
        output_dir = str(tmp_path / "output")
        transactions(spark, self.EVENTS[:5]).write.parquet(input_dir)
        monitor_folder(spark, input_dir, output_dir, str(tmp_path / "checkpoint"))
        with pytest.raises(StreamingQueryException, match="belongs to the checkpoint"):
            monitor_folder(
                spark, input_dir, output_dir, str(tmp_path / "another checkpoint")
            )

    def test_processes_backlog_in_ordered_chunks(self, spark, tmp_path):
        dirs = str(tmp_path / "output"), str(tmp_path / "checkpoint")
        backlog_df = transactions(spark, self.EVENTS[:250]).repartition(4)
        next_batch_df = transactions(spark, self.EVENTS[250:])
        for batch_id, batch_df, part_rows in [
            (0, backlog_df, 100),
            (0, backlog_df, 7),
            (1, next_batch_df, 100),
        ]:
            monitor = TransactionMonitor(
                spark, *dirs, {"alerts": views.alert_log}, part_rows=part_rows
            )
            monitor.in_parts(batch_df, batch_id)
        assert monitor.ledger.steps() == [0, 1, 2, 3]
        assert_same_rows(
            monitor.read("alerts").select(*ALERT_COLUMNS),
            brute_force.alerts(self.EVENTS),
        )

    def test_job_with_persistent_dirs_processes_only_new_rows(self, spark, tmp_path):
        for count in (2, 3):
            input_dir = write_input_tables(
                tmp_path, bank_transactions=self.EVENTS[:count]
            )
            states_df = jobs.stream_state_upsert(
                spark, input_dir, str(tmp_path / "output"), str(tmp_path / "checkpoint")
            )
            assert (
                sum(collect_column(states_df, "events_applied", "customer_id")) == count
            )
        assert len(list(tmp_path.glob("output/ledger/step=*"))) == 3

    def test_results_are_independent_of_batch_boundaries(self, spark, tmp_path):
        same_day_events = [
            make_event(0, None, FAILED_DEBIT, customer)
            for customer in ("pooled", "pooled", "late")
        ]
        events = numbered([*same_day_events[:2], *self.EVENTS, *same_day_events])
        aggregator = DailyAlertAggregator(
            spark, str(tmp_path / "output"), str(tmp_path / "checkpoint")
        )
        for state_table in (
            aggregator.monitor.state,
            aggregator.counted,
            aggregator.counts,
        ):
            state_table.snapshot_every = 3
        runner.replay_table(
            transactions(spark, events),
            "event_id",
            aggregator,
            str(tmp_path / "checkpoint"),
            deliveries=5,
        )
        assert aggregator.monitor.ledger.steps() == list(range(5))
        assert_same_rows(
            aggregator.monitor.state.read(),
            get_closing_states(build_ledger(transactions(spark, events))),
        )

        alerts_by_date_and_rule = {}
        for alert in brute_force.alerts(events):
            alerts_by_date_and_rule.setdefault(
                (events[alert["event_id"]]["event_time"].date(), alert["rule"]), []
            ).append(alert)
        counts = index_by_key(aggregator.counts.read(), "alert_date", "rule")
        assert counts.keys() == alerts_by_date_and_rule.keys()
        for key, alerts in alerts_by_date_and_rule.items():
            customers = {a["customer_id"] for a in alerts}
            drift_days = sum(a["drift_days"] or 0 for a in alerts)
            assert_row_contains(
                counts[key],
                alerts=len(alerts),
                customers=len(customers),
                drift_days=drift_days,
            )

    def test_empty_inputs_return_empty_results(self, spark, tmp_path):
        input_dir = write_input_tables(tmp_path)
        feed_jobs = jobs.monitor_transaction_feed, jobs.monitor_alert_inbox
        for job in (
            *feed_jobs,
            jobs.stream_daily_alerts,
            jobs.stream_event_time_monitor,
        ):
            assert job(spark, input_dir).count() == 0


def test_bare_json_lines_are_applied_in_file_and_line_order_after_warm_start(
    spark, tmp_path
):
    def make_line(day: int) -> str:
        timestamp = (START + timedelta(day)).strftime("%Y-%m-%dT%H:%M:%SZ")
        fields = {
            "customer_id": "A",
            "merchant_category": "SALARY",
            "amount": 1,
            "type": "CREDIT",
        }
        return json.dumps({"timestamp": timestamp, **fields, "balance_after": day})

    def write_input_file(name: str, mtime: int, *lines: str) -> None:
        (tmp_path / "inbox" / name).write_text("\n".join(lines) + "\n")
        os.utime(tmp_path / "inbox" / name, (mtime, mtime))

    def run_monitor() -> FeedMonitor:
        feed = FeedMonitor(
            spark,
            *(str(tmp_path / name) for name in ("inbox", "output", "checkpoint")),
            numbered=False,
        )
        feed.monitor.warm_start(
            transactions(
                spark, numbered([make_event(-40, "SALARY"), make_event(0, "SALARY")])
            )
        )
        feed.catch_up()
        return feed

    (tmp_path / "inbox").mkdir()
    write_input_file("z.jsonl", 1_000, make_line(32), "{cut off", make_line(65))
    write_input_file("a.jsonl", 2_000, make_line(200), "", make_line(99))
    run_monitor()
    write_input_file("m.jsonl", 3_000, make_line(134))
    feed = run_monitor()

    (state,) = collect_rows(feed.publish_states())
    assert_row_contains(
        state, salary_drift_days=[2, 3, 105, 5], current_balance=134, stream_zone=9
    )
    assert collect_column(feed.alerts(), "stream_zone", "event_id") == [7, 7, 9, 9]
    first_message = collect_column(feed.alerts(), "message", "event_id")[0]
    assert first_message == "EXCEPTION: late salary, received 2 days later than usual."
    assert collect_column(feed.intake.quarantine.read(), "payload", "line_id") == [
        "{cut off",
        "",
    ]


def test_running_monitor_ingests_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    feed = FeedMonitor(
        spark,
        *(str(tmp_path / name) for name in ("inbox", "output", "checkpoint")),
        numbered=True,
    )
    assert feed.publish_states().count() == 0

    fields = {
        "timestamp": "2024-01-01T00:00:00Z",
        "customer_id": "A",
        "merchant_category": "DINING",
        "amount": 1,
    }
    payload = json.dumps(fields | {"type": FAILED_DEBIT, "balance_after": 0})
    query = feed.start(every="100 milliseconds", states_every=1)
    try:
        for line_id in (5, 8):
            (tmp_path / "landing").write_text(
                json.dumps({"line_id": line_id, "payload": payload})
            )
            (tmp_path / "landing").rename(tmp_path / "inbox" / f"{line_id}.json")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_column(feed.alerts(), "event_id", "alert_no") == [5, 8]
    assert collect_column(
        AlertInbox(spark, str(tmp_path / "output")).stories(),
        "failed_emi",
        "customer_id",
    ) == [2]


def test_alert_inbox_reflects_committed_batches_across_crash_and_restart(
    spark, tmp_path
):
    output_dir = str(tmp_path / "output")
    checkpoint_dir = str(tmp_path / "checkpoint")
    inbox, lines = AlertInbox(spark, output_dir), []

    def append_events(*events: tuple[str, str]) -> None:
        for customer, txn_type in events:
            fields = {
                "timestamp": "2024-01-01T00:00:00Z",
                "merchant_category": "DINING",
                "amount": 1,
            }
            payload = json.dumps(
                fields
                | {
                    "customer_id": customer,
                    "type": txn_type,
                    "balance_after": len(lines),
                }
            )
            lines.append({"line_id": len(lines), "payload": payload})
        list(
            runner.deliver(
                table(spark, "transaction_feed", lines),
                "line_id",
                checkpoint_dir,
                1,
                "json",
            )
        )

    def crash(*_, **__):
        raise RuntimeError("made-up outage")

    feed = FeedMonitor(
        spark,
        runner.get_inbox_pattern(checkpoint_dir),
        output_dir,
        checkpoint_dir,
        numbered=True,
    )
    query = feed.start("100 milliseconds", states_every=0)
    try:
        append_events(("A", FAILED_DEBIT), ("quiet", "DEBIT"))
        runner.wait_until_idle(query)
        assert collect_column(inbox.states(), "stream_zone", "customer_id") == [9, None]
        feed.monitor.state.upsert = crash
        append_events(("A", FAILED_DEBIT), ("A", "DEBIT"))
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            runner.wait_until_idle(query)
    finally:
        query.stop()
    (only_alert,) = collect_rows(inbox.messages())
    assert_row_contains(
        only_alert,
        message="CRITICAL: bounced debit, the account lacked the funds.",
        failed_emi=1,
    )

    FeedMonitor(
        spark,
        runner.get_inbox_pattern(checkpoint_dir),
        output_dir,
        checkpoint_dir,
        numbered=True,
    ).catch_up()
    expected = [
        {"line_id": line_id, "failed_emi": 2, "current_balance": 3.0}
        for line_id in (0, 2)
    ]
    assert_same_rows(inbox.messages().select(*expected[0]), expected)


def test_lines_with_malformed_envelope_are_quarantined_with_raw_text(spark, tmp_path):
    fields = {
        "timestamp": "2024-01-01T00:00:00Z",
        "customer_id": "A",
        "merchant_category": "DINING",
        "amount": 1,
    }
    payload = json.dumps(fields | {"type": FAILED_DEBIT, "balance_after": 0})
    first_line, line_to_truncate, last_line = (
        json.dumps({"line_id": line_id, "payload": payload}) for line_id in (1, 2, 3)
    )
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/lines.json").write_text(
        "\n".join([first_line, line_to_truncate[:-9], payload, last_line])
    )
    feed = FeedMonitor(
        spark,
        *(str(tmp_path / name) for name in ("inbox", "output", "checkpoint")),
        numbered=True,
    )
    feed.catch_up()
    assert collect_column(feed.alerts(), "event_id", "alert_no") == [1, 3]
    quarantined = [
        {"line_id": None, "reason": "bad_envelope", "payload": text}
        for text in (line_to_truncate[:-9], payload)
    ]
    assert_same_rows(feed.intake.quarantine.read(), quarantined)


class TestEventTime:
    def test_out_of_order_events_raise_no_false_alerts_and_late_events_are_still_applied(
        self, spark, tmp_path
    ):
        batches = [
            [make_event(0, "SALARY"), make_event(60, "SALARY")],
            [make_event(30, "SALARY"), make_event(70, "DINING")],
            [
                make_event(10, "SALARY", FAILED_DEBIT),
                make_event(90, "SALARY"),
                make_event(130, "SALARY"),
            ],
        ]
        for batch_id in (0, 1, 1, 2):
            monitor = EventTimeMonitor(
                spark,
                str(tmp_path / "output"),
                str(tmp_path / "checkpoint"),
                timedelta(days=7),
            )
            monitor(
                transactions(spark, numbered(batches[batch_id], first=10 * batch_id)),
                batch_id,
            )
        alerts = sorted(
            collect_rows(monitor.alerts()), key=lambda alert: alert["alert_no"]
        )
        actual = [
            (alert["rule"], alert["drift_days"], alert["is_final"]) for alert in alerts
        ]
        assert actual == [("failed_debit", None, True), ("salary_drift", 10, False)]
        assert collect_column(monitor.overdue.read(), "event_id", "event_id") == [
            10,
            20,
        ]

    def test_late_events_produce_same_alerts_with_and_without_segmentation(
        self, spark, tmp_path
    ):
        on_time_events = [make_event(300, "SALARY"), make_event(320, "DINING")]
        late_events = [make_event(day, "SALARY") for day in range(0, 300, 35)]
        newer_events = [make_event(day, "SALARY") for day in range(333, 600, 33)]
        results = []
        for segment_rows in (1_000, 4):
            monitor = EventTimeMonitor(
                spark,
                *(str(tmp_path / f"{name}{segment_rows}") for name in ("out", "state")),
            )
            monitor.monitor.segment_rows = segment_rows
            monitor(transactions(spark, numbered(on_time_events)), 0)
            monitor(
                transactions(spark, numbered(late_events + newer_events, first=10)), 1
            )
            results.append(collect_rows(monitor.alerts()))
        assert_same_rows(*results)
        assert [alert["drift_days"] for alert in results[0]] == [3] * len(newer_events)

    @pytest.mark.parametrize(
        "outlier_batch", [0, 2], ids=["alone at the start", "among others"]
    )
    def test_future_dated_event_does_not_advance_watermark_for_other_customers(
        self, spark, tmp_path, outlier_batch
    ):
        """Batches are three days apart with a seven-day watermark delay. B's day-30 salary arrives after the day-33 one."""
        batches = [
            [],
            [make_event(0, "SALARY", customer="B")],
            [],
            [make_event(33, "SALARY", customer="B")],
        ]
        batches += [
            [
                make_event(30, "SALARY", customer="B"),
                make_event(31, None, FAILED_DEBIT, "C"),
            ],
            [],
        ]
        for index, batch in enumerate(batches[1:]):
            batch += [
                make_event(28 + 3 * index, "DINING", customer=customer)
                for customer in "BCD"
            ]
        batches[outlier_batch].append(make_event(5_000, None, FAILED_DEBIT))

        monitor = EventTimeMonitor(
            spark, str(tmp_path / "output"), str(tmp_path / "checkpoint")
        )
        for batch_id, batch in enumerate(batches):
            monitor(transactions(spark, numbered(batch, first=10 * batch_id)), batch_id)
        actual = sorted(
            (alert["customer_id"], alert["rule"], alert["is_final"])
            for alert in collect_rows(monitor.alerts())
        )
        assert actual == [("A", "failed_debit", False), ("C", "failed_debit", True)]
        assert monitor.overdue.read().count() == 0

    def test_watermark_advances_despite_idle_majority_and_ignores_single_future_date(
        self, spark, tmp_path
    ):
        batches = [[make_event(0, "DINING", customer=str(n)) for n in range(100)]]
        batches += [
            [make_event(day, None, FAILED_DEBIT, str(n)) for n in range(40)]
            for day in (30, 120, 365)
        ]
        batches += [
            [make_event(5_000, "DINING")],
            [make_event(380, "DINING", customer="B")],
        ]
        monitor = EventTimeMonitor(
            spark, str(tmp_path / "output"), str(tmp_path / "checkpoint")
        )
        buffered_counts = []
        for batch_id, batch in enumerate(batches):
            monitor(
                transactions(spark, numbered(batch, first=100 * batch_id)), batch_id
            )
            buffered_counts.append(monitor.waiting.read([batch_id]).count())
        assert buffered_counts == [100, 40, 40, 40, 41, 2]
        assert [
            monitor.monitor.read("alerts", count).count() for count in (4, 5, 6)
        ] == [80, 80, 120]

    def test_sufficient_watermark_delay_matches_event_time_order(self, spark, tmp_path):
        events = make_random_events(400, seed=10)
        monitor = EventTimeMonitor(
            spark,
            str(tmp_path / "output"),
            str(tmp_path / "checkpoint"),
            timedelta(days=70),
        )
        runner.replay_table(
            transactions(spark, events),
            "event_id",
            monitor,
            str(tmp_path / "checkpoint"),
        )
        sorted_events = sorted(
            events, key=lambda record: (record["event_time"], record["event_id"])
        )
        assert_same_rows(
            monitor.alerts().select(*ALERT_COLUMNS), brute_force.alerts(sorted_events)
        )


def test_approximate_affected_customer_counts_are_within_five_percent(
    spark, data_folder, duck
):
    expected = {}
    for row in duck.table("bank_transactions").to_arrow_table().to_pylist():
        signals = {
            "active": True,
            "cash": row["merchant_category"] == "ATM_WITHDRAWAL",
            "failed_debit": row["txn_type"] == FAILED_DEBIT,
        }
        for signal in filter(signals.get, signals):
            for period in (row["event_time"].astimezone(UTC).strftime("%Y-%m"), "all"):
                expected.setdefault((period, signal), []).append(row["customer_id"])
    actual = index_by_key(
        jobs.approximate_affected_customers(spark, data_folder), "period", "signal"
    )
    assert actual.keys() == expected.keys()
    for key, customers in expected.items():
        assert actual[key]["events"] == len(customers)
        assert actual[key]["customers"] == pytest.approx(
            len(set(customers)), rel=0.05, abs=2
        )
