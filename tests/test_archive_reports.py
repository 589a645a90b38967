"""Hand-computed test cases for the rule backtest and cash-flow signals. All accounts and malformed lines are synthetic."""

import math
from datetime import date

import pytest

from earlywarn.cli import main
from earlywarn.streaming import backtest
from tests.helpers import (
    assert_row_contains,
    index_by_key,
    collect_rows,
    write_input_tables,
)
from tests.test_feed_upkeep import make_feed_lines
from tests.test_monitor import (
    FAILED_DEBIT,
    ONE_SECOND_IN_DAYS,
    make_event,
    numbered,
    transactions,
)


def test_backtest_counts_only_alerts_strictly_before_first_failed_debit(
    spark, tmp_path
):
    def make_salary_events(customer: str, *days: float) -> list[dict]:
        return [make_event(day, "SALARY", customer=customer) for day in days]

    events = [
        *make_salary_events("early", 0, 0.5, 32.5, 80),
        *[make_event(day, None, FAILED_DEBIT, "early") for day in (42.5, 90)],
        *make_salary_events("a second short", 0, 32 - ONE_SECOND_IN_DAYS),
        make_event(35 - ONE_SECOND_IN_DAYS, None, FAILED_DEBIT, "a second short"),
        *make_salary_events("at once", 0),
        make_event(40, "SALARY", FAILED_DEBIT, "at once"),
        *make_salary_events("never bounces", 0, 50),
        *[make_event(1, "ATM_WITHDRAWAL", customer="repeated")] * 2,
        make_event(1.25, "salary", FAILED_DEBIT, "repeated"),
    ]
    archive_path = f"{write_input_tables(tmp_path, bank_transactions=numbered(events[::-1]))}/bank_transactions.parquet"
    options = "--salary-drift 30 31 45 --utility-drift --cash-hoarding 2 3"
    main(["backtest", archive_path, str(tmp_path), *options.split()])

    result = index_by_key(
        spark.read.parquet(str(tmp_path / "rule_backtest")), "rule", "threshold"
    )
    assert len(result) == 5
    assert_row_contains(
        result["salary_drift", 30],
        customers=5,
        bounced=4,
        warned=3,
        warned_bounced=2,
        median_lead_days=6.5,
    )
    assert_row_contains(
        result["salary_drift", 31],
        in_service=True,
        capture_rate=0.25,
        median_lead_days=10,
    )
    assert_row_contains(
        result["salary_drift", 45],
        in_service=False,
        warned=1,
        warned_bounce_rate=0,
        median_lead_days=None,
    )
    assert_row_contains(
        result["cash_hoarding", 2],
        warned=1,
        warned_bounce_rate=1,
        median_lead_days=0.25,
    )
    assert_row_contains(
        result["cash_hoarding", 3], warned=0, capture_rate=0, warned_bounce_rate=None
    )


@pytest.mark.parametrize(
    "thresholds",
    [{"failed_debit": [1]}, {"cash_hoarding": [0]}, {"salary_drift": [30.5]}],
)
def test_invalid_threshold_raises(spark, tmp_path, thresholds):
    with pytest.raises(ValueError):
        backtest.backtest_rules(transactions(spark, []), thresholds, str(tmp_path))


def test_later_withdrawals_are_dropped_before_shuffle(spark):
    first_alerts_df = backtest._first_hoarding_alerts(
        transactions(spark, numbered([make_event(1, "ATM_WITHDRAWAL")] * 9)), [1, 3]
    )
    assert (
        "Partial"
        in first_alerts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Exchange")[2]
    )


def test_cash_flow_merges_archive_and_feed_and_fills_inactive_months(spark, tmp_path):
    salary_event = make_event(
        10, "SALARY", "CREDIT", amount=1_000.0, balance_after=1_200.0
    )
    tied_timestamp_event = make_event(100, "DINING", amount=-20.0, balance_after=500.0)
    archive_events = [
        salary_event,
        salary_event,
        make_event(
            31 - ONE_SECOND_IN_DAYS,
            "ATM_WITHDRAWAL",
            None,
            amount=-50.0,
            balance_after=math.nan,
        ),
        make_event(
            31 - ONE_SECOND_IN_DAYS,
            "ATM_WITHDRAWAL",
            None,
            amount=-50.0,
            balance_after=None,
        ),
        make_event(20, "LENDING_APP_REPAYMENT", FAILED_DEBIT, amount=-300.0),
        tied_timestamp_event,
        make_event(5, "DINING", customer="no balance", amount=math.inf),
    ]
    feed_lines = make_feed_lines(
        numbered(
            [
                make_event(100, "SALARY", "CREDIT", amount=700.0, balance_after=900.0),
                tied_timestamp_event,
                salary_event,
            ]
        )
    )
    data_dir = write_input_tables(
        tmp_path,
        bank_transactions=numbered(archive_events, 50),
        transaction_feed=[*feed_lines, {"line_id": 9, "payload": "{cut"}],
    )
    main(
        [
            "cashflow",
            f"{data_dir}/bank_transactions.parquet",
            f"{data_dir}/transaction_feed.parquet",
            data_dir,
        ]
    )

    monthly_signals = index_by_key(
        spark.read.parquet(f"{data_dir}/cashflow_signals"), "customer_id", "month_start"
    )
    january, february, march, april = (
        monthly_signals["A", date(2024, month, 1)] for month in (1, 2, 3, 4)
    )
    assert len(monthly_signals) == 5
    assert_row_contains(
        january,
        events=3,
        failed_debits=1,
        net_flow=950,
        cash_flow=-50,
        lending_app_flow=0,
        salary_change=None,
    )
    assert_row_contains(
        february,
        events=0,
        net_flow=0,
        closing_balance=1_200,
        salary_change=-1_000,
        balance_change=0,
    )
    assert_row_contains(march, events=0, salary_change=0)
    assert_row_contains(
        april,
        events=2,
        dining_flow=-20,
        closing_balance=900,
        salary_change=700,
        balance_change=-300,
    )
    assert_row_contains(
        monthly_signals["no balance", date(2024, 1, 1)],
        events=1,
        net_flow=0,
        closing_balance=None,
    )
    assert [
        row["reason"]
        for row in collect_rows(spark.read.parquet(f"{data_dir}/quarantine"))
    ] == ["not_json_object"]
