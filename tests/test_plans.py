"""Regression tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from earlywarn.features.store import FEATURES
from earlywarn.plans.catalog import JOBS
from earlywarn.streaming.ledger import build_ledger
from tests.helpers import collect_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    """Run the query and return its final plan, without the initial plans that AQE replaced."""
    df.collect()
    return re.sub(
        r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1 .*\n)*", "", get_executed_plan(df)
    )


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


@pytest.mark.parametrize(
    "name", ["installment_trend", "card_trend", "pos_trend", "bureau_monthly_summary"]
)
def test_recent_rows_are_limited_before_shuffle_and_joined_without_extra_exchange(
    spark, data_folder, name
):
    trend_df = JOBS[name](spark, data_folder)
    assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(trend_df))
    assert count_shuffles(trend_df) == 2 and "Broadcast" not in get_executed_plan(
        trend_df
    )


@pytest.mark.parametrize("name", ["installment_profile", "card_profile", "pos_profile"])
def test_lifetime_profiles_use_one_shuffle_and_no_sort(spark, data_folder, name):
    profile_df = JOBS[name](spark, data_folder)
    assert count_shuffles(profile_df) == 1 and "Sort" not in get_executed_plan(
        profile_df
    )


def test_application_features_prune_columns_and_avoid_shuffles(spark, data_folder):
    features_df = JOBS["employment_age_features"](spark, data_folder)
    assert count_shuffles(features_df) == 0
    assert (
        get_executed_plan(features_df).count(
            "ReadSchema: struct<sk_id_curr:bigint,days_birth:bigint,days_employed:bigint>"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name",
    ["external_score_auc", "bureau_profile", "bill_drift_backtest", "history_coverage"],
)
def test_plan_has_no_single_partition_cartesian_broadcast_or_python_udf(
    spark, data_folder, name
):
    assert not re.search(
        "SinglePartition|Cartesian|Broadcast|Python",
        get_executed_plan(JOBS[name](spark, data_folder)),
    )


def test_exact_auc_uses_three_shuffles_and_reuses_one_exchange(spark, data_folder):
    final_plan = get_final_plan(JOBS["external_score_auc"](spark, data_folder))
    assert (
        len(re.findall(r"- Exchange ", final_plan)) == 3
        and final_plan.count("ReusedExchange") == 1
    )
    assert "rangepartitioning" not in final_plan


def test_fold_model_auc_runs_inference_once(spark, data_folder):
    assert (
        get_final_plan(JOBS["fold_model_auc"](spark, data_folder)).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.usefixtures("many_slices")
def test_ledger_splits_skewed_account_across_partitions(spark):
    events_df = spark.range(40_000).selectExpr(
        "id AS event_id",
        "if(id % 2 = 0, 'pooled', string(id % 999)) AS customer_id",
        "timestamp_seconds(id) AS event_time",
        "'SALARY' AS merchant_category",
        "'CREDIT' AS txn_type",
        "0D AS balance_after",
    )
    ledger_df = build_ledger(events_df, segment_rows=100).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    partition_stats = collect_rows(
        ledger_df.groupBy("task").agg({"*": "count", "events_applied": "max"})
    )
    assert max(row["max(events_applied)"] for row in partition_stats) == 20_000
    assert max(row["count(1)"] for row in partition_stats) < 10_000
