"""Tests for auditing a history table that is too large for a single task."""

from earlywarn.operators import skew
from earlywarn.sources.quality import HISTORY_SPECS, audit_history
from tests.helpers import assert_row_contains, collect_rows


def test_deduplication_scales_partition_count_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "DISTINCT_ROWS_PER_TASK", 1_000)
    deduplicated_df = skew.deduplicate_rows(spark.range(30_000), 30_000)
    partition_sizes = [
        size
        for _, size in deduplicated_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1_200


def test_counts_are_exact_with_many_duplicates_nulls_and_signed_zeros(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "DISTINCT_ROWS_PER_TASK", 5_000)
    # Synthetic payments: 5,000 keys with two amounts each, and 20,000 copies of one row with a null date.
    payments_df = spark.range(30_000).selectExpr(
        "if(id < 10000, id % 5000, 7) AS sk_id_curr",
        "bigint(NULL) AS sk_id_prev",
        "CASE WHEN id < 5000 THEN 0D WHEN id < 10000 THEN double('-0.0') END AS days_instalment",
        "if(id < 10000, double(id), NULL) AS amt_payment",
    )
    parent_keys_df = spark.range(4_000).toDF("sk_id_curr")
    (audit,) = collect_rows(
        audit_history(
            payments_df, HISTORY_SPECS["installments_payments"], parent_keys_df
        )
    )
    assert_row_contains(
        audit,
        row_count=30_000,
        repeated_rows=19_999,
        repeated_keys=24_999,
        undated_rows=20_000,
    )
    assert_row_contains(
        audit, owners=5_000, largest_owner_rows=20_002, orphan_rows=2_000
    )
