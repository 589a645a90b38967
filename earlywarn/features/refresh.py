"""Incremental updates of installment features, without rescanning historical payments."""

from pyspark.sql import DataFrame, SparkSession

from earlywarn.features.installments import (
    LIFETIME,
    PAYMENT_FLAGS,
    RECENT,
    RECENT_PAYMENTS,
    TREND_EXPRS,
)
from earlywarn.functions.numeric import or_zero, sum_or_zero
from earlywarn.functions.sql import derive_columns, to_agg_columns
from earlywarn.operators.recency import get_latest_rows
from earlywarn.sources.incremental import KeyedTable
from earlywarn.sources.schemas import CREDIT_TABLE_SCHEMAS, CUSTOMER_KEY, to_ddl

_PAYMENT_SCHEMA = {
    name: dtype
    for name, dtype in CREDIT_TABLE_SCHEMAS["installments_payments"].items()
    if name != CUSTOMER_KEY
}

# Partial aggregates that can be merged across two sets of payments.
_COUNT_AGGS = {
    "payments": "count(*)",
    "delays": "count(payment_delay)",
    "inst_count": LIFETIME["inst_count"],
    "inst_late_count": LIFETIME["inst_late_count"],
}
_SUM_AGGS = {
    "delay_sum": sum_or_zero("payment_delay"),
    "delay_squares": or_zero("var_pop(payment_delay) * count(payment_delay)"),
    "inst_shortfall_sum": LIFETIME["inst_shortfall_sum"],
}
_TOTAL_AGGS = _COUNT_AGGS | _SUM_AGGS

# Parallel variance: add the squared deviations, plus a correction for the difference in means (Chan et al., 1979).
_MEAN_DELAY = "try_divide(delay_sum, delays)"
_BETWEEN_GROUP_SUM_SQUARES = f"pow(max({_MEAN_DELAY}) - min({_MEAN_DELAY}), 2) * min(delays) * try_divide(max(delays), sum(delays))"
_MERGE_AGGS = {name: f"sum({name})" for name in _TOTAL_AGGS} | {
    "delay_squares": f"sum(delay_squares) + {or_zero(_BETWEEN_GROUP_SUM_SQUARES)}"
}

_LIFETIME_FEATURES = {
    "inst_mean_delay": _MEAN_DELAY,
    "inst_std_delay": "if(delays > 1, sqrt(delay_squares / (delays - 1)), NULL)",
    "inst_late_ratio": "inst_late_count / payments",
}

_PROFILE_SCHEMA = {
    CUSTOMER_KEY: "bigint",
    **dict.fromkeys(_COUNT_AGGS, "bigint"),
    **dict.fromkeys([*_SUM_AGGS, *_LIFETIME_FEATURES, *RECENT, *TREND_EXPRS], "double"),
    "recent_payments": f"array<struct<{to_ddl(_PAYMENT_SCHEMA)}>>",
    "last_delivery": "int",
}


class InstallmentProfiles:
    """A persisted table of installment features, one row per customer.

    Each row also stores running totals and the customer's twelve latest payments, so the cost of
    an update is proportional to the batch size and only the affected customers are rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, _PROFILE_SCHEMA, [CUSTOMER_KEY])

    def apply(self, payments_df: DataFrame, batch_id: int) -> None:
        """Merge the next batch of cleaned payments. Batch ids start at 1; reapplying a batch is a no-op."""
        if self.table.has(batch_id):
            return
        existing_df = self.table.read(batch_id - 1, among=payments_df)

        batch_totals_df = (
            derive_columns(payments_df, PAYMENT_FLAGS)
            .groupBy(CUSTOMER_KEY)
            .agg(*to_agg_columns(_TOTAL_AGGS))
        )
        combined_df = batch_totals_df.unionByName(
            existing_df.select(batch_totals_df.columns)
        )
        totals_df = combined_df.groupBy(CUSTOMER_KEY).agg(*to_agg_columns(_MERGE_AGGS))

        prior_payments_df = existing_df.selectExpr(
            CUSTOMER_KEY, "inline(recent_payments)"
        )
        candidates_df = prior_payments_df.unionByName(
            payments_df.select(prior_payments_df.columns)
        )
        latest_df = derive_columns(
            get_latest_rows(candidates_df, [CUSTOMER_KEY], RECENT_PAYMENTS),
            PAYMENT_FLAGS,
        )
        recent_aggs = {
            **RECENT,
            "recent_payments": f"collect_list(struct({', '.join(_PAYMENT_SCHEMA)}))",
        }
        recent_df = latest_df.groupBy(CUSTOMER_KEY).agg(*to_agg_columns(recent_aggs))

        feature_exprs = {
            **_LIFETIME_FEATURES,
            **TREND_EXPRS,
            "last_delivery": str(batch_id),
        }
        self.table.upsert(
            derive_columns(
                totals_df.join(recent_df.hint("merge"), CUSTOMER_KEY), feature_exprs
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            CUSTOMER_KEY,
            "inst_count",
            *_LIFETIME_FEATURES,
            "inst_shortfall_sum",
            "recent_mean_delay",
            "recent_late_ratio",
            *TREND_EXPRS,
            "last_delivery",
        )
