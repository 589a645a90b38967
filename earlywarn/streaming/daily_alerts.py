"""Incremental daily alert counts, with earlier days updated when late events arrive."""

from pyspark.sql import DataFrame, SparkSession

from earlywarn.functions.numeric import sum_or_zero
from earlywarn.functions.sql import derive_columns, to_agg_columns
from earlywarn.functions.times import utc_date
from earlywarn.operators.reshape import union_all
from earlywarn.sources.incremental import KeyedTable
from earlywarn.streaming.ledger import CUSTOMER_ID
from earlywarn.streaming.monitor import TransactionMonitor
from earlywarn.streaming.rules import RuleThresholds
from earlywarn.streaming.views import readable_alerts

DAY_KEY_SCHEMA = {"alert_date": "date", "rule": "string"}
CUSTOMER_DAY_KEY_SCHEMA = {**DAY_KEY_SCHEMA, CUSTOMER_ID: "string"}
COUNTS_SCHEMA = {"alerts": "bigint", "customers": "bigint", "drift_days": "bigint"}


class DailyAlertAggregator:
    """Micro-batch handler that runs the monitor and upserts ``counts`` by rule and UTC event date.

    It tracks the customers already counted for each date and rule, so distinct customer counts stay exact.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        checkpoint_folder: str,
        rules: RuleThresholds = RuleThresholds(),
    ):
        self.monitor = TransactionMonitor(
            spark,
            output_folder,
            checkpoint_folder,
            {"alerts": readable_alerts},
            rules=rules,
        )
        self.counted = KeyedTable(
            spark,
            f"{checkpoint_folder}/counted",
            CUSTOMER_DAY_KEY_SCHEMA,
            list(CUSTOMER_DAY_KEY_SCHEMA),
        )
        self.counts = KeyedTable(
            spark,
            f"{output_folder}/daily_alerts",
            DAY_KEY_SCHEMA | COUNTS_SCHEMA,
            list(DAY_KEY_SCHEMA),
        )

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        self.monitor(events, batch_id)
        batch_alerts = self.monitor.tables["alerts"].read([batch_id])
        increments = derive_columns(
            batch_alerts, {"alert_date": utc_date("event_time"), "alerts": "1"}
        )

        customer_days = increments.select(*CUSTOMER_DAY_KEY_SCHEMA).distinct()
        new_customers = customer_days.join(
            self.counted.read(batch_id, among=increments),
            list(CUSTOMER_DAY_KEY_SCHEMA),
            "left_anti",
        )
        self.counted.upsert(customer_days, batch_id + 1)

        partial_counts = [
            self.counts.read(batch_id, among=increments),
            increments,
            derive_columns(new_customers, {"customers": "1"}),
        ]
        updated_counts = (
            union_all(partial_counts)
            .groupBy(*DAY_KEY_SCHEMA)
            .agg(*to_agg_columns({name: sum_or_zero(name) for name in COUNTS_SCHEMA}))
        )
        self.counts.upsert(updated_counts, batch_id + 1)
