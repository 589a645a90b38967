"""Read access to a feed monitor's output. Needs only the output folder and is safe while the monitor is running."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earlywarn.operators.skew import salted_lookup_join
from earlywarn.streaming.ledger import CUSTOMER_ID
from earlywarn.streaming.monitor import get_ledger_table, get_state_table
from earlywarn.streaming.published import (
    CURRENT_STATES,
    RAISED_ON,
    AlertLog,
    CustomerHistoryTable,
)


class AlertInbox:
    """Reads a monitor's alerts and customer states as of its last committed batch."""

    def __init__(self, spark: SparkSession, output_folder: str):
        self._ledger = get_ledger_table(spark, output_folder)
        self._alerts = AlertLog(spark, output_folder)
        self._states = get_state_table(spark, f"{output_folder}/{CURRENT_STATES}")
        self._stories = CustomerHistoryTable(spark, output_folder)

    def complete_batches(self) -> int:
        """Return the number of committed batches. A batch writes its ledger first and its states last."""
        num_started = self._ledger.count_steps()
        return (
            num_started
            if num_started == 0 or self._states.log.has(num_started)
            else num_started - 1
        )

    def states(self, num_batches: int | None = None) -> DataFrame:
        """Return the risk state of every customer, with or without alerts, after ``num_batches`` (default: all)."""
        return _select_risk_columns(
            self._states.read(
                self.complete_batches() if num_batches is None else num_batches
            )
        )

    def messages(self, since: date | None = None) -> DataFrame:
        """Return alerts joined to their customer's current state, optionally from the UTC date ``since`` onwards.

        Alerts from an in-progress batch are excluded until its states are committed.
        """
        num_batches = self.complete_batches()
        alerts = self._alerts.read(num_batches, since or date.min).drop(
            RAISED_ON, "stream_zone"
        )
        states = _select_risk_columns(
            self._states.read(num_batches, among=alerts if since else None)
        )
        return salted_lookup_join(
            alerts.withColumnRenamed("event_id", "line_id"), states, CUSTOMER_ID
        )

    def stories(self) -> DataFrame:
        """Return each customer's last published state with their drift and alert history."""
        return self._stories.read()


def _select_risk_columns(states: DataFrame) -> DataFrame:
    return states.selectExpr(
        CUSTOMER_ID,
        "salary_drift_total + utility_drift_total AS total_drift_days",
        "atm_count",
        "failed_emi",
        "current_balance",
        "stream_zone",
    )
