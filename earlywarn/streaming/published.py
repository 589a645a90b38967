"""Output tables of a feed monitor that can be read concurrently while it runs."""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from earlywarn.operators.recency import RecencyWindow, get_latest_rows
from earlywarn.operators.reshape import create_local_table
from earlywarn.operators.skew import prepare_build_side
from earlywarn.sources.incremental import STEP, AppendTable
from earlywarn.sources.schemas import to_ddl
from earlywarn.sources.storage import glob_paths, write_table
from earlywarn.streaming.ledger import CUSTOMER_ID, get_closing_states
from earlywarn.streaming.monitor import TransactionMonitor
from earlywarn.streaming.views import (
    alert_log,
    build_customer_histories,
    readable_alerts,
)

CURRENT_STATES = "current_states"
RAISED_ON = "raised_on"

ALERT_SCHEMA = {
    CUSTOMER_ID: "string",
    "alert_no": "bigint",
    "event_id": "bigint",
    "event_time": "timestamp",
    "rule": "string",
    "severity": "string",
    "drift_days": "bigint",
    "stream_zone": "int",
    "message": "string",
}


class AlertLog:
    """The ``alerts`` table, partitioned by the UTC date each alert was raised and then by batch.

    Partitioning by processing date rather than event date gives each batch a single folder, however late its events
    arrive. It also keeps alerts for old events in the recent partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        today: Callable[[], date] = lambda: datetime.now(UTC).date(),
    ):
        self.spark = spark
        self.folder = f"{output_folder}/alerts"
        self.today = today
        self._next_batch: int | None = None

    def append(self, ledger: DataFrame, batch_id: int) -> None:
        """Write a batch's alerts. A retry overwrites the previous attempt in its original date partition."""
        may_be_retry = batch_id != self._next_batch
        existing_paths = (
            glob_paths(self.spark, f"{self.folder}/{RAISED_ON}=*/{STEP}={batch_id}")
            if may_be_retry
            else []
        )
        self._next_batch = batch_id + 1
        (path,) = existing_paths or [
            f"{self.folder}/{RAISED_ON}={self.today()}/{STEP}={batch_id}"
        ]
        write_table(readable_alerts(ledger), path)

    def read(self, num_batches: int, since: date = date.min) -> DataFrame:
        """Read alerts from the first ``num_batches`` batches raised on or after ``since``, pruning older partitions."""
        schema = to_ddl({**ALERT_SCHEMA, RAISED_ON: "date", STEP: "bigint"})
        partition_paths = glob_paths(self.spark, f"{self.folder}/{RAISED_ON}=*")
        if recent_paths := [
            path
            for path in partition_paths
            if date.fromisoformat(path.rpartition("=")[2]) >= since
        ]:
            alerts = self.spark.read.load(
                recent_paths, "parquet", schema, basePath=self.folder
            )
        else:
            alerts = create_local_table(self.spark, [], schema)
        return alerts.filter(f"{STEP} < {num_batches}").drop(STEP)


class CustomerHistoryTable:
    """The ``customer_states`` table: each customer's state with their drift and alert history.

    Each snapshot is versioned by the number of batches it covers and is built from the previous snapshot plus newer
    alerts. It becomes visible only once complete, and the previous snapshot is retained for in-flight readers.
    """

    def __init__(self, spark: SparkSession, output_folder: str):
        self._editions = AppendTable(spark, f"{output_folder}/customer_states")

    def publish(self, monitor: TransactionMonitor) -> DataFrame:
        """Return the snapshot covering all of the monitor's committed batches, writing it if it does not exist."""
        latest_version = monitor.state.latest_version()
        published_version = max(self._editions.steps(), default=0)
        if not self._editions.has(latest_version):
            ledger = monitor.recorded(range(published_version, latest_version))
            if published_version:
                histories = update_customer_histories(
                    self._editions.read([published_version]), ledger
                )
            else:
                # Customers loaded by a warm start may exist only in the state table, not in the ledger.
                histories = build_customer_histories(
                    monitor.state.read(latest_version), alert_log(ledger)
                )
            self._editions.append(histories, latest_version)
            self._editions.retire(before=published_version)
        return self._editions.read([latest_version])

    def read(self) -> DataFrame:
        """Read the latest complete snapshot."""
        return self._editions.read(self._editions.steps()[-1:])


def update_customer_histories(
    previous_histories: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Incrementally update ``previous_histories`` from the stored ``ledger`` of all subsequent batches.

    Only customers active in those batches are rebuilt, from their latest closing state. All other rows are copied
    without a sort, and also without a shuffle as long as the active customers are few enough to broadcast.
    """
    closing_states = get_closing_states(ledger)
    active_ids = prepare_build_side(closing_states.select(CUSTOMER_ID))
    latest_states = get_latest_rows(
        closing_states, [CUSTOMER_ID], RecencyWindow(rows=1, time="events_applied")
    )
    updated_histories = build_customer_histories(
        latest_states,
        alert_log(ledger),
        earlier=previous_histories.join(active_ids, CUSTOMER_ID, "left_semi"),
    )
    return previous_histories.join(active_ids, CUSTOMER_ID, "left_anti").unionByName(
        updated_histories
    )
