"""The transaction monitor: a stateful micro-batch handler that tracks each customer across batches.

State is stored in a keyed table (in the checkpoint folder by default) rather than Spark's state store. The state store
sends all events for a key to one task, and a single pooled account can make up a third of the stream.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from earlywarn.operators.reshape import create_local_table
from earlywarn.sources.incremental import AppendTable, KeyedTable
from earlywarn.sources.schemas import TRANSACTION_SCHEMA, to_ddl
from earlywarn.streaming.ledger import (
    ARRIVAL_ORDER,
    CUSTOMER_ID,
    SEGMENT_ROWS,
    STATE,
    build_ledger,
    get_closing_states,
)
from earlywarn.streaming.rules import RuleThresholds
from earlywarn.streaming.runner import (
    TARGET_ROWS_PER_PART,
    BatchHandler,
    split_backlog,
    catch_up,
)
from earlywarn.streaming.views import ALERT_CONDITION, readable_alerts

View = Callable[[DataFrame], DataFrame]

ALL_EVENTS_FILTER = "true"


def get_ledger_table(spark: SparkSession, output_folder: str) -> AppendTable:
    return AppendTable(spark, f"{output_folder}/ledger")


def get_state_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the customer state table, where version n is the state after n batches."""
    return KeyedTable(spark, folder, {CUSTOMER_ID: "string", **STATE}, [CUSTOMER_ID])


class TransactionMonitor:
    """Applies the alert rules to each micro-batch of transactions.

    The ``ledger`` table stores the events that match the ``record`` filter, plus each customer's last event in
    the batch. Each entry in ``views`` derives a table of the same name from those rows, and each handler in
    ``sinks`` receives them for custom output. Writes are idempotent per batch and the state is committed last, so
    a restart at any point neither loses nor duplicates an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        checkpoint_folder: str,
        views: Mapping[str, View] | None = None,
        record: str = ALERT_CONDITION,
        rules: RuleThresholds = RuleThresholds(),
        order: Sequence[str] = ARRIVAL_ORDER,
        segment_rows: int = SEGMENT_ROWS,
        part_rows: int = TARGET_ROWS_PER_PART,
        state_folder: str | None = None,
        sinks: Sequence[BatchHandler] = (),
    ):
        self.checkpoint_folder = checkpoint_folder
        self.part_rows = part_rows
        self.views = dict(views or {})
        self.record = record
        self.rules = rules
        self.order = order
        self.segment_rows = segment_rows
        self.sinks = list(sinks)
        self.ledger = get_ledger_table(spark, output_folder)
        self.tables = {
            name: AppendTable(spark, f"{output_folder}/{name}") for name in self.views
        }
        self.state = get_state_table(
            spark, state_folder or f"{checkpoint_folder}/customers"
        )

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        if not self.ledger.has(batch_id):
            ledger_df = self.preview(events, version=batch_id)
            self.ledger.append(
                ledger_df.filter(f"closes_batch OR {self.record}"), batch_id
            )
        recorded_df = self.ledger.read([batch_id])
        for name, view in self.views.items():
            self.tables[name].append(view(recorded_df), batch_id)
        for sink in self.sinks:
            sink(recorded_df, batch_id)
        self.state.upsert(get_closing_states(recorded_df), version=batch_id + 1)

    def in_parts(self, events: DataFrame, batch_id: int) -> None:
        """Split a large micro-batch into parts and process each as its own batch. Use for streams with a backlog.

        Each part's alerts are written before the next part starts, so an interruption loses at most one part's work.
        """
        for part_id, part_df in split_backlog(
            events, batch_id, "event_id", self.checkpoint_folder, self.part_rows
        ):
            if not self.state.has(part_id + 1):
                self(part_df, part_id)

    def read(self, view_name: str, num_batches: int | None = None) -> DataFrame:
        """Read a view's table for the first ``num_batches`` batches, or for all committed batches by default."""
        num_batches = (
            self.state.latest_version() if num_batches is None else num_batches
        )
        return (
            self.tables[view_name].read(range(num_batches))
            if num_batches
            else self.views[view_name](self.recorded(range(0)))
        )

    def recorded(self, batch_ids: range) -> DataFrame:
        """Read the ledger for a range of committed batches. An empty range returns an empty ledger."""
        if batch_ids:
            return self.ledger.read(batch_ids)
        return self.preview(
            create_local_table(self.ledger.spark, [], to_ddl(TRANSACTION_SCHEMA))
        )

    def preview(self, events: DataFrame, version: int | None = None) -> DataFrame:
        """Build the ledger for ``events`` from the stored state, without updating that state."""
        opening_states = self.state.read(version, among=events)
        return build_ledger(
            events, opening_states, self.order, self.rules, self.segment_rows
        )

    def warm_start(self, historical_events: DataFrame) -> None:
        """Bootstrap the state from ``historical_events`` without raising alerts, if the monitor has not run yet."""
        if self.state.is_new():
            self.state.upsert(
                get_closing_states(self.preview(historical_events)), version=0
            )


def monitor_folder(
    spark: SparkSession,
    source_folder: str,
    output_folder: str,
    checkpoint_folder: str,
    rules: RuleThresholds = RuleThresholds(),
) -> TransactionMonitor:
    """Process all new Parquet transactions in a folder, recording every event and alert."""
    monitor = TransactionMonitor(
        spark,
        output_folder,
        checkpoint_folder,
        {"alerts": readable_alerts},
        ALL_EVENTS_FILTER,
        rules,
    )
    stream = spark.readStream.schema(to_ddl(TRANSACTION_SCHEMA)).parquet(source_folder)
    catch_up(stream, monitor.in_parts, checkpoint_folder)
    return monitor
