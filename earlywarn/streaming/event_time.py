"""Event-time monitoring that buffers out-of-order transactions until the watermark passes them."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlywarn.concurrency import run_concurrently
from earlywarn.functions.sql import derive_columns, literal
from earlywarn.operators.reshape import create_local_table
from earlywarn.operators.skew import salted_lookup_join
from earlywarn.sources.incremental import AppendTable
from earlywarn.sources.schemas import TRANSACTION_SCHEMA, to_ddl
from earlywarn.streaming.ledger import EVENT_TIME_ORDER, CUSTOMER_ID
from earlywarn.streaming.monitor import TransactionMonitor
from earlywarn.streaming.rules import RECURRING_PAYMENT_FILTERS, RuleThresholds
from earlywarn.streaming.views import readable_alerts

WATERMARK_DELAY = timedelta(days=7)

_WATERMARK_SCHEMA = {
    "micros": "bigint",
    "lone_customer": "string",
    "lone_micros": "bigint",
}


class _WatermarkState(NamedTuple):
    """The stream time, plus the latest event time carried over if only one customer has been seen since it was set."""

    micros: int | None = None
    lone_customer: str | None = None
    lone_micros: int | None = None


class EventTimeMonitor:
    """Buffers events until stream time is ``watermark_delay`` past them, then applies them in event-time order.

    A salary that only arrives out of order therefore raises no drift alert. Spark's built-in watermark
    drops late events, but a bounced debit must not be lost. Here a late event is applied on arrival
    and counts in full, although a salary or bill never moves the last payment date backwards. Late
    events are also written to ``overdue``, which shows whether the delay is long enough.

    Stream time is the median of the latest event time per customer in a batch. Idle customers therefore cannot stall
    the watermark, and a future-dated event cannot release other customers' events early: it stays buffered until due,
    and ``alerts`` reports its alerts as provisional. The time from a single-customer batch is carried over to the next
    batch with a different customer. Until a second customer has been seen, the first customer's latest event time
    serves as the stream time for their own events.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        checkpoint_folder: str,
        watermark_delay: timedelta = WATERMARK_DELAY,
        rules: RuleThresholds = RuleThresholds(),
    ):
        self.wait = watermark_delay
        self.waiting = AppendTable(
            spark, f"{checkpoint_folder}/waiting", TRANSACTION_SCHEMA
        )
        self.clocks = AppendTable(
            spark, f"{checkpoint_folder}/clock", _WATERMARK_SCHEMA
        )
        self.blanked = AppendTable(
            spark, f"{checkpoint_folder}/blanked", TRANSACTION_SCHEMA
        )
        self.overdue = AppendTable(
            spark, f"{output_folder}/overdue", TRANSACTION_SCHEMA
        )
        self.monitor = TransactionMonitor(
            spark,
            output_folder,
            checkpoint_folder,
            {"alerts": readable_alerts},
            rules=rules,
            order=EVENT_TIME_ORDER,
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        events = self._waiting_after(batch_id).unionByName(
            batch_df.select(*TRANSACTION_SCHEMA)
        )
        previous_state = self._clock_of(batch_id - 1) if batch_id else _WatermarkState()
        is_late = self._behind(previous_state)
        is_due = f"({is_late} OR {self._behind(self._advance(previous_state, batch_df, batch_id))})"

        def process_late_events() -> DataFrame:
            self.overdue.append(events.filter(is_late), batch_id)
            return self._without_stale_dates(self.overdue.read([batch_id]), batch_id)

        def buffer_pending_events() -> None:
            self.waiting.append(events.filter(f"NOT {is_due}"), batch_id)

        late_events, _ = run_concurrently(
            events.sparkSession,
            lambda task: task(),
            [process_late_events, buffer_pending_events],
        )
        self.monitor(
            events.filter(f"{is_due} AND NOT {is_late}").unionByName(late_events),
            batch_id,
        )
        for checkpoint_table in (self.waiting, self.clocks, self.blanked):
            checkpoint_table.retire(before=batch_id - 1)

    def alerts(self) -> DataFrame:
        """Return the final alerts, plus provisional ones for buffered events with ``is_final`` set to false."""
        num_batches = self.monitor.state.latest_version()
        final_alerts = self.monitor.read("alerts", num_batches)
        provisional_alerts = readable_alerts(
            self.monitor.preview(self._waiting_after(num_batches), num_batches)
        )
        return derive_columns(final_alerts, {"is_final": "true"}).unionByName(
            derive_columns(provisional_alerts, {"is_final": "false"})
        )

    def _waiting_after(self, num_batches: int) -> DataFrame:
        return self.waiting.read([num_batches - 1] if num_batches else [])

    def _clock_of(self, batch_id: int) -> _WatermarkState:
        return _WatermarkState(*self.clocks.read([batch_id]).first())

    def _advance(
        self, previous_state: _WatermarkState, batch_df: DataFrame, batch_id: int
    ) -> _WatermarkState:
        """Return the watermark state after a batch. The median is approximate, so it is stored for batch retries."""
        if self.clocks.has(batch_id):
            return self._clock_of(batch_id)
        spark = batch_df.sparkSession
        event_times = batch_df.selectExpr(
            CUSTOMER_ID, "unix_micros(event_time) AS micros"
        )
        if previous_state.lone_micros is not None:
            event_times = event_times.union(
                create_local_table(
                    spark,
                    [(previous_state.lone_customer, previous_state.lone_micros)],
                    event_times.schema,
                )
            )
        latest_times = event_times.groupBy(CUSTOMER_ID).agg(
            F.max("micros").alias("micros")
        )
        summary_exprs = (
            "count(*)",
            "percentile_approx(micros, 0.5)",
            f"max({CUSTOMER_ID})",
        )
        customer_count, median, customer_id = latest_times.selectExpr(
            *summary_exprs
        ).first()
        if customer_count < 2:
            new_state = _WatermarkState(previous_state.micros, customer_id, median)
        else:
            new_state = _WatermarkState(
                median
                if previous_state.micros is None
                else max(median, previous_state.micros)
            )
        self.clocks.append(
            create_local_table(spark, [new_state], to_ddl(_WATERMARK_SCHEMA)), batch_id
        )
        return new_state

    def _behind(self, state: _WatermarkState) -> str:
        """Return a SQL predicate for events older than the watermark (stream time minus the delay)."""
        delay_micros = self.wait // timedelta(microseconds=1)
        if state.micros is not None:
            return f"unix_micros(event_time) < {state.micros - delay_micros}"
        if state.lone_micros is None:
            return "false"
        customer_filter = f"{CUSTOMER_ID} = {literal(state.lone_customer)}"
        return f"({customer_filter} AND unix_micros(event_time) < {state.lone_micros - delay_micros})"

    def _without_stale_dates(self, late_events: DataFrame, version: int) -> DataFrame:
        """Set ``merchant_category`` to null on salaries and bills older than the last one applied.

        The rules scan their input several times, so the result is materialized to run the state join only once.
        """
        if late_events.isEmpty():
            return late_events
        joined_df = salted_lookup_join(
            late_events,
            self.monitor.state.read(version, among=late_events),
            CUSTOMER_ID,
        )
        is_stale = " OR ".join(
            f"{condition} AND event_time < last_{kind}_date"
            for kind, condition in RECURRING_PAYMENT_FILTERS.items()
        )
        masked_df = derive_columns(
            joined_df, {"merchant_category": f"if({is_stale}, NULL, merchant_category)"}
        )
        self.blanked.append(masked_df, version)
        return self.blanked.read([version])
