"""Streaming pipeline from JSON Lines files to typed events, quarantined records, alerts and customer states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from earlywarn.functions.sql import literal
from earlywarn.operators.ranking import with_running_totals
from earlywarn.sources.incremental import AppendTable
from earlywarn.sources.schemas import FEED_LINE_SCHEMA, to_ddl
from earlywarn.sources.transaction_feed import (
    accepted_events,
    check_lines,
    rejected_lines,
)
from earlywarn.streaming import runner
from earlywarn.streaming.monitor import TransactionMonitor
from earlywarn.streaming.published import CURRENT_STATES, AlertLog, CustomerHistoryTable
from earlywarn.streaming.rules import RuleThresholds
from earlywarn.streaming.views import ALERT_CONDITION, zone_notices

STATE_UPDATE_INTERVAL = 10
LINES_PER_CHUNK = 50_000_000

# Generated line IDs are offset by batch_id * 2^40, so they increase monotonically across batches.
_LINE_BITS = 40


def read_feed_stream(
    spark: SparkSession, source_folder: str, numbered: bool = False
) -> DataFrame:
    """Stream JSON Lines files from a folder.

    If ``numbered`` is true, each line is an envelope exported from a message log: ``{"line_id": 7, "payload": "..."}``.
    A malformed envelope becomes a payload with a null ``line_id`` and is quarantined downstream.
    Otherwise each line is a raw transaction, and arrival order is file modification time, path and line position.
    """
    lines = spark.readStream.text(source_folder)
    if numbered:
        schema = literal(to_ddl({**FEED_LINE_SCHEMA, "damage": "string"}))
        envelope_expr = f"explode(array(from_json(value, {schema}, map('columnNameOfCorruptRecord', 'damage')))) AS envelope"
        is_valid = "envelope.line_id IS NOT NULL AND envelope.damage IS NULL"
        return lines.selectExpr("value", envelope_expr).selectExpr(
            f"if({is_valid}, envelope.line_id, NULL) AS line_id",
            f"if({is_valid}, envelope.payload, value) AS payload",
        )
    block_columns = "_metadata.file_modification_time, _metadata.file_path, _metadata.file_block_start"
    return lines.selectExpr("value AS payload", f"struct({block_columns}) AS block")


class FeedIngestor:
    """Parses each micro-batch from ``read_feed_stream`` into ``transactions`` and ``quarantine``.

    A backlog is processed in arrival order, in chunks of about ``part_lines`` lines, so only one chunk is parsed
    and cached at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        checkpoint_folder: str,
        part_lines: int = LINES_PER_CHUNK,
    ):
        self.checkpoint_folder = checkpoint_folder
        self.part_lines = part_lines
        self.transactions = AppendTable(spark, f"{output_folder}/transactions")
        self.quarantine = AppendTable(spark, f"{output_folder}/quarantine")

    def __call__(
        self, lines: DataFrame, batch_id: int, then: runner.BatchHandler | None = None
    ) -> None:
        """Ingest a micro-batch, calling ``then`` with each chunk's transactions and number before the next chunk."""
        if "line_id" not in lines.columns:
            lines = _assign_line_ids(lines, batch_id)
        for number, chunk in runner.split_backlog(
            lines, batch_id, "line_id", self.checkpoint_folder, self.part_lines
        ):
            validated_df = check_lines(chunk).persist()
            try:
                self.transactions.append(accepted_events(validated_df), number)
                self.quarantine.append(rejected_lines(validated_df), number)
            finally:
                validated_df.unpersist()
            if then:
                then(self.transactions.read([number]), number)


class FeedMonitor:
    """End-to-end monitor over a folder of JSON Lines files. Each run resumes from the checkpoint.

    Every batch writes ``transactions``, ``quarantine``, ``ledger``, ``alerts``, ``zones`` and ``current_states``
    to ``output_folder``, which ``AlertInbox`` reads from. An event's ``event_id`` is its ``line_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_folder: str,
        output_folder: str,
        checkpoint_folder: str,
        numbered: bool = False,
        rules: RuleThresholds = RuleThresholds(),
        part_lines: int = LINES_PER_CHUNK,
    ):
        self.checkpoint_folder = checkpoint_folder
        self.stream = read_feed_stream(spark, source_folder, numbered)
        self.intake = FeedIngestor(spark, output_folder, checkpoint_folder, part_lines)
        self.alert_log = AlertLog(spark, output_folder)
        self.stories = CustomerHistoryTable(spark, output_folder)
        self.monitor = TransactionMonitor(
            spark,
            output_folder,
            checkpoint_folder,
            views={"zones": zone_notices},
            record=f"stream_zone IS NOT NULL OR {ALERT_CONDITION}",
            rules=rules,
            state_folder=f"{output_folder}/{CURRENT_STATES}",
            sinks=[self.alert_log.append],
        )

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        self.intake(lines, batch_id, then=self._apply)

    def start(
        self, every: str, states_every: int = STATE_UPDATE_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query with trigger interval ``every``, such as ``"1 minute"``.

        ``customer_states``, which lists all alerts so far, is updated after the first batch and then every
        ``states_every`` batches. Set ``states_every`` to 0 to disable these updates.
        """

        def process_batch(lines: DataFrame, batch_id: int) -> None:
            self(lines, batch_id)
            if states_every and batch_id % states_every == 0:
                self.publish_states()

        return runner.start(self.stream, process_batch, self.checkpoint_folder, every)

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        runner.catch_up(self.stream, self, self.checkpoint_folder)

    def alerts(self) -> DataFrame:
        return self.alert_log.read(self.monitor.state.latest_version())

    def publish_states(self) -> DataFrame:
        """Update ``customer_states`` with each customer's current state and alert history."""
        return self.stories.publish(self.monitor)

    def _apply(self, transactions: DataFrame, number: int) -> None:
        if not self.monitor.state.has(number + 1):
            self.monitor(transactions.withColumnRenamed("line_id", "event_id"), number)


def _assign_line_ids(lines: DataFrame, batch_id: int) -> DataFrame:
    # Each file block is read sequentially by a single task, so this ID follows line order within the block.
    indexed_df = lines.selectExpr("*", "monotonically_increasing_id() AS place")
    numbered_df = with_running_totals(
        indexed_df, [], ["place"], {"line": "1"}, slices=indexed_df["block"]
    )
    return numbered_df.selectExpr(
        f"{batch_id << _LINE_BITS} + line AS line_id", "payload"
    )
