"""Run a micro-batch handler on a stream, or replay a stored table as a stream."""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earlywarn.functions.sql import literal
from earlywarn.operators.skew import with_bucket_index
from earlywarn.sources.storage import (
    list_complete_tables,
    commit_staged_folder,
    passing_folder,
    read_file,
    write_file,
    write_table,
)

# Called with a micro-batch and its ID. The last batch may be redelivered after a restart.
BatchHandler = Callable[[DataFrame, int], None]

DEFAULT_NUM_DELIVERIES = 3
TARGET_ROWS_PER_PART = 500_000_000


def start(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query with a trigger interval such as ``"1 minute"``, or ``availableNow`` by default."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(handler).trigger(**trigger)
    return writer.option("checkpointLocation", f"{checkpoint_folder}/progress").start()


def catch_up(stream: DataFrame, handler: BatchHandler, checkpoint_folder: str) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop."""
    start(stream, handler, checkpoint_folder).awaitTermination()


def wait_until_idle(query: StreamingQuery) -> None:
    """Block until the query has processed all currently available files, without stopping it."""
    # The first call can return early if a source listing started just before the files arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def split_backlog(
    batch_df: DataFrame,
    batch_id: int,
    arrival_col: str,
    checkpoint_folder: str,
    part_rows: int = TARGET_ROWS_PER_PART,
) -> Iterator[tuple[int, DataFrame]]:
    """Split a micro-batch into consecutive ``arrival_col`` ranges of up to roughly ``part_rows`` rows.

    Yields ``(part_id, part_df)`` pairs, with IDs continuing across batches. Boundaries are checkpointed, so a retried
    batch yields the same parts. Rate-limiting the source would not work: it picks files by modification time, which
    may differ from arrival order. A multi-part batch is first written out partitioned by part, so that each part scans
    only its own rows. Rows with a null ``arrival_col`` go to the first part.
    """

    def load_plan(plan_batch_id: int) -> dict | None:
        return json.loads(
            read_file(
                batch_df.sparkSession, f"{checkpoint_folder}/parts/{plan_batch_id}"
            )
            or "null"
        )

    plan = load_plan(batch_id)
    if plan is None:
        previous_plan = load_plan(batch_id - 1)
        first_part_id = (
            previous_plan["first"] + len(previous_plan["cuts"]) + 1
            if previous_plan
            else batch_id
        )
        plan = {
            "first": first_part_id,
            "cuts": _compute_range_boundaries(
                batch_df, arrival_col, math.ceil(batch_df.count() / part_rows)
            ),
        }
        write_file(
            batch_df.sparkSession,
            f"{checkpoint_folder}/parts/{batch_id}",
            json.dumps(plan).encode(),
        )
    first_part_id = plan["first"]
    boundaries = plan["cuts"]
    if not boundaries:
        yield first_part_id, batch_df
        return
    with passing_folder(batch_df.sparkSession, "backlog") as temp_folder:
        bucketed_df = with_bucket_index(
            batch_df,
            "_part",
            literal([boundary + 1 for boundary in boundaries]),
            arrival_col,
            len(boundaries),
        )
        partitioned_df = write_table(bucketed_df, f"{temp_folder}/rows", "_part")
        for part_index in range(len(boundaries) + 1):
            yield first_part_id + part_index, partitioned_df.filter(
                f"_part = {part_index}"
            ).drop("_part")


def split_by_arrival(
    df: DataFrame, arrival_col: str, deliveries: int = DEFAULT_NUM_DELIVERIES
) -> Iterator[DataFrame]:
    """Split a DataFrame into consecutive ``arrival_col`` ranges of roughly equal size."""
    return _split_at_boundaries(
        df, arrival_col, _compute_range_boundaries(df, arrival_col, deliveries)
    )


def get_inbox_pattern(checkpoint_folder: str) -> str:
    """Return the glob pattern for the folders that ``deliver`` writes to."""
    return f"{checkpoint_folder}/inbox/*"


def deliver(
    df: DataFrame,
    arrival_col: str,
    checkpoint_folder: str,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    file_format: str = "parquet",
) -> Iterator[None]:
    """Write rows not yet delivered to the inbox in arrival order, yielding after each complete delivery.

    The caller should let the stream catch up at each yield. A file source orders only by modification time and could
    split or reorder a delivery's files, so each delivery is staged outside the inbox and then committed as a whole.
    """
    spark = df.sparkSession
    inbox_pattern = get_inbox_pattern(checkpoint_folder)
    delivered_paths = list_complete_tables(spark, inbox_pattern)
    high_watermark = (
        spark.read.load(delivered_paths, file_format, df.schema)
        .agg(F.max(arrival_col))
        .first()[0]
        if delivered_paths
        else None
    )
    pending_df = (
        df if high_watermark is None else df.filter(F.col(arrival_col) > high_watermark)
    )
    for delivery_id, delivery_df in enumerate(
        split_by_arrival(pending_df, arrival_col, deliveries),
        start=len(delivered_paths),
    ):
        staging_path = f"{checkpoint_folder}/landing/{delivery_id}"
        write_table(
            delivery_df, staging_path, file_format=file_format, compression="snappy"
        )
        commit_staged_folder(
            spark, staging_path, inbox_pattern.removesuffix("*") + str(delivery_id)
        )
        yield


def replay_table(
    df: DataFrame,
    arrival_col: str,
    handler: BatchHandler,
    checkpoint_folder: str,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay a stored table as a stream in ``arrival_col`` order, resuming from the checkpoint."""
    stream = df.sparkSession.readStream.schema(df.schema).parquet(
        get_inbox_pattern(checkpoint_folder)
    )
    for _ in deliver(df, arrival_col, checkpoint_folder, deliveries):
        catch_up(stream, handler, checkpoint_folder)


def _compute_range_boundaries(
    df: DataFrame, arrival_col: str, num_parts: int
) -> list[int]:
    if num_parts < 2:
        return []
    quantiles = [i / num_parts for i in range(1, num_parts + 1)]
    (upper_bounds,) = df.agg(
        F.percentile_approx(arrival_col, quantiles, accuracy=max(100, 10 * num_parts))
    ).first()
    return sorted(set(upper_bounds or ()))[:-1]


def _split_at_boundaries(
    df: DataFrame, arrival_col: str, boundaries: Sequence[int]
) -> Iterator[DataFrame]:
    for lower, upper in pairwise([None, *boundaries, None]):
        remaining_df = df if lower is None else df.filter(F.col(arrival_col) > lower)
        yield (
            remaining_df
            if upper is None
            else remaining_df.filter(F.col(arrival_col) <= upper)
        )
