"""Skew-handling operators that bound the amount of data per task for any key distribution."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlywarn.operators.sampling import uniform_sample

MAX_HOT_KEYS = 1_000
MIN_HOT_KEY_ROWS = 10_000
MAX_BOUNDARIES = 65_535
BROADCAST_ROWS = 200_000
DISTINCT_ROWS_PER_TASK = 400_000


def find_hot_keys(
    rows: DataFrame, key: str, parts: int, fewest_rows: int = MIN_HOT_KEY_ROWS
) -> list:
    """Return the keys, including null, whose row count exceeds both ``fewest_rows`` and ``1 / parts`` of the total.

    Counts are estimated in a single pass with a top-k sketch.
    """
    top_k_expr = f"approx_top_k({key}, {parts}, {8 * parts})"
    ((total_rows, top_keys),) = (
        coalesce_for_sketching(rows).selectExpr("count(*)", top_k_expr).collect()
    )
    return [
        value
        for value, count in top_keys or ()
        if count > max(total_rows / parts, fewest_rows)
    ]


def deduplicate_rows(rows: DataFrame, population: int) -> DataFrame:
    """Drop duplicate rows while bounding the number of rows that each task holds.

    A plain ``distinct`` keeps a whole input split in memory, and then a whole shuffle partition. Here rows are first
    repartitioned according to ``population``, the input row count. Only rows with enough duplicates to overload a
    task are deduplicated map-side.
    """
    num_partitions = math.ceil(population / DISTINCT_ROWS_PER_TASK)
    if num_partitions < 2:
        return rows.distinct()
    row_hash = F.xxhash64(*rows.columns)
    hot_hashes = find_hot_keys(
        rows.select(row_hash.alias("_hash")), "_hash", min(num_partitions, MAX_HOT_KEYS)
    )
    non_hot_df = (
        rows.filter(~row_hash.isin(hot_hashes))
        .repartition(num_partitions, *rows.columns)
        .distinct()
    )
    return (
        non_hot_df.union(rows.filter(row_hash.isin(hot_hashes)).distinct())
        if hot_hashes
        else non_hot_df
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    fewest_hot_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key, to ``rows``, where the join key may be skewed.

    Hot keys that would overload a shuffle partition are salted, and their lookup rows are replicated
    once per salt. All other keys join as usual. The lookup table grows with the data, and compressed file
    size is a poor estimate of its size in memory, so it is never broadcast.
    """
    num_salts = min(get_shuffle_partitions(rows), MAX_HOT_KEYS)
    hot_keys = find_hot_keys(rows, key, num_salts, fewest_hot_rows)
    lookup_df = lookup_df.hint("merge")
    if not hot_keys:
        return rows.join(lookup_df, key, "left")

    # Salting by input partition ID also spreads exact duplicate rows, which a hash would not.
    is_hot = F.isnull(key) | F.col(key).isin(hot_keys)
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_df = rows.withColumn("_salt", salt)
    replicated_df = lookup_df.withColumn("_salt", exploded_salts)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def broadcast_or_salted_join(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Left-join a narrow, materialized table: broadcast it if it has few rows, else use ``salted_lookup_join``."""
    if stored.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(stored), key, "left")
    return salted_lookup_join(rows, stored, key)


def prepare_build_side(stored: DataFrame) -> DataFrame:
    """Hint a narrow, materialized table as the build side of a hash join, so the other side is never sorted.

    The join key must be evenly distributed. The table is broadcast only if it has few rows.
    """
    return stored.hint(
        "broadcast" if stored.count() <= BROADCAST_ROWS else "shuffle_hash"
    )


def with_bucket_index(
    rows: DataFrame, name: str, cuts: str, value: str, most: int
) -> DataFrame:
    """Add column ``name`` with the number of elements in the sorted array ``cuts`` that are at most ``value``.

    This is a binary search, unrolled into one projection per step so that it stays within whole-stage
    codegen. ``most`` is the maximum array length; a null array is treated as empty.
    """
    rows = rows.withColumn(name, F.lit(0))
    for power in reversed(range(most.bit_length())):
        step = 1 << power
        next_index_expr = (
            f"if(get({cuts}, {name} + {step - 1}) <= {value}, {name} + {step}, {name})"
        )
        rows = rows.withColumn(name, F.expr(next_index_expr))
    return rows


def segment_histories(
    rows: DataFrame, key: str, order: Sequence[str], cuts: int, population: int
) -> DataFrame:
    """Split long per-key histories into consecutive segments that can be processed in parallel.

    Adds ``segment``, which increases with ``order`` within each key, and the key's ``last_segment``,
    which is 0 if the key is not split. Segment boundaries are a uniform sample of ``cuts`` out of
    ``population`` rows, so each key is split in proportion to its size and most keys are not split.
    ``order`` must be unique.
    """
    cuts = min(cuts, MAX_BOUNDARIES)
    sort_key = f"struct({', '.join(order)})" if len(order) > 1 else order[0]
    sample_df = uniform_sample(rows.select(key, *order), order, cuts, population)
    boundaries_df = sample_df.groupBy(key).agg(
        F.expr(f"sort_array(collect_list({sort_key})) AS _starts")
    )
    joined_df = rows.join(F.broadcast(boundaries_df), key, "left")
    segmented_df = with_bucket_index(joined_df, "segment", "_starts", sort_key, cuts)
    return segmented_df.selectExpr(
        "* EXCEPT (_starts)", "coalesce(array_size(_starts), 0) AS last_segment"
    )


def coalesce_for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce to about one wave of tasks, because a single task has to merge all the partial sketches."""
    return rows.coalesce(
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            get_shuffle_partitions(rows),
        )
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
