"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each partition starts with a sorted run of its distinct digests, each with its smallest id and its count.
Each round merges ``fan_in`` adjacent runs into one. The merged run is range-partitioned by digest across
the partitions that held its inputs, so a partition exchanges entries with only ``fan_in`` partitions, and the
root of the tree has the same parallelism as its leaves. A text duplicated a billion times is one entry per run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlywarn.llm.documents import (
    WHITESPACE,
    filter_by_decisions,
    row_key_columns,
    text,
)
from earlywarn.operators.skew import broadcast_or_salted_join, get_shuffle_partitions
from earlywarn.sources.storage import materialize

FAN_IN = 8

_PREFIX_BYTES = 4


def mark_exact_duplicates(documents: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return the ``row_key_columns``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of each row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null and empty texts form
    one group. Exactly one row per group is kept: the one with the smallest id (nulls last), even if that id is
    duplicated. Empty input returns no rows, and other columns are ignored. A very long text is only scanned
    and hashed.
    """
    digests = materialize(_compute_digests(documents), "digests")
    entries = digests.select(
        "holder",
        F.unhex("text_sha256").alias("digest"),
        "witness",
        "candidate",
        F.lit(1).alias("group_size"),
    )
    duplicates = merge_runs(entries, get_shuffle_partitions(documents), fan_in).filter(
        "group_size > 1"
    )
    groups = duplicates.selectExpr(
        "lower(hex(digest)) AS text_sha256", "candidate AS keeper", "group_size"
    )
    return broadcast_or_salted_join(
        digests, materialize(groups, "copies"), "text_sha256"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "coalesce(keeper, candidate).doc_id AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "keeper IS NULL OR keeper.position = candidate.position AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, preserving all input columns regardless of name."""
    return filter_by_decisions(documents, mark_exact_duplicates(documents, fan_in))


def merge_runs(entries: DataFrame, partitions: int, fan_in: int = FAN_IN) -> DataFrame:
    """Reduce entries to one per ``digest``, with the minimum ``candidate`` and the total ``group_size``.

    ``holder`` is an entry's initial partition id. The result is a single run, sorted by digest within and
    across partitions. The partition count is ``partitions`` rounded up to a power of two.
    """
    if fan_in < 2 or fan_in & (fan_in - 1):
        raise ValueError("fan_in must be a power of two, at least 2")
    total_bits = (partitions - 1).bit_length()
    bits_per_round = fan_in.bit_length() - 1
    prefix = F.conv(F.hex(F.substring("digest", 1, _PREFIX_BYTES)), 16, 10).cast("long")

    runs = _merge_equal_digests(
        entries.withColumn("holder", F.col("holder") % (1 << total_bits))
    )
    for merged_bits in range(0, total_bits, bits_per_round):
        # The high bits of a partition id identify its run, and the low bits its digest range within the run.
        range_bits = min(merged_bits + bits_per_round, total_bits)
        run_start = F.shiftleft(F.shiftright("holder", range_bits), range_bits)
        target_partition = (
            run_start + F.shiftright(prefix, 8 * _PREFIX_BYTES - range_bits)
        ).cast("int")
        shuffled = runs.withColumn("holder", target_partition).repartitionById(
            1 << total_bits, "holder"
        )
        runs = _merge_equal_digests(shuffled.sortWithinPartitions("holder", "digest"))
    return runs


def _merge_equal_digests(entries: DataFrame) -> DataFrame:
    """Merge entries with the same ``holder`` and ``digest``, raising an error on a hash collision."""
    same_text = F.min("witness") == F.max("witness")
    collision_error = F.raise_error(
        F.concat(F.lit("different texts share the digest "), F.hex("digest"))
    )
    return entries.groupBy("holder", "digest").agg(
        F.min("witness").alias("witness"),
        F.when(same_text, F.min("candidate"))
        .otherwise(collision_error)
        .alias("candidate"),
        F.sum("group_size").alias("group_size"),
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    """Hash the texts in a single scan. ``witness`` holds the length and an independent hash to detect collisions."""
    return documents.select(
        *row_key_columns(), _normalise_whitespace(text()).alias("text")
    ).selectExpr(
        "doc_id",
        "text_hash",
        "sha2(text, 256) AS text_sha256",
        "struct(octet_length(text) AS bytes, xxhash64(text) AS hash) AS witness",
        "struct(doc_id IS NULL AS anonymous, doc_id, monotonically_increasing_id() AS position) AS candidate",
        "spark_partition_id() AS holder",
    )


def _normalise_whitespace(text_col: Column) -> Column:
    """Collapse each whitespace run to one space. The pattern skips single spaces, by far the most common case."""
    return F.regexp_replace(text_col, f"[{WHITESPACE}](?:[{WHITESPACE}]+|(?<! ))", " ")
