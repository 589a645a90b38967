"""Line-level deduplication of boilerplate, such as menus and notices, using only DataFrame operations.

Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. To process a
corpus incrementally, add each batch's ``compute_line_fingerprints`` output to a persistent ``LineIndex``
and call ``drop_lines``. ``drop_common_lines`` runs the whole pipeline on a single table.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlywarn.functions.sql import literal
from earlywarn.llm.documents import (
    WHITESPACE,
    row_key_columns,
    row_key_join_condition,
    unique_column_name,
    text,
)
from earlywarn.llm.line_index import LineIndex
from earlywarn.operators.skew import broadcast_or_salted_join, get_shuffle_partitions
from earlywarn.sources.storage import materialize, create_scratch_folder, write_table

MIN_DOCUMENTS = 10
NUM_BATCHES = 5

# Maximum number of line hashes (1.6 MB) to send to every task as a hash set.
BROADCAST_LINES = 50_000

# Keep 128 bits of SHA-256: 64 bits would collide across the 10^11 lines of a web crawl.
_HASH_DIGITS = 32


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = 1,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Remove lines that appear in at least ``min_documents`` documents.

    Returns every row with cleaned ``text``, ``n_lines`` (the original line count) and ``n_dropped``.
    Lines shorter than ``min_length`` code points after trimming are always kept. Null or empty text is treated as
    one empty line. Every row counts as a document, even with a null or duplicate ID, and each line is counted
    once per document. ``batches`` sets the number of indexing batches and does not affect the result.

    Each text is split in a single task, which holds all its lines and hashes in memory. Empty input returns no rows.
    Existing ``n_lines`` and ``n_dropped`` columns are overwritten; other columns are preserved.
    """
    spark = documents.sparkSession
    folder = create_scratch_folder(spark, "lines")
    batch_col = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(batches))
    fingerprints = compute_line_fingerprints(documents, min_length).withColumn(
        "batch", batch_col
    )
    fingerprints = write_table(fingerprints, f"{folder}/fingerprints", "batch")

    index = LineIndex(
        spark, f"{folder}/index", min_documents, get_shuffle_partitions(documents)
    )
    for batch_id in range(batches):
        index.add(fingerprints.filter(F.col("batch") == batch_id), batch_id)
    return drop_lines(documents, fingerprints, index.common_lines(), min_length)


def compute_line_fingerprints(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return each row's key columns and ordered ``line_hashes``, with null for lines shorter than ``min_length``."""
    return documents.select(
        *row_key_columns(), _line_hashes(min_length).alias("line_hashes")
    )


def drop_lines(
    documents: DataFrame,
    fingerprints: DataFrame,
    blocklist: DataFrame,
    min_length: int = 1,
) -> DataFrame:
    """Remove lines whose ``line_hash`` is in ``blocklist``, given the documents' stored fingerprints.

    ``min_length`` must match the value used for the fingerprints. Blocklists of up to ``BROADCAST_LINES`` hashes use a
    map-side lookup to avoid shuffling text. Larger ones are joined to the fingerprints, with the same result.
    """
    blocklist = materialize(blocklist.select("line_hash"), "common-lines")
    lines_col = unique_column_name(documents, "lines")
    dropped_col = unique_column_name(documents, "dropped")
    if blocklist.count() <= BROADCAST_LINES:
        marked = _mark_by_lookup(documents, blocklist, min_length, dropped_col)
    else:
        marked = _mark_by_join(documents, fingerprints, blocklist, dropped_col)
    marked = marked.withColumn(lines_col, F.split(text(), "\n"))
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    output_columns = {
        "text": F.array_join(
            F.transform(
                retained_positions, lambda position: F.get(lines_col, position)
            ),
            "\n",
        ),
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.size(dropped_col).cast("long"),
    }
    return marked.withColumns(output_columns).drop(lines_col, dropped_col)


def _line_hashes(min_length: int) -> Column:
    def hash_line(line: Column) -> Column:
        # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
        is_ascii = F.length(line) == F.octet_length(line)
        ascii_lowercased = F.translate(
            line, string.ascii_uppercase, string.ascii_lowercase
        )
        digest = F.sha2(
            F.when(is_ascii, F.lower(line)).otherwise(ascii_lowercased), 256
        )
        return F.when(
            F.length(line) >= min_length, F.substring(digest, 1, _HASH_DIGITS)
        )

    trimmed_lines = F.transform(
        F.split(text(), "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    return F.transform(trimmed_lines, hash_line)


def _mark_by_lookup(
    documents: DataFrame, blocklist: DataFrame, min_length: int, name: str
) -> DataFrame:
    """Add the positions of blocklisted lines as column ``name``. Spark optimizes a long IN list into a hash set."""
    in_list = (
        ", ".join(literal(line_hash) for (line_hash,) in blocklist.dropna().collect())
        or "NULL"
    )
    positions_sql = f"array_compact(transform({name}, (line_hash, place) -> if(line_hash IN ({in_list}), place, NULL)))"
    return documents.withColumn(name, _line_hashes(min_length)).withColumn(
        name, F.expr(positions_sql)
    )


def _mark_by_join(
    documents: DataFrame, fingerprints: DataFrame, blocklist: DataFrame, name: str
) -> DataFrame:
    exploded = fingerprints.select(
        "doc_id", "text_hash", F.posexplode("line_hashes").alias("place", "line_hash")
    )
    flagged = blocklist.withColumn("unwanted", F.lit(True))
    matches = broadcast_or_salted_join(
        exploded.dropna(subset="line_hash"), flagged, "line_hash"
    ).filter("unwanted")
    removals = materialize(
        matches.groupBy("doc_id", "text_hash").agg(
            F.collect_set("place").alias("places")
        ),
        "cuts",
    )
    # Most documents have a line to remove, so this table grows with the corpus and is never broadcast.
    joined = documents.join(
        removals.hint("shuffle_hash"),
        row_key_join_condition(documents, removals),
        "left",
    )
    return joined.select(
        documents["*"], F.coalesce(removals["places"], F.array()).alias(name)
    )
