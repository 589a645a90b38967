"""Shared helpers for document operators: standard columns, row keys and filtering by per-row decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlywarn.operators.skew import prepare_build_side
from earlywarn.sources.storage import materialize

WHITESPACE = " \t\n\x0b\x0c\r"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key_columns() -> list[Column]:
    """Return ``doc_id`` and ``text_hash``, a composite key that works even if the id is null or duplicated."""
    return [doc_id(), F.xxhash64(F.col("text").cast("string")).alias("text_hash")]


def row_key_join_condition(documents: DataFrame, keyed_df: DataFrame) -> Column:
    """Return the condition for joining documents to a materialized table that has their ``row_key_columns``."""
    same_text = F.xxhash64(documents["text"].cast("string")) == keyed_df["text_hash"]
    return documents["doc_id"].cast("long").eqNullSafe(keyed_df["doc_id"]) & same_text


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def filter_by_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by ``decisions``, which holds the ``row_key_columns`` and ``kept`` flag of every row.

    Rows with the same id and text are deduplicated to one row if any of them is kept. Only dropped or duplicated
    keys are joined to the documents, so texts are not shuffled unless there are too many such keys to broadcast.
    """
    per_key = decisions.groupBy("doc_id", "text_hash").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(per_key.filter("NOT kept OR rows > 1"), "exceptions")
    unaffected_rows = documents.join(
        prepare_build_side(affected_keys),
        row_key_join_condition(documents, affected_keys),
        "left_anti",
    )

    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unaffected_rows
    duplicate_rows = documents.join(
        prepare_build_side(duplicate_keys),
        row_key_join_condition(documents, duplicate_keys),
        "left_semi",
    )
    packed_rows = duplicate_rows.select(*row_key_columns(), F.struct("*").alias("row"))
    deduplicated = packed_rows.groupBy("doc_id", "text_hash").agg(
        F.min_by("row", F.md5(F.to_json("row"))).alias("row")
    )
    return unaffected_rows.union(deduplicated.select("row.*"))
