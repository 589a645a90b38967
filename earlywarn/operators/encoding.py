"""Ordinal encoding of categorical string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from earlywarn.functions.numeric import sum_terms, flag
from earlywarn.functions.sql import derive_columns, lookup
from earlywarn.operators.ranking import with_running_totals
from earlywarn.operators.reshape import create_local_table
from earlywarn.operators.skew import salted_lookup_join
from earlywarn.sources.storage import materialize

UNKNOWN_CODE = -1
VOCABULARY_SCHEMA = "column_name string, value string, code int"

# Vocabularies with up to this many entries are inlined in the query plan; larger ones are joined.
INLINE_LIMIT = 500


def fit_vocabulary(
    df: DataFrame, columns: Sequence[str], inline_limit: int = INLINE_LIMIT
) -> DataFrame:
    """Assign zero-based codes to each column's distinct non-null values, in code point order."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    distinct_values_df = unpivoted_df.filter("value IS NOT NULL").distinct()

    collected_rows = _collect_if_small(distinct_values_df, inline_limit)
    if collected_rows is not None:
        entries = [
            (column, value, code)
            for column in columns
            for code, value in enumerate(
                sorted(category for name, category in collected_rows if name == column)
            )
        ]
        return create_local_table(df.sparkSession, entries, VOCABULARY_SCHEMA)

    ranked_df = with_running_totals(
        distinct_values_df, ["column_name"], ["value"], {"rank": "1"}
    )
    return materialize(
        ranked_df.selectExpr("column_name", "value", "int(rank - 1) AS code"), "codes"
    )


def encode_categories(
    df: DataFrame,
    columns: Sequence[str],
    vocabulary_df: DataFrame,
    inline_limit: int = INLINE_LIMIT,
) -> DataFrame:
    """Replace the columns with their codes, using -1 for null and out-of-vocabulary values.

    Adds ``unseen_values``, the number of out-of-vocabulary values in the row. A large vocabulary is joined
    to the distinct combinations of the columns, so the wide rows are shuffled once and never materialized.
    """
    collected_rows = _collect_if_small(vocabulary_df, inline_limit)
    if collected_rows is not None:
        code_exprs = {
            column: lookup(
                column,
                {
                    row.value: row.code
                    for row in collected_rows
                    if row.column_name == column
                },
            )
            for column in columns
        }
    else:
        code_exprs = {column: f"_{column}_code" for column in columns}
        join_key = F.to_json(F.struct(*columns)).alias("_combination")
        combinations_df = materialize(df.select(*columns).distinct(), "combinations")
        for column, code_col in code_exprs.items():
            lookup_df = vocabulary_df.filter(F.col("column_name") == column).select(
                "value", "code"
            )
            combinations_df = materialize(
                salted_lookup_join(
                    combinations_df, lookup_df.toDF(column, code_col), column
                ),
                "combinations",
            )
        encoded_df = combinations_df.select(join_key, *code_exprs.values())
        df = salted_lookup_join(
            df.select("*", join_key), encoded_df, "_combination"
        ).drop("_combination")

    encoded_exprs = {
        column: f"coalesce({code_expr}, {UNKNOWN_CODE})"
        for column, code_expr in code_exprs.items()
    }
    unseen_count_expr = sum_terms(
        flag(f"{name} IS NOT NULL AND {code_expr} IS NULL")
        for name, code_expr in code_exprs.items()
    )
    encoded_df = derive_columns(
        df, encoded_exprs | {"unseen_values": unseen_count_expr}
    )
    return (
        encoded_df
        if collected_rows is not None
        else encoded_df.drop(*code_exprs.values())
    )


def _collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None
