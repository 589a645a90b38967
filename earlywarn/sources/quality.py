"""Data quality audits of the credit input tables, to be reviewed before building features."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from earlywarn.functions.numeric import finite_or_null, or_zero, sum_or_zero
from earlywarn.functions.sql import (
    ColumnExprs,
    to_select_exprs,
    literal,
    to_agg_columns,
)
from earlywarn.operators.cleaning import floating_columns
from earlywarn.operators.reshape import create_local_table, summarize_columns, union_all
from earlywarn.operators.skew import deduplicate_rows
from earlywarn.sources.schemas import CUSTOMER_KEY
from earlywarn.sources.tables import Tables


class HistorySpec(NamedTuple):
    """The foreign key (``owner``), expected natural key and time column of a history table."""

    owner: str
    natural_key: tuple[str, ...]
    time: str


def _loan_history_spec(time_col: str) -> HistorySpec:
    return HistorySpec(CUSTOMER_KEY, (CUSTOMER_KEY, "sk_id_prev", time_col), time_col)


HISTORY_SPECS = {
    "bureau": HistorySpec(CUSTOMER_KEY, ("sk_id_bureau",), "days_credit"),
    "bureau_balance": HistorySpec(
        "sk_id_bureau", ("sk_id_bureau", "months_balance"), "months_balance"
    ),
    "installments_payments": _loan_history_spec("days_instalment"),
    "credit_card_balance": _loan_history_spec("months_balance"),
    "pos_cash_balance": _loan_history_spec("months_balance"),
}


def audit_histories(tables: Tables) -> DataFrame:
    """Compute exact duplicate, undated row, orphan row and key skew counts for each of the five history tables."""
    parent_key_dfs = {
        CUSTOMER_KEY: tables.applicants().select(CUSTOMER_KEY),
        "sk_id_bureau": tables.raw("bureau").select("sk_id_bureau"),
    }
    return union_all(
        audit_history(tables.clean(name), spec, parent_key_dfs[spec.owner]).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, spec in HISTORY_SPECS.items()
    )


def audit_history(
    df: DataFrame, spec: HistorySpec, parent_keys_df: DataFrame
) -> DataFrame:
    """Return one row of audit counts. Separate aggregations avoid collecting all of a key's rows in one task."""
    key_counts_df = df.groupBy(spec.owner).agg(
        *to_agg_columns(
            {"owned": "count(*)", "undated": f"count_if({spec.time} IS NULL)"}
        )
    )
    known_keys_df = parent_keys_df.distinct().selectExpr("*", "true AS known")
    row_count = df.count()
    metric_dfs = [
        key_counts_df.join(known_keys_df, spec.owner, "left").drop(spec.owner),
        deduplicate_rows(df, row_count).selectExpr("1 AS distinct_row"),
        deduplicate_rows(df.select(*spec.natural_key), row_count).selectExpr(
            "1 AS distinct_key"
        ),
    ]
    count_exprs = {
        "row_count": sum_or_zero("owned"),
        "repeated_rows": f"{sum_or_zero('owned')} - count(distinct_row)",
        "repeated_keys": f"{sum_or_zero('owned')} - count(distinct_key)",
        "undated_rows": sum_or_zero("undated"),
        "owners": "count(owned)",
        "largest_owner_rows": or_zero("max(owned)"),
        "orphan_rows": sum_or_zero("if(known, 0, owned)"),
    }
    return union_all(metric_dfs).agg(*to_agg_columns(count_exprs))


def audit_non_finite(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the effect of replacing NaN and infinities with null in each floating-point column."""

    def build_metric_exprs(column: str) -> ColumnExprs:
        return {
            "nulls_before": f"count_if({column} IS NULL)",
            "nan_count": f"count_if(isnan({column}))",
            "infinite_count": f"count_if(abs({column}) = double('inf'))",
            "nulls_after": f"count(*) - count({finite_or_null(column)})",
            "min_value": f"double(min({finite_or_null(column)}))",
            "max_value": f"double(max({finite_or_null(column)}))",
        }

    return union_all(
        summarize_columns(df, floating_columns(df), build_metric_exprs).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, df in tables.items()
        if floating_columns(df)
    )


def audit_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: row, null and exact distinct counts, plus numeric min/max or total string length."""
    unpivoted_df = union_all(_unpivot_by_type(name, df) for name, df in tables.items())
    value_counts_df = unpivoted_df.groupBy(
        "table_name", "column_name", "whole", "fraction", "text"
    ).count()
    numeric_expr = "coalesce(double(whole), fraction)"
    is_null = f"{numeric_expr} IS NULL AND text IS NULL"
    summary_exprs = {
        "row_count": sum_or_zero("count"),
        "null_count": sum_or_zero(f"if({is_null}, count, 0)"),
        "distinct_count": f"count_if(NOT ({is_null}))",
        "min_value": f"min({numeric_expr})",
        "max_value": f"max({numeric_expr})",
        "total_chars": f"if(max(is_text), {sum_or_zero('length(text) * count')}, NULL)",
    }
    # Add one metadata row per column so that the columns of empty tables still appear in the result.
    columns_df = create_local_table(
        unpivoted_df.sparkSession,
        [
            (name, column, dtype == "string")
            for name, df in tables.items()
            for column, dtype in df.dtypes
        ],
        "table_name string, column_name string, is_text boolean",
    )
    return (
        union_all([value_counts_df, columns_df])
        .groupBy("table_name", "column_name")
        .agg(*to_agg_columns(summary_exprs))
    )


def _unpivot_by_type(table: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with a separate value column per data type to preserve precision."""
    templates = {"string": "NULL, NULL, {}", "double": "NULL, {}, NULL"}
    stack_args = ", ".join(
        f"'{name}', " + templates.get(dtype, "bigint({}), NULL, NULL").format(name)
        for name, dtype in df.dtypes
    )
    stacked_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, whole, fraction, text)"
    )
    cast_exprs = {
        "whole": "bigint(whole)",
        "fraction": "double(fraction)",
        "text": "string(text)",
    }
    return stacked_df.selectExpr(
        f"{literal(table)} AS table_name", "column_name", *to_select_exprs(cast_exprs)
    )
