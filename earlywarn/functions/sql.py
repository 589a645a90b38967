"""Helpers for building SQL expressions from column names and Python values."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# {column name: SQL expression}
ColumnExprs = Mapping[str, str]


def literal(value: str | float | int | Iterable) -> str:
    """Render a Python value as a SQL literal. Floats become exact doubles; a bare 0.1 would parse as a decimal."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, int):
        return str(value)
    return f"array({literal_list(value)})"


def literal_list(values: Iterable) -> str:
    return ", ".join(map(literal, values))


def lookup(key: str, mapping: Mapping) -> str:
    """Look up ``key`` in a small constant mapping; null if it is not found."""
    if not mapping:
        return "NULL"
    return f"try_element_at(map_from_arrays({literal(mapping)}, {literal(mapping.values())}), {key})"


def to_select_exprs(exprs: ColumnExprs) -> list[str]:
    """Convert named expressions to aliased SQL strings for ``selectExpr``."""
    return [f"{expr} AS `{name}`" for name, expr in exprs.items()]


def to_agg_columns(exprs: ColumnExprs) -> list[Column]:
    """Convert named expressions to aliased Columns for ``agg``."""
    return [F.expr(expr) for expr in to_select_exprs(exprs)]


def derive_columns(df: DataFrame, exprs: ColumnExprs) -> DataFrame:
    """Replace or append columns. An expression may reference new columns defined before it."""
    if exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *to_select_exprs(exprs))
    existing_cols = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(existing_cols | dict(zip(exprs, to_select_exprs(exprs)))).values()
    )
