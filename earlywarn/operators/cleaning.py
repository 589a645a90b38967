"""Normalize missing values to null."""

from pyspark.sql import DataFrame

from earlywarn.functions.numeric import finite_or_null
from earlywarn.functions.sql import derive_columns


def floating_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column, preserving the schema.

    Spark orders NaN above all other numbers, so a single NaN would become the maximum, propagate
    through sums and pass any ``> 0`` check.
    """
    return derive_columns(
        df, {name: finite_or_null(f"`{name}`") for name in floating_columns(df)}
    )
