"""Helpers for reshaping DataFrames: unions, schema alignment and unpivoting."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earlywarn.functions.sql import ColumnExprs, to_select_exprs, literal

COLUMNS_PER_SCAN = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast a DataFrame to ``schema``, filling missing columns with null and dropping extra ones."""
    existing_cols = {name.lower() for name in df.columns}
    source_exprs = {
        name: f"`{name}`" if name.lower() in existing_cols else "NULL"
        for name in schema
    }
    return df.selectExpr(
        *[
            f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        ]
    )


def summarize_columns(
    df: DataFrame, columns: Sequence[str], build_aggs: Callable[[str], ColumnExprs]
) -> DataFrame:
    """Return one row per column, identified by ``column_name``, with the aggregates defined by ``build_aggs``.

    All columns are aggregated in a single pass, and an empty input still yields one row per column.
    """
    struct_exprs = ", ".join(
        f"struct({literal(name)} AS column_name, {', '.join(to_select_exprs(build_aggs(f'`{name}`')))})"
        for name in columns
    )
    return df.selectExpr(f"array({struct_exprs}) AS records").selectExpr(
        "inline(records)"
    )


def unpivot_numeric_columns(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to long format: ``id_cols``, ``place`` (the column's index in ``columns``) and ``value``.

    Every column also gets one null placeholder row, so it appears even for an empty input. ``df`` should
    be materialized, because it is scanned once per batch of columns: the code generated for a hundred
    columns at once is too large for the JVM to compile, and runs many times slower.
    """

    def unpivot_batch(start: int) -> DataFrame:
        value_exprs = ", ".join(
            f"double(`{name}`)" for name in columns[start : start + COLUMNS_PER_SCAN]
        )
        exploded_df = df.selectExpr(
            *id_cols, f"posexplode(array({value_exprs})) AS (place, value)"
        )
        return exploded_df.selectExpr(*id_cols, f"place + {start} AS place", "value")

    batch_dfs = map(unpivot_batch, range(0, len(columns), COLUMNS_PER_SCAN))
    return ensure_groups(union_all(batch_dfs), place=range(len(columns)))


def ensure_groups(df: DataFrame, **key_values: Iterable) -> DataFrame:
    """Append a placeholder row, null except for its keys, per combination of key values so every group exists."""
    placeholders_df = create_local_table(
        df.sparkSession, product(*key_values.values()), df.select(*key_values).schema
    )
    return union_all([df, placeholders_df])


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as settings or fitted values.

    Building it through Arrow makes it a local relation, so Spark knows its size when planning a join
    and reads it without starting Python workers.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
