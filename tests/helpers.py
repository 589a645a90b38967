"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earlywarn.operators.reshape import create_local_table
from earlywarn.plans.definitions import definition
from earlywarn.sources.schemas import TABLE_SCHEMAS, to_ddl


def table(spark, schema: Mapping[str, str] | str, records) -> DataFrame:
    """Create a DataFrame with the given schema, or that of the named input table. Omitted columns are null."""
    schema = TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema
    assert all(record.keys() <= schema.keys() for record in records)
    return create_local_table(
        spark,
        [[record.get(name) for name in schema] for record in records],
        to_ddl(schema),
    )


def write_input_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` and return its path. Tables without given records are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
        pq.write_table(
            pa.Table.from_pylist(tables.pop(name, []), arrow_schema),
            folder / f"{name}.parquet",
        )
    assert not tables
    return str(folder)


def make_decision_stumps(**splits: tuple[str, float, float, float]) -> list[dict]:
    """Build one stump per expert from (feature, threshold, probability if below or null, probability otherwise)."""
    trees = []
    for expert, (feature, threshold, *probabilities) in splits.items():
        root = {
            "node": 0,
            "feature": feature,
            "threshold": threshold,
            "if_less": 1,
            "if_not_less": 2,
            "if_null": 1,
        }
        leaves = [
            {"node": n, "leaf_value": math.log(p / (1 - p)), "cover": 1}
            for n, p in enumerate(probabilities, 1)
        ]
        trees.append(
            {
                "tree_id": len(trees),
                "expert": expert,
                "fold": 1,
                "nodes": [root | {"cover": 2}, *leaves],
            }
        )
    return trees


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows: DataFrame | list[dict], *keys: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def collect_column(df: DataFrame, column: str, order_by: str) -> list:
    return [
        row[column] for row in sorted(collect_rows(df), key=lambda row: row[order_by])
    ]


def connect_duckdb(data_folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_folder}/{name}.parquet')"
        )
    return connection


def run_reference_sql(connection: duckdb.DuckDBPyConnection, name: str) -> list[dict]:
    """Run the named reference SQL definition in DuckDB and return its rows."""
    return connection.sql(definition(name)).to_arrow_table().to_pylist()


def close(actual, expected) -> bool:
    """Compare two values recursively, allowing for floating-point rounding error."""
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and all(
            close(actual[key], expected[key]) for key in actual
        )
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(close, actual, expected))
    return actual == expected


def assert_close(actual, expected) -> None:
    assert close(actual, expected), f"\n     got {actual}\nexpected {expected}"


def assert_row_contains(row: dict, **expected) -> None:
    assert_close({name: row[name] for name in expected}, expected)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs have the same columns in the same order and the same rows in any order."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"\n     got {list(actual_row)}\nexpected {list(expected_row)}"
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not close(actual_row[name], expected_row[name])
        }
        assert (
            not differences
        ), f"(got, expected) {differences} in the row starting {list(actual_row.values())[:3]}"


def _sort_key(row: dict) -> tuple:
    exact_keys = [
        repr(value) for value in row.values() if isinstance(value, (int, str))
    ]
    time_keys = [
        v.timestamp() if hasattr(v, "timestamp") else v.toordinal()
        for v in row.values()
        if hasattr(v, "day")
    ]
    float_keys = [
        f"{round(value, 7) + 0.0:.6e}" if isinstance(value, float) else ""
        for value in row.values()
    ]
    return exact_keys, time_keys, [value is None for value in row.values()], float_keys
