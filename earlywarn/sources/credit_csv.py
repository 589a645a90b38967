"""Load the seven credit input tables from CSV files with headers."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlywarn.concurrency import run_concurrently
from earlywarn.functions.sql import literal
from earlywarn.operators.cleaning import nullify_non_finite
from earlywarn.sources.csv_records import HAS_VALID_QUOTING, read_csv_records
from earlywarn.sources.schemas import (
    APPLICATION_TABLES,
    CREDIT_TABLE_SCHEMAS,
    to_ddl,
    resolve_schema,
)
from earlywarn.sources.storage import write_tables

# Quotes inside quoted fields are escaped by doubling, and all files of a table must have the same header.
# NaN and Infinity are recognized in addition to the spellings configured here.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
}

# Tables with free-text columns, whose records may span multiple lines. Reassembling them requires a shuffle.
FREE_TEXT_TABLES = tuple(APPLICATION_TABLES.values())


def read_csv_table(
    spark: SparkSession,
    path: str,
    table: str,
    multiline: bool = False,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read an input table with its declared schema, regardless of column order and case.

    Spark applies a CSV schema by position, so the declared schema is reordered to match the header.
    Undeclared columns are dropped. Empty fields, NaN and infinities become null, and any other value
    that cannot be parsed as its type fails the load.

    ``multiline`` files are also split across tasks. If any file has invalid quoting or does not start with the
    header, the read falls back to Spark's built-in multiline reader, which uses a single task per file.
    """
    options = {**CSV_OPTIONS, "multiLine": multiline}
    header = [name.lower() for name in spark.read.csv(path, **options).columns]
    schema = resolve_schema(table, header, optional_columns)
    ddl = to_ddl({name: schema.get(name, "string") for name in header})
    if multiline and _is_well_formed(
        records_df := read_csv_records(spark, path), header
    ):
        parsed_col = F.from_csv(
            "record", ddl, {name: str(value) for name, value in CSV_OPTIONS.items()}
        )
        df = records_df.filter("line > 1 AND record <> ''").select(
            F.inline(F.array(parsed_col))
        )
    else:
        df = spark.read.csv(path, ddl, **options)
    return nullify_non_finite(df.select(*schema))


def load_csv_tables(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    multiline: Collection[str] = FREE_TEXT_TABLES,
    optional_columns: Collection[str] = (),
) -> Mapping[str, DataFrame]:
    """Convert each ``<table>.csv`` (matched case-insensitively) to ``<table>.parquet`` and return the tables.

    All headers are validated before anything is written. Only ``optional_columns`` may be missing.
    """

    def read_input(table: str) -> DataFrame:
        case_insensitive_glob = "".join(
            f"[{c}{c.upper()}]" if c.isalpha() else c for c in f"{table}.csv"
        )
        return read_csv_table(
            spark,
            f"{csv_folder}/{case_insensitive_glob}",
            table,
            table in multiline,
            optional_columns,
        )

    input_dfs = run_concurrently(spark, read_input, CREDIT_TABLE_SCHEMAS)
    outputs = {
        f"{table}.parquet": df for table, df in zip(CREDIT_TABLE_SCHEMAS, input_dfs)
    }
    return dict(
        zip(CREDIT_TABLE_SCHEMAS, write_tables(outputs, output_folder).values())
    )


def _is_well_formed(records_df: DataFrame, header: list[str]) -> bool:
    is_header = f"""lower(replace(record, '"', '')) = {literal(",".join(header))}"""
    return records_df.filter(
        f"NOT {HAS_VALID_QUOTING} OR line = 1 AND NOT {is_header}"
    ).isEmpty()
