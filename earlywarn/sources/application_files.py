"""Ingest application CSV files delivered by branches, where each file has its own header.

A delivery is a table of ``file_id`` and ``csv_text`` with one row per file. File IDs increase in arrival order.
"""

from pyspark.sql import DataFrame, SparkSession

from earlywarn.functions.csv_text import (
    is_fully_parsed,
    first_line,
    split_raw_fields,
    split_lines,
    parse_strict_number,
    unquote,
)
from earlywarn.functions.numeric import or_zero
from earlywarn.functions.sql import (
    ColumnExprs,
    to_select_exprs,
    derive_columns,
    literal,
    literal_list,
    to_agg_columns,
)
from earlywarn.operators.cleaning import nullify_non_finite
from earlywarn.operators.recency import RecencyWindow, get_latest_rows
from earlywarn.operators.reshape import align_columns
from earlywarn.sources.incremental import KeyedTable
from earlywarn.sources.schemas import APPLICATION_SCHEMA, CUSTOMER_KEY
from earlywarn.sources.storage import materialize, write_tables

# Strings that branches use for missing values.
NULL_VALUES = ("", "NA", "N/A", "NULL", "NaN", "inf", "-inf")

REQUIRED_COLUMNS = (CUSTOMER_KEY, "reg_city_not_live_city")

# In priority order: a rejected record gets the first reason that applies.
REJECT_REASONS = ("field_count", "bad_number", "missing_required")

STORED_APPLICATION_SCHEMA = {
    **APPLICATION_SCHEMA,
    "merge_action": "string",
    "file_id": "bigint",
    "line_no": "int",
}

_COLUMNS_BY_TYPE = {
    dtype: [n for n in APPLICATION_SCHEMA if APPLICATION_SCHEMA[n] == dtype]
    for dtype in APPLICATION_SCHEMA.values()
}


def parse_records(files_df: DataFrame) -> DataFrame:
    """Parse files into one row per record: file ID, line number, raw text, typed columns and reject ``reason``.

    Headers are matched case-insensitively. If a header name is duplicated, the first occurrence is used.
    """
    position_exprs = {
        f"{dtype}_places": f"transform({literal(names)}, name -> int(array_position(header, name)) - 1)"
        for dtype, names in _COLUMNS_BY_TYPE.items()
    }
    lines_df = (
        _with_header(files_df)
        .selectExpr(
            "file_id",
            "csv_text",
            "size(header) AS width",
            *to_select_exprs(position_exprs),
        )
        .selectExpr(
            "* EXCEPT (csv_text)",
            f"posexplode({split_lines('csv_text')}) AS (line, text)",
        )
        .filter("line > 0 AND text <> ''")
        # Repartition to avoid skew from large files; parsing a line costs far more than shuffling it.
        .repartition("file_id", "line")
    )
    parsed_df = derive_columns(lines_df, _parsing_steps())
    record_exprs = {
        "file_id": "file_id",
        "line_no": "line + 1",
        "text": "text",
        **{
            name: f"{dtype}_values[{_COLUMNS_BY_TYPE[dtype].index(name)}]"
            for name, dtype in APPLICATION_SCHEMA.items()
        },
        "reason": _reject_reason_expr(),
    }
    return parsed_df.selectExpr(*to_select_exprs(record_exprs))


def ingest_files(files_df: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite the ``applications`` and ``quarantine`` tables and return ``applications``."""
    records_df = materialize(parse_records(files_df), "records")
    tables = {
        "applications": filter_accepted(records_df),
        "quarantine": filter_rejected(records_df),
    }
    return write_tables(tables, output_folder)["applications"]


def filter_accepted(records_df: DataFrame) -> DataFrame:
    return records_df.filter("reason IS NULL").drop("text", "reason")


def filter_rejected(records_df: DataFrame) -> DataFrame:
    return records_df.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "text", "reason"
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report each file's accepted and rejected record counts, and any missing or unknown header columns."""
    count_exprs = {
        "records": "count(*)",
        "accepted": "count_if(reason IS NULL)",
        **{
            f"rejected_{reason}": f"count_if(reason = '{reason}')"
            for reason in REJECT_REASONS
        },
    }
    counts_df = (
        parse_records(files_df).groupBy("file_id").agg(*to_agg_columns(count_exprs))
    )
    headers_df = _with_header(files_df).selectExpr(
        "file_id",
        f"array_sort(array_except({literal(APPLICATION_SCHEMA)}, header)) AS absent_columns",
        f"array_sort(array_except(header, {literal(APPLICATION_SCHEMA)})) AS unknown_columns",
    )
    return headers_df.join(counts_df, "file_id", "left").selectExpr(
        "file_id",
        *to_select_exprs({name: or_zero(name) for name in count_exprs}),
        "absent_columns",
        "unknown_columns",
    )


def open_applicant_table(
    spark: SparkSession, folder: str, initial_df: DataFrame | None = None
) -> KeyedTable:
    """Open the table of applicants to be scored, seeding it with ``initial_df`` if it is new."""
    table = KeyedTable(spark, folder, STORED_APPLICATION_SCHEMA, [CUSTOMER_KEY])
    if initial_df is not None and table.is_new():
        seed_df = derive_columns(
            nullify_non_finite(initial_df), {"merge_action": "'kept'"}
        )
        table.upsert(align_columns(seed_df, STORED_APPLICATION_SCHEMA), version=0)
    return table


def merge_applications(table: KeyedTable, records_df: DataFrame) -> None:
    """Upsert accepted records into the table, replacing each applicant's entire row.

    The record with the highest ``(file_id, line_no)`` takes precedence, including over stored rows.
    Deliveries can therefore be replayed, split or merged out of order without changing the result.
    """
    updates_df = filter_newer_records(records_df, table.read(among=records_df))
    action_expr = (
        "if(earlier.merge_action IN ('kept', 'updated'), 'updated', 'inserted')"
    )
    table.upsert(
        derive_columns(updates_df, {"merge_action": action_expr}),
        table.latest_version() + 1,
    )


def filter_newer_records(records_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each applicant's latest record unless the stored row, joined as ``earlier``, is at least as recent."""
    latest_df = get_latest_rows(
        records_df,
        [CUSTOMER_KEY],
        RecencyWindow(rows=1, time="file_id", ties=("line_no DESC",)),
    )
    joined_df = latest_df.join(
        stored_df.selectExpr(CUSTOMER_KEY, "struct(*) AS earlier").hint("merge"),
        CUSTOMER_KEY,
        "left",
    )
    return joined_df.filter(
        "earlier.file_id IS NULL OR (file_id, line_no) > (earlier.file_id, earlier.line_no)"
    )


def _with_header(files_df: DataFrame) -> DataFrame:
    names_expr = (
        f"transform({split_raw_fields('heading')}, name -> lower({unquote('name')}))"
    )
    header_exprs = {
        "heading": first_line("csv_text"),
        "header": f"if(heading <> '', {names_expr}, array())",
    }
    return derive_columns(files_df, header_exprs)


def _parsing_steps() -> ColumnExprs:
    """Build the expressions that parse a line into one array of values per data type and flag parse errors."""
    exprs = {"fields": split_raw_fields("text")}
    for dtype in _COLUMNS_BY_TYPE:
        cells_expr = (
            f"transform({dtype}_places, place -> {unquote('get(fields, place)')})"
        )
        value_expr = "cell" if dtype == "string" else parse_strict_number("cell", dtype)
        exprs[f"{dtype}_texts"] = (
            f"transform({cells_expr}, cell -> if(cell IN ({literal_list(NULL_VALUES)}), NULL, cell))"
        )
        exprs[f"{dtype}_values"] = f"transform({dtype}_texts, cell -> {value_expr})"
    cast_failures = [
        f"size(array_compact({t}_values)) < size(array_compact({t}_texts))"
        for t in _COLUMNS_BY_TYPE
    ]
    return exprs | {
        "misshapen": f"size(fields) <> width OR NOT {is_fully_parsed('fields', 'text')}",
        "unreadable": " OR ".join(cast_failures),
    }


def _reject_reason_expr() -> str:
    conditions = (
        "misshapen",
        "unreadable",
        " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS),
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for condition, reason in zip(conditions, REJECT_REASONS)
    )
    return f"CASE {when_clauses} END"
