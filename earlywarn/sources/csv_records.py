"""Split multiline CSV files into records in parallel, with one task per file block.

Quotes inside a field are escaped by doubling, so a line ends a record if and only if the cumulative quote count
up to that point is even. That count is a prefix sum, so each block needs only the totals of the preceding blocks.
"""

from pyspark.sql import DataFrame, SparkSession

from earlywarn.functions.sql import derive_columns, literal, to_agg_columns
from earlywarn.operators.ranking import with_running_totals
from earlywarn.sources.storage import materialize

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'

# True if a record uses quotes only to enclose fields. Any other record invalidates the quote parity check.
HAS_VALID_QUOTING = (
    f"record RLIKE {literal(rf'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z')}"
)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the text of each ``record`` without its line terminator, and its starting ``line`` in the file."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        # Each block is read sequentially by a single task, so this ID preserves line order within the block.
        "monotonically_increasing_id() AS place",
        """length(value) - length(replace(value, '"', '')) AS own_quotes""",
    )
    cumulative_df = with_running_totals(
        lines_df,
        ["file"],
        ["place"],
        {"line": "1", "quotes": "own_quotes"},
        lines_df["block"],
    )
    boundary_exprs = (
        "(quotes - own_quotes) % 2 = 0 AS opens",
        "quotes % 2 = 0 AS closes",
    )
    flagged_df = materialize(
        cumulative_df.selectExpr("file", "block", "line", "value", *boundary_exprs),
        "lines",
    )

    fragments_df = flagged_df.filter("NOT (opens AND closes)")
    numbered_df = with_running_totals(
        fragments_df,
        ["file"],
        ["line"],
        {"number": "int(opens)"},
        fragments_df["block"],
    )
    agg_exprs = {
        "first": "min(line)",
        "text": r"array_join(sort_array(collect_list(struct(line, value))).value, '\n')",
    }
    multiline_df = (
        numbered_df.groupBy("file", "number")
        .agg(*to_agg_columns(agg_exprs))
        .select("first", "text")
    )
    records_df = (
        flagged_df.filter("opens AND closes")
        .select("line", "value")
        .union(multiline_df)
    )
    strip_cr_expr = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    return derive_columns(records_df, {"record": strip_cr_expr}).drop("value")
