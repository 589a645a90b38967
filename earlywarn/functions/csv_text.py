"""SQL expressions for splitting CSV lines stored in a string column and casting their fields.

``from_csv`` requires a single schema for all rows, so it cannot handle files with different headers.
"""

from earlywarn.functions.numeric import finite_or_null
from earlywarn.functions.sql import literal

_LINE_END_PATTERN = r"\r?\n"

# Match one field and its trailing comma. Possessive quantifiers avoid a stack overflow on very long fields.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf'\G({_QUOTED_PATTERN}[^,]*+|[^",][^,]*+|),'

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def split_lines(text: str) -> str:
    """Split text on LF or CRLF line endings."""
    return f"split({text}, {literal(_LINE_END_PATTERN)})"


def first_line(text: str) -> str:
    return f"split({text}, {literal(_LINE_END_PATTERN)}, 2)[0]"


def split_raw_fields(line: str) -> str:
    """Split a line into fields, preserving their quotes. Parsing stops at an unclosed quote."""
    regex_split = (
        f"regexp_extract_all(concat({line}, ','), {literal(_FIELD_PATTERN)}, 1)"
    )
    return f"""if(contains({line}, '"'), {regex_split}, split({line}, ','))"""


def is_fully_parsed(fields: str, line: str) -> str:
    """Check whether ``split_raw_fields`` consumed the whole line, which means every quote was closed."""
    return f"(size({fields}) > 0 AND array_join({fields}, ',') = {line})"


def unquote(field: str) -> str:
    unquoted = (
        f"regexp_replace({field}, {literal('^' + _QUOTED_PATTERN)}, {literal('$1')})"
    )
    return f"""if(startswith({field}, '"'), replace({unquoted}, '""', '"'), {field})"""


def parse_strict_number(text: str, dtype: str) -> str:
    """Cast a plain decimal string to ``dtype``; null if it is malformed or out of range."""
    cast_expr = f"try_cast({text} AS {dtype})"
    if dtype == "double":
        return f"if({text} RLIKE {literal(_DECIMAL_PATTERN)}, {finite_or_null(cast_expr)}, NULL)"
    return f"if({text} RLIKE {literal(_INTEGER_PATTERN)}, {cast_expr}, NULL)"
