"""Min-max scaling with bounds that can be persisted and reused.

Missing values are treated as 0, both when fitting the bounds and when applying them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earlywarn.functions.numeric import or_zero
from earlywarn.functions.sql import literal, to_agg_columns

# Added to the range, so that a constant column scales to 0.
RANGE_EPSILON = 1e-9

# {column: {group: (minimum, maximum)}}
Bounds = dict[str, dict[str, tuple[float, float]]]


def fit_bounds(df: DataFrame, columns: Sequence[str], group_col: str) -> Bounds:
    """Compute each column's min and max per group in a single pass. ``group_col`` should have low cardinality."""
    min_max_exprs = {
        name: f"array(min({or_zero(name)}), max({or_zero(name)}))" for name in columns
    }
    group_rows = (
        df.groupBy(group_col).agg(*to_agg_columns(min_max_exprs)).collect()
        if columns
        else []
    )
    return {
        name: {row[group_col]: tuple(row[name]) for row in group_rows}
        for name in columns
    }


def min_max_scale_expr(column: str, bounds: Bounds, group_expr: str) -> str:
    """Return a SQL expression that scales a column using the bounds of the group given by ``group_expr``.

    Values outside the bounds are not clipped.
    """
    when_clauses = " ".join(
        f"WHEN {literal(group)} THEN ({or_zero(column)} - {literal(low)}) / {literal(high - low + RANGE_EPSILON)}"
        for group, (low, high) in bounds[column].items()
    )
    return f"CASE {group_expr} {when_clauses} END" if when_clauses else "double(NULL)"
