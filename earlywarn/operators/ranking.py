"""Ranks and running sums over groups too large for one task.

An ordered window over a whole portfolio would sort it in a single task. Instead, rows are
range-partitioned into slices, the window runs within each slice, and the totals of the preceding
slices are added as offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlywarn.functions.numeric import or_zero
from earlywarn.functions.sql import ColumnExprs, derive_columns
from earlywarn.sources.storage import materialize

SLICE_ID = "_slice"


def assign_range_slices(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_cols`` into slices of roughly equal size and add the slice ID.

    Spark resamples the boundaries on each evaluation, so materialize the result before
    reading it twice.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        SLICE_ID, F.spark_partition_id()
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_exprs: ColumnExprs,
    slices: Column | None = None,
) -> DataFrame:
    """Add the running sum of each expression in ``value_exprs``, and its group total as ``<name>_overall``.

    Summing the constant 1 gives a rank. ``group_cols`` must not be null, and ``order_cols`` must be
    unique within a group. ``slices`` optionally supplies a slice ID that takes sort precedence over
    ``order_cols`` and divides the rows evenly, which avoids sampling the data for boundaries.
    """
    df = derive_columns(df, {name: or_zero(expr) for name, expr in value_exprs.items()})
    if slices is None:
        df = materialize(assign_range_slices(df, [*group_cols, *order_cols]), "slices")
    else:
        df = df.withColumn(SLICE_ID, slices)

    slice_keys = [*group_cols, SLICE_ID]
    group_window = Window.partitionBy(*group_cols)
    slice_totals_df = df.groupBy(*slice_keys).agg(
        *[F.sum(name).alias(name) for name in value_exprs]
    )
    offsets_df = slice_totals_df.select(
        *slice_keys,
        *[
            (F.sum(name).over(group_window.orderBy(SLICE_ID)) - F.col(name)).alias(
                f"_{name}_before"
            )
            for name in value_exprs
        ],
        *[
            F.sum(name).over(group_window).alias(f"{name}_overall")
            for name in value_exprs
        ],
    )

    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.col(f"_{name}_before") + F.sum(name).over(running_window)
        for name in value_exprs
    }
    temp_cols = [SLICE_ID, *[f"_{name}_before" for name in value_exprs]]
    # The join shares the window's shuffle. Without the hint, size estimates may lead Spark to broadcast the large side.
    return (
        df.join(offsets_df.hint("shuffle_hash"), slice_keys)
        .withColumns(running_sums)
        .drop(*temp_cols)
    )


def rank_top_n(
    df: DataFrame, order_cols: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_cols).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_cols)).alias(rank_col), "*"
    )
