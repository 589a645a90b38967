"""Recent and lifetime aggregates over history tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from earlywarn.functions.sql import ColumnExprs, derive_columns, to_agg_columns


@dataclass(frozen=True)
class RecencyWindow:
    """Defines the recent part of a history: the latest ``rows`` rows, ordered by ``time`` descending.

    Null times sort last. ``ties`` are tie-breaker sort keys for equal times, so the selection does
    not depend on the input's order or partitioning.
    """

    rows: int
    time: str
    ties: tuple[str, ...] = ()


def get_latest_rows(
    history_df: DataFrame, keys: Sequence[str], recency: RecencyWindow
) -> DataFrame:
    """Return the latest ``recency.rows`` rows for each key.

    Filtering directly on the row number lets Spark also apply the limit before the shuffle
    (``WindowGroupLimit``), so a task emits at most ``recency.rows`` rows even for a hot key.
    """
    order_by = ", ".join(
        f"{sort_key} NULLS LAST" for sort_key in (f"{recency.time} DESC", *recency.ties)
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS _age"
    return (
        history_df.selectExpr("*", row_number_expr)
        .filter(f"_age <= {recency.rows}")
        .drop("_age")
    )


def aggregate_lifetime_and_recent(
    history_df: DataFrame,
    keys: Sequence[str],
    recency: RecencyWindow,
    row_exprs: ColumnExprs,
    lifetime_aggs: ColumnExprs,
    recent_aggs: ColumnExprs,
) -> DataFrame:
    """Return one row per key with aggregates over all its rows and over its recent rows.

    ``row_exprs`` derives the columns that the aggregates read. The two aggregations are deliberately
    separate: a single window over all rows would send a key's whole history to one task, whereas
    each branch reduces it before the shuffle. Both results are partitioned by key, so the join needs
    no further shuffle.
    """
    latest_df = get_latest_rows(history_df, keys, recency)
    lifetime_agg_df = (
        derive_columns(history_df, row_exprs)
        .groupBy(*keys)
        .agg(*to_agg_columns(lifetime_aggs))
    )
    recent_agg_df = (
        derive_columns(latest_df, row_exprs)
        .groupBy(*keys)
        .agg(*to_agg_columns(recent_aggs))
    )
    return lifetime_agg_df.join(recent_agg_df.hint("merge"), list(keys), "left")
