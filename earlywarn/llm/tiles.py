"""Partition a many-to-many join into tiles so that no skewed key overloads a single task."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlywarn.operators.skew import broadcast_or_salted_join
from earlywarn.sources.storage import materialize

TILE_COLUMNS = ["left_band", "right_band"]


class JoinSide(NamedTuple):
    """One side of a tiled join. Column ``name`` identifies rows within a key; a tile holds about ``per_tile`` rows.

    ``counts`` optionally avoids counting ``rows``. Its columns are the join key and an upper bound on that key's row
    count. It may omit keys that fit in a single tile on both sides.
    """

    rows: DataFrame
    name: str
    per_tile: int
    counts: DataFrame | None = None


def add_tile_columns(
    join_key: str, left: JoinSide, right: JoinSide
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS`` to both sides so that a left and a right row with the same key share exactly one tile.

    For a skewed key, each side is hashed into bands and its rows are replicated once per band of the other side.
    """

    def get_row_counts(side: JoinSide, band_col: str) -> DataFrame:
        return (
            side.rows.select(join_key, F.lit(1)) if side.counts is None else side.counts
        ).toDF(join_key, band_col)

    def assign_tiles(side: JoinSide, band_col: str, other_band_col: str) -> DataFrame:
        banded_df = (
            broadcast_or_salted_join(side.rows, grid_df, join_key)
            .fillna(1, TILE_COLUMNS)
            .withColumn(band_col, F.pmod(F.xxhash64(side.name), band_col))
        )
        return banded_df.withColumn(
            other_band_col,
            F.expr(
                f"explode(if({other_band_col} > 0, sequence(0, {other_band_col} - 1), NULL))"
            ),
        )

    counts_df = (
        get_row_counts(left, TILE_COLUMNS[0])
        .unionByName(get_row_counts(right, TILE_COLUMNS[1]), allowMissingColumns=True)
        .fillna(0, TILE_COLUMNS)
    )
    band_counts = [
        F.ceil(F.sum(band_col) / side.per_tile).alias(band_col)
        for side, band_col in zip((left, right), TILE_COLUMNS)
    ]
    grid_df = materialize(
        counts_df.groupBy(join_key)
        .agg(*band_counts)
        .filter(F.greatest(*TILE_COLUMNS) > 1),
        "tiles",
    )
    return assign_tiles(left, *TILE_COLUMNS), assign_tiles(
        right, *reversed(TILE_COLUMNS)
    )
