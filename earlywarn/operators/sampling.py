"""Deterministic hash-based sampling that depends on IDs and a seed, not on row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlywarn.operators.ranking import with_running_totals

DEFAULT_SEED = 42
FOLD = "fold"
NUM_FOLDS = 5

_HASH_BITS = 64
_SLICE_BITS = 14


def assign_stratified_folds(
    df: DataFrame,
    key_col: str,
    label_col: str,
    num_folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a 1-based ``fold``, assigned round-robin in hash order within each class, so its fold sizes differ by at most one."""
    row_hash = _sampling_hash([key_col], "folds", seed)
    slice_id = F.shiftright(row_hash, _HASH_BITS - _SLICE_BITS)
    ranked_df = with_running_totals(
        df, [label_col], [row_hash, key_col], {"_dealt": "1"}, slice_id
    )
    fold = ((F.col("_dealt") - 1) % num_folds + 1).cast("int")
    return ranked_df.select(*df.columns, fold.alias(FOLD))


def uniform_sample(
    df: DataFrame,
    keys: Sequence[str],
    sample_size: int,
    total_rows: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``sample_size`` rows without replacement, or return all rows if ``total_rows`` is no larger.

    Selects the rows with the lowest hashes. Hashes far above the expected cutoff are filtered at the scan,
    so the final top-N sees about twice the sample size instead of ``sample_size`` rows from every task.
    """
    if total_rows <= sample_size:
        return df
    row_hash = _sampling_hash(keys, "sample", seed)
    num_candidates = 2 * sample_size + 100
    if num_candidates < total_rows:
        min_hash = -(1 << (_HASH_BITS - 1))
        df = df.filter(
            row_hash < min_hash + (num_candidates << _HASH_BITS) // total_rows
        )
    return df.orderBy(row_hash, *keys).limit(sample_size)


def _sampling_hash(keys: Sequence[str], namespace: str, seed: int) -> Column:
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *keys)
