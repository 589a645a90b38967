"""Distributed ROC-AUC: the fraction of (positive, negative) pairs that a score ranks correctly."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlywarn.functions.numeric import flag
from earlywarn.functions.sql import ColumnExprs, derive_columns, literal, to_agg_columns
from earlywarn.operators.ranking import SLICE_ID
from earlywarn.operators.reshape import unpivot_numeric_columns
from earlywarn.operators.skew import (
    MAX_BOUNDARIES,
    with_bucket_index,
    coalesce_for_sketching,
    get_shuffle_partitions,
)

# Randomly sampled boundaries produce uneven slices; several slices per task balance the load.
SLICES_PER_TASK = 8

# Stride at which elements of a score array are taken as candidate slice boundaries.
_CUT_SPACING = 256

APPROX_AUC_SPLITS = 127
APPROX_QUANTILE_ACCURACY = 1_000

# The pair count overflows a bigint at a few billion rows.
_POSITIVES_AS_DECIMAL = "CAST(positives AS decimal(18, 0))"


def roc_auc(
    df: DataFrame,
    score_col: str,
    label_col: str,
    group_cols: Sequence[str],
    extra_counts: ColumnExprs | None = None,
) -> DataFrame:
    """Compute the exact AUC per group. Tied pairs count as one half; the AUC is null if either class is missing.

    Returns ``group_cols``, ``positives``, ``negatives``, ``distinct_scores`` and ``auc``, computed over
    rows with a non-null score, plus the number of rows matching each condition in ``extra_counts``.
    Equal scores are pre-aggregated before the shuffle and then counted in slices of the score range,
    so neither a frequent score nor a large group causes skew. Slice IDs are assigned in the partition
    that aggregated each score, so it is shuffled only once more, for the slice's running sum.

    ``score_col`` and ``label_col`` may also be array columns of equal length, with one observation per
    element. This is much cheaper for many scores, but does not support ``extra_counts``.
    """
    if dict(df.dtypes).get(score_col, "").startswith("array"):
        if extra_counts:
            raise ValueError("conditions cannot be counted beside arrays of scores")
        slice_totals_df = _aggregate_array_slices(df, score_col, label_col, group_cols)
    else:
        sliced_df = _with_slice_ids(
            _count_by_score(df, score_col, label_col, group_cols, extra_counts or {}),
            [*group_cols, "_score"],
        )
        slice_totals_df = _merge_ranges(
            _to_score_ranges(sliced_df), [*group_cols, SLICE_ID], "_score"
        )
    return _with_auc(_merge_ranges(slice_totals_df, group_cols, SLICE_ID))


def approx_roc_auc(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Estimate the AUC of many columns at once, shuffling only histograms.

    Returns ``feature``, exact ``positives`` and ``negatives``, and ``auc``. Each column is binned at
    quantiles of its positives, and every boundary value gets its own bin, so heavy ties stay exact.
    Only pairs between two adjacent boundaries are approximated, as ties. At most 1/128 + 2/1000 of the
    positives fall in such a bin, which keeps the error below 0.005 for any distribution.
    """
    unpivoted_df = unpivot_numeric_columns(df, [label_col], columns)
    probabilities = literal(
        [(i + 1) / (APPROX_AUC_SPLITS + 1) for i in range(APPROX_AUC_SPLITS)]
    )
    quantiles = F.expr(
        f"percentile_approx(value, {probabilities}, {APPROX_QUANTILE_ACCURACY}) AS cuts"
    )
    boundaries_df = (
        coalesce_for_sketching(unpivoted_df.filter(f"{label_col} = 1"))
        .groupBy("place")
        .agg(quantiles)
    )

    with_boundaries_df = unpivoted_df.join(F.broadcast(boundaries_df), "place", "left")
    bucketed_df = with_bucket_index(
        with_boundaries_df, "passed", "cuts", "value", APPROX_AUC_SPLITS
    )
    bin_expr = (
        f"if(value IS NULL, NULL, 2 * passed - {flag('get(cuts, passed - 1) = value')})"
    )
    histograms_df = _to_score_ranges(
        _count_by_score(bucketed_df, bin_expr, label_col, ["place"], {})
    )
    return _with_auc(_merge_ranges(histograms_df, ["place"], "_score")).selectExpr(
        f"{literal(columns)}[place] AS feature", "positives", "negatives", "auc"
    )


def _count_by_score(
    df: DataFrame,
    score_expr: str,
    label_col: str,
    group_cols: Sequence[str],
    extra_counts: ColumnExprs,
) -> DataFrame:
    conditions = {
        "positives": f"_score IS NOT NULL AND {label_col} = 1",
        "negatives": f"_score IS NOT NULL AND {label_col} = 0",
        **extra_counts,
    }
    count_exprs = {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }
    return (
        derive_columns(df, {"_score": score_expr})
        .groupBy(*group_cols, "_score")
        .agg(*to_agg_columns(count_exprs))
    )


def _with_slice_ids(scores_df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Assign slice IDs along ``order_cols``, using a bounded uniform sample of the rows as boundaries.

    Sampling hashes every column, so it needs the same aggregate as the slices and Spark reuses one shuffle for both,
    unless a downstream filter on the groups is pushed down into only one of them.
    """
    with_boundaries_df = scores_df.withColumn(
        "_starts", _sample_slice_boundaries(scores_df, order_cols)
    )
    sort_key = f"struct({', '.join(order_cols)})"
    return with_bucket_index(
        with_boundaries_df, SLICE_ID, "_starts", sort_key, _max_boundaries(scores_df)
    ).drop("_starts")


def _max_boundaries(scores_df: DataFrame) -> int:
    return min(SLICES_PER_TASK * get_shuffle_partitions(scores_df) - 1, MAX_BOUNDARIES)


def _sample_slice_boundaries(scores_df: DataFrame, order_cols: Sequence[str]) -> Column:
    sample_df = scores_df.orderBy(F.xxhash64(*scores_df.columns), *order_cols).limit(
        _max_boundaries(scores_df)
    )
    return sample_df.selectExpr(
        f"sort_array(collect_list(struct({', '.join(order_cols)})))"
    ).scalar()


def _aggregate_array_slices(
    df: DataFrame, score_col: str, label_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate score arrays into one score range per slice.

    Equal scores within an array are pre-aggregated, and each slice's chunk is shuffled as a single binary value.
    """
    slice_keys = [*group_cols, SLICE_ID]
    entry_dtype = np.dtype(
        [("score", "<f8"), ("positives", "<i4"), ("negatives", "<i4")]
    )

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                non_null_table = pa.table(
                    {
                        name: batch[name][row_index].values
                        for name in ("_scores", "_labels")
                    }
                ).drop_null()
                scores, labels = (
                    column.to_numpy() for column in non_null_table.columns
                )
                distinct_scores, score_indices = np.unique(scores, return_inverse=True)
                counts = [
                    np.bincount(
                        score_indices[labels == label], minlength=len(distinct_scores)
                    )
                    for label in (1, 0)
                ]
                entries = np.rec.fromarrays([distinct_scores, *counts], entry_dtype)
                chunks = np.split(
                    entries,
                    distinct_scores.searchsorted(batch["_cuts"][row_index].as_py()),
                )
                group_values = {
                    name: pa.repeat(batch[name][row_index], len(chunks))
                    for name in group_cols
                }
                yield pa.record_batch(
                    group_values
                    | {
                        SLICE_ID: range(len(chunks)),
                        "_entries": [chunk.tobytes() for chunk in chunks],
                    }
                )

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(chunks["_entries"].to_pylist()), entry_dtype)
        distinct_scores, score_indices = np.unique(
            entries["score"], return_inverse=True
        )
        positives, negatives = (
            np.bincount(score_indices, entries[name]).astype(np.int64)
            for name in entry_dtype.names[1:]
        )
        totals = (
            positives.sum(),
            negatives.sum(),
            len(distinct_scores),
            positives @ (2 * negatives.cumsum() - negatives),
        )
        return pa.table(
            [
                *chunks.select(slice_keys).slice(0, 1).columns,
                *([total] for total in totals),
            ],
            [*slice_keys, *count_cols],
        )

    arrays_df = df.selectExpr(
        *group_cols,
        f"CAST(nvl({score_col}, array()) AS array<double>) AS _scores",
        f"{label_col} AS _labels",
    )
    arrays_df = derive_columns(arrays_df, {"_labels": "nvl(_labels, array())"})
    strided_scores_expr = f"transform(sequence(0, size(_scores), {_CUT_SPACING}), place -> get(_scores, place))"
    candidates_df = arrays_df.selectExpr(
        *group_cols, f"posexplode({strided_scores_expr}) AS (_place, _score)"
    )
    same_group_condition = " AND ".join(
        [
            "_start._score IS NOT NULL",
            *(f"_start.{name} <=> {name}" for name in group_cols),
        ]
    )
    with_boundaries_df = arrays_df.withColumn(
        "_starts", _sample_slice_boundaries(candidates_df, [*group_cols, "_score"])
    )
    with_group_boundaries_df = with_boundaries_df.selectExpr(
        *arrays_df.columns,
        f"filter(_starts, _start -> {same_group_condition})._score AS _cuts",
    )

    key_schema = ", ".join(
        [
            *(
                f"{name} {dtype}"
                for name, dtype in arrays_df.dtypes
                if name in group_cols
            ),
            f"{SLICE_ID} bigint",
        ]
    )
    count_cols = "positives", "negatives", "distinct_scores", "_points"
    chunks_df = with_group_boundaries_df.mapInArrow(
        split_into_chunks, f"{key_schema}, _entries binary"
    )
    return chunks_df.groupBy(*slice_keys).applyInArrow(
        merge_chunks,
        ", ".join([key_schema, *(f"{name} bigint" for name in count_cols)]),
    )


def _to_score_ranges(scores_df: DataFrame) -> DataFrame:
    """Convert each score to a single-value range. ``_points`` counts 2 per concordant pair and 1 per tied pair."""
    range_exprs = {
        "distinct_scores": "int(_score IS NOT NULL)",
        "_points": f"{_POSITIVES_AS_DECIMAL} * negatives",
    }
    return derive_columns(scores_df, range_exprs)


def _merge_ranges(
    ranges_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge disjoint score ranges. A range's positives form concordant pairs with the negatives of all lower ranges."""
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    lower_negatives_expr = f"sum(negatives) OVER ({partition_clause} ORDER BY {order_col} ROWS UNBOUNDED PRECEDING) - negatives"
    agg_exprs = {
        name: f"sum({name})"
        for name in ranges_df.columns
        if name not in (*group_cols, order_col)
    }
    agg_exprs["_points"] = f"sum(_points + {_POSITIVES_AS_DECIMAL} * (2 * _beaten))"
    return (
        derive_columns(ranges_df, {"_beaten": lower_negatives_expr})
        .groupBy(*group_cols)
        .agg(*to_agg_columns(agg_exprs))
    )


def _with_auc(group_totals_df: DataFrame) -> DataFrame:
    auc_expr = "try_divide(double(_points), 2D * positives * negatives) AS auc"
    return group_totals_df.selectExpr("* EXCEPT (_points)", auc_expr)
