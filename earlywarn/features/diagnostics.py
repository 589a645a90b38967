"""Feature store diagnostics: history coverage, null rates and train/test distribution shift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from earlywarn.features.store import join_profiles, get_feature_names
from earlywarn.functions.numeric import or_zero
from earlywarn.functions.sql import derive_columns, literal, to_agg_columns
from earlywarn.operators.reshape import (
    create_local_table,
    unpivot_numeric_columns,
    union_all,
)
from earlywarn.operators.skew import coalesce_for_sketching
from earlywarn.sources.schemas import (
    CUSTOMER_KEY,
    DATASET,
    DATASETS,
    LABEL,
    TEST,
    TRAIN,
)

# Shift is not meaningful for features whose training standard deviation is below this value.
MIN_STDDEV = 1e-9

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000


def history_coverage(
    applicants_df: DataFrame, histories: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute applicant counts and default rates for each observed combination of available histories.

    ``histories`` maps each output flag name to its history table.
    """
    presence_dfs = [
        history_df.select(CUSTOMER_KEY).distinct().selectExpr("*", f"true AS {name}")
        for name, history_df in histories.items()
    ]
    joined_df = join_profiles(
        applicants_df.select(DATASET, CUSTOMER_KEY, LABEL), presence_dfs
    )
    flagged_df = derive_columns(
        joined_df, {name: f"{name} IS NOT NULL" for name in histories}
    )
    aggs = {
        "applicants": "count(*)",
        "defaulters": f"sum({LABEL})",
        "default_rate": f"avg({LABEL})",
    }
    return flagged_df.groupBy(DATASET, *histories).agg(*to_agg_columns(aggs))


def compute_history_quantiles(
    measures: Mapping[str, DataFrame], percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of each measure from sketches merged across tasks.

    ``measures`` maps each measure name to a single-column DataFrame.
    """
    fractions_expr = literal(percent / 100 for percent in percents)
    return union_all(
        coalesce_for_sketching(values_df.toDF("value"))
        .selectExpr(
            "count(value) AS value_count",
            f"percentile_approx(double(value), {fractions_expr}, {QUANTILE_ACCURACY}) AS quantiles",
        )
        .selectExpr("*", f"posexplode({literal(percents)}) AS (place, percent)")
        .selectExpr(
            f"{literal(name)} AS measure",
            "percent",
            "value_count",
            "quantiles[place] AS quantile_value",
        )
        for name, values_df in measures.items()
    )


def compute_null_rates(store_df: DataFrame) -> DataFrame:
    """Compute the null count and rate per dataset and column, along with each dataset's mean null rate."""
    features = get_feature_names(store_df)
    columns = [CUSTOMER_KEY, *features, LABEL]
    count_aggs = {
        "stored": "count(*)",
        "filled": f"array({', '.join(f'count({c})' for c in columns)})",
    }
    column_index_df = create_local_table(
        store_df.sparkSession,
        [
            (dataset, name, index)
            for dataset in DATASETS
            for index, name in enumerate(columns)
            if name != LABEL or dataset == TRAIN
        ],
        f"{DATASET} string, column_name string, place int",
    )
    return column_index_df.join(
        store_df.groupBy(DATASET).agg(*to_agg_columns(count_aggs)), DATASET, "left"
    ).selectExpr(
        DATASET,
        "column_name",
        f"{or_zero('stored')} AS row_count",
        f"{or_zero('stored - filled[place]')} AS null_count",
        "(stored - filled[place]) / stored AS null_rate",
        f"{len(features)} AS feature_count",
        f"avg((stored - filled[place]) / stored) OVER (PARTITION BY {DATASET}) AS mean_null_rate",
    )


def compute_dataset_shift(store_df: DataFrame) -> DataFrame:
    """Compute the difference between each feature's test and train means, in train standard deviations."""
    features = get_feature_names(store_df)
    unpivoted_df = unpivot_numeric_columns(store_df, [DATASET], features)

    def filtered_agg_expr(dataset: str, agg_expr: str) -> str:
        return f"{agg_expr} FILTER (WHERE {DATASET} = '{dataset}')"

    aggs = {
        "train_null_rate": filtered_agg_expr(TRAIN, "avg(int(value IS NULL))"),
        "test_null_rate": filtered_agg_expr(TEST, "avg(int(value IS NULL))"),
        "train_mean": filtered_agg_expr(TRAIN, "avg(value)"),
        "test_mean": filtered_agg_expr(TEST, "avg(value)"),
        "train_std": filtered_agg_expr(TRAIN, "stddev_samp(value)"),
    }
    shift_expr = f"if(train_std >= {literal(MIN_STDDEV)}, (test_mean - train_mean) / train_std, NULL)"
    feature_stats_df = unpivoted_df.groupBy("place").agg(*to_agg_columns(aggs))
    return feature_stats_df.selectExpr(
        f"{literal(features)}[place] AS feature", *aggs, f"{shift_expr} AS mean_shift"
    )
