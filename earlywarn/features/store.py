"""The feature store: one row per applicant with dataset, id, label and 101 features."""

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlywarn.concurrency import run_concurrently
from earlywarn.features import (
    application,
    bureau,
    cards,
    composites,
    installments,
    pos_loans,
)
from earlywarn.operators.cleaning import nullify_non_finite
from earlywarn.operators.encoding import fit_vocabulary
from earlywarn.operators.reshape import align_columns, union_all
from earlywarn.sources.schemas import (
    CATEGORY_COLUMNS,
    CUSTOMER_KEY,
    DATASET,
    DATASETS,
    LABEL,
    TEST,
    TRAIN,
)
from earlywarn.sources.storage import materialize, write_tables
from earlywarn.sources.tables import Tables, filter_dataset

NON_FEATURE_COLUMNS = (DATASET, CUSTOMER_KEY, LABEL)

# Maximum number of ids (16 MB) to broadcast to the executors.
MAX_BROADCAST_IDS = 2_000_000


class FeatureGroup(NamedTuple):
    """A group of features, the function that builds it, and that function's input tables."""

    features: tuple[str, ...]
    build: Callable[..., DataFrame]
    tables: tuple[str, ...]


HISTORY_FEATURE_GROUPS = (
    FeatureGroup(bureau.FEATURES, bureau.bureau_features, ("bureau", "bureau_balance")),
    FeatureGroup(
        installments.FEATURES,
        installments.installment_features,
        ("installments_payments",),
    ),
    FeatureGroup(cards.FEATURES, cards.card_features, ("credit_card_balance",)),
    FeatureGroup(pos_loans.FEATURES, pos_loans.pos_features, ("pos_cash_balance",)),
)

BASE_FEATURES = (
    *application.FEATURES,
    *(name for group in HISTORY_FEATURE_GROUPS for name in group.features),
)
FEATURES = (*BASE_FEATURES, *composites.FEATURES)


def build_features(
    tables: Tables,
    datasets: Sequence[str] = DATASETS,
    features: Collection[str] = FEATURES,
    fit_on: str | None = None,
) -> DataFrame:
    """Build the feature table, limited to the requested ``features``.

    By default, category codes and scaling bounds are fitted per dataset, which is what the production
    models expect. ``fit_on="train"`` fits them on the training set and applies them to every row,
    which avoids training-serving skew.
    """
    requested = set(features)
    if unknown := requested.difference(FEATURES):
        raise ValueError(f"unknown feature(s): {', '.join(sorted(unknown))}")
    if requested.isdisjoint(composites.FEATURES):
        return build_base_features(tables, datasets, requested, fit_on)
    fit_only_datasets = [fit_on] if fit_on and fit_on not in datasets else []
    base_df = build_base_features(
        tables,
        [*datasets, *fit_only_datasets],
        requested.union(composites.INPUT_COLUMNS),
        fit_on,
    )
    scored_df = composites.add_composite_scores(
        base_df, composites.fit_composite_bounds(base_df), fit_on
    )
    feature_cols = [name for name in FEATURES if name in requested]
    return scored_df.filter(F.col(DATASET).isin(*datasets)).selectExpr(
        *NON_FEATURE_COLUMNS, *feature_cols
    )


def build_base_features(
    tables: Tables,
    datasets: Sequence[str],
    features: Collection[str],
    fit_on: str | None = None,
) -> DataFrame:
    """Build the non-composite features and materialize them for reuse by later passes.

    History tables that contribute none of ``features`` are not read. New applicants are a small fraction
    of all customers, so when only they are requested, other customers' history is filtered out at the scan.
    """
    requested = set(features)
    customer_ids_df = (
        None
        if TRAIN in datasets
        else _broadcast_ids_if_small(tables.applicants(datasets).select(CUSTOMER_KEY))
    )

    def compute_application_features() -> DataFrame:
        if requested.isdisjoint(CATEGORY_COLUMNS):
            applicants_df = tables.applicants(datasets)
        else:
            applicants_df = encode_applicants(tables, datasets, fit_on)
        # The joins need this shuffle anyway. Repartitioning first also splits whole-stage codegen
        # into methods that are small enough for the JVM to compile.
        return application.build_application_features(
            applicants_df.repartition(CUSTOMER_KEY)
        )

    def build_profile(group: FeatureGroup) -> DataFrame:
        parent_df, *child_dfs = map(tables.clean, group.tables)
        if customer_ids_df is not None:
            parent_df = parent_df.join(customer_ids_df, CUSTOMER_KEY, "left_semi")
            if (
                child_dfs
                and (
                    credit_ids_df := _broadcast_ids_if_small(
                        parent_df.select(bureau.CREDIT)
                    )
                )
                is not None
            ):
                child_dfs = [
                    child_df.join(credit_ids_df, bureau.CREDIT, "left_semi")
                    for child_df in child_dfs
                ]
        return group.build(parent_df, *child_dfs)

    builders = [
        compute_application_features,
        *(
            partial(build_profile, g)
            for g in HISTORY_FEATURE_GROUPS
            if requested.intersection(g.features)
        ),
    ]
    applicants_df, *profile_dfs = run_concurrently(
        tables.spark, lambda builder: builder(), builders
    )
    joined_df = join_profiles(applicants_df, profile_dfs)
    selected_df = joined_df.selectExpr(
        *NON_FEATURE_COLUMNS, *[name for name in BASE_FEATURES if name in requested]
    )
    return materialize(nullify_non_finite(selected_df), "features")


def build_history_profiles(tables: Tables) -> DataFrame:
    """Build history features for every customer with any history, whether or not they have applied."""
    profile_dfs = [
        group.build(*map(tables.clean, group.tables))
        for group in HISTORY_FEATURE_GROUPS
    ]
    return nullify_non_finite(
        reduce(
            lambda acc, df: acc.join(df.hint("merge"), CUSTOMER_KEY, "full"),
            profile_dfs,
        )
    )


def encode_applicants(
    tables: Tables, datasets: Sequence[str] = DATASETS, fit_on: str | None = None
) -> DataFrame:
    """Encode the applicants' categorical columns, fitting the vocabulary per dataset or on ``fit_on`` if given."""
    vocabulary_df = (
        fit_vocabulary(tables.applicants([fit_on]), CATEGORY_COLUMNS)
        if fit_on
        else None
    )
    return union_all(
        application.encode_categoricals(tables.applicants([dataset]), vocabulary_df)
        for dataset in datasets
    )


def join_profiles(
    applicants_df: DataFrame, profile_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Left join per-customer profiles to applicants, leaving features null where there is no history.

    Profiles grow with the portfolio and are already partitioned by customer, so this uses a
    sort-merge join rather than a broadcast join.
    """
    for profile_df in profile_dfs:
        applicants_df = applicants_df.join(
            profile_df.hint("merge"), CUSTOMER_KEY, "left"
        )
    return applicants_df


def get_feature_names(features_df: DataFrame) -> list[str]:
    return [name for name in features_df.columns if name not in NON_FEATURE_COLUMNS]


def write_feature_store(features: DataFrame, folder: str) -> None:
    """Write the train and test features as two tables, overwriting any existing ones."""
    write_tables(
        {
            TRAIN: filter_dataset(features, TRAIN),
            TEST: filter_dataset(features, TEST).drop(LABEL),
        },
        folder,
    )


def read_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the train and test tables, aligning the test table to the train schema by column name."""
    train_df, test_df = (
        spark.read.parquet(f"{folder}/{dataset}") for dataset in (TRAIN, TEST)
    )
    return train_df.unionByName(align_columns(test_df, dict(train_df.dtypes)))


def _broadcast_ids_if_small(ids_df: DataFrame) -> DataFrame | None:
    """Return the ids with a broadcast hint, or None if there are too many.

    A shuffle semi-join would cause skew by sending all of a large history to one task.
    """
    return F.broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else None
