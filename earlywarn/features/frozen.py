"""Features for small batches of applications, encoded and scaled with training set statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earlywarn.features import application, composites
from earlywarn.features.store import (
    MAX_BROADCAST_IDS,
    join_profiles,
    build_history_profiles,
)
from earlywarn.operators.cleaning import nullify_non_finite
from earlywarn.operators.encoding import fit_vocabulary
from earlywarn.operators.skew import get_shuffle_partitions
from earlywarn.sources.incremental import KeyedTable
from earlywarn.sources.schemas import CATEGORY_COLUMNS, CUSTOMER_KEY, DATASET, TRAIN
from earlywarn.sources.storage import is_write_complete, materialize, write_table
from earlywarn.sources.tables import Tables

# Profiles have dozens of columns, so with small Parquet pages the headers would take more space than the data.
PROFILE_PAGE_ROWS = 1_024


class FeatureSnapshot:
    """Computes the 101 features of an application, independently of the other applications in its batch.

    Customer history profiles, and the training set's category codes and scaling bounds, are computed once and
    persisted in ``folder``. Later runs load them, so a restart neither rescans history nor changes the scaling.
    """

    def __init__(self, tables: Tables, folder: str):
        if not is_write_complete(tables.spark, f"{folder}/bounds"):
            _write_snapshot(tables, folder)
        self.profiles = KeyedTable.existing(
            tables.spark, f"{folder}/profiles", [CUSTOMER_KEY]
        )
        self.vocabulary = tables.spark.read.parquet(f"{folder}/vocabulary")
        self.bounds = composites.read_bounds(
            tables.spark.read.parquet(f"{folder}/bounds")
        )

    def of(
        self,
        applications_df: DataFrame,
        keep: Sequence[str] = (),
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the id, ``keep`` columns, ``unseen_values`` and features of each application. Ids must be unique.

        Pass ``among`` to look up profiles using a DataFrame that is cheaper to read and contains all the ids.
        """
        among = applications_df if among is None else among
        profiles_df = self.profiles.read(
            among=among, few=among.count() <= MAX_BROADCAST_IDS
        )
        encoded_df = application.encode_categoricals(
            nullify_non_finite(applications_df), self.vocabulary
        )
        features_df = application.build_application_features(
            encoded_df, [CUSTOMER_KEY, *keep, "unseen_values"]
        )
        joined_df = join_profiles(nullify_non_finite(features_df), [profiles_df])
        return composites.add_composite_scores(joined_df, self.bounds, scale_as=TRAIN)


def _write_snapshot(tables: Tables, folder: str) -> None:
    """Write the profiles, vocabulary and bounds. The bounds are written last and act as the completion marker."""
    train_df = tables.applicants([TRAIN])
    if train_df.isEmpty():
        raise ValueError(
            "there are no training applicants to take category codes and scaling bounds from"
        )
    profiles_df = build_history_profiles(tables)
    options = {
        "snapshot_files": get_shuffle_partitions(profiles_df),
        "page_rows": PROFILE_PAGE_ROWS,
    }
    profile_table = KeyedTable(
        tables.spark,
        f"{folder}/profiles",
        dict(profiles_df.dtypes),
        [CUSTOMER_KEY],
        **options,
    )
    profile_table.upsert(profiles_df, version=0)
    write_table(fit_vocabulary(train_df, CATEGORY_COLUMNS), f"{folder}/vocabulary")

    trends_df = profile_table.read().select(CUSTOMER_KEY, *composites.INPUT_COLUMNS)
    inputs_df = materialize(
        join_profiles(train_df.select(DATASET, CUSTOMER_KEY), [trends_df]), "signals"
    )
    write_table(
        composites.build_bounds_table(
            inputs_df, composites.fit_composite_bounds(inputs_df)
        ),
        f"{folder}/bounds",
    )
