"""Input loaders shared by several jobs."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlywarn.features.store import (
    FEATURES,
    NON_FEATURE_COLUMNS,
    build_features,
    get_feature_names,
    read_feature_store,
)
from earlywarn.models.bundle import (
    ModelBundle,
    build_production_bundle,
    load_bundle,
    require_features,
)
from earlywarn.sources.schemas import DATASET
from earlywarn.sources.tables import Tables


@dataclass(frozen=True)
class Saved:
    """Locations of the artifacts saved by upstream stages.

    Without ``store_folder``, features are built from the input tables. Without ``model_folder``, models are
    read from the ``expert_trees`` table.
    """

    store_folder: str | None = None
    model_folder: str | None = None

    def features(
        self,
        tables: Tables,
        datasets: Sequence[str],
        feature_names: Collection[str] = FEATURES,
    ) -> DataFrame:
        if self.store_folder is None:
            return build_features(tables, datasets, feature_names)
        store_df = read_feature_store(tables.spark, self.store_folder)
        require_features(
            feature_names, store_df.columns, f"the feature store {self.store_folder}"
        )
        selected_features = [
            name for name in get_feature_names(store_df) if name in feature_names
        ]
        return store_df.filter(F.col(DATASET).isin(*datasets)).select(
            *NON_FEATURE_COLUMNS, *selected_features
        )

    def models(self, tables: Tables) -> ModelBundle:
        if self.model_folder is None:
            return build_production_bundle(tables.raw("expert_trees"))
        return load_bundle(tables.spark, self.model_folder)

    def scoring_inputs(
        self,
        tables: Tables,
        datasets: Sequence[str],
        with_lists_of: Collection[str] = (),
    ) -> tuple[DataFrame, ModelBundle]:
        """Return the features that the models split on, together with the model bundle.

        For the experts in ``with_lists_of``, all routed features are included, even those not used in any split.
        """
        bundle = self.models(tables)
        required_features = bundle.inputs.union(
            *(bundle.routing[expert] for expert in with_lists_of)
        )
        return self.features(tables, datasets, required_features), bundle


def read_requested_ids(tables: Tables) -> DataFrame:
    return tables.raw("score_requests").select("request_id", "customer_id")
