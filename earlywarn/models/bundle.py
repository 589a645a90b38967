"""The training artifacts needed for scoring: trees, feature lists and ensemble weights.

Each training run writes a numbered release to the model folder. The metadata is written last and acts as the commit
marker, so readers switch atomically from the previous release to the new one.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from earlywarn.features.routing import (
    BEHAVIORAL,
    EXPERTS,
    HISTORIAN,
    Routing,
    route_features,
)
from earlywarn.features.store import FEATURES
from earlywarn.models.trees import TreeModel, read_models, tree_table
from earlywarn.operators.reshape import create_local_table
from earlywarn.sources.schemas import TREE_SCHEMA, to_ddl
from earlywarn.sources.storage import list_complete_tables, write_table

# Ensemble weights of the production release, whose trees have no accompanying metadata.
PRODUCTION_WEIGHTS = {HISTORIAN: 0.1, BEHAVIORAL: 0.9}

ENSEMBLE = "ensemble"
AUC_DECIMALS = 4

# oof_auc holds the mean per-fold AUC for each expert and the pooled AUC for the ensemble.
METADATA_SCHEMA = {
    "historian_features": "array<string>",
    "behavioral_features": "array<string>",
    "ensemble_weights": "struct<historian:double,behavioral:double>",
    "oof_auc": "struct<historian:double,behavioral:double,ensemble:double>",
}


@dataclass(frozen=True)
class ModelBundle:
    """The per-fold models of both experts, with their allowed features and ensemble weights."""

    models: tuple[TreeModel, ...]
    routing: Routing
    weights: Mapping[str, float]

    def __post_init__(self) -> None:
        for expert in EXPERTS:
            if not self.folds(expert):
                raise ValueError(f"there is no model for the {expert} expert")
            used_features = {
                name for model in self.folds(expert) for name in model.features
            }
            require_features(
                used_features,
                self.routing[expert],
                f"the {expert} expert's feature list",
            )

    def folds(self, expert: str) -> list[TreeModel]:
        return [model for model in self.models if model.expert == expert]

    def serving(self, expert: str) -> TreeModel:
        """Return the expert's last-fold model, which is used for serving and explanations."""
        return max(self.folds(expert), key=lambda model: model.fold)

    @property
    def inputs(self) -> set[str]:
        """The features that at least one model splits on."""
        return {name for model in self.models for name in model.features}


def require_features(
    required: Collection[str], available: Collection[str], source_name: str
) -> None:
    if missing := sorted(set(required).difference(available)):
        raise ValueError(f"{source_name} lacks the feature(s) {', '.join(missing)}")


def build_production_bundle(trees: DataFrame) -> ModelBundle:
    """Build a bundle from the production release's tree table."""
    return ModelBundle(
        tuple(read_models(trees)), route_features(FEATURES), PRODUCTION_WEIGHTS
    )


def get_current_release_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete release, or ``folder`` itself if it contains none."""
    release_number = _latest_release_number(spark, folder)
    return f"{folder}/release-{release_number}" if release_number else folder


def get_next_release_path(spark: SparkSession, folder: str) -> str:
    """Return the output path for the next training run. The path of an incomplete release is reused."""
    return f"{folder}/release-{_latest_release_number(spark, folder) + 1}"


def save_bundle(
    spark: SparkSession,
    bundle: ModelBundle,
    aucs: Mapping[str, float | None],
    folder: str,
) -> None:
    """Write the trees as Parquet, then commit the release by writing the metadata as JSON."""
    write_table(tree_table(spark, bundle.models).coalesce(1), f"{folder}/trees")
    rounded_aucs = {
        name: None if auc is None else round(auc, AUC_DECIMALS)
        for name, auc in aucs.items()
    }
    record = (
        bundle.routing[HISTORIAN],
        bundle.routing[BEHAVIORAL],
        dict(bundle.weights),
        rounded_aucs,
    )
    write_table(
        create_local_table(spark, [record], to_ddl(METADATA_SCHEMA)),
        f"{folder}/metadata",
        file_format="json",
    )


def read_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Read a saved bundle's metadata as a single-row DataFrame. Multi-line JSON is supported."""
    return spark.read.json(
        f"{folder}/metadata", to_ddl(METADATA_SCHEMA), multiLine=True, mode="FAILFAST"
    )


def load_bundle(spark: SparkSession, folder: str) -> ModelBundle:
    folder = get_current_release_path(spark, folder)
    (metadata,) = read_metadata(spark, folder).collect()
    return ModelBundle(
        tuple(
            read_models(
                spark.read.schema(to_ddl(TREE_SCHEMA)).parquet(f"{folder}/trees")
            )
        ),
        {expert: metadata[f"{expert}_features"] for expert in EXPERTS},
        metadata.ensemble_weights.asDict(),
    )


def _latest_release_number(spark: SparkSession, folder: str) -> int:
    metadata_paths = list_complete_tables(spark, f"{folder}/release-*/metadata")
    return max(
        (
            int(path.removesuffix("/metadata").rpartition("-")[2])
            for path in metadata_paths
        ),
        default=0,
    )
