"""Boosted-tree models and their storage table, which has one row per tree.

Production and newly trained models share this representation, so the same code scores and explains
both.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from earlywarn.models.tree_math import LEAF, NODE_DTYPE, expected_value
from earlywarn.operators.reshape import create_local_table
from earlywarn.sources.schemas import TREE_SCHEMA, to_ddl

# The models are copied to every executor. Two experts with five full-size fold models each use half of this limit.
MAX_TREES = 20_000


@dataclass(frozen=True, eq=False)
class TreeModel:
    """One expert's model for one fold. The log-odds of default are the sum of its trees' outputs."""

    expert: str
    fold: int
    features: tuple[str, ...]
    trees: tuple[np.ndarray, ...]

    @property
    def base_value(self) -> float:
        """The model's expected log-odds, used as the SHAP base value."""
        return sum(map(expected_value, self.trees), 0.0)

    def first(self, num_trees: int) -> "TreeModel":
        return replace(self, trees=self.trees[:num_trees])


def read_models(trees_df: DataFrame) -> list[TreeModel]:
    """Load the models from a tree table. Each model lists exactly the features it splits on."""
    rows = trees_df.limit(MAX_TREES + 1).toArrow().to_pylist()
    if len(rows) > MAX_TREES:
        raise ValueError(f"the model table holds more than {MAX_TREES} trees")
    rows.sort(key=lambda row: (row["expert"], row["fold"], row["tree_id"]))
    models = []
    for (expert, fold), model_rows in groupby(
        rows, key=lambda row: (row["expert"], row["fold"])
    ):
        trees = [row["nodes"] for row in model_rows]
        features = sorted(
            {node["feature"] for nodes in trees for node in nodes} - {None}
        )
        packed_trees = [
            np.array([_pack_node(node, features) for node in nodes], NODE_DTYPE)
            for nodes in trees
        ]
        models.append(TreeModel(expert, fold, tuple(features), tuple(packed_trees)))
    return models


def tree_table(spark: SparkSession, models: Iterable[TreeModel]) -> DataFrame:
    """Serialize models to the tree table format read by ``read_models``."""
    model_trees = [(model, tree) for model in models for tree in model.trees]
    rows = [
        (tree_id, model.expert, model.fold, to_node_records(tree, model.features))
        for tree_id, (model, tree) in enumerate(model_trees)
    ]
    return create_local_table(spark, rows, to_ddl(TREE_SCHEMA))


def leaf(value: float, cover: float) -> tuple:
    return LEAF, np.nan, LEAF, LEAF, LEAF, value, cover


def _pack_node(node: dict, features: Sequence[str]) -> tuple:
    if node["feature"] is None:
        return leaf(node["leaf_value"], node["cover"])
    split_node = node | {
        "feature": features.index(node["feature"]),
        "leaf_value": np.nan,
    }
    return tuple(split_node[field] for field in NODE_DTYPE.names)


def to_node_records(tree: np.ndarray, features: Sequence[str]) -> list[dict]:
    """Convert a tree to the records stored in the ``nodes`` column of a tree table."""
    nodes = []
    for index, record in enumerate(tree.tolist()):
        node = dict(zip(NODE_DTYPE.names, record), node=index)
        if node["feature"] == LEAF:
            nodes.append(
                {field: node[field] for field in ("node", "leaf_value", "cover")}
            )
        else:
            nodes.append(
                node | {"feature": features[node["feature"]], "leaf_value": None}
            )
    return nodes
