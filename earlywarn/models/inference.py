"""Tree model inference on a feature table, without shuffling it.

Trees are evaluated on Arrow batches rather than translated to ``CASE`` expressions, because a model
of realistic size generates a method too large for the JVM to compile.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from earlywarn.models import tree_math
from earlywarn.models.trees import TreeModel

# Pickle by value so executors can run the models without having the library installed.
cloudpickle.register_pickle_by_value(tree_math)


def predict_margins(models: Sequence[TreeModel]) -> Column:
    """Return an array column with each model's log-odds of default."""
    input_cols = _input_features(models)
    forests = [(_feature_indices(model, input_cols), model.trees) for model in models]

    def compute_margins(values: np.ndarray) -> np.ndarray:
        margins = np.zeros((len(forests), values.shape[1]))
        for margin, (feature_indices, trees) in zip(margins, forests):
            model_inputs = values[feature_indices]
            for tree in trees:
                margin += tree_math.predict_leaf_values(tree, model_inputs)
        return margins

    return apply_matrix_udf(compute_margins, input_cols)


def predict_out_of_fold_margins(models: Sequence[TreeModel], fold_col: str) -> Column:
    """Return a single-element array column with the log-odds from the model that held out the row's fold."""
    input_cols = _input_features(models)
    forests = [
        (model.fold, _feature_indices(model, input_cols), model.trees)
        for model in models
    ]

    def compute_margins(values: np.ndarray) -> np.ndarray:
        margins = np.full((1, values.shape[1]), np.nan)
        for fold, feature_indices, trees in forests:
            row_indices = np.flatnonzero(values[-1] == fold)
            model_inputs = values[np.ix_(feature_indices, row_indices)]
            margins[0, row_indices] = sum(
                tree_math.predict_leaf_values(tree, model_inputs) for tree in trees
            )
        return margins

    return apply_matrix_udf(compute_margins, [*input_cols, fold_col])


def compute_shap_values(model: TreeModel, features: Sequence[str]) -> Column:
    """Return an array column with the SHAP value, in log-odds, of each of ``features``; 0 for unused features."""
    trees = model.trees
    feature_indices = _feature_indices(model, features)
    num_features = len(features)

    def compute_contributions(values: np.ndarray) -> np.ndarray:
        shap_values = np.zeros_like(values)
        for tree in trees:
            tree_math.add_shapley_values(tree, values, shap_values)
        result = np.zeros((num_features, values.shape[1]))
        result[feature_indices] = shap_values
        return result

    return apply_matrix_udf(compute_contributions, model.features)


def apply_matrix_udf(
    func: Callable[[np.ndarray], np.ndarray],
    columns: Sequence[str],
    element_type: str = "double",
) -> Column:
    """Apply a (columns x rows) to (outputs x rows) function as an Arrow UDF, returning an ``element_type`` array per row."""

    def apply_batch(batch: pa.Array) -> pa.Array:
        values = np.empty((len(columns), len(batch)))
        for row, field in zip(values, batch.flatten()):
            row[:] = field.to_numpy(zero_copy_only=False)
        result = func(values)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(result)
        return pa.ListArray.from_arrays(offsets, result.T.ravel())

    # The constant field keeps the struct non-empty when a model has no splits.
    fields = ", ".join([*(f"double(`{name}`)" for name in columns), "true"])
    return F.arrow_udf(apply_batch, f"array<{element_type}>")(
        F.expr(f"struct({fields})")
    )


def _input_features(models: Sequence[TreeModel]) -> list[str]:
    return sorted({name for model in models for name in model.features})


def _feature_indices(model: TreeModel, columns: Sequence[str]) -> list[int]:
    return [columns.index(name) for name in model.features]
