"""Platt scaling: calibrate class-weighted scores into probabilities that match the observed default rate."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlywarn.functions.numeric import sigmoid
from earlywarn.functions.sql import derive_columns, literal
from earlywarn.sources.schemas import LABEL

TOLERANCE = 1e-10
MAX_ITERATIONS = 100

# (intercept, slope), or None if no calibration can be fitted to the scores.
Calibration = tuple[float, float] | None


def fit_calibration(labelled_df: DataFrame, score_col: str) -> Calibration:
    """Fit a logistic regression on the score and return the maximum-likelihood intercept and slope.

    Returns None unless each class's maximum score exceeds the other's minimum. Without that overlap, either the
    classes are separable and the slope diverges, or the likelihood does not depend on the slope.
    """
    score_ranges_df = labelled_df.groupBy(LABEL).agg(
        F.min(score_col).alias("low"), F.max(score_col).alias("high")
    )
    ranges = score_ranges_df.collect()
    if (
        len(ranges) < 2
        or ranges[0].high <= ranges[1].low
        or ranges[1].high <= ranges[0].low
    ):
        return None
    train_df = labelled_df.select(
        LABEL, array_to_vector(F.array(score_col)).alias("features")
    )
    model = GeneralizedLinearRegression(
        family="binomial", labelCol=LABEL, tol=TOLERANCE, maxIter=MAX_ITERATIONS
    ).fit(train_df)
    return model.intercept, float(model.coefficients[0])


def calibrated_probability_expr(score_col: str, calibration: Calibration) -> str:
    """Return a SQL expression for the calibrated probability of default, which is null if ``calibration`` is None."""
    return (
        sigmoid(f"{literal(calibration[0])} + {literal(calibration[1])} * {score_col}")
        if calibration
        else "double(NULL)"
    )


def with_calibration(
    scores: DataFrame, score_col: str, calibration: Calibration
) -> DataFrame:
    """Add ``intercept``, ``slope`` and ``calibrated_probability`` columns, all null if ``calibration`` is None."""
    intercept, slope = (
        map(literal, calibration) if calibration else ("double(NULL)", "double(NULL)")
    )
    return derive_columns(
        scores,
        {
            "intercept": intercept,
            "slope": slope,
            "calibrated_probability": calibrated_probability_expr(
                score_col, calibration
            ),
        },
    )
