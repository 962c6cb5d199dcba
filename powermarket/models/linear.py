"""Linear predictors, fitted with MLlib and returned as plain column expressions.

Each model is pooled across all countries, so it can also score countries not seen in training.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, count_if, exp, greatest, lit

from powermarket.functions.columns import ColumnOrName, as_column

# Ridge penalty in zero-effect pseudo-observations. It regularises short histories and weakens as data grows.
_PRIOR_ROWS = 50

# Just enough regularisation to keep the coefficients finite when the classes are perfectly separated.
_LOGISTIC_PENALTY = 1e-3

# Reweighting stops when the predictions change by less than this fraction of the mean absolute label.
_TOLERANCE = 0.02


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the iteration limit."""


def fit_median_regression(
    train_df: DataFrame,
    features: Sequence[ColumnOrName],
    label: Column,
    max_passes: int = 100,
) -> Column:
    """Fit an approximate median regression of ``label`` and return the prediction column.

    Uses iteratively reweighted least squares, weighting each row by its inverse absolute residual to
    limit the influence of outliers. Predicts zero if there are no non-zero labels.
    """
    prediction = lit(0.0)
    mean_square_exprs = (avg(as_column(feature) ** 2) for feature in features)
    n_rows, mean_abs_label, *mean_squares = train_df.agg(
        count("*"), avg(F.abs(label)), *mean_square_exprs
    ).first()
    if not mean_abs_label:
        return prediction
    estimator = LinearRegression(
        solver="normal",
        regParam=mean_abs_label * _PRIOR_ROWS / n_rows,
        weightCol="weight",
    )
    scales = np.sqrt([*mean_squares, 1.0])
    scaled_coefs = np.inf
    for _ in range(max_passes):
        weight = 1 / greatest(F.abs(label - prediction), lit(mean_abs_label / 4))
        model = estimator.fit(
            train_df.select(
                _assemble_features(features),
                label.alias("label"),
                weight.alias("weight"),
            )
        )
        prediction = _weighted_sum(features, model.coefficients, model.intercept)
        previous_coefs = scaled_coefs
        scaled_coefs = scales * [*model.coefficients.toArray(), model.intercept]
        if np.linalg.norm(scaled_coefs - previous_coefs) <= _TOLERANCE * mean_abs_label:
            return prediction
    raise ConvergenceError(f"the reweighted fit did not settle in {max_passes} passes")


def fit_logistic_regression(
    train_df: DataFrame,
    features: Sequence[ColumnOrName],
    label: Column,
    max_passes: int = 1000,
) -> Column:
    """Fit a logistic model for the probability of ``label``; use the smoothed base rate if only one class occurs."""
    n_rows, n_positive = train_df.agg(count("*"), count_if(label)).first()
    if n_positive in (0, n_rows):
        return lit((n_positive + 1) / (n_rows + 2))
    examples = train_df.select(
        _assemble_features(features), label.cast("double").alias("label")
    )
    model = LogisticRegression(regParam=_LOGISTIC_PENALTY, maxIter=max_passes).fit(
        examples
    )
    if model.summary.totalIterations >= max_passes:
        raise ConvergenceError(
            f"the logistic fit did not settle in {max_passes} passes"
        )
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients, model.intercept)))


def _assemble_features(features: Sequence[ColumnOrName]) -> Column:
    return array_to_vector(array(*features)).alias("features")


def _weighted_sum(
    features: Sequence[ColumnOrName], weights: Vector, intercept: float
) -> Column:
    terms = (
        as_column(feature) * float(weight)
        for feature, weight in zip(features, weights.toArray(), strict=True)
    )
    return sum(terms, lit(intercept))
