"""Least-squares linear regression of tire wear, a baseline for the boosted model."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit

from kerbline.models.features import FEATURES, LABEL
from kerbline.models.wear import root_mean_square

_COEFFICIENTS = (
    "intercept",
    "speed_weight",
    "rpm_weight",
    "temperature_weight",
    "rain_weight",
)
# Features are treated as collinear when their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_wear_formula(df: DataFrame) -> DataFrame:
    """Fit labelled `df` and return one row of coefficients and `rmse`, null if underdetermined.

    One pass computes means and covariances for the normal equations. A second computes the RMSE
    directly from the residuals, which stays accurate when the fit is nearly perfect.
    """
    solution = _solve_normal_equations(df) or [None] * len(_COEFFICIENTS)
    intercept, *weights = coefficients = [
        lit(value).cast("double") for value in solution
    ]
    prediction = sum(
        (weight * col(name) for weight, name in zip(weights, FEATURES)), intercept
    )
    return df.agg(
        F.count("*").alias("training_rows"),
        *[value.alias(name) for value, name in zip(coefficients, _COEFFICIENTS)],
        root_mean_square(col(LABEL) - prediction).alias("rmse"),
    )


def _solve_normal_equations(df: DataFrame) -> list[float] | None:
    columns = [*FEATURES, LABEL]
    pairs = combinations_with_replacement(columns, 2)
    count, means, upper_triangle = df.agg(
        F.count("*"),
        array(*map(avg, columns)),
        array(*[covar_pop(a, b) for a, b in pairs]),
    ).first()
    if count < len(_COEFFICIENTS):
        return None

    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    stddev = np.sqrt(np.diag(covariance)[:-1])
    if not (np.isfinite(covariance).all() and stddev.all()):
        return None
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return None
    weights = np.linalg.solve(correlation, covariance[:-1, -1] / stddev) / stddev
    return [float(means[-1] - weights @ means[:-1]), *weights.tolist()]
