"""High-precision logistic regression, for when coefficients are interpreted rather than only used for ranking."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, exp, flatten, lit, transform

from tallymill.functions.numeric import weighted_sum
from tallymill.learning.features import FEATURES, TARGET, WEIGHT
from tallymill.learning.models import build_classifier, fit

# Newton's method converges quadratically, so the remaining error is roughly the square of this step size.
_CONVERGENCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LogisticFit:
    """A fitted logistic regression."""

    intercept: float
    coefficients: list[float]
    iterations: int
    converged: bool = False

    def probability(self) -> Column:
        """Return the predicted probability of class 1 from each row's feature vector."""
        x = vector_to_array(col(FEATURES))
        margin = (
            weighted_sum(
                [x[i] for i in range(len(self.coefficients))], self.coefficients
            )
            + self.intercept
        )
        return 1 / (1 + exp(-margin))


def _newton_step(df: DataFrame, initial_fit: LogisticFit) -> np.ndarray:
    x = concat(array(lit(1.0)), vector_to_array(col(FEATURES)))
    scored_df = df.select(
        x.alias("x"), initial_fit.probability().alias("p"), TARGET, WEIGHT
    )
    p, weight = col("p"), col(WEIGHT)
    row_grad = transform("x", lambda a: a * weight * (p - col(TARGET)))
    row_hess = flatten(
        transform("x", lambda a: transform("x", lambda b: a * b * weight * p * (1 - p)))
    )
    gradient, hessian = scored_df.agg(
        *(Summarizer.sum(array_to_vector(term)) for term in (row_grad, row_hess))
    ).first()
    penalty = np.diag([0.0] + [1.0] * len(initial_fit.coefficients))
    return np.linalg.solve(
        hessian.toArray().reshape(penalty.shape) + penalty,
        gradient.toArray() + [0.0, *initial_fit.coefficients],
    )


def fit_ridge_logistic(df: DataFrame, total_weight: float) -> LogisticFit:
    """Minimise the weighted sum of logistic losses plus half the squared L2 norm of the coefficients.

    MLlib averages the losses, so its penalty is divided by the total weight. It stops when the loss plateaus, leaving
    only about half of each coefficient's digits accurate. One Newton step (a single extra pass) recovers the remaining
    precision, and its size indicates whether the fit had converged. Both classes must be present in the data.
    """
    params = {
        "regParam": 1 / total_weight,
        "standardization": False,
        "tol": 1e-13,
        "maxIter": 200,
    }
    model = fit(build_classifier("logistic", **params), df)
    initial_fit = LogisticFit(
        model.intercept,
        model.coefficients.toArray().tolist(),
        model.summary.totalIterations,
    )
    step = _newton_step(df, initial_fit)
    intercept, *coefficients = (
        [initial_fit.intercept, *initial_fit.coefficients] - step
    ).tolist()
    return LogisticFit(
        intercept,
        coefficients,
        initial_fit.iterations + 1,
        bool(np.abs(step).max() < _CONVERGENCE_TOLERANCE),
    )
