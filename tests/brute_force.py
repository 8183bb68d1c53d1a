"""Naive NumPy reference implementations of the statistics that cannot be expressed in SQL."""

from __future__ import annotations

import math

import numpy as np


def student_t_p_value(t: float, dof: float) -> float:
    """Compute the two-sided p-value by integrating the Student's t density with a trigonometric substitution."""
    angles = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 2_000_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return 2 * scale * float(np.trapezoid(np.cos(angles) ** (dof - 1), angles))


def add_intercept(x: np.ndarray) -> np.ndarray:
    """Prepend a column of ones to the feature matrix."""
    return np.column_stack([np.ones(len(x)), x])


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit ordinary least squares and return the intercept followed by the coefficients."""
    return np.linalg.lstsq(add_intercept(x), y, rcond=None)[0]


def dickey_fuller(
    series: np.ndarray,
) -> tuple[int, float, bool] | tuple[None, None, None]:
    """Return the minimum-AIC lag order, ADF statistic and stationarity flag, fitting one regression per lag order."""
    if len(series) < 48:
        return None, None, None
    diffs = np.diff(series)
    max_lags = math.ceil(12 * (len(series) / 100) ** 0.25)

    def fit_regression(lags: int, start: int) -> tuple[float, float]:
        x = np.array(
            [[series[t], *diffs[t - lags : t]] for t in range(start, len(diffs))],
            dtype=float,
        )
        beta = least_squares(x, diffs[start:])
        design = add_intercept(x)
        if np.linalg.matrix_rank(np.column_stack([design, diffs[start:]])) < lags + 3:
            raise np.linalg.LinAlgError("the fit is singular or perfect")
        rss = float(np.sum((diffs[start:] - design @ beta) ** 2))
        n_obs = len(x)
        std_error = math.sqrt(
            rss / (n_obs - lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
        )
        return n_obs * math.log(rss / n_obs) + 2 * (lags + 2), beta[1] / std_error

    try:
        best_lags = min(
            range(max_lags + 1), key=lambda lags: fit_regression(lags, max_lags)[0]
        )
    except np.linalg.LinAlgError:
        return None, None, None
    statistic = float(fit_regression(best_lags, best_lags)[1])
    return best_lags, statistic, statistic <= -2.86


def logistic_probabilities(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit weighted logistic regression with a unit L2 penalty by Newton's method and return the probabilities."""
    design = add_intercept(x)
    penalty = np.diag([0.0] + [1.0] * x.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T * (weights * p * (1 - p)) @ design + penalty
        beta -= np.linalg.solve(
            hessian, design.T @ (weights * (p - y)) + penalty @ beta
        )
    return p


def smape(y_true, y_pred) -> float:
    """Compute the symmetric mean absolute percentage error."""
    return float(
        100
        * np.mean(
            np.abs(y_true - y_pred)
            / np.maximum((np.abs(y_true) + np.abs(y_pred)) / 2, 1e-300)
        )
    )


def rmse(y_true, y_pred) -> float:
    """Compute the root mean squared error."""
    return float(np.sqrt(np.mean((y_true - y_pred) ** 2)))


def f1(y_true, y_pred) -> float:
    """Compute the F1 score for class 1."""
    return float(2 * np.sum(y_true * y_pred) / max(np.sum(y_true) + np.sum(y_pred), 1))


def auc(y_true, y_score) -> float:
    """Compute ROC AUC as the probability that a positive scores higher than a negative, counting ties as half."""
    diffs = np.subtract.outer(
        np.asarray(y_score)[np.asarray(y_true) == 1],
        np.asarray(y_score)[np.asarray(y_true) == 0],
    )
    return float(np.mean((np.sign(diffs) + 1) / 2))
