"""Linear models fitted from sufficient statistics computed in a single pass.

A linear fit and its squared error depend only on the row count, means and covariances. Spark aggregates these once
per block of rows. All models, folds and holdout scores are then derived from the same statistics, which avoids
rescanning the table for each fit.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_LASSO_SWEEPS = 100_000
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a linear model. Each array covers the features, followed by the label."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        weight = self.n / n
        other_weight = other.n / n
        delta = other.mean - self.mean
        covariance = (
            weight * self.covariance
            + other_weight * other.covariance
            + weight * other_weight * np.outer(delta, delta)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(n, self.mean + other_weight * delta, covariance, low, high)

    def varying_features(self) -> np.ndarray:
        return np.flatnonzero(self.low[:-1] < self.high[:-1])


def compute_block_moments(
    df: DataFrame, block: Column, features: Sequence[str], label: str
) -> dict[Any, Moments]:
    """Compute moments per ``block``, a low-cardinality key such as a split or fold. Rows must not contain nulls."""
    columns = [F.col(name).cast("double") for name in (*features, label)]
    summary_df = df.groupBy(block).agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(
            *(F.covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2))
        ),
        F.array(*map(F.min, columns)),
        F.array(*map(F.max, columns)),
    )
    moments = {}
    for block_key, n, mean, upper_triangle, low, high in summary_df.collect():
        covariance = np.zeros((len(columns), len(columns)))
        covariance[np.triu_indices(len(columns))] = upper_triangle
        covariance += np.triu(covariance, 1).T
        moments[block_key] = Moments(
            n, np.array(mean), covariance, np.array(low), np.array(high)
        )
    return moments


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    coefficients: Sequence[float]

    def mse(self, moments: Moments) -> float:
        residual_coefs = np.array([*self.coefficients, -1.0])
        return float(
            max(residual_coefs @ moments.covariance @ residual_coefs, 0.0)
            + (residual_coefs @ moments.mean + self.intercept) ** 2
        )

    def r2(self, moments: Moments) -> float | None:
        """Return R-squared, or None if the label is constant."""
        return (
            float(1 - self.mse(moments) / moments.covariance[-1, -1])
            if moments.low[-1] < moments.high[-1]
            else None
        )


def _build_model_with_intercept(
    moments: Moments, coefficients: np.ndarray
) -> LinearModel:
    return LinearModel(
        float(moments.mean[-1] - coefficients @ moments.mean[:-1]),
        coefficients.tolist(),
    )


def fit_least_squares(
    moments: Moments, use: Sequence[int] | None = None
) -> LinearModel:
    """Fit ordinary least squares on all features, or only the indices in ``use``; other coefficients are 0.

    Constant and collinear features are allowed: the minimum-norm solution is returned.
    """
    active = (
        moments.varying_features()
        if use is None
        else np.intersect1d(moments.varying_features(), use)
    )
    scale = np.sqrt(moments.covariance[active, active])
    correlation = moments.covariance[np.ix_(active, active)] / np.outer(scale, scale)
    coefficients = np.zeros(len(moments.mean) - 1)
    coefficients[active] = (
        np.linalg.lstsq(
            correlation, moments.covariance[active, -1] / scale, _RANK_TOLERANCE
        )[0]
        / scale
    )
    return _build_model_with_intercept(moments, coefficients)


def fit_lasso(moments: Moments, alpha: float = 1.0) -> LinearModel:
    """Fit a lasso by coordinate descent, minimising half the MSE plus ``alpha`` times the coefficients' L1 norm."""
    gram = moments.covariance[:-1, :-1]
    label_cov = moments.covariance[:-1, -1]
    coefficients = np.zeros(len(label_cov))
    for _ in range(_MAX_LASSO_SWEEPS):
        previous = coefficients.copy()
        for index in moments.varying_features():
            coefficients[index] = 0.0
            residual_cov = label_cov[index] - gram[index] @ coefficients
            if abs(residual_cov) > alpha:
                coefficients[index] = (
                    residual_cov - np.copysign(alpha, residual_cov)
                ) / gram[index, index]
        if np.allclose(coefficients, previous, rtol=1e-13, atol=0):
            break
    else:
        warnings.warn(
            f"the lasso has not converged after {_MAX_LASSO_SWEEPS} sweeps",
            stacklevel=2,
        )
    return _build_model_with_intercept(moments, coefficients)
