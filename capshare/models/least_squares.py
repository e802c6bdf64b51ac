"""Linear regression from ``Moments``, where the last column is the outcome and the rest are predictors."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from capshare.operators.moments import Moments

# Standardised predictors are treated as collinear if a linear combination of them has variance below this threshold.
COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Fit:
    """An ordinary least squares fit. Arrays start with the intercept; ``unscaled`` is the inverse of X'X."""

    n: int
    estimates: np.ndarray
    unscaled: np.ndarray
    rss: float
    r_squared: float | None

    @property
    def df(self) -> int:
        return self.n - len(self.estimates)

    @property
    def variances(self) -> np.ndarray:
        """The coefficient variances (squared classical standard errors)."""
        return np.diag(self.unscaled) * self.rss / self.df


def fit_ols(data: Moments, min_df: int = 1) -> Fit | None:
    """Fit OLS, or return None if the predictors are collinear or leave fewer than ``min_df`` degrees of freedom."""
    inverse, full_rank = invert(data.scatter[:-1, :-1])
    if not full_rank or data.n < len(data.columns) + min_df:
        return None
    centring = np.vstack([-data.mean[:-1], np.eye(len(inverse))])
    unscaled = centring @ inverse @ centring.T
    unscaled[0, 0] += 1 / data.n
    return Fit(data.n, fit_ridge(data, 0.0), unscaled, min_rss(data), explained(data))


def fit_ridge(data: Moments, penalty: float | np.ndarray) -> np.ndarray:
    """Return the intercept and slopes that minimise MSE plus ``penalty`` times the squared slopes."""
    penalty_matrix = data.n * penalty * np.eye(len(data.columns) - 1)
    slopes = invert(data.scatter[:-1, :-1] + penalty_matrix)[0] @ data.scatter[:-1, -1]
    return np.concatenate([[data.mean[-1] - data.mean[:-1] @ slopes], slopes])


def fit_lasso(data: Moments, penalty: float, start: np.ndarray) -> np.ndarray:
    """Fit lasso slopes on the standardised predictors by coordinate descent, warm-started from ``start``.

    Coordinate descent converges slowly when predictors are nearly collinear, so before each sweep the active (nonzero)
    slopes step directly towards their joint optimum, as far as possible without changing sign.
    """
    covariance = data.scatter / max(data.n, 1)
    scale = _inverse_scale(covariance[:-1, :-1])
    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    outcome_cov = covariance[:-1, -1] * scale
    slopes = start.copy()
    prev_slopes = np.full_like(start, np.inf)
    while np.abs(slopes - prev_slopes).max() > 1e-13:
        signs = np.sign(slopes)
        inverse, _ = invert(correlation * np.abs(np.outer(signs, signs)))
        step = inverse @ (outcome_cov - correlation @ slopes - penalty * signs)
        is_shrinking = step * signs < 0
        slopes += step * np.min(-slopes[is_shrinking] / step[is_shrinking], initial=1)
        prev_slopes = slopes.copy()
        for term_idx in np.flatnonzero(scale):
            unpenalised = (
                slopes[term_idx]
                + outcome_cov[term_idx]
                - correlation[term_idx] @ slopes
            )
            slopes[term_idx] = unpenalised - min(max(unpenalised, -penalty), penalty)
    return np.where(scale > 0, slopes, 0.0)


def min_rss(data: Moments) -> float:
    """Return the minimum residual sum of squares, which is defined even for collinear predictors."""
    return data.n * mean_squared_error(data, fit_ridge(data, 0.0))


def explained(data: Moments) -> float | None:
    """Return the R-squared of the least squares fit, or None if the outcome has zero variance."""
    return (
        1 - min_rss(data) / data.scatter[-1, -1] if data.scatter[-1, -1] > 0 else None
    )


def mean_squared_error(data: Moments, estimates: np.ndarray) -> float:
    """Return a linear model's MSE on the rows summarised by ``data``."""
    weights = np.append(-estimates[1:], 1)
    return (
        max(weights @ data.scatter @ weights, 0.0) / max(data.n, 1)
        + (weights @ data.mean - estimates[0]) ** 2
    )


def held_out_errors(
    folds: Mapping[Hashable, Moments], penalty: float | np.ndarray
) -> dict[Hashable, float]:
    """Return each fold's MSE under a ridge model fitted to the other folds. Empty with fewer than two folds."""
    errors = {}
    for test_key, test_fold in folds.items():
        if train_folds := [fold for key, fold in folds.items() if key != test_key]:
            errors[test_key] = mean_squared_error(
                test_fold, fit_ridge(sum(train_folds[1:], train_folds[0]), penalty)
            )
    return errors


def invert(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a generalised inverse and a full-rank flag for a scatter matrix, or for each matrix in a stack."""
    scale = _inverse_scale(scatter)
    scaling = scale[..., :, None] * scale[..., None, :]
    eigvals, eigvecs = np.linalg.eigh(scatter * scaling)
    above_tolerance = eigvals > COLLINEARITY_TOLERANCE
    reciprocals = np.divide(
        1, eigvals, out=np.zeros_like(eigvals), where=above_tolerance
    )
    return (eigvecs * reciprocals[..., None, :]) @ eigvecs.swapaxes(
        -1, -2
    ) * scaling, above_tolerance.all(axis=-1)


def linear_sql(estimates: Sequence[float], terms: Sequence[str]) -> str:
    """Build the SQL expression for a linear predictor: the intercept plus each slope times its term."""
    return (
        "("
        + " + ".join(
            f"{float(weight)!r}D * {term}"
            for weight, term in zip(estimates, ["1", *terms])
        )
        + ")"
    )


def _inverse_scale(scatter: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.maximum(np.diagonal(scatter, axis1=-2, axis2=-1), 0))
    return np.divide(1, scale, out=np.zeros_like(scale), where=scale > 0)
