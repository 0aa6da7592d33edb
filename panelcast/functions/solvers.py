"""Linear regression solvers that work on a `ScatterMatrix` of the features, with the target as the last column."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from panelcast.functions.scatter import RANK_CUTOFF, ScatterMatrix

# A small L2 penalty, relative to each feature's variance, keeps the lasso solvable with collinear features.
LASSO_JITTER = 1e-11
LASSO_STEPS_PER_INPUT = 30


@dataclass(frozen=True)
class Penalty:
    """Regularisation settings that define the objective. The intercept is never penalised.

    With `l1_ratio` 0: sum of squared errors + alpha * sum of squared weights.
    Otherwise: mean squared error / 2 + alpha * (l1_ratio * sum |w| + (1 - l1_ratio) / 2 * sum w^2).
    """

    alpha: float = 0.0
    l1_ratio: float = 0.0

    @property
    def kind(self) -> str:
        """The standard name of the model type."""
        if self.l1_ratio:
            return "lasso" if self.l1_ratio == 1 else "elastic_net"
        return "ridge" if self.alpha else "linear_regression"

    def objective(self, fit: LinearFit, scatter: ScatterMatrix) -> float:
        """Evaluate the objective function for a fitted model."""
        l1_norm = np.abs(fit.weights).sum()
        l2_norm_sq = fit.weights @ fit.weights
        if not self.l1_ratio:
            return scatter.count * fit.mse(scatter) + self.alpha * l2_norm_sq
        return fit.mse(scatter) / 2 + self.alpha * (
            self.l1_ratio * l1_norm + (1 - self.l1_ratio) / 2 * l2_norm_sq
        )


RIDGE = Penalty(alpha=1.0)


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model."""

    weights: np.ndarray
    intercept: float
    converged: bool = True

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the target for one feature vector, or for each row of a feature matrix."""
        return features @ self.weights + self.intercept

    def mse(self, scatter: ScatterMatrix) -> float:
        """Compute the mean squared error from the data's scatter matrix."""
        residual = scatter.combine(np.append(self.weights, -1.0), self.intercept)
        return float(residual.root @ residual.root / scatter.count + residual.mean**2)


def least_squares(
    design: np.ndarray, target: np.ndarray, alpha: float = 0.0, noise: float = 0.0
) -> np.ndarray:
    """Solve ridge regression, or minimum-norm least squares if `alpha` is 0. Ignore singular values below `noise`."""
    if not design.size:
        return np.zeros(design.shape[1])
    u, s, vt = np.linalg.svd(design, full_matrices=False)
    above_cutoff = s > max(noise, RANK_CUTOFF * s[0])
    weights = (
        target @ u[:, above_cutoff] * s[above_cutoff] / (s[above_cutoff] ** 2 + alpha)
    ) @ vt[above_cutoff]
    return np.where(design.any(axis=0), weights, 0.0)


def _feature_sign_search(
    hessian: np.ndarray, cov_xy: np.ndarray, l1: float, start: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Minimise `w'Hw / 2 - cov_xy'w + l1 |w|` exactly, by feature-sign search (Lee et al., 2006)."""
    weights, signs = start.copy(), np.sign(start)
    tolerance = 1e-11 * np.abs(cov_xy).max()
    for _ in range(LASSO_STEPS_PER_INPUT * len(weights)):
        active = np.flatnonzero(signs)
        candidate = np.linalg.solve(
            hessian[np.ix_(active, active)], cov_xy[active] - l1 * signs[active]
        )
        sign_flips = np.flatnonzero(candidate * signs[active] < 0)
        if len(sign_flips):
            # Step towards the candidate until the first weight reaches zero, then remove it from the active set.
            step_sizes = weights[active[sign_flips]] / (
                weights[active[sign_flips]] - candidate[sign_flips]
            )
            weights[active] += step_sizes.min() * (candidate - weights[active])
            leaving_index = active[sign_flips[step_sizes.argmin()]]
            weights[leaving_index] = signs[leaving_index] = 0
            continue
        weights[active] = candidate
        neg_gradient = np.where(signs == 0, cov_xy - hessian @ weights, 0.0)
        entering_index = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering_index]) <= l1 + tolerance:
            return weights, True
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    return weights, False


def fit_linear_model(
    scatter: ScatterMatrix, penalty: Penalty = RIDGE, start: LinearFit | None = None
) -> LinearFit:
    """Regress the last column on the others. Pass a similar fit as `start` to warm-start lasso or elastic net."""
    converged = True
    if penalty.l1_ratio:
        cov_xx = scatter.covariance[:-1, :-1]
        cov_xy = scatter.covariance[:-1, -1]
        l2 = penalty.alpha * (1 - penalty.l1_ratio) + LASSO_JITTER * cov_xx.diagonal()
        # A feature that has become constant has zero variance, so its initial weight must be zero.
        initial = np.where(
            cov_xx.diagonal() > 0, 0.0 if start is None else start.weights, 0.0
        )
        weights, converged = _feature_sign_search(
            cov_xx + np.diag(l2), cov_xy, penalty.alpha * penalty.l1_ratio, initial
        )
    else:
        weights = least_squares(
            scatter.root[:, :-1], scatter.root[:, -1], penalty.alpha
        )
    return LinearFit(
        weights, float(scatter.mean[-1] - scatter.mean[:-1] @ weights), converged
    )
