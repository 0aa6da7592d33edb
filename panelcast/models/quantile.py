"""Linear quantile regression per series.

The pinball loss is minimised by iteratively reweighted least squares (Hunter and Lange, 2000), starting
from the ridge model shifted by normal quantiles. Each pass needs only sums over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrow import KernelResult
from panelcast.functions.numeric import EPSILON
from panelcast.functions.scatter import ScatterMatrix
from panelcast.functions.solvers import RIDGE, LinearFit, fit_linear_model
from panelcast.models.linear import (
    PARAMETER_SCHEMA,
    Scaler,
    design_with_missing_indicators,
    predict_linear,
)
from panelcast.operators.chunks import Chunk, AggregationPass, aggregate_in_passes
from panelcast.operators.panel import Panel

LEVELS = (0.05, 0.25, 0.5, 0.75, 0.95)
# Iteration stops when the relative loss reduction is at most this value for every quantile level.
TOLERANCE = 1e-4
# Width of the loss smoothing region around zero, as a fraction of the ridge model's RMSE.
SMOOTHING = 0.02


@dataclass(frozen=True)
class _QuantileEstimate:
    """Solver state, with one row of `coefficients` per level (intercept last). `spread` is the ridge model's RMSE."""

    scaler: Scaler
    spread: float
    coefficients: np.ndarray
    converged: bool = False


def fit_quantiles(
    training: Panel,
    features: Sequence[str],
    levels: Sequence[float] = LEVELS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit one linear model per series and quantile `level`. The fit is deterministic."""

    def initialise(raw_scatter: ScatterMatrix, _: None) -> _QuantileEstimate:
        scaler = Scaler.fit(raw_scatter)
        ridge = fit_linear_model(scaler.apply(raw_scatter))
        rmse = max(ridge.mse(scaler.apply(raw_scatter)) ** 0.5, EPSILON)
        initial_coefs = [
            np.append(
                ridge.weights, ridge.intercept + rmse * NormalDist().inv_cdf(level)
            )
            for level in levels
        ]
        return _QuantileEstimate(scaler, rmse, np.array(initial_coefs))

    def compute_weighted_sums(
        chunk: Chunk, estimate: _QuantileEstimate
    ) -> tuple[np.ndarray, np.ndarray]:
        design = np.column_stack(
            [estimate.scaler.transform(chunk.matrix(features)), np.ones(len(chunk))]
        )
        sums, losses = [], []
        for level, coefs in zip(levels, estimate.coefficients):
            residual = chunk["price"] - design @ coefs
            weight = 1 / (SMOOTHING + np.abs(residual) / estimate.spread)
            pseudo_residual = weight * residual + estimate.spread * (2 * level - 1)
            sums.append(
                design.T @ np.column_stack([weight[:, None] * design, pseudo_residual])
            )
            losses.append(
                residual @ (level - (residual < 0))
                + SMOOTHING * estimate.spread * len(chunk)
            )
        return np.array(sums), np.array(losses)

    def update_estimate(
        totals: tuple[np.ndarray, np.ndarray], estimate: _QuantileEstimate
    ) -> _QuantileEstimate:
        if estimate.converged:
            return estimate
        sums, losses = totals
        shrinkage = np.append(np.full(len(features), RIDGE.alpha), 0)
        gradient = sums[:, :, -1] - shrinkage * estimate.coefficients
        step = np.linalg.solve(
            sums[:, :, :-1] + np.diag(shrinkage), gradient[:, :, None]
        )[:, :, 0]
        # The reduction in the quadratic majoriser is a lower bound on the reduction in the loss itself.
        loss_reductions = (gradient * step).sum(axis=1) / (4 * estimate.spread)
        converged = not any(loss_reductions > tolerance * losses)
        return replace(
            estimate, coefficients=estimate.coefficients + step, converged=converged
        )

    def finalise(_: int, estimate: _QuantileEstimate) -> KernelResult:
        fits = [LinearFit(coefs[:-1], coefs[-1]) for coefs in estimate.coefficients]
        return [
            {"level": level, **estimate.scaler.parameters(fit)}
            for level, fit in zip(levels, fits)
        ]

    passes = [
        AggregationPass(
            lambda chunk, _: ScatterMatrix.of(
                design_with_missing_indicators(chunk, features)
            ),
            ScatterMatrix.merge,
            initialise,
        ),
        AggregationPass(
            compute_weighted_sums,
            lambda partials: tuple(map(sum, zip(*partials))),
            update_estimate,
            lambda estimate: not estimate.converged,
        ),
        AggregationPass(lambda chunk, _: 0, sum, finalise),
    ]
    return aggregate_in_passes(
        training, [*features, "price"], passes, f"level double, {PARAMETER_SCHEMA}"
    )


def predict_quantiles(
    panel: Panel, features: Sequence[str], models: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    """Return each row's quantile forecasts in `output_cols`, sorted ascending to correct quantile crossing."""
    forecasts = predict_linear(panel, features, models).aggregate(
        {"y_true": F.max("y_true"), "_sorted": F.sort_array(F.collect_list("y_pred"))},
        by=[panel.order],
    )
    columns = {name: F.get("_sorted", index) for index, name in enumerate(output_cols)}
    return forecasts.withColumns(columns).drop("_sorted")
