"""Tests for warm-starting a model from its previous fit, as in a walk-forward backtest."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.functions.scatter import ScatterMatrix
from panelcast.functions.solvers import Penalty, fit_linear_model


def test_lasso_warm_start_handles_feature_becoming_constant():
    lasso = Penalty(alpha=0.1, l1_ratio=1.0)
    features = np.random.default_rng(0).normal(size=(50, 2))
    previous_fit = fit_linear_model(
        ScatterMatrix.of(np.column_stack([features, features @ [2, 3]])), lasso
    )
    features[:, 0] = 0
    updated_scatter = ScatterMatrix.of(np.column_stack([features, features @ [2, 3]]))
    fit = fit_linear_model(updated_scatter, lasso, start=previous_fit)
    assert previous_fit.weights[0] > 1 and fit.weights[0] == 0 and fit.converged
    assert fit.weights == pytest.approx(
        fit_linear_model(updated_scatter, lasso).weights
    )
