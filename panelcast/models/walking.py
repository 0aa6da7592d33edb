"""Walk-forward backtests of feature-based linear models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from panelcast.functions.scatter import ScatterMatrix
from panelcast.functions.solvers import Penalty, fit_linear_model
from panelcast.models.linear import Scaler, design_with_missing_indicators
from panelcast.operators.backtest import WalkForwardConfig, run_walk_forward_folds
from panelcast.operators.chunks import Chunk
from panelcast.operators.panel import Panel

ROWS_PER_BLOCK = 256


def walk_forward_regressors(
    panel: Panel,
    features: Sequence[str],
    models: Mapping[str, Penalty],
    config: WalkForwardConfig,
) -> DataFrame:
    """Return every fold's forecasts in the `walk_forward` schema, fitting the scaler on each fold's training rows.

    The table is read once. Scatter matrices are cached per block of rows, and each fold merges the full blocks in its
    training window with the partial blocks at either end.
    """

    def forecast(chunk: Chunk, test_starts: np.ndarray) -> np.ndarray:
        design = design_with_missing_indicators(chunk, features)
        values = chunk.matrix(features)

        @lru_cache(maxsize=config.train // ROWS_PER_BLOCK + 4)
        def summarise_block(start: int, end: int) -> ScatterMatrix:
            return ScatterMatrix.of(design[start:end])

        forecasts, fits = np.zeros((len(models), len(test_starts), config.test)), [
            None
        ] * len(models)
        for fold, test_start in enumerate(test_starts.tolist()):
            train_start = test_start - config.train
            boundaries = [
                train_start,
                *range(
                    train_start - train_start % ROWS_PER_BLOCK + ROWS_PER_BLOCK,
                    test_start,
                    ROWS_PER_BLOCK,
                ),
                test_start,
            ]
            raw_scatter = ScatterMatrix.merge(
                map(summarise_block, boundaries, boundaries[1:])
            )
            scaler = Scaler.fit(raw_scatter)
            train_scatter, x_test = scaler.apply(raw_scatter), scaler.transform(
                values[test_start : test_start + config.test]
            )
            fits = [
                fit_linear_model(train_scatter, penalty, start=fit)
                for penalty, fit in zip(models.values(), fits)
            ]
            forecasts[:, fold, : len(x_test)] = [fit.predict(x_test) for fit in fits]
        return forecasts

    return run_walk_forward_folds(panel, features, list(models), forecast, config)
