"""Walk-forward backtests: refit on a sliding window of rows and forecast the rows that follow.

Windows overlap almost entirely, so they are array views into a chunk of the series rather than being
materialised by a join. The data is shuffled once, regardless of window length and step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrow import KernelResult
from panelcast.functions.clock import HOURS_PER_DAY
from panelcast.functions.numeric import alias_columns
from panelcast.functions.options import check_choices
from panelcast.functions.solvers import RIDGE
from panelcast.operators.chunks import Chunk, map_chunks
from panelcast.operators.long_series import LENGTH
from panelcast.operators.metrics import error_metrics
from panelcast.operators.panel import Panel
from panelcast.operators.readings import SERIES_MODEL_KEYS
from panelcast.sources.tables import double_columns_ddl

MAX_CELLS_IN_MEMORY = 500_000


@dataclass(frozen=True)
class WalkForwardConfig:
    """Backtest window sizes: every `step` rows, a fold trains on `train` rows and tests on the next `test` rows.

    If `to_the_end` is set, trailing folds with an incomplete test window are kept rather than dropped.
    """

    train: int = 1000
    test: int = 24
    step: int = 24
    to_the_end: bool = False

    def __post_init__(self):
        if min(self.train, self.test, self.step) < 1:
            raise ValueError(
                "Training window, test window and step must each be at least one row."
            )


@dataclass(frozen=True)
class Forecaster:
    """A model whose `forecast(past, ahead)` takes one row per fold and returns forecasts in the shape of `ahead`.

    `past` holds `warm_up` prices followed by the training prices. `ahead` holds the test prices; to avoid
    leakage, each forecast may use only those that precede its target.
    """

    forecast: Callable[[np.ndarray, np.ndarray], np.ndarray]
    warm_up: int = 0


def _forecast_drift(past: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    steps = np.arange(1, ahead.shape[1] + 1)
    return past[:, -1:] + steps * (past[:, -1:] - past[:, :1]) / max(
        past.shape[1] - 1, 1
    )


def _forecast_seasonal_naive(past: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    last_day = past[:, -HOURS_PER_DAY:]
    return last_day[:, np.arange(ahead.shape[1]) % last_day.shape[1]]


def lag_ridge(
    lags: Sequence[int] = (1, 24, 168), alpha: float = RIDGE.alpha
) -> Forecaster:
    """Build a one-step ridge forecaster on lagged prices that is refitted for every fold."""
    max_lag = max(lags)

    def forecast(past: np.ndarray, ahead: np.ndarray) -> np.ndarray:
        prices = np.hstack([past, ahead])
        target = past[:, max_lag:]
        lag_features = np.stack(
            [prices[:, max_lag - lag : -lag] for lag in lags], axis=1
        )
        lag_features -= lag_features[:, :, : target.shape[1]].mean(
            axis=2, keepdims=True
        )
        x_train, x_test = np.split(lag_features, [target.shape[1]], axis=2)
        target_mean = target.mean(axis=1, keepdims=True)
        normal_matrix = x_train @ x_train.transpose(0, 2, 1) + alpha * np.eye(len(lags))
        weights = np.linalg.solve(
            normal_matrix, x_train @ (target - target_mean)[:, :, None]
        )
        return target_mean + (weights * x_test).sum(axis=1)

    return Forecaster(forecast, warm_up=max_lag)


FORECASTERS = {
    "naive": Forecaster(lambda past, ahead: np.broadcast_to(past[:, -1:], ahead.shape)),
    "mean": Forecaster(
        lambda past, ahead: np.broadcast_to(
            past.mean(axis=1, keepdims=True), ahead.shape
        )
    ),
    "seasonal_naive": Forecaster(_forecast_seasonal_naive),
    "drift": Forecaster(_forecast_drift),
    "lag_ridge": lag_ridge(),
}


def get_forecasters(names: Sequence[str]) -> dict[str, Forecaster]:
    """Look up built-in forecasters."""
    check_choices("forecaster", names, FORECASTERS)
    return {name: FORECASTERS[name] for name in names}


def _fold_starts(chunk: Chunk, config: WalkForwardConfig, lookback: int) -> np.ndarray:
    """Return the chunk-relative indices of the rows in `chunk.own` that start a test window."""
    positions = chunk.positions[chunk.own]
    is_test_start = (positions >= lookback) & (
        (positions - lookback) % config.step == 0
    )
    has_enough_rows = (
        positions + (1 if config.to_the_end else config.test) <= chunk.length
    )
    return positions[is_test_start & has_enough_rows] - chunk.positions[0]


def _forecast_folds(
    forecaster: Forecaster,
    prices: np.ndarray,
    test_starts: np.ndarray,
    config: WalkForwardConfig,
) -> np.ndarray:
    """Return one row of forecasts per fold, batching the folds to bound memory use."""
    lookback = forecaster.warm_up + config.train
    windows = sliding_window_view(
        np.append(prices, np.zeros(config.test)), lookback + config.test
    )
    n_batches = min(
        len(test_starts), 1 + len(test_starts) * lookback // MAX_CELLS_IN_MEMORY
    )
    batches = (
        windows[batch_starts - lookback]
        for batch_starts in np.array_split(test_starts, n_batches)
    )
    return np.concatenate(
        [
            forecaster.forecast(batch[:, :lookback], batch[:, lookback:])
            for batch in batches
        ]
    )


def walk_forward(
    prices: Panel,
    forecasters: Mapping[str, Forecaster],
    config: WalkForwardConfig = WalkForwardConfig(),
) -> DataFrame:
    """Return every fold's forecasts with the actual prices. `window_start` is a row offset excluding the warm-up."""

    def forecast(chunk: Chunk, test_starts: np.ndarray) -> list[np.ndarray]:
        return [
            _forecast_folds(forecaster, chunk["price"], test_starts, config)
            for forecaster in forecasters.values()
        ]

    warm_up = max(forecaster.warm_up for forecaster in forecasters.values())
    return run_walk_forward_folds(
        prices, [], list(forecasters), forecast, config, warm_up
    )


def run_walk_forward_folds(
    prices: Panel,
    columns: Sequence[str],
    model_names: Sequence[str],
    forecast_fn: Callable[[Chunk, np.ndarray], Sequence[np.ndarray]],
    config: WalkForwardConfig,
    warm_up: int = 0,
) -> DataFrame:
    """Run a backtest like `walk_forward` for models that may use additional `columns`.

    `forecast_fn` takes a chunk and the start indices of its test windows. For each model, it returns one row of
    `config.test` forecasts per fold.
    """
    lookback = warm_up + config.train

    def backtest_chunk(chunk: Chunk) -> KernelResult:
        test_starts = _fold_starts(chunk, config, lookback)
        if not len(test_starts):
            return []
        test_indices = test_starts[:, None] + np.arange(config.test)
        in_bounds = test_indices < len(chunk)
        return {
            "window_start": np.repeat(
                chunk.positions[test_starts] - warm_up, in_bounds.sum(axis=1)
            ),
            "ts": chunk["ts"][test_indices[in_bounds]],
            "y_true": chunk["price"][test_indices[in_bounds]],
            **{
                name: forecasts[in_bounds]
                for name, forecasts in zip(model_names, forecast_fn(chunk, test_starts))
            },
        }

    schema = "window_start bigint, ts timestamp, " + double_columns_ddl(
        f"`{name}`" for name in ("y_true", *model_names)
    )
    eligible_series = prices.numbered().section(F.col(LENGTH) > lookback)
    wide_forecasts = map_chunks(
        eligible_series,
        ["ts", "price", *columns],
        backtest_chunk,
        schema,
        before=lookback,
        after=config.test - 1,
    )
    return wide_forecasts.unpivot(
        [*prices.keys, "window_start", "ts", "y_true"],
        list(model_names),
        "model",
        "y_pred",
    )


def fold_errors(forecasts: DataFrame) -> DataFrame:
    """Compute per-fold error metrics from the output of `walk_forward`."""
    errors = error_metrics().only("mse", "mae", "rmse").measures
    measures = {"test_start": F.min("ts"), "n_test": F.count("*"), **errors}
    return forecasts.groupBy(*SERIES_MODEL_KEYS, "window_start").agg(
        *alias_columns(measures)
    )


def with_extreme_metrics(report: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add the names of the metrics with the highest and lowest raw values. Theil's U is negated before comparison."""

    def build_metric_struct(name: str) -> Column:
        value = -F.col(name) if name == "theil_u" else F.col(name)
        return F.when(
            value.isNotNull(), F.struct(value.alias("value"), F.lit(name).alias("name"))
        )

    metric_structs = F.array(*map(build_metric_struct, metrics))
    extremes = {
        "highest_metric": F.array_max(metric_structs)["name"],
        "lowest_metric": F.array_min(metric_structs)["name"],
    }
    return report.withColumns(extremes)
