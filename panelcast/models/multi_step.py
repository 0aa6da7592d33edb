"""Multi-step hourly forecasts from the features at the forecast origin, with a linear model per series and horizon.

A row's target for horizon h is the price exactly h hours later. Rows are sorted by their offset within the hour, then
by descending time. All targets of a row are then among the few preceding rows, which avoids joining or duplicating
rows for each horizon.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrow import Group, KernelResult
from panelcast.functions.clock import MICROS_PER_HOUR, epoch_hour
from panelcast.functions.options import check_choices
from panelcast.functions.scatter import ScatterMatrix, merge_by_label
from panelcast.functions.solvers import Penalty, fit_linear_model
from panelcast.models.autoregression import STRATEGIES
from panelcast.models.linear import (
    PARAMETER_SCHEMA,
    Scaler,
    design_with_missing_indicators,
)
from panelcast.operators.chunks import Chunk, aggregate_chunks, map_chunks
from panelcast.operators.panel import Panel

ENSEMBLE = "ensemble"
AVERAGES = {"mean": np.ma.mean, "median": np.ma.median}
# Exceeds the number of hours between any two timestamps.
HOUR_SPAN = 2**31
ALL_ROWS = ("all rows", 0)


def _order_latest_first(panel: Panel) -> Panel:
    offset_in_hour = F.pmod(F.unix_micros("ts"), F.lit(MICROS_PER_HOUR))
    return panel.with_columns(
        {"_slot": offset_in_hour * HOUR_SPAN - epoch_hour()}
    ).reordered("_slot")


def _build_horizon_targets(chunk: Chunk, horizon: int) -> np.ndarray:
    """Return the prices 1 to `horizon` hours after each row in `chunk.own`, with NaN for missing hours."""
    slots = chunk["_slot"]
    target_slots = slots[chunk.own, None] - np.arange(1, horizon + 1)
    indices = np.searchsorted(slots, target_slots)
    return np.where(slots[indices] == target_slots, chunk["price"][indices], np.nan)


def fit_horizons(
    training: Panel,
    features: Sequence[str],
    base_models: Mapping[str, Penalty],
    strategies: Sequence[str],
    horizon: int,
) -> DataFrame:
    """Fit the models and return one row per series, model and horizon with training data, including `n_train`.

    'direct' trains on all rows that have the horizon's target; 'multi_output' on rows that have every target.
    Each model is named after its strategy, suffixed with the base model name if there are several.
    """
    check_choices("strategy", strategies, STRATEGIES)

    def summarise(chunk: Chunk) -> dict:
        design = design_with_missing_indicators(chunk, features)[chunk.own]
        targets = _build_horizon_targets(chunk, horizon)
        has_target = ~np.isnan(targets)
        scatters = {ALL_ROWS: ScatterMatrix.of(design)}
        for strategy in strategies:
            for step in range(horizon):
                train_mask = (
                    has_target[:, step]
                    if strategy == "direct"
                    else has_target.all(axis=1)
                )
                if train_mask.any():
                    train_rows = np.column_stack(
                        [design[train_mask, :-1], targets[train_mask, step]]
                    )
                    scatters[strategy, step + 1] = ScatterMatrix.of(train_rows)
        return scatters

    def finalise(scatters: dict) -> KernelResult:
        scaler = Scaler.fit(scatters.pop(ALL_ROWS))
        return [
            {
                "model": f"{strategy}_{base}" if len(base_models) > 1 else strategy,
                "horizon": step,
                "n_train": scatter.count,
                **scaler.parameters(fit_linear_model(scaler.apply(scatter), penalty)),
            }
            for (strategy, step), scatter in scatters.items()
            for base, penalty in base_models.items()
        ]

    schema = f"model string, horizon int, n_train bigint, {PARAMETER_SCHEMA}"
    columns = [*features, "price", "_slot"]
    return aggregate_chunks(
        _order_latest_first(training),
        columns,
        summarise,
        merge_by_label,
        finalise,
        schema,
        before=horizon,
    )


def _forecasts_by_model(
    models: Group, values: np.ndarray, horizon: int
) -> dict[str, np.ndarray]:
    imputed = np.where(np.isnan(values), models.first("fill"), values)
    scaled = (imputed - models.first("centre")) / models.first("scale")
    predictions = scaled @ np.stack(models["weights"]).T + models["intercept"]
    forecasts = {
        name: np.full((len(values), horizon), np.nan)
        for name in sorted(set(models["model"]))
    }
    for name, step, column in zip(models["model"], models["horizon"], predictions.T):
        forecasts[name][:, step - 1] = column
    return forecasts


def forecast_horizons(
    origins: Panel,
    features: Sequence[str],
    models: DataFrame,
    horizon: int,
    average: str = "mean",
) -> DataFrame:
    """Return `origin_ts` and the `predictions` and `actuals` for the next `horizon` hours, per row and model.

    Array elements are null for horizons without a model and for missing hours, respectively. The 'ensemble' model
    combines the others using `average`.
    """
    check_choices("average", [average], AVERAGES)

    def forecast_chunk(chunk: Chunk) -> KernelResult:
        forecasts = _forecasts_by_model(
            chunk.side, chunk.matrix(features)[chunk.own], horizon
        )
        forecasts[ENSEMBLE] = AVERAGES[average](
            np.ma.masked_invalid(list(forecasts.values())), axis=0
        ).filled(np.nan)
        origin_ts = chunk["ts"][chunk.own]
        return {
            "model": np.repeat(list(forecasts), len(origin_ts)),
            "origin_ts": np.tile(origin_ts, len(forecasts)),
            "predictions": np.concatenate(list(forecasts.values())),
            "actuals": np.tile(
                _build_horizon_targets(chunk, horizon), (len(forecasts), 1)
            ),
        }

    schema = "model string, origin_ts timestamp, predictions array<double>, actuals array<double>"
    columns = [*features, "ts", "price", "_slot"]
    return map_chunks(
        _order_latest_first(origins),
        columns,
        forecast_chunk,
        schema,
        before=horizon,
        side=models,
    )
