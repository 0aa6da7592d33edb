"""Builds ensembles from logged forecasts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import ensembles, horizons
from panelcast.operators.panel import Panel
from panelcast.operators.readings import (
    SERIES_MODEL_KEYS,
    first_prices,
    filter_finite_prices,
)
from panelcast.operators.splits import get_test_split
from panelcast.sources.sinks import OutputWriter
from panelcast.sources.tables import read_table


def weighted_ensembles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Mapping[str, float] | None = None,
    selection_seed: int | None = None,
) -> DataFrame:
    """Build equal-weight, inverse-error and top-three inverse-error ensembles on each series' test split.

    `weights`, keyed by model name, override the inverse historical errors. With `selection_seed`, the three
    models are sampled at random. Writes errors and normalised weights to `model_weights`.
    """
    split = ensembles.split_forecast_log(read_table(spark, data_dir, "forecast_log"))
    model_weights = ensembles.model_weights(split, weights, seed=selection_seed)
    return ensembles.combine(
        get_test_split(split),
        OutputWriter(spark, output_dir).table("model_weights", model_weights),
    )


def ensemble_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread across models at each timestamp and derive a prediction interval from it."""
    return ensembles.compute_ensemble_spread(
        read_table(spark, data_dir, "forecast_log")
    )


def multi_step_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the models' multi-step forecasts at every horizon by mean, median and inverse error variance."""
    runs = read_table(spark, data_dir, "horizon_forecasts")
    latest_runs = Panel.of(
        horizons.get_latest_runs(runs), SERIES_MODEL_KEYS, "origin_ts", outline=runs
    )
    return horizons.ensemble_by_horizon(
        latest_runs,
        first_prices(
            filter_finite_prices(read_table(spark, data_dir, "price_readings"))
        ),
    )
