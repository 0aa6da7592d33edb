"""Joins logged forecasts to actual prices, by timestamp and by horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.clock import add_hours
from panelcast.functions.numeric import (
    EPSILON,
    is_finite,
    coalesce_zero,
    sorted_quantile,
)
from panelcast.operators.ensembles import collect_sorted_forecasts, weighted_mean
from panelcast.operators.metrics import error
from panelcast.operators.panel import SERIES_KEYS, Panel
from panelcast.operators.readings import SERIES_MODEL_KEYS


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each series, model and origin, even if it contains no forecasts."""
    return runs.groupBy(*SERIES_MODEL_KEYS, "origin_ts").agg(
        F.max_by("predictions", "run_id").alias("predictions")
    )


def explode_horizons(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per finite forecast, with its 1-based `horizon` and target `ts`."""
    forecasts = runs.select(
        "*", F.posexplode("predictions").alias("horizon", "y_pred")
    ).where(is_finite("y_pred"))
    horizon = F.col("horizon") + 1
    return forecasts.withColumns(
        {"horizon": horizon, "ts": add_hours("origin_ts", horizon)}
    ).drop("predictions")


def join_actuals(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Inner-join forecasts to prices on series and timestamp, adding the actual price as `y_true`."""
    return forecasts.join(
        prices.select(*SERIES_KEYS, "ts", F.col("price").alias("y_true")),
        [*SERIES_KEYS, "ts"],
    )


def ensemble_by_horizon(runs: Panel, prices: DataFrame) -> DataFrame:
    """Compute the mean, median and inverse-error-variance weighted forecast per series, origin and horizon."""
    weight = F.when(F.count("*") > 1, 1 / (F.var_pop(error()) + EPSILON))
    weights = (
        join_actuals(explode_horizons(runs.rows), prices)
        .groupBy(*SERIES_MODEL_KEYS)
        .agg(weight.alias("weight"))
    )
    return (
        explode_horizons(runs.join(weights, how="left").rows)
        .groupBy(*SERIES_KEYS, "origin_ts", "horizon")
        .agg(
            F.count("*").alias("n_models"),
            F.avg("y_pred").alias("mean_pred"),
            collect_sorted_forecasts().alias("median_pred"),
            weighted_mean(F.col("weight")).alias("weighted_pred"),
        )
        .withColumn("median_pred", sorted_quantile("median_pred", 0.5))
    )


def check_alignment(forecast_log: DataFrame, prices: Panel) -> DataFrame:
    """Reconcile forecast and actual timestamps per series and model, within the series' logged time range."""
    time_ranges = forecast_log.groupBy(*SERIES_KEYS).agg(
        F.min("ts").alias("_from"), F.max("ts").alias("_to")
    )
    actuals = prices.join(time_ranges).where(
        F.col("ts").between(F.col("_from"), F.col("_to"))
    )
    forecast_times = forecast_log.groupBy(*SERIES_MODEL_KEYS, "ts").agg(
        F.bool_or(is_finite("y_pred")).alias("_is_forecast")
    )
    actual_times = actuals.rows.select(
        *SERIES_KEYS, "ts", F.lit(True).alias("_is_priced")
    )
    counts = (
        forecast_times.join(
            actual_times.hint("shuffle_hash"), [*SERIES_KEYS, "ts"], "left"
        )
        .groupBy(*SERIES_MODEL_KEYS)
        .agg(
            F.count_if("_is_forecast").alias("n_forecasts"),
            F.count_if(F.col("_is_forecast") & F.col("_is_priced")).alias("_matched"),
        )
        .join(actuals.aggregate({"n_actuals": F.count("*")}), list(SERIES_KEYS), "left")
    )
    n_actuals = coalesce_zero("n_actuals")
    n_forecasts = F.col("n_forecasts")
    n_matched = F.col("_matched")
    status = (
        F.when((n_actuals == 0) | (n_forecasts == 0), "empty")
        .when((n_actuals == n_matched) & (n_forecasts == n_matched), "aligned")
        .otherwise("mismatch")
    )
    return counts.select(
        *SERIES_MODEL_KEYS,
        n_actuals.alias("n_actuals"),
        n_forecasts,
        (n_actuals - n_matched).alias("n_without_forecast"),
        (n_forecasts - n_matched).alias("n_without_actual"),
        status.alias("status"),
    )
