"""Reports on forecast errors and their cost impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.numeric import alias_columns
from panelcast.operators import reports
from panelcast.operators.metrics import (
    metric_sort_key,
    select_best_models,
    error,
    error_metrics,
)
from panelcast.operators.readings import SCORING_COLUMNS, SERIES_MODEL_KEYS
from panelcast.operators.trading import savings_metrics, with_cost_risk
from panelcast.plans import inputs
from panelcast.sources.tables import read_table


def error_histogram(spark: SparkSession, data_dir: str, *, bins: int = 30) -> DataFrame:
    """Compute a histogram of each model's forecast errors."""
    errors = inputs.load_forecast_panel(spark, data_dir).select(error().alias("error"))
    return reports.histogram(errors, "error", bins, constant_margin=0.5).drop(
        "bin_upper"
    )


def error_by_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean absolute error at low, medium and high price levels."""
    return reports.errors_by_level(
        inputs.load_logged_forecasts(spark, data_dir), SERIES_MODEL_KEYS
    )


def error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's errors by hour of day."""
    return reports.errors_by_hour(
        inputs.load_logged_forecasts(spark, data_dir), SERIES_MODEL_KEYS
    )


def residual_chart_points(
    spark: SparkSession, data_dir: str, *, points: int = 1000
) -> DataFrame:
    """Downsample each model's forecasts, actual prices and residuals to evenly spaced rows for plotting."""
    sampled = reports.downsample(inputs.load_forecast_panel(spark, data_dir), points)
    return sampled.select(
        *SERIES_MODEL_KEYS,
        "row_index",
        "ts",
        *SCORING_COLUMNS,
        error().alias("residual"),
    )


def business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost accuracy, potential savings and the buyer's risk level for each series' best model."""
    metrics = error_metrics().only("n_rows", "rmse") | savings_metrics()
    scores = (
        inputs.load_logged_forecasts(spark, data_dir)
        .groupBy(*SERIES_MODEL_KEYS)
        .agg(*alias_columns(metrics.measures))
    )
    best_models = select_best_models(scores, metric_sort_key("rmse"))
    return with_cost_risk(
        best_models, read_table(spark, data_dir, "market_series"), "rmse"
    ).drop("consumption_mwh")
