"""Adds prediction intervals to logged forecasts and evaluates model-provided intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.numeric import alias_columns
from panelcast.operators import intervals
from panelcast.operators.metrics import CONFIDENCE
from panelcast.operators.readings import SCORING_COLUMNS, SERIES_MODEL_KEYS
from panelcast.plans import inputs


def conformal_intervals(
    spark: SparkSession, data_dir: str, *, confidence: float = CONFIDENCE
) -> DataFrame:
    """Add conformal intervals to later forecasts, calibrated on each model's earlier absolute errors."""
    return intervals.conformal(inputs.load_forecast_panel(spark, data_dir), confidence)


def variance_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two heuristic intervals based only on the variance of each model's forecasts."""
    return intervals.with_variance_intervals(
        inputs.load_forecast_panel(spark, data_dir, ["y_pred"])
    )


def interval_scores(
    spark: SparkSession, data_dir: str, *, confidence: float = CONFIDENCE
) -> DataFrame:
    """Evaluate model-provided intervals by coverage, width and interval score."""
    forecasts = inputs.load_logged_forecasts(
        spark, data_dir, [*SCORING_COLUMNS, "y_lower", "y_upper"]
    )
    return forecasts.groupBy(*SERIES_MODEL_KEYS).agg(
        *alias_columns(intervals.interval_metrics(confidence).measures)
    )
