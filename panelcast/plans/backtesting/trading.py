"""Backtests trading strategies on the logged forecasts of every series and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.metrics import evaluate
from panelcast.operators.trading import arbitrage_metrics, strategy_metrics
from panelcast.plans import inputs


def trading_strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the returns of a strategy that buys on low forecasts and sells on high ones."""
    return evaluate(inputs.load_forecast_panel(spark, data_dir), strategy_metrics())


def arbitrage_peak_overlap(
    spark: SparkSession, data_dir: str, *, reach: int = 3
) -> DataFrame:
    """Count the actual price peaks whose timing each model predicts correctly."""
    return evaluate(
        inputs.load_forecast_panel(spark, data_dir), arbitrage_metrics(reach)
    )
