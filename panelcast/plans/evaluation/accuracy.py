"""Evaluates the logged forecasts of every series and model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numeric import alias_columns
from panelcast.functions.options import check_choices
from panelcast.operators import horizons, metrics
from panelcast.operators.diagnostics import autocorrelations
from panelcast.operators.metrics import CONFIDENCE, evaluate
from panelcast.operators.readings import (
    SERIES_MODEL_KEYS,
    first_prices,
    filter_finite_prices,
)
from panelcast.operators.trading import trading_metrics
from panelcast.plans import inputs
from panelcast.sources.sinks import OutputWriter
from panelcast.sources.tables import read_table

LEADERBOARD_METRICS = ("rmse", "mae", "mape", "directional_accuracy", "r2")
RANKED_METRICS = (*LEADERBOARD_METRICS, "mase", "theil_u", "skill_score")
SUMMARY_DECIMALS = 4


def forecast_accuracy_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute standard, scaled and skill-based error metrics for every model.

    MAPE falls back to sMAPE when all actual prices are 0. Writes `accuracy`
    as both a table and CSV.
    """
    scores = evaluate(
        inputs.load_forecast_panel(spark, data_dir),
        metrics.error_metrics() | metrics.skill_metrics(),
    )
    return OutputWriter(spark, output_dir).export(
        "accuracy", scores.withColumn("mape", F.coalesce("mape", "smape"))
    )


def direction_volatility_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each model tracks price direction and volatility."""
    selected_metrics = (
        metrics.error_metrics().only("n_rows")
        | metrics.direction_metrics()
        | metrics.volatility_metrics()
    )
    return evaluate(inputs.load_forecast_panel(spark, data_dir), selected_metrics)


def business_accuracy_metrics(
    spark: SparkSession, data_dir: str, **thresholds: float
) -> DataFrame:
    """Compute business metrics per model: accuracy within a tolerance, error cost, peak errors and price alarms.

    `thresholds` may set the `high`, `critical` and `low` price alarm thresholds.
    """
    return evaluate(
        inputs.load_forecast_panel(spark, data_dir),
        metrics.cost_metrics() | metrics.alarm_metrics(**thresholds),
    )


def guarded_percentage_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentage errors that stay finite when prices are at or near zero."""
    return evaluate(
        inputs.load_forecast_panel(spark, data_dir), metrics.safe_percentage_metrics()
    )


def trading_accuracy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model for simple trading, arbitrage and peak shaving."""
    return evaluate(inputs.load_forecast_panel(spark, data_dir), trading_metrics())


def error_risk_metrics(
    spark: SparkSession, data_dir: str, *, confidence: float = CONFIDENCE
) -> DataFrame:
    """Measure each model's bias, tail risk, drawdown and normal-approximation error interval."""
    return evaluate(
        inputs.load_forecast_panel(spark, data_dir), metrics.risk_metrics(confidence)
    )


def rolling_error_metrics(
    spark: SparkSession, data_dir: str, *, window: int = 24
) -> DataFrame:
    """Compute each model's error metrics over a rolling window of its preceding forecasts."""
    return metrics.rolling_errors(inputs.load_forecast_panel(spark, data_dir), window)


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the models of each series on five metrics and flag the one with the lowest RMSE.

    Writes `leaderboard`, and `summary_csv` with rounded metrics sorted by RMSE.
    """
    selected_metrics = (metrics.error_metrics() | metrics.direction_metrics()).only(
        *LEADERBOARD_METRICS
    )
    ranked = metrics.with_ranks(
        evaluate(inputs.load_forecast_panel(spark, data_dir), selected_metrics),
        LEADERBOARD_METRICS,
    )
    writer = OutputWriter(spark, output_dir)
    leaderboard = writer.table(
        "leaderboard",
        ranked.withColumn("is_best", metrics.place(F.col("rmse_rank")) == 1),
    )
    rounded_cols = [
        F.round(name, SUMMARY_DECIMALS).alias(name) for name in LEADERBOARD_METRICS
    ]
    writer.csv(
        "summary_csv",
        leaderboard.orderBy("rmse", *SERIES_MODEL_KEYS).select(
            *SERIES_MODEL_KEYS, *rounded_cols
        ),
    )
    return leaderboard


def metric_rankings(
    spark: SparkSession, data_dir: str, *, by: Sequence[str] = RANKED_METRICS
) -> DataFrame:
    """Rank the models of each series on every metric in `by`, returning one row per series, model and metric."""
    available_metrics = metrics.standard_metrics()
    check_choices("metric", by, available_metrics.measures)
    return metrics.rank_models_by_metric(
        evaluate(
            inputs.load_forecast_panel(spark, data_dir), available_metrics.only(*by)
        ),
        by,
    )


def forecast_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model's forecasts and the actual prices cover the same timestamps before evaluation."""
    return horizons.check_alignment(
        read_table(spark, data_dir, "forecast_log"),
        inputs.load_finite_prices(spark, data_dir),
    )


def horizon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by forecast horizon."""
    forecasts = horizons.explode_horizons(
        horizons.get_latest_runs(read_table(spark, data_dir, "horizon_forecasts"))
    )
    with_actuals = horizons.join_actuals(
        forecasts,
        first_prices(
            filter_finite_prices(read_table(spark, data_dir, "price_readings"))
        ),
    )
    selected_metrics = metrics.error_metrics().only(
        "n_rows", "mse", "rmse", "mae", "mape", "r2"
    )
    return with_actuals.groupBy(*SERIES_MODEL_KEYS, "horizon").agg(
        *alias_columns(selected_metrics.measures)
    )


def residual_autocorrelation(
    spark: SparkSession, data_dir: str, *, lags: int = 40
) -> DataFrame:
    """Compute the ACF and PACF of each model's residuals to detect unmodelled structure."""
    residuals = inputs.load_forecast_panel(spark, data_dir).select(
        metrics.error().alias("error")
    )
    return autocorrelations(residuals, "error", lags)
