"""Walk-forward backtests of forecasters on every series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.solvers import Penalty
from panelcast.models.linear import linear_models
from panelcast.models.walking import walk_forward_regressors
from panelcast.operators import backtest
from panelcast.operators.backtest import Forecaster, WalkForwardConfig, get_forecasters
from panelcast.operators.metrics import (
    direction_metrics,
    error_metrics,
    evaluate,
    skill_metrics,
)
from panelcast.operators.panel import SERIES_KEYS, Panel
from panelcast.operators.readings import SERIES_MODEL_KEYS, filter_finite_prices
from panelcast.operators.trading import strategy_metrics
from panelcast.plans import inputs
from panelcast.sources.sinks import OutputWriter
from panelcast.sources.tables import FEATURES, read_table
from panelcast.sources.workspace import temporary_stages

REPORT_METRICS = ("mse", "rmse", "mae", "mape", "r2", "directional_accuracy", "theil_u")


def _run_walk_forward(
    writer: OutputWriter,
    data_dir: str,
    forecasters: dict[str, Forecaster],
    config: WalkForwardConfig,
) -> DataFrame:
    prices = inputs.load_valid_prices(writer.spark, data_dir)
    return writer.table("forecasts", backtest.walk_forward(prices, forecasters, config))


def _write_report(writer: OutputWriter, forecasts: Panel) -> DataFrame:
    accuracy_metrics = (error_metrics() | direction_metrics() | skill_metrics()).only(
        "n_rows", *REPORT_METRICS
    )
    scores = evaluate(
        forecasts.select("y_true", "y_pred"), accuracy_metrics | strategy_metrics()
    )
    return writer.table("report", backtest.with_extreme_metrics(scores, REPORT_METRICS))


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train: int = 1000,
    test: int = 24,
    step: int = 24,
) -> DataFrame:
    """Refit a lag model on a rolling window and evaluate it on the following rows. Writes all `forecasts`."""
    forecasts = _run_walk_forward(
        OutputWriter(spark, output_dir),
        data_dir,
        get_forecasters(["lag_ridge"]),
        WalkForwardConfig(train, test, step),
    )
    return backtest.fold_errors(forecasts).drop("model", "n_test")


def rolling_window_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window: int = 1000,
    step: int = 24,
    models: Sequence[str] = ("mean", "seasonal_naive", "drift"),
) -> DataFrame:
    """Backtest baselines on a rolling window, including the final partial test window. Writes all `forecasts`."""
    config = WalkForwardConfig(window, step, step, to_the_end=True)
    return backtest.fold_errors(
        _run_walk_forward(
            OutputWriter(spark, output_dir), data_dir, get_forecasters(models), config
        )
    )


def backtest_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    forecaster: str | Forecaster = "seasonal_naive",
    train: int = 1000,
    test: int = 24,
) -> DataFrame:
    """Run a walk-forward backtest of a forecaster on every series and report its accuracy and trading returns.

    Writes `forecasts`, `fold_errors`, and a `report` with more metrics than the returned DataFrame.
    """
    writer = OutputWriter(spark, output_dir)
    forecasters = (
        get_forecasters([forecaster])
        if isinstance(forecaster, str)
        else {"custom": forecaster}
    )
    forecasts = _run_walk_forward(
        writer, data_dir, forecasters, WalkForwardConfig(train, test, step=test)
    )
    writer.table("fold_errors", backtest.fold_errors(forecasts))

    report = _write_report(writer, Panel.of(forecasts))
    summary_metrics = (
        "rmse",
        "mae",
        "theil_u",
        "directional_accuracy",
        "total_return",
        "win_rate",
    )
    return report.select(
        *SERIES_KEYS, F.col("n_rows").alias("n_predictions"), *summary_metrics
    )


@temporary_stages()
def feature_backtest_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    regressors: Sequence[str] | Mapping[str, Penalty] = ("ridge", "lasso"),
    features: Sequence[str] = FEATURES,
    train: int = 1000,
    test: int = 24,
    step: int = 24,
    rolling: bool = False,
) -> DataFrame:
    """Run a walk-forward backtest of linear models on every series, refitting them on `features` for each fold.

    `rolling` includes the final partial test window. Where test windows overlap, a row's latest forecast is scored.
    Writes `forecasts`, `fold_errors`, `summary`, and a `report` with additional metrics and trading results.
    """
    writer = OutputWriter(spark, output_dir)
    models = linear_models(regressors)
    predictions = walk_forward_regressors(
        inputs.load_design_rows(spark, data_dir),
        features,
        models,
        WalkForwardConfig(train, test, step, rolling),
    )
    forecasts = writer.table("forecasts", predictions)
    fold_errors = writer.table("fold_errors", backtest.fold_errors(forecasts))
    latest_values = {
        name: F.max_by(name, "window_start") for name in ("y_true", "y_pred")
    }
    report = _write_report(
        writer, Panel.of(forecasts, SERIES_MODEL_KEYS).collapsed(latest_values)
    )

    series = (
        filter_finite_prices(read_table(spark, data_dir, "model_inputs"))
        .select(*SERIES_KEYS)
        .distinct()
    )
    scores = (
        fold_errors.groupBy(*SERIES_MODEL_KEYS)
        .agg(F.count("*").alias("n_folds"))
        .join(report, list(SERIES_MODEL_KEYS))
    )
    all_scores = series.withColumn("model", F.explode(F.lit(list(models)))).join(
        scores, list(SERIES_MODEL_KEYS), "left"
    )
    summary = all_scores.select(*SERIES_MODEL_KEYS, "n_folds", "rmse", "mae", "theil_u")
    return writer.table("summary", summary.fillna(0, "n_folds"))
