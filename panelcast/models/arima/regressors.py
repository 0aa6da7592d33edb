"""Seasonal ARIMA with exogenous regressors (SARIMAX): a price regression with ARIMA errors.

The price may be null, as in rows added by `operators.gaps.add_missing_hours`, but regressors must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions.solvers import RIDGE
from panelcast.models.arima.fitting import fit_arima
from panelcast.models.arima.forecasting import forecast_arima
from panelcast.models.arima.orders import OrderSearch
from panelcast.models.linear import fit_linear
from panelcast.operators.gaps import impute_with_daily_profile
from panelcast.operators.panel import Panel
from panelcast.sources.workspace import stage


def _fit_effects(training: Panel, regressors: Sequence[str], period: int) -> DataFrame:
    """Fit `regressor_weights` per series on seasonal differences, so level and seasonality do not confound them."""

    def seasonal_differences(window: WindowSpec) -> dict[str, Column]:
        differences = {
            name: F.col(name) - F.lag(name, period).over(window)
            for name in ("price", *regressors)
        }
        has_both_prices = differences["price"].isNotNull()
        return {
            name: F.when(has_both_prices, value).otherwise(0.0)
            for name, value in differences.items()
        }

    differenced_panel = training.with_windows(seasonal_differences, before=period)
    models = fit_linear(
        differenced_panel, regressors, {"effects": RIDGE}, standardise=False
    )
    return models.select(*training.keys, F.col("weights").alias("regressor_weights"))


def _with_effect(panel: Panel, regressors: Sequence[str], effects: DataFrame) -> Panel:
    """Add an `effect` column with the regressors' contribution to the price."""
    effect = F.expr(
        " + ".join(
            f"regressor_weights[{index}] * `{name}`"
            for index, name in enumerate(regressors)
        )
    )
    weights = effects.select(*panel.keys, "regressor_weights")
    return (
        panel.join(weights).with_columns({"effect": effect}).drop("regressor_weights")
    )


def fit_sarimax(
    training: Panel, regressors: Sequence[str], search: OrderSearch
) -> DataFrame:
    """Run `fit_arima` on the regression residuals and return the models with their regressor weights."""
    effects = stage(_fit_effects(training, regressors, search.period))
    panel_with_effect = _with_effect(training, regressors, effects)
    residuals = panel_with_effect.with_columns(
        {"price": F.col("price") - F.col("effect")}
    )
    models = fit_arima(impute_with_daily_profile(residuals), search)
    return models.join(effects, list(training.keys), "left")


def forecast_sarimax(
    held_out: Panel,
    regressors: Sequence[str],
    models: DataFrame,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Forecast each test row from the end of training using that row's regressors, keeping `passthrough_cols`."""
    forecasts = forecast_arima(
        _with_effect(held_out, regressors, models),
        models,
        [*passthrough_cols, *regressors, "effect"],
    )
    return forecasts.withColumn("y_pred", F.col("y_pred") + F.col("effect")).drop(
        "effect"
    )
