"""Classical time-series jobs: stationarity tests, autoregression, ARIMA and seasonal models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numeric import alias_columns
from panelcast.models import autoregression
from panelcast.models.additive import forecast_additive
from panelcast.models.arima.fitting import fallback_warning, fit_arima, order_scores
from panelcast.models.arima.forecasting import forecast_arima
from panelcast.models.arima.orders import (
    LARGEST_ORDER,
    LARGEST_SEASONAL_ORDER,
    Order,
    OrderSearch,
)
from panelcast.models.arima.regressors import fit_sarimax, forecast_sarimax
from panelcast.operators import diagnostics, significance
from panelcast.operators.gaps import add_missing_hours
from panelcast.operators.long_series import LENGTH
from panelcast.operators.metrics import error_metrics
from panelcast.operators.outlook import HORIZON
from panelcast.operators.panel import SERIES_KEYS, Panel
from panelcast.operators.readings import plausible, plausible_on_the_hour
from panelcast.operators.scaling import impute_with_training_means
from panelcast.operators.splits import (
    get_test_split,
    split_chronologically,
    steps_ahead,
    get_train_split,
)
from panelcast.plans import inputs
from panelcast.sources.sinks import OutputWriter

# Minimum training rows per series for ARIMA and seasonal models, respectively.
MIN_ARIMA_ROWS = 100
MIN_SEASONAL_ROWS = 168
WEATHER_REGRESSORS = ("temperature", "wind_speed")


def stationary_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three differencing transforms to each series to remove level, scale and daily seasonality."""
    differences = diagnostics.apply_transforms(
        inputs.load_finite_prices(spark, data_dir)
    ).rows
    return differences.select(
        *SERIES_KEYS, "ts", "method", F.col("price").alias("value")
    )


def adf_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each hourly series for a unit root with the augmented Dickey-Fuller test."""
    return diagnostics.adf(inputs.hourly_prices(spark, data_dir))


def kpss_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series for level stationarity with the KPSS test."""
    return diagnostics.kpss(inputs.load_valid_prices(spark, data_dir))


def stationarity_p_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ADF and KPSS p-values and critical values for each series."""
    adf_results = significance.of_adf(adf_stationarity_test(spark, data_dir))
    return adf_results.unionByName(
        significance.of_kpss(kpss_stationarity_test(spark, data_dir))
    )


def stationarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ADF and KPSS on each hourly series and its differences, and recommend the simplest stationary transform."""
    return diagnostics.compare_transforms(inputs.hourly_prices(spark, data_dir))


def autoregressive_order_search(
    spark: SparkSession, data_dir: str, *, max_p: int = 5, max_d: int = 2
) -> DataFrame:
    """Compare autoregressive orders for each series by AIC and flag the best."""
    prices = (
        inputs.load_valid_prices(spark, data_dir)
        .numbered()
        .section(F.col(LENGTH) >= diagnostics.MIN_TEST_ROWS)
    )
    return autoregression.search_orders(prices, max_p, max_d)


def direct_multi_step_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    strategies: Sequence[str] = autoregression.STRATEGIES,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast the next `horizon` steps of each series with one ridge model per step."""
    return autoregression.forecast_directly(
        inputs.load_valid_prices(spark, data_dir), strategies, horizon
    )


def recursive_multi_step_forecast(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Forecast the next `horizon` steps of each series by applying a one-step model recursively."""
    return autoregression.forecast_recursively(
        inputs.load_valid_prices(spark, data_dir), horizon
    )


def arima_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    order: Sequence[int] | None = None,
    largest_order: Sequence[int] = LARGEST_ORDER,
) -> DataFrame:
    """Select an ARIMA order for each hourly series by AIC, unless `order` is given, and forecast the test period.

    Writes `models`, `test_forecasts` (one row per hour) and `test_metrics`. Returns each series' forecasts
    as a single array, whose length is bounded by the number of hours in its test period.
    """
    search = OrderSearch.of(order, largest_order)
    writer = OutputWriter(spark, output_dir)
    split = split_chronologically(
        inputs.hourly_prices(spark, data_dir), min_train=MIN_ARIMA_ROWS
    )
    models = writer.report(
        "models", fit_arima(get_train_split(split), search), fallback_warning()
    )
    forecasts = writer.table(
        "test_forecasts", forecast_arima(get_test_split(split), models)
    )
    writer.table(
        "test_metrics",
        forecasts.groupBy(*SERIES_KEYS).agg(*alias_columns(error_metrics().measures)),
    )
    forecast_array = F.sort_array(F.collect_list(F.struct("ts", "y_pred")))["y_pred"]
    series_forecasts = forecasts.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_test"), forecast_array.alias("forecast")
    )
    summary = models.withColumnRenamed("n_fitted", "n_train").join(
        series_forecasts, list(SERIES_KEYS)
    )
    return summary.select(
        *SERIES_KEYS,
        "n_train",
        "n_test",
        "p",
        "d",
        "q",
        "intercept",
        "ar",
        "ma",
        "sigma2",
        "forecast",
    )


def _hourly_split_with_weather(spark: SparkSession, data_dir: str) -> Panel:
    prices = inputs.load_prices_with_weather(
        spark, data_dir, WEATHER_REGRESSORS, plausible_on_the_hour
    )
    split = split_chronologically(prices, min_train=MIN_SEASONAL_ROWS)
    imputed = impute_with_training_means(split, WEATHER_REGRESSORS)
    return add_missing_hours(imputed.with_columns({"step": steps_ahead()}))


def sarimax_order_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    largest_order: Sequence[int] = LARGEST_SEASONAL_ORDER,
) -> DataFrame:
    """Grid-search SARIMAX orders with weather regressors for each hourly series and select the best by AIC.

    Writes the selected models to `models` and each order's AIC (null if the fit failed) to `order_scores`.
    """
    search = OrderSearch.up_to(largest_order)
    writer = OutputWriter(spark, output_dir)
    split = _hourly_split_with_weather(spark, data_dir)
    models = writer.report(
        "models",
        fit_sarimax(get_train_split(split), WEATHER_REGRESSORS, search),
        fallback_warning(),
    )
    writer.table("order_scores", order_scores(models, search))
    n_orders = F.lit(len(search.orders)).alias("n_orders")
    return models.select(
        *SERIES_KEYS,
        *Order._fields,
        "n_used",
        n_orders,
        "n_orders_fitted",
        "sigma2",
        "aic",
    )


def sarimax_weather_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    order: Sequence[int] | None = None,
    largest_order: Sequence[int] = LARGEST_SEASONAL_ORDER,
) -> DataFrame:
    """Forecast the test period of each hourly series with SARIMAX, using temperature and wind speed as regressors.

    `order` is (p, d, q, P, D, Q); if omitted, the best order up to `largest_order` is selected by AIC. The fitted
    orders and coefficients are written to `models`. Seasonal alignment is preserved across missing hours.
    """
    split = _hourly_split_with_weather(spark, data_dir)
    fitted = fit_sarimax(
        get_train_split(split), WEATHER_REGRESSORS, OrderSearch.of(order, largest_order)
    )
    models = OutputWriter(spark, output_dir).report(
        "models", fitted, fallback_warning()
    )
    return forecast_sarimax(
        get_test_split(split), WEATHER_REGRESSORS, models, ["step"]
    ).dropna(subset="y_true")


def additive_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with an additive model of trend, daily and weekly seasonality, and temperature."""
    prices = inputs.load_prices_with_weather(
        spark, data_dir, ["temperature"], plausible
    )
    return forecast_additive(
        split_chronologically(prices, min_train=MIN_SEASONAL_ROWS), ["temperature"]
    )
