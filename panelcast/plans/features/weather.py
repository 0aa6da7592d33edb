"""Weather feature engineering jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.long_series import LENGTH, POSITION
from panelcast.operators.readings import weather_panel
from panelcast.operators.weather import (
    ENERGY_MEASUREMENTS,
    energy_features,
    sky_features,
    with_weather_lags,
)
from panelcast.plans import inputs
from panelcast.sources.sinks import OutputWriter
from panelcast.sources.tables import MEASUREMENTS, read_table


def weather_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive heating, cooling, wind, solar, sky and lag features for every station.

    Writes `weather_features`, which also includes the source measurements.
    """
    weather = weather_panel(
        read_table(spark, data_dir, "weather_readings"), MEASUREMENTS
    )
    enriched = weather.with_columns(energy_features() | sky_features())
    features_df = with_weather_lags(
        enriched, {"temperature": "temp", "wind_speed": "wind"}
    ).rows.drop(POSITION, LENGTH)
    return (
        OutputWriter(spark, output_dir)
        .table("weather_features", features_df)
        .drop(*MEASUREMENTS)
    )


def price_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each series' prices with its weather data and derive heating, cooling, wind, solar and lag features."""
    prices = inputs.load_prices_with_weather(
        spark, data_dir, ENERGY_MEASUREMENTS
    ).with_columns(energy_features())
    return with_weather_lags(prices, {"temperature": "temp"}).rows.drop(
        POSITION, LENGTH
    )
