"""Shared loaders that read and prepare the input tables for jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import readings
from panelcast.operators.panel import Panel
from panelcast.operators.scaling import impute_features, compute_mean_fill_values
from panelcast.operators.splits import (
    TEST_FRACTION,
    split_chronologically,
    get_train_split,
)
from panelcast.operators.weather import attach_weather
from panelcast.sources.sinks import OutputWriter
from panelcast.sources.tables import FEATURES, read_table

FILLS_TABLE = "fills"


def load_all_prices(spark: SparkSession, data_dir: str) -> Panel:
    """Load the first reading per series and timestamp, even if its price is missing."""
    return readings.price_panel(read_table(spark, data_dir, "price_readings"))


def load_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count for each series that has readings."""
    return readings.count_readings_by_key(read_table(spark, data_dir, "price_readings"))


def load_finite_prices(spark: SparkSession, data_dir: str) -> Panel:
    """Load the first finite price per series and timestamp."""
    return readings.price_panel(
        readings.filter_finite_prices(read_table(spark, data_dir, "price_readings"))
    )


def load_valid_prices(spark: SparkSession, data_dir: str) -> Panel:
    """Load the first valid price per series and timestamp."""
    return readings.price_panel(
        readings.plausible(read_table(spark, data_dir, "price_readings"))
    )


def hourly_prices(spark: SparkSession, data_dir: str) -> Panel:
    """Load the first valid price per series and on-the-hour timestamp."""
    return readings.price_panel(
        readings.plausible_on_the_hour(read_table(spark, data_dir, "price_readings"))
    )


def join_weather(
    prices: DataFrame, data_dir: str, measurements: Sequence[str]
) -> DataFrame:
    """Join prices with the measurements from each series' weather station."""
    tables = (
        read_table(prices.sparkSession, data_dir, name)
        for name in ("market_series", "weather_readings")
    )
    return attach_weather(prices, *tables, measurements)


def load_prices_with_weather(
    spark: SparkSession,
    data_dir: str,
    measurements: Sequence[str],
    row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Panel:
    """Load the first reading per series and timestamp that passes `row_filter`, joined with weather measurements."""
    filtered = row_filter(read_table(spark, data_dir, "price_readings"))
    return readings.price_panel(
        filtered, lambda df: join_weather(df, data_dir, measurements)
    )


def load_design_rows(spark: SparkSession, data_dir: str) -> Panel:
    """Load deduplicated design-matrix rows with a finite price, replacing non-finite features with null."""
    return readings.design_panel(
        readings.filter_finite_prices(read_table(spark, data_dir, "model_inputs"))
    )


def load_scoring_rows(spark: SparkSession, data_dir: str) -> Panel:
    """Load all deduplicated design-matrix rows, including those whose price is not yet known."""
    return readings.design_panel(read_table(spark, data_dir, "model_inputs"))


def load_design_split(
    spark: SparkSession,
    data_dir: str,
    min_train: int = 1,
    test_share: float = TEST_FRACTION,
) -> Panel:
    """Split the result of `load_design_rows` chronologically into training and test sets."""
    return split_chronologically(
        load_design_rows(spark, data_dir), test_share, min_train
    )


def load_imputed_design(
    spark: SparkSession,
    data_dir: str,
    min_train: int = 1,
    writer: OutputWriter | None = None,
) -> Panel:
    """Impute missing features in `load_design_split` with training means and stage the result for repeated reads.

    If `writer` is given, the means are saved for later scoring.
    """
    split = load_design_split(spark, data_dir, min_train)
    fill_values = compute_mean_fill_values(get_train_split(split), FEATURES)
    return impute_features(
        split,
        FEATURES,
        writer.table(FILLS_TABLE, fill_values) if writer else fill_values,
    ).staged()


def load_logged_forecasts(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = readings.SCORING_COLUMNS,
) -> DataFrame:
    """Load the deduplicated logged forecasts whose `required` columns are finite."""
    return readings.clean_forecast_log(
        read_table(spark, data_dir, "forecast_log"), required
    )


def load_forecast_panel(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = readings.SCORING_COLUMNS,
) -> Panel:
    """Load the same rows as `load_logged_forecasts` into a panel keyed by series and model."""
    return readings.forecast_panel(
        read_table(spark, data_dir, "forecast_log"), required
    )
