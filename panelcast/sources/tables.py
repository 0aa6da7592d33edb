"""Schemas and readers for the input tables, each a file or directory at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

FEATURES = tuple(f"feature_{index}" for index in range(20))
MEASUREMENTS = (
    "temperature",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_direction",
    "cloud_cover",
    "visibility",
)


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema string that declares each named column as double."""
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "countries": "country_code string, country_name string, domain_code string",
    "market_series": (
        "series_id bigint, country_code string, market_type string, station_id bigint, "
        "start_date date, end_date date, consumption_mwh double"
    ),
    "price_readings": "reading_id bigint, series_id bigint, ts timestamp, price double, received_at timestamp",
    "market_documents": "document_id bigint, series_id bigint, fetched_at timestamp, http_status int, body string",
    "weather_responses": (
        "response_id bigint, station_id bigint, city string, country_code string, fetched_at timestamp, body string"
    ),
    "weather_readings": (
        f"observation_id bigint, station_id bigint, ts timestamp, {double_columns_ddl(MEASUREMENTS)}, "
        "weather_description string, city string, country_code string"
    ),
    "csv_uploads": (
        "upload_id bigint, series_id bigint, kind string, file_name string, uploaded_at timestamp, content string"
    ),
    "model_inputs": f"series_id bigint, ts timestamp, price double, {double_columns_ddl(FEATURES)}",
    "forecast_log": (
        "series_id bigint, model string, ts timestamp, y_true double, y_pred double, y_lower double, y_upper double"
    ),
    "horizon_forecasts": (
        "run_id bigint, series_id bigint, model string, origin_ts timestamp, predictions array<double>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{name}.{{parquet}}")
