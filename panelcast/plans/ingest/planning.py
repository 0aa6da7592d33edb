"""Jobs that plan download requests and backfills for the price API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.requests import (
    validate_series,
    build_request_windows,
    window_coverage,
)
from panelcast.sources.sinks import OutputWriter
from panelcast.sources.tables import read_table

# Default planning cutoff for series with no end date.
DEFAULT_RUN_DATE = "2024-04-10"


def download_request_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Split each series' date range into request windows, with its domain code and document type.

    Series with an unknown country or a start date after the end date are written to `rejected_series`.
    """
    series, countries = (
        read_table(spark, data_dir, name) for name in ("market_series", "countries")
    )
    validated = validate_series(series, countries, run_date)
    is_valid = F.col("reason").isNull()
    rejected = validated.where(~is_valid).select(
        "series_id", "country_code", "start_date", "end_date", "reason"
    )
    OutputWriter(spark, output_dir).table("rejected_series", rejected)
    return build_request_windows(validated.where(is_valid), run_date).select(
        "series_id",
        "window_no",
        "window_start",
        "window_end",
        "country_name",
        "domain_code",
        "document_type",
    )


def backfill_coverage(
    spark: SparkSession, data_dir: str, *, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the hours with and without a price in each request window, so that gaps can be backfilled."""
    series, readings = (
        read_table(spark, data_dir, name)
        for name in ("market_series", "price_readings")
    )
    return window_coverage(series, readings, run_date)
