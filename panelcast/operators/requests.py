"""Builds request windows for the price API and checks the completeness of the ingested data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.clock import hour_of_day, utc_date
from panelcast.functions.numeric import is_finite, coalesce_zero

# Maximum number of days per request, including the start and end dates.
WINDOW_DAYS = 31
# Price API codes: the document types, and the fallback area code format for countries without a code.
DAY_AHEAD_DOCUMENT = "A44"
OTHER_DOCUMENT = "A65"
DEFAULT_DOMAIN_FORMAT = "10Y%s----------"


def _last_day(run_date: date | str) -> Column:
    return F.coalesce("end_date", F.lit(str(run_date)).cast("date"))


def build_request_windows(series: DataFrame, run_date: date | str) -> DataFrame:
    """Split each series' date range into consecutive request windows. A null `end_date` defaults to `run_date`."""
    end_date = _last_day(run_date)
    window_numbers = F.sequence(
        F.lit(0), F.floor(F.datediff(end_date, "start_date") / WINDOW_DAYS).cast("int")
    )
    window_start = F.date_add("start_date", F.col("window_no") * WINDOW_DAYS)
    return (
        series.where(F.col("start_date") <= end_date)
        .withColumn("window_no", F.explode(window_numbers))
        .withColumn("window_start", window_start)
        .withColumn(
            "window_end", F.least(F.date_add(window_start, WINDOW_DAYS - 1), end_date)
        )
    )


def validate_series(
    series: DataFrame, countries: DataFrame, run_date: date | str
) -> DataFrame:
    """Enrich each series with its country name and API codes, plus a rejection `reason` if it is invalid."""
    rejection_reason = F.when(F.col("country_name").isNull(), "unknown_country").when(
        F.col("start_date") > _last_day(run_date), "starts_after_end"
    )
    is_day_ahead = F.col("market_type") == "day_ahead"
    return series.join(countries, "country_code", "left").withColumns(
        {
            "domain_code": F.coalesce(
                "domain_code", F.format_string(DEFAULT_DOMAIN_FORMAT, "country_code")
            ),
            "document_type": F.when(is_day_ahead, DAY_AHEAD_DOCUMENT).otherwise(
                OTHER_DOCUMENT
            ),
            "reason": rejection_reason,
        }
    )


def window_coverage(
    series: DataFrame, readings: DataFrame, run_date: date | str
) -> DataFrame:
    """Count expected, present and missing hours per request window. An hour is present if it has a finite price."""
    # An hour bitmask lets each day's readings be partially aggregated to a single row before the shuffle.
    daily_counts = (
        readings.where(is_finite("price"))
        .withColumn("_hour", hour_of_day())
        .groupBy("series_id", utc_date().alias("day"))
        .agg(F.expr("bit_count(bit_or(shiftleft(1, _hour)))").alias("hours"))
    )
    window_no = F.floor(F.datediff("day", "start_date") / WINDOW_DAYS).cast("int")
    window_counts = (
        daily_counts.join(series, "series_id")
        .where(F.col("day").between(F.col("start_date"), _last_day(run_date)))
        .groupBy("series_id", window_no.alias("window_no"))
        .agg(F.sum("hours").alias("hours"))
    )
    expected_hours = 24 * (F.datediff("window_end", "window_start") + 1).cast("bigint")
    return (
        build_request_windows(series, run_date)
        .join(window_counts, ["series_id", "window_no"], "left")
        .select(
            "series_id",
            "window_no",
            "window_start",
            "window_end",
            expected_hours.alias("expected_hours"),
            coalesce_zero("hours").alias("present_hours"),
            (expected_hours - coalesce_zero("hours")).alias("missing_hours"),
        )
    )
