"""Parser for JSON responses from the weather API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.sources.parsed import REASON, RECORDS, flag_faults

# Fields are read as variants to preserve their JSON types, e.g. 12.5 versus "12.5".
RESPONSE_SCHEMA = """
    list array<struct<
        dt: variant, main: variant, wind: variant, clouds: variant, weather: variant, visibility: variant
    >>
"""
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ZERO_CELSIUS_IN_KELVIN = 273.15
METRES_PER_KILOMETRE = 1000
# Epoch seconds at the end of the year 9999.
MAX_EPOCH_SECONDS = 253_402_300_799

REQUIRED_FIELDS = ("ts", "temperature", "humidity", "pressure", "weather_description")


def _extract_field(
    variant: Column, path: str, type_pattern: str, target_type: str
) -> Column:
    field = F.try_variant_get(variant, path, "variant")
    return F.when(
        F.schema_of_variant(field).rlike(f"^({type_pattern})"),
        field.try_cast(target_type),
    )


def _extract_number(variant: Column, path: str = "$") -> Column:
    return _extract_field(variant, path, "BIGINT|DECIMAL|DOUBLE", "double")


def _extract_number_or_zero(variant: Column, path: str = "$") -> Column:
    return F.coalesce(_extract_number(variant, path), F.lit(0.0))


def _parse_observation(entry: Column) -> Column:
    seconds = _extract_field(entry["dt"], "$", "BIGINT", "bigint")
    return F.struct(
        F.when(
            seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
            F.timestamp_seconds(seconds),
        ).alias("ts"),
        (_extract_number(entry["main"], "$.temp") - ZERO_CELSIUS_IN_KELVIN).alias(
            "temperature"
        ),
        _extract_number(entry["main"], "$.humidity").alias("humidity"),
        _extract_number(entry["main"], "$.pressure").alias("pressure"),
        _extract_number_or_zero(entry["wind"], "$.speed").alias("wind_speed"),
        _extract_number_or_zero(entry["wind"], "$.deg").alias("wind_direction"),
        _extract_number_or_zero(entry["clouds"], "$.all").alias("cloud_cover"),
        (_extract_number_or_zero(entry["visibility"]) / METRES_PER_KILOMETRE).alias(
            "visibility"
        ),
        _extract_field(entry["weather"], "$[0].description", "STRING", "string").alias(
            "weather_description"
        ),
    )


def _is_incomplete(observation: Column) -> Column:
    return F.array_contains(
        F.array(*[observation[name].isNull() for name in REQUIRED_FIELDS]), True
    )


def parse_weather_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into one row holding its observations in metric units, or a rejection reason."""
    body = F.col("body")
    entries = F.from_json(body, RESPONSE_SCHEMA, JSON_OPTIONS)["list"]
    # The JSON parser stops after the first value, so wrap the body in an array to detect trailing content.
    is_single_json_value = F.json_array_length(
        F.concat(F.lit("["), body, F.lit(",0]"))
    ).eqNullSafe(2)
    rejection_rules = {
        "empty_body": body.isNull(),
        "malformed_json": ~is_single_json_value,
        "no_entries": F.col(RECORDS).isNull() | (F.size(RECORDS) == 0),
        "incomplete_entry": F.exists(RECORDS, _is_incomplete),
    }
    return flag_faults(
        responses.withColumn(RECORDS, F.transform(entries, _parse_observation)),
        "body",
        rejection_rules,
    )


def explode_weather_observations(parsed: DataFrame) -> DataFrame:
    """Explode accepted responses into one row per observation."""
    entries = parsed.where(F.col(REASON).isNull()).select(
        "*", F.posexplode(RECORDS).alias("entry_index", "entry")
    )
    return entries.select(
        "response_id", "entry_index", "station_id", "entry.*", "city", "country_code"
    )
