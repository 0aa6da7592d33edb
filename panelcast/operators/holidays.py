"""Flags holidays using a lookup table, since they vary by country and reduce demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import is_holiday
from panelcast.functions.clock import utc_date
from panelcast.functions.numeric import to_indicator, alias_columns
from panelcast.operators.panel import SERIES_KEYS
from panelcast.operators.readings import deduplicate_to_panel
from panelcast.sources.workspace import broadcast_if_small, stage


def flag_holidays(
    readings: DataFrame, series: DataFrame, countries: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return one row per series and timestamp with `country_code`, `is_national_holiday` and `is_holiday`.

    `holidays` has `country_code` and UTC `date` columns and may contain duplicates. Series whose country is not in
    `countries` get a null code and no national holidays. `is_holiday` also includes holidays common to all series.
    """
    series_countries = series.join(countries, "country_code", "left_semi").select(
        *SERIES_KEYS, "country_code"
    )
    with_country = (
        deduplicate_to_panel(readings.select(*SERIES_KEYS, "ts"), SERIES_KEYS)
        .join(series_countries, how="left")
        .rows
    )
    holiday_lookup = stage(
        holidays.select(
            "country_code", F.col("date").cast("date"), F.lit(True).alias("_listed")
        ).distinct()
    )
    joined = with_country.withColumn("date", utc_date()).join(
        broadcast_if_small(holiday_lookup), ["country_code", "date"], "left"
    )
    is_national_holiday = to_indicator(F.col("_listed"))
    flags = {
        "is_national_holiday": is_national_holiday,
        "is_holiday": F.greatest(is_national_holiday, is_holiday()),
    }
    return joined.select(*SERIES_KEYS, "ts", "country_code", *alias_columns(flags))
