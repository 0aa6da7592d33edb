"""Price summary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.clock import hour_of_day, utc_date
from panelcast.operators.panel import SERIES_KEYS, Panel
from panelcast.operators.quantiles import QUARTILES
from panelcast.operators.readings import first_prices, filter_finite_prices
from panelcast.operators.reports import histogram
from panelcast.plans import inputs
from panelcast.sources.tables import read_table


def hourly_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price of each series by hour of day."""
    prices = first_prices(
        filter_finite_prices(read_table(spark, data_dir, "price_readings"))
    )
    return prices.groupBy(*SERIES_KEYS, hour_of_day().alias("hour")).agg(
        F.count("*").alias("n_prices"), F.avg("price").alias("mean_price")
    )


def price_histogram(spark: SparkSession, data_dir: str, *, bins: int = 50) -> DataFrame:
    """Compute a price histogram with equal-width bins for each series."""
    counts = histogram(inputs.load_finite_prices(spark, data_dir), "price", bins)
    return counts.drop("density").withColumnRenamed("n_rows", "n_prices")


def approximate_price_quartiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Summarise prices by country and month, with approximate quartiles from a mergeable sketch."""
    series, countries = (
        read_table(spark, data_dir, name) for name in ("market_series", "countries")
    )
    country_lookup = series.join(countries, "country_code", "left_semi").select(
        *SERIES_KEYS, "country_code"
    )
    readings = filter_finite_prices(
        read_table(spark, data_dir, "price_readings")
    ).select(*SERIES_KEYS, "ts", "price")
    prices = Panel.of(readings).join(country_lookup, how="left").rows
    quartiles = F.percentile_approx(
        "price", list(QUARTILES.values()), round(1 / rank_error)
    )
    country = F.coalesce("country_code", F.lit("unknown"))
    month = F.trunc(utc_date(), "month")
    return prices.groupBy(
        country.alias("country_code"), month.alias("month_start")
    ).agg(
        F.count("*").alias("n_prices"),
        F.min("price").alias("min_price"),
        *[
            quartiles[index].alias(f"{name}_price")
            for index, name in enumerate(QUARTILES)
        ],
        F.max("price").alias("max_price"),
    )
