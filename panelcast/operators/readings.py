"""Deduplicates raw input tables to one row per series and timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.clock import is_on_the_hour
from panelcast.functions.numeric import finite_or_null, is_finite
from panelcast.operators.long_series import LongSeries, Transform
from panelcast.operators.panel import SERIES_KEYS, Panel, repartition_by_row_count
from panelcast.sources.tables import FEATURES, MEASUREMENTS

STATION_KEYS = ("station_id",)
SERIES_MODEL_KEYS = ("series_id", "model")
SCORING_COLUMNS = ("y_true", "y_pred")

# Valid price range in EUR/MWh, inclusive.
MIN_VALID_PRICE = -100.0
MAX_VALID_PRICE = 1000.0


def deduplicate_by_arrival(
    df: DataFrame, keys: Sequence[str], arrival_col: str | None = None
) -> DataFrame:
    """Keep the row with the lowest `arrival_col` per key and timestamp. Omit it if duplicates are exact copies.

    This uses an aggregation, so heavily duplicated rows are combined map-side before the shuffle.
    """
    if arrival_col is None:
        return df.dropDuplicates([*keys, "ts"])
    value_cols = [name for name in df.columns if name not in (*keys, "ts")]
    return df.groupBy(*keys, "ts").agg(
        *[F.min_by(name, arrival_col).alias(name) for name in value_cols]
    )


def _deduplicate_table(
    df: DataFrame, keys: Sequence[str], arrival_col: str
) -> DataFrame:
    """Deduplicate and drop `arrival_col`, bounding partition size since nearly every row needs a hash table entry."""
    return deduplicate_by_arrival(
        repartition_by_row_count(df, df.count(), [*keys, "ts"]), keys, arrival_col
    ).drop(arrival_col)


def deduplicate_to_panel(
    df: DataFrame,
    keys: Sequence[str],
    arrival_col: str | None = None,
    lookup: Transform = lambda df: df,
) -> Panel:
    """Deduplicate like `deduplicate_by_arrival` and return a panel without `arrival_col`.

    Short series are deduplicated in the shuffle and sort that their windows already require. `lookup` joins
    columns that depend only on key and timestamp; it runs before that shuffle to preserve the partitioning.
    """
    panel = Panel.of(df, keys)
    tiebreak_cols = [arrival_col] if arrival_col else []

    def deduplicate_short_series(short_df: DataFrame) -> DataFrame:
        previous_ts = F.lag("ts").over(
            Window.partitionBy(*keys).orderBy("ts", *tiebreak_cols)
        )
        partitioned_df = repartition_by_row_count(lookup(short_df), panel.n_short, keys)
        return partitioned_df.withColumn(
            "_is_first", ~previous_ts.eqNullSafe(F.col("ts"))
        ).where("_is_first")

    def deduplicate_long_series(series: LongSeries) -> LongSeries:
        return series.shuffled_into(
            lookup(
                deduplicate_by_arrival(
                    series.dealt(series.rows, "ts"), keys, arrival_col
                )
            )
        )

    return panel.change(deduplicate_short_series, deduplicate_long_series).drop(
        "_is_first", *tiebreak_cols
    )


def count_readings_by_key(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Count the raw rows per key, including duplicates, as `n_readings`."""
    return df.groupBy(*keys).agg(F.count("*").alias("n_readings"))


def _select_prices(readings: DataFrame) -> DataFrame:
    return readings.select(
        *SERIES_KEYS, "ts", "reading_id", finite_or_null("price").alias("price")
    )


def first_prices(readings: DataFrame) -> DataFrame:
    """Return the first reading per series and timestamp, with non-finite prices set to null."""
    return _deduplicate_table(_select_prices(readings), SERIES_KEYS, "reading_id")


def price_panel(readings: DataFrame, lookup: Transform = lambda df: df) -> Panel:
    """Build a panel of price readings, deduplicated as in `first_prices`."""
    return deduplicate_to_panel(
        _select_prices(readings), SERIES_KEYS, "reading_id", lookup
    )


def filter_finite_prices(df: DataFrame) -> DataFrame:
    """Filter to rows with a finite price."""
    return df.where(is_finite("price"))


def plausible(readings: DataFrame) -> DataFrame:
    """Filter to readings within the valid price range."""
    return readings.where(F.col("price").between(MIN_VALID_PRICE, MAX_VALID_PRICE))


def plausible_on_the_hour(readings: DataFrame) -> DataFrame:
    """Filter to on-the-hour readings within the valid price range."""
    return plausible(readings).where(is_on_the_hour())


def _select_observations(observations: DataFrame, columns: Sequence[str]) -> DataFrame:
    value_cols = [
        finite_or_null(name).alias(name) if name in MEASUREMENTS else name
        for name in columns
    ]
    return observations.select(*STATION_KEYS, "ts", "observation_id", *value_cols)


def deduplicate_observations(
    observations: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the first observation per station and timestamp, with non-finite measurements set to null."""
    return _deduplicate_table(
        _select_observations(observations, columns), STATION_KEYS, "observation_id"
    )


def weather_panel(observations: DataFrame, columns: Sequence[str]) -> Panel:
    """Build a panel with one series per station, deduplicated as in `deduplicate_observations`."""
    return deduplicate_to_panel(
        _select_observations(observations, columns), STATION_KEYS, "observation_id"
    )


def _select_design_columns(design_df: DataFrame, features: Sequence[str]) -> DataFrame:
    return design_df.select(
        *SERIES_KEYS,
        "ts",
        *[finite_or_null(name).alias(name) for name in ("price", *features)],
    )


def deduplicate_design_rows(
    design_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Deduplicate a design matrix, setting non-finite values to null."""
    return deduplicate_by_arrival(
        _select_design_columns(design_df, features), SERIES_KEYS
    )


def design_panel(design_df: DataFrame, features: Sequence[str] = FEATURES) -> Panel:
    """Build a panel from a design matrix, deduplicated as in `deduplicate_design_rows`."""
    return deduplicate_to_panel(
        _select_design_columns(design_df, features), SERIES_KEYS
    )


def _select_forecasts(log_df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    for name in required_cols:
        log_df = log_df.where(is_finite(name))
    return log_df.select(
        *SERIES_MODEL_KEYS, "ts", *dict.fromkeys([*SCORING_COLUMNS, *required_cols])
    )


def clean_forecast_log(
    log_df: DataFrame, required_cols: Sequence[str] = SCORING_COLUMNS
) -> DataFrame:
    """Filter a forecast log to rows where all `required_cols` are finite, then deduplicate."""
    return deduplicate_by_arrival(
        _select_forecasts(log_df, required_cols), SERIES_MODEL_KEYS
    )


def forecast_panel(
    log_df: DataFrame, required_cols: Sequence[str] = SCORING_COLUMNS
) -> Panel:
    """Build a panel keyed by price series and model, cleaned as in `clean_forecast_log`."""
    return deduplicate_to_panel(
        _select_forecasts(log_df, required_cols), SERIES_MODEL_KEYS
    )
