"""Detects and removes invalid prices, and resamples series to an hourly grid."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.clock import epoch_hour, from_epoch_hour, is_on_the_hour
from panelcast.functions.numeric import to_indicator
from panelcast.operators.fills import fill, with_fills
from panelcast.operators.long_series import LENGTH, POSITION, RunningAggregate
from panelcast.operators.panel import Panel
from panelcast.operators.quantiles import QUARTILES, aggregate_with_quantiles
from panelcast.operators.readings import MAX_VALID_PRICE, MIN_VALID_PRICE
from panelcast.sources.workspace import stage

# Fraction of missing values above which a column is flagged.
MISSING_THRESHOLD = 0.1
# Minimum number of rows needed to model a series.
MIN_MODEL_ROWS = 10

# Price thresholds for buyer-side screening, in EUR/MWh.
VERY_LOW_PRICE = 0.1
LOW_PRICE = 1.0
EXTREME_PRICE = 500.0

# Expand gaps in batches of this many hours so that an outlying timestamp cannot create a huge array.
HOURS_PER_EXPANSION = 10_000


@dataclass(frozen=True)
class CleaningRules:
    """Settings for price validation, missing-value imputation and whether the grid includes its last hour.

    With `judge_by_past`, outlier detection uses an expanding window up to the current row instead of the whole
    series, which avoids look-ahead bias.
    """

    outlier_deviations: float = 3.0
    short_series_deviations: float = 5.0
    short_series_rows: int = 100
    lowest_price: float = MIN_VALID_PRICE
    highest_price: float = MAX_VALID_PRICE
    fill_method: str = "linear"
    missing_threshold: float = MISSING_THRESHOLD
    keep_last_hour: bool = False
    judge_by_past: bool = False


def _with_expanding_statistics(prices: Panel, rules: CleaningRules) -> Panel:
    """Add expanding statistics for `flag_prices`, excluding out-of-range prices that would dominate the sums."""
    price = F.when(
        F.col("price").between(rules.lowest_price, rules.highest_price), F.col("price")
    )
    running_aggs = {
        "_rows": RunningAggregate("sum", price.isNotNull().cast("bigint")),
        "_sum": RunningAggregate("sum", price),
        "_squares": RunningAggregate("sum", price * price),
        "_negated_low": RunningAggregate("max", -price),
        "_high": RunningAggregate("max", price),
    }
    mean = F.try_divide("_sum", "_rows")
    centred_sum_squares = F.greatest(
        F.col("_squares") - F.col("_sum") * mean, F.lit(0.0)
    )
    stddev = F.sqrt(F.try_divide(centred_sum_squares, F.col("_rows") - 1))
    stats = {"_mean": mean, "_deviation": stddev, "_low": -F.col("_negated_low")}
    return (
        prices.with_running(running_aggs)
        .with_columns(stats)
        .drop("_sum", "_squares", "_negated_low")
    )


def flag_prices(prices: Panel, rules: CleaningRules = CleaningRules()) -> Panel:
    """Add `z_score`, `is_outlier` and `out_of_range`. The z-score is null for a constant series."""
    price = F.col("price")
    stats = {
        "_rows": F.count("*"),
        "_mean": F.avg(price),
        "_deviation": F.stddev_samp(price),
        "_low": F.min(price),
        "_high": F.max(price),
    }
    z_score = F.when(
        F.col("_low") < F.col("_high"),
        F.try_divide(F.abs(price - F.col("_mean")), "_deviation"),
    )
    is_short = F.col("_rows") < rules.short_series_rows
    z_threshold = F.when(is_short, rules.short_series_deviations).otherwise(
        rules.outlier_deviations
    )
    flags = {
        "z_score": z_score,
        "is_outlier": F.coalesce(z_score > z_threshold, F.lit(False)),
        "out_of_range": F.coalesce(
            ~price.between(rules.lowest_price, rules.highest_price), F.lit(False)
        ),
    }
    with_stats = (
        _with_expanding_statistics(prices, rules)
        if rules.judge_by_past
        else prices.with_totals(stats)
    )
    return with_stats.with_columns(flags).drop(*stats)


def screen_prices(prices: Panel, rules: CleaningRules = CleaningRules()) -> Panel:
    """Mark null prices in `was_missing`, fill them, then flag outliers and out-of-range prices."""
    with_missing_flag = prices.with_columns({"was_missing": F.col("price").isNull()})
    return flag_prices(fill(with_missing_flag, ["price"], rules.fill_method), rules)


def _passes_screening() -> Column:
    return F.col("price").isNotNull() & ~F.col("is_outlier") & ~F.col("out_of_range")


def resample_hourly(
    panel: Panel, columns: Sequence[str], keep_last: bool = False
) -> DataFrame:
    """Resample each series to one row per hour, using the values observed exactly on that hour, or null.

    The grid runs from the first timestamp, floored to the hour, up to but excluding the last timestamp;
    `keep_last` includes the last row if it falls on the hour. Each row generates the hours since the
    previous row, which avoids a join.
    """
    is_excluded_end = (
        (F.col(POSITION) == F.col(LENGTH) - 1) & is_on_the_hour() & F.lit(not keep_last)
    )
    hour_ranges = panel.with_windows(
        lambda window: {
            "_from": F.coalesce(F.lag(epoch_hour()).over(window) + 1, epoch_hour()),
            "_to": epoch_hour() - to_indicator(is_excluded_end),
        },
        before=1,
    ).rows.where(F.col("_from") <= F.col("_to"))
    batches = hour_ranges.withColumn(
        "_from", F.explode(F.sequence("_from", "_to", F.lit(HOURS_PER_EXPANSION)))
    )
    hours = F.sequence(
        "_from", F.least(F.col("_from") + HOURS_PER_EXPANSION - 1, "_to")
    )
    grid_ts = from_epoch_hour(F.col("_hour"))
    values = [
        F.when(F.col("ts") == grid_ts, F.col(name)).alias(name) for name in columns
    ]
    return batches.withColumn("_hour", F.explode(hours)).select(
        *panel.keys, grid_ts.alias("ts"), *values
    )


def build_clean_grid(
    screened: Panel, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Resample the prices that passed `screen_prices` to an hourly grid, leaving gaps as null."""
    return resample_hourly(
        screened.where(_passes_screening()).select("price"),
        ["price"],
        rules.keep_last_hour,
    )


def build_clean_panel(prices: Panel, rules: CleaningRules = CleaningRules()) -> Panel:
    """Screen prices and return the `build_clean_grid` output as a panel.

    The grid is staged and series lengths are recomputed because resampling adds rows for gaps.
    """
    return Panel.of(stage(build_clean_grid(screen_prices(prices, rules), rules)))


def screening_report(
    screened: Panel, reading_counts: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Report cleaning counts per series, flagging those with too many missing values or too few remaining rows.

    `reading_counts` is the per-series output of `readings.count_readings_by_key`.
    """
    metrics = {
        "n_missing": F.count_if("was_missing"),
        "n_outliers": F.count_if("is_outlier"),
        "n_out_of_range": F.count_if(F.col("out_of_range") & ~F.col("is_outlier")),
        "n_left": F.count_if(_passes_screening()),
        "many_missing": F.count_if("was_missing") / F.count("*")
        > rules.missing_threshold,
        "few_left": F.count_if(_passes_screening()) < MIN_MODEL_ROWS,
    }
    report = screened.aggregate({"_distinct": F.count("*"), **metrics}).join(
        reading_counts, list(screened.keys), "left"
    )
    n_duplicates = (F.col("n_readings") - F.col("_distinct")).alias("n_repeats")
    return report.select(*screened.keys, "n_readings", n_duplicates, *metrics)


def missing_value_report(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    threshold: float = MISSING_THRESHOLD,
) -> DataFrame:
    """Report the null count and fraction per key and column, flagging fractions above `threshold`."""
    null_counts = df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(F.isnull(name)).alias(name) for name in columns],
    )
    missing_fraction = F.col("n_missing") / F.col("n_rows")
    return null_counts.unpivot(
        [*keys, "n_rows"], list(columns), "column_name", "n_missing"
    ).select(
        *keys,
        "column_name",
        "n_rows",
        "n_missing",
        missing_fraction.alias("missing_fraction"),
        (missing_fraction > threshold).alias("over_threshold"),
    )


def describe_prices(prices: Panel) -> DataFrame:
    """Summarise each series' time range, price distribution and counts of prices that are hard to model."""
    price = F.col("price")
    summary_aggs = {
        "n_rows": F.count("*"),
        "n_missing": F.count_if(price.isNull()),
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "mean_price": F.avg(price),
        "std_price": F.when(F.min(price) < F.max(price), F.stddev_samp(price)).when(
            F.count(price) > 1, 0.0
        ),
        "min_price": F.min(price),
    }
    extreme_aggs = {
        "max_price": F.max(price),
        "n_negative": F.count_if(price < 0),
        "n_zero": F.count_if(price == 0),
        "n_very_low": F.count_if(price < VERY_LOW_PRICE),
        "n_low": F.count_if(price < LOW_PRICE),
        "n_extreme": F.count_if(price > EXTREME_PRICE),
    }
    quartiles = {f"{name}_price": level for name, level in QUARTILES.items()}
    summary = aggregate_with_quantiles(
        prices, summary_aggs | extreme_aggs, "price", quartiles
    )
    return summary.select(*prices.keys, *summary_aggs, *quartiles, *extreme_aggs)


def screen_for_buyer(prices: Panel) -> Panel:
    """Replace zero and near-zero prices, preserve the original in `raw_price`, and flag usable rows with `is_kept`.

    Only series with a price below `VERY_LOW_PRICE` are modified: zeros are filled with the next positive price,
    falling back to the previous one, and prices below `LOW_PRICE` are clipped to it. `is_kept` is false for
    negative and extreme prices.
    """
    raw_price = F.col("raw_price")
    with_raw = prices.with_columns({"raw_price": F.col("price")}).with_columns(
        {"_positive": F.when(raw_price > 0, raw_price)}
    )
    fill_specs = {
        "_next": ("_positive", "backward"),
        "_previous": ("_positive", "forward"),
    }
    filled = with_fills(with_raw, fill_specs).with_totals({"_lowest": F.min(raw_price)})
    filled_price = F.coalesce(*fill_specs)
    clipped_price = F.when(filled_price < LOW_PRICE, LOW_PRICE).otherwise(filled_price)
    price = F.when(F.col("_lowest") < VERY_LOW_PRICE, clipped_price).otherwise(
        raw_price
    )
    is_kept = (raw_price >= 0) & F.coalesce(price <= EXTREME_PRICE, F.lit(True))
    return filled.with_columns({"price": price, "is_kept": is_kept}).drop(
        "_positive", "_lowest", *fill_specs
    )


def buyer_screening_report(screened: Panel) -> DataFrame:
    """Count the rows that `screen_for_buyer` rejects, modifies and keeps in each series."""
    is_kept = F.col("is_kept")
    is_negative = F.col("raw_price") < 0
    counts = {
        "n_rows": F.count("*"),
        "n_negative_removed": F.count_if(is_negative),
        "n_extreme_removed": F.count_if(~is_kept & ~is_negative),
        "n_changed": F.count_if(
            is_kept & ~F.col("price").eqNullSafe(F.col("raw_price"))
        ),
        "n_remaining": F.count_if(is_kept),
    }
    return screened.aggregate(counts)
