"""Aggregated tables for charts: histograms, error breakdowns and downsampled series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.clock import HOURS_PER_DAY, hour_of_day
from panelcast.functions.numeric import alias_columns, coalesce_zero
from panelcast.operators.long_series import LENGTH, POSITION
from panelcast.operators.metrics import error_metrics
from panelcast.operators.panel import Panel

# Inclusive lower bound of each price bucket, in EUR/MWh.
PRICE_LEVELS = (0, 25, 50, 75, 100, 150, 200)


def histogram(
    panel: Panel, column: str, bins: int, constant_margin: float = 0.0
) -> DataFrame:
    """Compute an equal-width histogram over each series' min-max range, omitting empty bins.

    The range of a constant series is widened by `constant_margin` on both sides.
    """
    low, high = F.col("_low"), F.col("_high")
    margin = F.when(low == high, constant_margin).otherwise(0.0)
    with_bounds = panel.with_totals(
        {"_low": F.min(column), "_high": F.max(column), "_total": F.count("*")}
    )
    with_bounds = with_bounds.with_columns(
        {"_low": low - margin, "_high": high + margin}
    )
    normalised = coalesce_zero(F.try_divide(F.col(column) - low, high - low))
    binned = with_bounds.with_columns(
        {"bin": F.least(F.floor(bins * normalised), F.lit(bins - 1)).cast("int")}
    )
    series_stats = {name: F.max(name) for name in ("_low", "_high", "_total")}
    return binned.aggregate(
        {"n_rows": F.count("*"), **series_stats}, by=["bin"]
    ).select(
        *panel.keys,
        "bin",
        (low + F.col("bin") * (high - low) / bins).alias("bin_lower"),
        (low + (F.col("bin") + 1) * (high - low) / bins).alias("bin_upper"),
        "n_rows",
        (F.try_divide("n_rows", (high - low) / bins) / F.col("_total")).alias(
            "density"
        ),
    )


def errors_by_level(
    forecasts: DataFrame, keys: Sequence[str], levels: Sequence[int] = PRICE_LEVELS
) -> DataFrame:
    """Compute MAE per bucket of the actual price, excluding prices below the lowest bucket."""
    price = F.col("y_true")
    lower = F.coalesce(*[F.when(price >= level, level) for level in reversed(levels)])
    upper = F.coalesce(*[F.when(price < level, level) for level in levels])
    return (
        forecasts.where(price >= levels[0])
        .groupBy(*keys, lower.alias("level_lower"), upper.alias("level_upper"))
        .agg(*alias_columns(error_metrics().only("n_rows", "mae").measures))
    )


def errors_by_hour(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute error metrics for all 24 hours of the day, zero-filling hours without forecasts."""
    metric_exprs = error_metrics().only("n_rows", "mae", "rmse").measures
    hourly = forecasts.groupBy(*keys, hour_of_day().alias("hour")).agg(
        F.struct(*alias_columns(metric_exprs)).alias("errors")
    )
    error_maps = hourly.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "errors"))).alias("by_hour")
    )
    hour_grid = error_maps.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
    )
    hour_errors = F.try_element_at("by_hour", F.col("hour"))
    return hour_grid.select(
        *keys,
        "hour",
        *[coalesce_zero(hour_errors[name]).alias(name) for name in metric_exprs],
    )


def downsample(panel: Panel, target_points: int = 1000) -> DataFrame:
    """Keep every k-th row so that each series has fewer than `2 * target_points` rows. Adds `row_index`."""
    is_sampled = F.expr(f"{POSITION} % greatest({LENGTH} div {target_points}, 1) = 0")
    return (
        panel.numbered()
        .rows.where(is_sampled)
        .withColumnRenamed(POSITION, "row_index")
        .drop(LENGTH)
    )
