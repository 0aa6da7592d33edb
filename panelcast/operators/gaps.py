"""Fills gaps in hourly series, for models that assume a 24-row lag is the same hour of the previous day."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions.clock import HOURS_PER_DAY, epoch_hour, hour_of_day, add_hours
from panelcast.functions.numeric import coalesce_zero
from panelcast.operators.fills import with_fills
from panelcast.operators.long_series import LENGTH, POSITION
from panelcast.operators.panel import Panel
from panelcast.operators.splits import N_TEST, N_TRAIN, is_training
from panelcast.sources.workspace import stage


def add_missing_hours(split: Panel) -> Panel:
    """Insert a null-price row for each missing hour of a train/test-split hourly panel, and stage the result.

    Whole missing days are skipped, since they preserve hour-of-day alignment and would only dilute the observed prices.
    Inserted rows inherit their other columns and train/test assignment from the row after the gap.
    """

    def count_missing_hours(window: WindowSpec) -> dict[str, Column]:
        return {
            "_missing": coalesce_zero(
                (epoch_hour() - F.lag(epoch_hour()).over(window) - 1) % HOURS_PER_DAY
            )
        }

    hour_offset = F.col("_early")
    padded = (
        split.with_windows(count_missing_hours, before=1)
        .rows.withColumns(
            {
                "_trains": is_training(),
                "_early": F.explode(F.sequence(F.lit(0), "_missing")),
            }
        )
        .withColumns(
            {
                "ts": add_hours("ts", -hour_offset),
                "price": F.when(hour_offset == 0, F.col("price")),
            }
        )
        .drop(POSITION, LENGTH, N_TRAIN, N_TEST, "_missing", "_early")
    )
    reindexed = Panel.of(stage(padded), split.keys).dealt().numbered()
    return reindexed.with_totals({N_TRAIN: F.count_if("_trains")}).drop("_trains")


def impute_with_daily_profile(prices: Panel) -> Panel:
    """Impute null prices with the series' hour-of-day mean plus the last observed residual.

    Falls back to the last observed price when that hour has no mean.
    """
    with_hourly_mean = prices.with_columns({"_hour": hour_of_day()}).with_totals(
        {"_usual": F.avg("price")}, by=["_hour"]
    )
    with_residuals = with_hourly_mean.with_columns(
        {"_offset": F.col("price") - F.col("_usual")}
    )
    forward_filled = with_fills(
        with_residuals,
        {"_offset": ("_offset", "forward"), "_last": ("price", "forward")},
    )
    imputed_price = F.coalesce("price", F.col("_usual") + F.col("_offset"), "_last")
    return forward_filled.with_columns({"price": imputed_price}).drop(
        "_hour", "_usual", "_offset", "_last"
    )
