"""Prepares training and forecasting data without look-ahead leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import outlook, scaling
from panelcast.operators.outlook import HORIZON, RECENT_FEATURES
from panelcast.operators.panel import SERIES_KEYS, Panel
from panelcast.operators.splits import (
    FOLDS,
    TEST_FRACTION,
    describe_expanding_folds,
    get_test_split,
    split_chronologically,
    split_name,
    get_train_split,
)
from panelcast.plans import inputs
from panelcast.sources.sinks import OutputWriter
from panelcast.sources.tables import FEATURES


def train_median_imputation(
    spark: SparkSession, data_dir: str, *, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Impute missing and infinite feature values in both splits with the training median."""
    split = inputs.load_design_split(
        spark, data_dir, min_train=0, test_share=test_share
    )
    imputed = scaling.impute_features(
        split,
        FEATURES,
        scaling.compute_median_fill_values(get_train_split(split), FEATURES),
    )
    return imputed.rows.select(
        *SERIES_KEYS, "ts", split_name().alias("split"), "price", *FEATURES
    )


def feature_scaling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Scale features with standard (mean/stddev) and robust (median/IQR) scalers fitted on the training split.

    Writes the fill values, centres and scales to `scalers` for reuse with `operators.scaling.scale_features`.
    """
    split = inputs.load_design_split(spark, data_dir, test_share=test_share)
    scalers = OutputWriter(spark, output_dir).table(
        "scalers", scaling.fit_scalers(get_train_split(split), FEATURES)
    )
    scaled = scaling.scale_features(split, FEATURES, scalers)
    return scaled.select(
        *SERIES_KEYS, "ts", "scaler", split_name().alias("split"), *FEATURES
    )


def time_series_cv_folds(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Build expanding-window cross-validation folds for every series, so each fold trains only on past data."""
    return describe_expanding_folds(inputs.load_finite_prices(spark, data_dir), folds)


def sequence_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = 24,
    targets: int = 1,
    columns: Sequence[str] = ("price",),
) -> DataFrame:
    """Build sliding input windows and targets from every series for training sequence models.

    `columns` may include the price and any of the calendar features.
    """
    prices = outlook.with_time_inputs(
        inputs.load_finite_prices(spark, data_dir), columns
    )
    return outlook.sliding_windows(prices, length, targets, columns)


def _with_price_change(prices: Panel) -> Panel:
    return prices.with_windows(
        lambda window: {"price_change": F.col("price") - F.lag("price").over(window)},
        before=1,
    )


def frozen_test_features(
    spark: SparkSession, data_dir: str, *, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Build test features using only the calendar and data available at the training cutoff."""
    split = split_chronologically(
        inputs.load_finite_prices(spark, data_dir), test_share, min_train=2
    )
    test_features = outlook.with_frozen_features(
        get_test_split(split),
        _with_price_change(get_train_split(split)),
        ["price_change"],
    )
    calendar_cols = ("hour", "day_of_week", "is_holiday")
    return test_features.rows.select(
        *SERIES_KEYS, "ts", "price", *calendar_cols, *RECENT_FEATURES, "price_change"
    )


def future_feature_grid(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Build feature rows for the `horizon` hours after each series ends."""
    prices = inputs.load_finite_prices(spark, data_dir).numbered()
    medians = scaling.compute_median_fill_values(
        _with_price_change(prices), ["price_change"]
    )
    future_features = outlook.future_features(
        prices, medians, ["price_change"], horizon
    )
    calendar_cols = (
        "hour",
        "day_of_week",
        "is_weekend",
        "is_holiday",
        "fourier_daily_sin_1",
    )
    return future_features.select(
        *SERIES_KEYS, "step", "ts", *calendar_cols, *RECENT_FEATURES, "price_change"
    )
