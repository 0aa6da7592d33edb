"""Rule-based baseline forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.models.baselines import forecast_baselines, forecast_by_pattern
from panelcast.models.linear import to_forecast_log
from panelcast.operators.metrics import (
    metric_sort_key,
    direction_metrics,
    error_metrics,
    evaluate,
)
from panelcast.operators.outlook import HORIZON
from panelcast.operators.panel import SERIES_KEYS
from panelcast.operators.splits import TEST_FRACTION, split_chronologically
from panelcast.plans import inputs
from panelcast.sources.sinks import OutputWriter


def baseline_forecasts(
    spark: SparkSession, data_dir: str, *, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Forecast every test row with the six baselines: two naive, two seasonal, mean and drift."""
    return to_forecast_log(
        forecast_baselines(
            split_chronologically(inputs.load_valid_prices(spark, data_dir), test_share)
        )
    )


def baseline_benchmark_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Split every series chronologically, then evaluate and rank the six baselines on the test split.

    Writes `baseline_scores` as both a table and CSV, and reports series with no training rows in `too_short`.
    """
    forecasts = forecast_baselines(
        split_chronologically(inputs.load_valid_prices(spark, data_dir), test_share)
    )
    metrics = error_metrics().only(
        "n_rows", "rmse", "mae", "mape"
    ) | direction_metrics().only("directional_accuracy")
    rank = F.rank().over(
        Window.partitionBy(*SERIES_KEYS).orderBy(metric_sort_key("rmse"))
    )
    ranked = (
        evaluate(forecasts, metrics)
        .withColumnRenamed("n_rows", "n_test")
        .withColumn("rmse_rank", rank)
    )

    writer = OutputWriter(spark, output_dir)
    scores = writer.export("baseline_scores", ranked)
    skipped_series = inputs.load_reading_counts(spark, data_dir).join(
        scores, list(SERIES_KEYS), "left_anti"
    )
    writer.report(
        "too_short",
        skipped_series,
        {"series have too few plausible prices to train": F.lit(True)},
    )
    return scores


def pattern_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: int = HORIZON,
    **pattern_options: float,
) -> DataFrame:
    """Forecast the next hours of each series from recent prices at the same hour and weekday, plus a trend.

    `pattern_options` may set the lookback counts `same_slot` and `same_hour`, and the `trend_weight`.
    """
    return forecast_by_pattern(
        inputs.load_valid_prices(spark, data_dir), horizon, **pattern_options
    )
