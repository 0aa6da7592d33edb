"""Prediction intervals computed from logged forecasts alone, and metrics for evaluating any interval."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.metrics import CONFIDENCE, Metrics, error, normal_quantile
from panelcast.operators.panel import Panel
from panelcast.operators.quantiles import with_quantile
from panelcast.operators.splits import (
    TEST_FRACTION,
    get_test_split,
    is_training,
    split_chronologically,
)

# Z-score for a two-sided 95% normal interval, rounded to the conventional two decimals.
Z_SCORE_95 = 1.96
# Fraction of the forecasts' standard deviation or variance used as uncertainty in the heuristic intervals.
UNCERTAINTY_FRACTION = 0.1


def conformal(
    forecasts: Panel,
    confidence: float = CONFIDENCE,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Build conformal intervals for the test split from the `confidence` quantile of absolute training errors."""
    split = split_chronologically(forecasts, test_fraction).with_columns(
        {"_score": F.when(is_training(), F.abs(error()))}
    )
    test_df = get_test_split(
        with_quantile(split, "half_width", "_score", confidence)
    ).rows
    forecast = F.col("y_pred")
    half_width = F.col("half_width")
    bounds = (forecast - half_width).alias("y_lower"), (forecast + half_width).alias(
        "y_upper"
    )
    return test_df.select(
        *forecasts.keys, "ts", "y_true", "y_pred", "half_width", *bounds
    )


def with_variance_intervals(
    forecasts: Panel, confidence: float = CONFIDENCE
) -> DataFrame:
    """Add two heuristic intervals: `spread` scales the forecasts' standard deviation, `posterior` their variance."""
    forecast = F.col("y_pred")
    stddev = F.col("_deviation")
    half_widths = {
        "spread": Z_SCORE_95 * UNCERTAINTY_FRACTION * stddev,
        "posterior": normal_quantile(confidence)
        * math.sqrt(UNCERTAINTY_FRACTION)
        * stddev,
    }
    bounds = [
        (forecast + sign * half_width).alias(f"{name}_{side}")
        for name, half_width in half_widths.items()
        for side, sign in (("lower", -1), ("upper", 1))
    ]
    with_stddev = forecasts.with_totals({"_deviation": F.stddev_pop(forecast)})
    return with_stddev.rows.select(*forecasts.keys, "ts", forecast, *bounds)


def interval_metrics(confidence: float = CONFIDENCE) -> Metrics:
    """Return coverage, width and Winkler score metrics for `y_lower` and `y_upper`. Crossed bounds are not swapped."""
    actual = F.col("y_true")
    lower = F.col("y_lower")
    upper = F.col("y_upper")
    exceedance = F.greatest(lower - actual, F.lit(0.0)) + F.greatest(
        actual - upper, F.lit(0.0)
    )
    penalty = 2 / round(1 - confidence, 12)
    return Metrics(
        {
            "n_rows": F.count("*"),
            "coverage_probability": F.avg(actual.between(lower, upper).cast("double")),
            "average_interval_width": F.avg(upper - lower),
            "mad_from_center": F.avg(F.abs(F.col("y_pred") - (lower + upper) / 2)),
            "prediction_interval_score": F.avg(upper - lower + penalty * exceedance),
            "target_coverage": F.lit(confidence),
        }
    )
