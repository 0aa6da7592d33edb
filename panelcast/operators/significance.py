"""P-values and critical values for the test statistics from `diagnostics.adf` and `diagnostics.kpss`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import interpolate, normal_cdf
from panelcast.operators.panel import SERIES_KEYS

SIGNIFICANCE_LEVEL = 0.05

# MacKinnon (1994), constant and no trend: the supported range of the ADF statistic, the cutoff between small and
# large p-values, and each region's polynomial coefficients (constant term first) for the p-value's normal quantile.
ADF_RANGE = (-18.83, 2.74)
ADF_SMALL_P_CUTOFF = -1.61
ADF_SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
# MacKinnon (2010): critical values by significance level (%), as polynomials in 1/n for n regression observations.
ADF_CRITICAL_VALUES = {
    1: (-3.43035, -6.5393, -16.786, -79.433),
    5: (-2.86154, -2.8903, -4.234, -40.04),
    10: (-2.56677, -1.5384, -2.809),
}
# Kwiatkowski, Phillips, Schmidt and Shin (1992): critical values for level stationarity, by significance level (%).
KPSS_CRITICAL_VALUES = {10: 0.347, 5: 0.463, 2.5: 0.574, 1: 0.739}


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return sum(coefficient * x**power for power, coefficient in enumerate(coefficients))


def _format_test_results(
    tests: DataFrame,
    test_type: str,
    p_value: Column,
    critical_values: Mapping[float, Column | float],
) -> DataFrame:
    has_statistic = F.col("statistic").isNotNull()
    critical_cols = (
        F.when(has_statistic, critical_values[percent]).alias(f"critical_{percent}pct")
        for percent in (1, 5, 10)
    )
    return tests.select(
        *SERIES_KEYS,
        F.lit(test_type).alias("test_type"),
        "statistic",
        p_value.alias("p_value"),
        *critical_cols,
    )


def of_adf(tests: DataFrame) -> DataFrame:
    """Compute ADF p-values and critical values. A small p-value rejects the unit root, indicating stationarity."""
    statistic, (min_stat, max_stat) = F.col("statistic"), ADF_RANGE
    z_small_p = _evaluate_polynomial(ADF_SMALL_P_COEFFICIENTS, statistic)
    z_large_p = _evaluate_polynomial(ADF_LARGE_P_COEFFICIENTS, statistic)
    approx_p_value = normal_cdf(
        F.when(statistic <= ADF_SMALL_P_CUTOFF, z_small_p).otherwise(z_large_p)
    )
    p_value = (
        F.when(statistic < min_stat, 0.0)
        .when(statistic > max_stat, 1.0)
        .otherwise(approx_p_value)
    )
    inverse_n_obs = F.try_divide(F.lit(1), F.col("n_rows") - 1 - F.col("used_lag"))
    critical_values = {
        percent: _evaluate_polynomial(coefficients, inverse_n_obs)
        for percent, coefficients in ADF_CRITICAL_VALUES.items()
    }
    return _format_test_results(tests, "adf", p_value, critical_values).withColumn(
        "is_stationary", F.col("p_value") < SIGNIFICANCE_LEVEL
    )


def of_kpss(tests: DataFrame) -> DataFrame:
    """Compute KPSS p-values, interpolated and clipped to [0.01, 0.1]. A large p-value fails to reject stationarity."""
    statistic = F.col("statistic")
    points = [(value, percent / 100) for percent, value in KPSS_CRITICAL_VALUES.items()]
    p_value = F.when(statistic <= points[0][0], points[0][1]).when(
        statistic > points[-1][0], points[-1][1]
    )
    for (low, p_at_low), (high, p_at_high) in pairwise(points):
        interpolated = interpolate(
            F.lit(p_at_low), F.lit(p_at_high), (statistic - low) / (high - low)
        )
        p_value = p_value.when(statistic <= high, interpolated)
    return _format_test_results(
        tests, "kpss", p_value, KPSS_CRITICAL_VALUES
    ).withColumn("is_stationary", F.col("p_value") > SIGNIFICANCE_LEVEL)
