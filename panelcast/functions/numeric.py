"""Numeric column expressions. Throughout the library a missing value is null, never NaN."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Added to denominators to avoid division by zero.
EPSILON = 1e-8
# Scores count as tied when they agree to this many decimals.
TIE_DECIMALS = 6
# The normal tail probability is below 1e-13 beyond this z-score. Within it, this many series terms are enough.
NORMAL_CDF_BOUND = 7.5
NORMAL_CDF_TERMS = 100


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def is_finite(name: str) -> Column:
    """Return a predicate for finite values that supports Parquet pushdown. Spark orders NaN above infinity."""
    return (F.col(name) > -math.inf) & (F.col(name) < math.inf)


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"IF(abs(`{name}`) < double('inf'), `{name}`, NULL)")


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(value, F.lit(0))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def percent(condition: Column) -> Column:
    """Aggregate: return the percentage of rows where the condition is true, ignoring nulls."""
    return 100 * F.avg(condition.cast("double"))


def root_mean_square(value: Column) -> Column:
    """Aggregate: return the root mean square."""
    return F.sqrt(F.avg(value * value))


def value_range(value: Column | str) -> Column:
    """Aggregate: return max minus min. Unlike the variance, this is exactly 0 for a constant column."""
    return F.max(value) - F.min(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate: return the Pearson correlation of complete pairs. Unlike `F.corr`, it tolerates constant columns."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def interpolate(lower: Column, upper: Column, fraction: Column) -> Column:
    """Interpolate linearly between two values. The result is exact when they are equal."""
    return F.when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def normal_cdf(value: Column) -> Column:
    """Compute the standard normal CDF from its Taylor series, accurate up to rounding error."""
    x = F.when(
        F.abs(value) > NORMAL_CDF_BOUND, NORMAL_CDF_BOUND * F.signum(value)
    ).otherwise(value)
    odd_numbers = F.sequence(F.lit(2 * NORMAL_CDF_TERMS + 1), F.lit(3), F.lit(-2))
    series = F.aggregate(
        odd_numbers, F.lit(1.0), lambda acc, divisor: 1 + acc * x * x / divisor
    )
    return 0.5 + x * series * F.exp(-x * x / 2) / math.sqrt(2 * math.pi)


def sorted_quantile(values: Column | str, level: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array."""
    rank = level * (F.size(values) - 1)
    lower = F.floor(rank).cast("int")
    upper = F.ceil(rank).cast("int")
    return interpolate(F.get(values, lower), F.get(values, upper), rank - lower)


def round_for_ranking(score: Column | str) -> Column:
    """Round a score so that floating-point noise does not break ties."""
    return F.round(score, TIE_DECIMALS)


def average_rank(score: Column, partition_cols: Sequence[str]) -> Column:
    """Rank scores in ascending order, starting at 1. Ties get their average rank, and null scores get null."""
    window = Window.partitionBy(*partition_cols).orderBy(score.asc_nulls_last())
    return F.when(
        score.isNotNull(), (F.rank().over(window) + F.count("*").over(window)) / 2
    )
