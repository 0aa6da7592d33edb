"""Exact per-series quantiles, computed without collecting a long series into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.arrow import Group, KernelResult, apply_to_groups
from panelcast.functions.numeric import alias_columns
from panelcast.operators.long_series import LongSeries, RankFn
from panelcast.operators.panel import Panel
from panelcast.sources.workspace import stage

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def _quantile_ranks(levels: Mapping[str, float]) -> dict[str, RankFn]:
    return {
        name: lambda count, level=level: level * (count - 1)
        for name, level in levels.items()
    }


def values_at_ranks(
    matrix: np.ndarray, ranks: Mapping[str, RankFn]
) -> dict[str, np.ndarray]:
    """Return each column's value at each rank; the in-memory equivalent of `LongSeries.order_statistics`.

    Each rank is a function of the non-null count and must use plain arithmetic so that it works on both
    NumPy arrays and Spark columns. Ranks are zero-based; fractional ranks are linearly interpolated.
    """
    sorted_values = np.sort(matrix, axis=0)
    counts = np.count_nonzero(~np.isnan(sorted_values), axis=0)
    col_indices = np.arange(sorted_values.shape[1])
    stats = {}
    for name, rank_fn in ranks.items():
        fraction, floor_rank = np.modf(np.maximum(rank_fn(counts), 0))
        lower = sorted_values[floor_rank.astype(int), col_indices]
        upper = sorted_values[floor_rank.astype(int) + (fraction > 0), col_indices]
        stats[name] = np.where(
            lower == upper, lower, (1 - fraction) * lower + fraction * upper
        )
    return stats


def quantiles(
    panel: Panel, columns: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return one row per series, with an array per level holding each column's interpolated quantile."""
    ranks = _quantile_ranks(levels)

    def compute_quantiles(group: Group) -> KernelResult:
        return [values_at_ranks(group.matrix(columns), ranks)]

    schema = ", ".join(f"{name} array<double>" for name in ranks)
    return panel.gather(
        lambda df: apply_to_groups(
            df.select(*panel.keys, *columns), panel.keys, compute_quantiles, schema
        ),
        lambda series: series.order_statistics(columns, ranks),
    )


def with_quantile(panel: Panel, name: str, column: str, level: float) -> Panel:
    """Add the per-series interpolated quantile of `column` to each row."""

    def add_long_series_quantile(series: LongSeries) -> LongSeries:
        series = series.stored()
        stats_df = series.order_statistics([column], _quantile_ranks({name: level}))
        return series.join(
            stage(stats_df.withColumn(name, F.get(name, 0))), panel.keys, "left"
        )

    quantile_expr = F.percentile(column, level).over(Window.partitionBy(*panel.keys))
    return panel.change(
        lambda df: df.withColumn(name, quantile_expr), add_long_series_quantile
    )


def aggregate_with_quantiles(
    panel: Panel, aggs: Mapping[str, Column], column: str, levels: Mapping[str, float]
) -> DataFrame:
    """Return one row per series with the aggregates and the quantiles of `column`, named by the keys of `levels`."""

    def aggregate_short_series(df: DataFrame) -> DataFrame:
        percentiles = F.percentile(column, list(levels.values()))
        quantile_cols = {name: percentiles[index] for index, name in enumerate(levels)}
        return df.groupBy(*panel.keys).agg(
            *alias_columns(aggs), *alias_columns(quantile_cols)
        )

    def aggregate_long_series(series: LongSeries) -> DataFrame:
        series = series.stored()
        stats_df = series.order_statistics([column], _quantile_ranks(levels))
        quantiles_df = stats_df.withColumns({name: F.get(name, 0) for name in levels})
        return (
            series.rows.groupBy(*panel.keys)
            .agg(*alias_columns(aggs))
            .join(quantiles_df, list(panel.keys), "left")
        )

    return panel.gather(aggregate_short_series, aggregate_long_series)
