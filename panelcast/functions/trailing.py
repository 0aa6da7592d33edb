"""Vectorised rolling statistics over trailing windows of an array. NaN marks a missing value.

Spark recomputes a sliding frame for each row. This module instead merges a window's moments from those of
its two halves (the pairwise updates of Chan et al. and Pebay). That takes a few array operations per doubling
of the window length, loses no precision to outliers outside the window and gives exactly 0 for a constant window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def shift_values(values: np.ndarray, periods: int, fill: float = np.nan) -> np.ndarray:
    """Lag values by `periods` along the last axis, padding with `fill`."""
    shifted = np.full(values.shape, fill)
    shifted[..., periods:] = values[..., : max(values.shape[-1] - periods, 0)]
    return shifted


def sliding_windows(values: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose rows are the NaN-padded trailing windows ending at each value, oldest value first."""
    return sliding_window_view(
        np.concatenate([np.full(length - 1, np.nan), values]), length
    )


def _aggregate_window(
    known: dict[int, np.ndarray], merge: Callable, length: int
) -> np.ndarray:
    if length not in known:
        half_length = length // 2
        older = shift_values(
            _aggregate_window(known, merge, length - half_length), half_length, fill=0.0
        )
        known[length] = merge(older, _aggregate_window(known, merge, half_length))
    return known[length]


def _make_window_aggregator(
    row_stats: np.ndarray, merge: Callable
) -> Callable[[int], np.ndarray]:
    # A recursive closure would create a reference cycle and keep its arrays alive until the next garbage collection.
    return partial(_aggregate_window, {1: row_stats}, merge)


def _merge_moments(older: np.ndarray, newer: np.ndarray) -> np.ndarray:
    (count_a, mean_a, a2, a3, a4), (count_b, mean_b, b2, b3, b4) = older, newer
    count = count_a + count_b
    weight_b = count_b / np.maximum(count, 1)
    weight_a, delta = 1 - weight_b, mean_b - mean_a
    m2_term = delta * delta * count_a * weight_b
    m3_term = delta * (
        m2_term * (weight_a - weight_b) + 3 * (weight_a * b2 - weight_b * a2)
    )
    m4_term = (
        delta
        * delta
        * (
            m2_term * (1 - 3 * weight_a * weight_b)
            + 6 * (weight_a**2 * b2 + weight_b**2 * a2)
        )
    )
    m4_term += 4 * delta * (weight_a * b3 - weight_b * a3)
    return np.array(
        [
            count,
            mean_a + delta * weight_b,
            a2 + b2 + m2_term,
            a3 + b3 + m3_term,
            a4 + b4 + m4_term,
        ]
    )


def rolling_moments(
    values: np.ndarray, lengths: Sequence[int]
) -> dict[int, dict[str, np.ndarray]]:
    """Compute mean, sample standard deviation, and bias-corrected skewness and excess kurtosis per window length."""
    is_valid = ~np.isnan(values)
    zeros = np.zeros(len(values))
    aggregate = _make_window_aggregator(
        np.array([is_valid, np.where(is_valid, values, 0.0), zeros, zeros, zeros]),
        _merge_moments,
    )

    def compute_stats(n, mean, m2, m3, m4) -> dict[str, np.ndarray]:
        with np.errstate(divide="ignore", invalid="ignore"):
            skew = n * np.sqrt(n - 1) / (n - 2) * m3 / (m2 * np.sqrt(m2))
            kurt = (
                (n - 1)
                / ((n - 2) * (n - 3))
                * (n * (n + 1) * m4 / (m2 * m2) - 3 * (n - 1))
            )
            return {
                "mean": np.where(n >= 1, mean, np.nan),
                "std": np.where(n >= 2, np.sqrt(m2 / (n - 1)), np.nan),
                "skew": np.where(n >= 3, np.where(m2 > 0, skew, 0.0), np.nan),
                "kurt": np.where(n >= 4, np.where(m2 > 0, kurt, -3.0), np.nan),
            }

    return {length: compute_stats(*aggregate(length)) for length in lengths}


def merge_comoments(older: np.ndarray, newer: np.ndarray) -> np.ndarray:
    """Merge two sets of co-moments: the count, the means of x and y, and the centred sums of xx, yy and xy."""
    count = older[0] + newer[0]
    weight = newer[0] / np.maximum(count, 1)
    delta_x, delta_y = deltas = newer[1:3] - older[1:3]
    correction = np.array([delta_x * delta_x, delta_y * delta_y, delta_x * delta_y]) * (
        older[0] * weight
    )
    return np.vstack(
        [count, older[1:3] + deltas * weight, older[3:] + newer[3:] + correction]
    )


def rolling_correlation(x: np.ndarray, y: np.ndarray, length: int) -> np.ndarray:
    """Compute the Pearson correlation of each window's complete pairs, or NaN if either series is constant in it."""
    if length < 2:
        return np.full(len(x), np.nan)
    is_valid = ~np.isnan(x + y)
    zeros = np.zeros(len(x))
    row_stats = np.array(
        [
            is_valid,
            np.where(is_valid, x, 0.0),
            np.where(is_valid, y, 0.0),
            zeros,
            zeros,
            zeros,
        ]
    )
    xx, yy, xy = _make_window_aggregator(row_stats, merge_comoments)(length)[3:]
    scale = np.sqrt(xx) * np.sqrt(yy)
    return np.clip(
        np.divide(xy, scale, out=np.full(len(x), np.nan), where=scale > 0), -1, 1
    )


def counts(values: np.ndarray, length: int) -> np.ndarray:
    """Count the non-NaN values in each window."""
    cumulative_count = np.cumsum(~np.isnan(values))
    return cumulative_count - shift_values(cumulative_count, length, fill=0)


def rolling_quantiles(
    values: np.ndarray, length: int, levels: Sequence[float]
) -> list[np.ndarray]:
    """Compute exact, linearly interpolated rolling quantiles. Each window is sorted once for all levels."""
    sorted_windows = np.sort(sliding_windows(values, length), axis=1)
    row_indices = np.arange(len(values))
    last_valid_index = np.maximum(counts(values, length) - 1, 0)

    def compute_quantile(level: float) -> np.ndarray:
        fraction, lower_index = np.modf(level * last_valid_index)
        lower = sorted_windows[row_indices, lower_index.astype(int)]
        upper = sorted_windows[row_indices, lower_index.astype(int) + (fraction > 0)]
        return lower + fraction * (upper - lower)

    return [compute_quantile(level) for level in levels]
