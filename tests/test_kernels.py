"""Properties of the array helpers that run inside tasks."""

from __future__ import annotations

import gc
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from panelcast.functions import trailing
from panelcast.functions.scatter import ScatterMatrix
from panelcast.functions.solvers import Penalty, fit_linear_model

deterministic_settings = settings(derandomize=True, database=None, deadline=None)
price_strategy = st.integers(-10_000, 100_000).map(lambda amount: amount / 100)
series = arrays(float, st.integers(1, 40), elements=price_strategy | st.just(np.nan))
tables = arrays(
    float, st.tuples(st.integers(1, 30), st.integers(2, 8)), elements=price_strategy
)


@deterministic_settings
@given(series, st.integers(1, 50))
def test_trailing_statistics_equal_those_of_each_window(values, length):
    moments, (median,) = trailing.rolling_moments(values, [length])[
        length
    ], trailing.rolling_quantiles(values, length, [0.5])
    for row in range(len(values)):
        window = values[max(row + 1 - length, 0) : row + 1]
        window = window[~np.isnan(window)]
        expected = (
            [np.mean(window), np.median(window)] if len(window) else [np.nan, np.nan]
        )
        expected.append(np.std(window, ddof=1) if len(window) > 1 else np.nan)
        found = [moments["mean"][row], median[row], moments["std"][row]]
        assert found == pytest.approx(expected, abs=1e-9, nan_ok=True)


def test_a_spike_leaves_no_trace_in_later_windows():
    last = trailing.rolling_moments(np.array([1e12, *[0.1] * 24]), [24])[24]
    assert [last[name][-1] for name in ("mean", "std", "skew", "kurt")] == [
        0.1,
        0,
        0,
        -3,
    ]


@deterministic_settings
@given(tables, st.lists(st.integers(0, 30), max_size=4))
def test_merged_summaries_equal_the_summary_of_all_rows(rows, cuts):
    merged = ScatterMatrix.merge(
        ScatterMatrix.of(part) for part in np.split(rows, sorted(cuts))
    )
    assert merged.count == len(rows)
    assert merged.mean == pytest.approx(rows.mean(axis=0), abs=1e-9)
    assert merged.covariance == pytest.approx(np.cov(rows.T, ddof=0), abs=1e-6)
    assert (merged.variance() == 0).tolist() == (np.ptp(rows, axis=0) == 0).tolist()


@deterministic_settings
@given(tables, st.sampled_from([1e-4, 0.1, 50.0]), st.sampled_from([0.3, 1.0]))
def test_sparse_fits_reach_a_minimum_on_collinear_inputs(rows, alpha, l1_ratio):
    summary = ScatterMatrix.of(
        np.column_stack([rows[:, 0] - rows[:, 1], rows[:, 0], rows]) / 100
    )
    fit = fit_linear_model(summary, Penalty(alpha, l1_ratio))
    pull = (
        summary.covariance[:-1] @ np.append(-fit.weights, 1)
        - alpha * (1 - l1_ratio) * fit.weights
    )
    assert fit.converged
    assert np.abs(pull).max() <= alpha * l1_ratio + 1e-6
    assert pull @ fit.weights == pytest.approx(
        alpha * l1_ratio * np.abs(fit.weights).sum(), abs=1e-6
    )


@pytest.mark.parametrize(
    "statistic",
    [
        lambda x: trailing.rolling_moments(x, [168]),
        lambda x: trailing.rolling_correlation(x, -x, 168),
    ],
)
def test_trailing_statistics_free_their_arrays_without_a_garbage_collection(statistic):
    values = np.arange(20_000.0)
    gc.disable()
    tracemalloc.start()
    try:
        statistic(values)
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert held < values.nbytes
