"""Small test cases checked against hand-calculated or published values."""

from __future__ import annotations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.functions.numeric import normal_cdf
from panelcast.operators import significance
from panelcast.plans.backtesting.trading import (
    arbitrage_peak_overlap,
    trading_strategy_returns,
)
from panelcast.plans.evaluation.accuracy import error_risk_metrics
from panelcast.plans.forecasting.time_series import (
    adf_stationarity_test,
    kpss_stationarity_test,
    stationarity_p_values,
)
from tests import awkward
from tests.helpers import to_pandas


def write_prices(data_dir, prices, timestamps=None, series_id=1):
    timestamps = awkward.hours(len(prices)) if timestamps is None else timestamps
    rows = {
        "reading_id": range(len(prices)),
        "series_id": series_id,
        "ts": timestamps,
        "price": np.array(prices, float),
    }
    awkward.write_table(data_dir, "price_readings", rows)


def write_forecasts(data_dir, actual, forecast):
    values = {"y_true": np.array(actual, float), "y_pred": np.array(forecast, float)}
    keys = {"series_id": 1, "model": "m", "ts": awkward.hours(len(actual))}
    awkward.write_table(data_dir, "forecast_log", keys | values)


def test_trading_returns(spark, tmp_path):
    # The median is 100. The strategy buys at row 1, holds at row 2 and sells at row 3, returning 25%, -50% and -100%.
    write_forecasts(tmp_path, [120, 80, 100, 50, 100], [50, 89, 100, 111, 100])
    result = trading_strategy_returns(spark, tmp_path).first()
    assert (result.total_return, result.max_drawdown, result.win_rate) == pytest.approx(
        (-1.25, -1.5, 20)
    )


def test_error_risk_metrics(spark, tmp_path):
    # The errors 2, -4, -1, 3, 0 have cumulative sums 2, -2, -3, 0, 0. The 5% error quantile is -4 + 0.2 * 3.
    write_forecasts(tmp_path, [12, 6, 9, 13, 10], [10] * 5)
    result = error_risk_metrics(spark, tmp_path).first()
    assert (
        result.var_95,
        result.expected_shortfall_95,
        result.max_drawdown,
    ) == pytest.approx((-3.4, -4, -5))


def test_peaks_require_three_lower_values_on_each_side(spark, tmp_path):
    # Actual peaks are at rows 4 and 8. The forecast matches the first but has a plateau instead of the second.
    write_forecasts(
        tmp_path,
        [9, 1, 1, 1, 5, 1, 1, 1, 6, 1, 1, 1, 1],
        [1, 1, 1, 1, 3, 1, 1, 1, 5, 5, 1, 1, 1],
    )
    result = arbitrage_peak_overlap(spark, tmp_path).first()
    assert (result.n_actual_peaks, result.n_predicted_peaks, result.n_shared_peaks) == (
        2,
        1,
        1,
    )
    assert (result.peak_detection_accuracy, result.spread_accuracy) == (0.5, 0.5)


def test_normal_cdf_matches_standard_library(spark):
    cdf_df = (
        spark.range(-100, 101)
        .select((F.col("id") / 10).alias("x"))
        .withColumn("p", normal_cdf(F.col("x")))
    )
    for x, p in cdf_df.collect():
        assert p == pytest.approx(NormalDist().cdf(x), abs=1e-12) and 0 <= p <= 1


def test_p_values_at_published_critical_values_and_outside_table_range(spark):
    def collect_significance(significance_fn, statistics):
        rows = [
            (series_id, 104, 3, statistic)
            for series_id, statistic in enumerate(statistics)
        ]
        statistics_df = spark.createDataFrame(
            rows, "series_id bigint, n_rows bigint, used_lag int, statistic double"
        )
        return significance_fn(statistics_df).orderBy("series_id").collect()

    adf = collect_significance(
        significance.of_adf, [-20.0, -3.43035, -2.86154, -2.56677, 0.0, 3.0, None]
    )
    assert [row.p_value for row in adf] == pytest.approx(
        [0, 0.01, 0.05, 0.1, 0.9585, 1, None], abs=3e-4
    )
    assert adf[0][4:] == (
        pytest.approx(-3.497501),
        pytest.approx(-2.890906),
        pytest.approx(-2.582435),
        True,
    )
    kpss = collect_significance(
        significance.of_kpss, [0.1, 0.405, 0.574, 0.6565, 2.0, None]
    )
    assert [row.p_value for row in kpss] == pytest.approx(
        [0.1, 0.075, 0.025, 0.0175, 0.01, None]
    )
    assert [row.is_stationary for row in kpss] == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]
    assert adf[-1][3:] == kpss[-1][3:] == (None,) * 5


def test_p_values_cover_every_stationarity_test(spark, awkward_dir):
    counts = dict(
        stationarity_p_values(spark, awkward_dir).groupBy("test_type").count().collect()
    )
    jobs = {"adf": adf_stationarity_test, "kpss": kpss_stationarity_test}
    assert counts == {
        name: job(spark, awkward_dir).count() for name, job in jobs.items()
    }
