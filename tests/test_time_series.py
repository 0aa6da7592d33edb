"""Check time-series models and statistical tests against textbook reference implementations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from panelcast.operators.backtest import Forecaster
from panelcast.plans.backtesting.forecasters import (
    backtest_report_run,
    walk_forward_backtest,
)
from panelcast.plans.evaluation.accuracy import residual_autocorrelation
from panelcast.plans.forecasting import time_series
from tests import awkward
from tests.helpers import (
    assert_same_rows,
    read,
    ridge,
    ridge_forecast,
    row_limit,
    load_scored_forecasts,
    to_pandas,
    load_valid_prices,
)


def get_series_with_min_rows(data_dir, min_rows, hourly=False):
    return [
        (key, series)
        for key, series in load_valid_prices(data_dir, hourly).items()
        if len(series) >= min_rows
    ]


def residual_sum_of_squares(x, y):
    return (
        float(np.sum((y - x @ np.linalg.lstsq(x, y, rcond=1e-11)[0]) ** 2))
        if x.size
        else float(y @ y)
    )


def dickey_fuller(y):
    def build_design(lags, n_obs):
        y_diff = np.diff(y)
        columns = [
            np.ones(n_obs),
            y[-n_obs - 1 : -1],
            *(y_diff[-n_obs - lag : -lag] for lag in range(1, lags + 1)),
        ]
        return np.column_stack(columns), y_diff[-n_obs:]

    max_lag = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
    n_obs = len(y) - 1 - max_lag
    x, target = build_design(max_lag, n_obs)
    if (
        np.linalg.matrix_rank(x) < x.shape[1]
        or residual_sum_of_squares(x, target) < 1e-6
    ):
        return {"used_lag": None, "statistic": None, "is_stationary": None}
    lag = min(
        range(max_lag + 1),
        key=lambda k: n_obs
        * np.log(residual_sum_of_squares(*build_design(k, n_obs)) / n_obs)
        + 2 * k,
    )
    x, target = build_design(lag, len(y) - 1 - lag)
    variance = (
        residual_sum_of_squares(x, target)
        / (len(x) - lag - 2)
        * np.linalg.inv(x.T @ x)[1, 1]
    )
    statistic = np.linalg.lstsq(x, target)[0][1] / np.sqrt(variance)
    return {
        "used_lag": lag,
        "statistic": statistic,
        "is_stationary": statistic < -2.8615,
    }


def test_adf(spark, data_dir):
    expected = [
        {"series_id": key, "n_rows": len(series), **dickey_fuller(series.to_numpy())}
        for key, series in get_series_with_min_rows(data_dir, 30, hourly=True)
    ]
    assert_same_rows(
        time_series.adf_stationarity_test(spark, data_dir),
        expected,
        ["series_id"],
        tolerance=1e-7,
    )


def kpss(y):
    residuals, n = y - y.mean(), len(y)
    autocov = np.correlate(residuals, residuals, "full")[n - 1 :] / n
    pilot_lags = np.arange(1, int(n ** (2 / 9)) + 1)
    ratio = (
        2
        * pilot_lags
        @ autocov[pilot_lags]
        / (autocov[0] + 2 * autocov[pilot_lags].sum())
    )
    lags = min(int(1.1447 * (n * ratio**2) ** (1 / 3)), n - 1)
    long_run_variance = autocov[0] + 2 * sum(
        (1 - i / (lags + 1)) * autocov[i] for i in range(1, lags + 1)
    )
    statistic = np.sum(residuals.cumsum() ** 2) / n**2 / long_run_variance
    return {
        "n_rows": n,
        "used_lags": lags,
        "statistic": statistic,
        "is_stationary": statistic < 0.463,
    }


def test_kpss(spark, data_dir):
    non_constant = [
        (key, series)
        for key, series in get_series_with_min_rows(data_dir, 30)
        if np.ptp(series)
    ]
    expected = [
        {"series_id": key, **kpss(series.to_numpy())} for key, series in non_constant
    ]
    assert_same_rows(time_series.kpss_stationarity_test(spark, data_dir), expected)


def test_stationarity_report_recommends_first_transform_passing_adf_and_kpss(
    spark, data_dir
):
    expected = []
    for key, y in get_series_with_min_rows(data_dir, 30, hourly=True):
        methods = {
            "level": y,
            "diff": y.diff(),
            "seasonal_diff": y.diff(24),
            "log_diff": np.log(y.where(y > 0)).diff(),
        }
        any_passed = False
        for method, values in methods.items():
            values = values.dropna().to_numpy()
            if len(values) >= 30:
                adf_result = dickey_fuller(values)
                kpss_result = (
                    kpss(values) if adf_result["statistic"] is not None else adf_result
                )
                passes = bool(
                    adf_result["is_stationary"] and kpss_result["is_stationary"]
                )
                statistics = (adf_result["statistic"], kpss_result["statistic"])
                expected.append(
                    (
                        key,
                        method,
                        len(values),
                        *statistics,
                        passes,
                        passes and not any_passed,
                    )
                )
                any_passed |= passes
    result = time_series.stationarity_report(spark, data_dir)
    assert_same_rows(
        result, pd.DataFrame(expected, columns=result.columns), tolerance=1e-7
    )


def test_autoregressive_orders(spark, data_dir):
    expected = []
    for key, series in get_series_with_min_rows(data_dir, 30):
        n_used, orders = len(series) - 7, []
        for d in range(3):
            windows = sliding_window_view(np.diff(series, d).round(9), 6)[
                -n_used:, ::-1
            ]
            for p in range(6):
                x = np.hstack([windows[:, 1 : p + 1], np.ones((n_used, int(d == 0)))])
                sse = residual_sum_of_squares(x, windows[:, 0])
                aic = (
                    n_used * np.log(sse / n_used) + 2 * (x.shape[1] + 1)
                    if sse >= 1e-6
                    else np.nan
                )
                orders.append(
                    {
                        "series_id": key,
                        "p": p,
                        "d": d,
                        "n_used": n_used,
                        "sse": sse,
                        "aic": aic,
                    }
                )
        orders = pd.DataFrame(orders)
        expected.append(
            orders.assign(
                is_best=orders.index == orders.aic.round(6).fillna(-np.inf).idxmin()
            )
        )
    assert_same_rows(
        time_series.autoregressive_order_search(spark, data_dir),
        pd.concat(expected),
        tolerance=1e-7,
    )


def test_direct_forecasts(spark, data_dir):
    expected = []
    for key, series in get_series_with_min_rows(data_dir, 48):
        y = series.to_numpy()
        x = sliding_window_view(y, 24)
        for horizon in range(1, 25):
            for strategy, n_train in (
                ("direct", len(x) - horizon),
                ("multi_output", len(x) - 24),
            ):
                y_pred = ridge_forecast(x[:n_train], y[23 + horizon :][:n_train], x[-1])
                expected.append(
                    (key, strategy, horizon, series.index[-1], n_train, y_pred)
                )
    result = time_series.direct_multi_step_forecast(spark, data_dir)
    assert_same_rows(
        result, pd.DataFrame(expected, columns=result.columns), tolerance=1e-7
    )


def test_unknown_strategy_raises_value_error(spark, awkward_dir):
    with pytest.raises(ValueError, match="Unknown strategy"):
        time_series.direct_multi_step_forecast(
            spark, awkward_dir, strategies=["sideways"]
        )


def test_recursive_forecasts(spark, data_dir):
    expected = []
    for key, series in get_series_with_min_rows(data_dir, 48):
        y = series.to_numpy()
        weights, intercept = ridge(sliding_window_view(y, 24)[:-1], y[24:])
        fixed_window = list(y[-24:])
        history = list(y[-24:])
        for horizon in range(1, 25):
            fixed_window[-1] = fixed_window @ weights + intercept
            history.append(history[-24:] @ weights + intercept)
            expected.append(
                (key, horizon, series.index[-1], fixed_window[-1], history[-1])
            )
    result = time_series.recursive_multi_step_forecast(spark, data_dir)
    assert_same_rows(
        result, pd.DataFrame(expected, columns=result.columns), tolerance=1e-7
    )


@pytest.mark.parametrize(("train", "test", "step"), [(1000, 24, 24), (40, 30, 170)])
def test_walk_forward(spark, data_dir, train, test, step):
    expected = []
    for key, series in get_series_with_min_rows(data_dir, 168):
        x = np.column_stack([series.shift(lag) for lag in (1, 24, 168)])[168:]
        y = series.to_numpy()[168:]
        for t in range(train, len(y) - test + 1, step):
            errors = y[t : t + test] - ridge_forecast(
                x[t - train : t], y[t - train : t], x[t : t + test]
            )
            mse = np.mean(errors**2)
            expected.append(
                (
                    key,
                    t,
                    series.index[168 + t],
                    mse,
                    np.abs(errors).mean(),
                    np.sqrt(mse),
                )
            )
    result = walk_forward_backtest(spark, data_dir, train=train, test=test, step=step)
    assert_same_rows(
        result, pd.DataFrame(expected, columns=result.columns), tolerance=1e-7
    )


def test_backtest_accepts_custom_forecaster(spark, awkward_dir, tmp_path):
    biased_forecaster = Forecaster(lambda y_train, y_test: y_test + 1)
    result = to_pandas(
        backtest_report_run(
            spark,
            awkward_dir,
            tmp_path,
            forecaster=biased_forecaster,
            train=200,
            test=10,
        )
    )
    report, folds = (
        pd.read_parquet(tmp_path / name).query("series_id == 1")
        for name in ("report", "fold_errors")
    )
    assert result.rmse.to_numpy() == pytest.approx(1)
    assert result.n_predictions.sum() == len(pd.read_parquet(tmp_path / "forecasts"))
    assert (report.highest_metric.item(), report.lowest_metric.item()) == (
        "directional_accuracy",
        "theil_u",
    )
    assert sorted(folds.window_start) == list(
        range(200, 200 + report.n_rows.item(), 10)
    )


def test_residual_autocorrelation(spark, data_dir):
    expected = []
    for (key, model), rows in load_scored_forecasts(data_dir).groupby(
        ["series_id", "model"]
    ):
        if len(rows) > 80 and np.ptp(rows.error) >= 1e-9:
            residuals = (rows.error - rows.error.mean()).to_numpy()
            acf = np.correlate(residuals, residuals, "full")[len(residuals) - 1 :] / (
                residuals @ residuals
            )
            for lag in range(1, 41):
                toeplitz = acf[np.abs(np.subtract.outer(range(lag), range(lag)))]
                expected.append(
                    (
                        key,
                        model,
                        lag,
                        acf[lag],
                        np.linalg.solve(toeplitz, acf[1 : lag + 1])[-1],
                    )
                )
    result = residual_autocorrelation(spark, data_dir)
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def get_aligned_weather(data_dir, series_id, timestamps, n_train):
    stations = read(data_dir, "market_series").set_index("series_id").station_id
    readings = read(data_dir, "weather_readings").sort_values("observation_id")
    readings = (
        readings[readings.station_id == stations.get(series_id)]
        .drop_duplicates("ts")
        .set_index("ts")
    )
    aligned = readings[["temperature", "wind_speed"]].reindex(timestamps)
    return aligned.fillna(aligned[:n_train].mean().fillna(0))


def test_additive_components(spark, data_dir):
    expected = []
    for key, series in get_series_with_min_rows(data_dir, 210):
        ts, n_train = series.index, len(series) * 4 // 5
        phases = [k * ts.hour / 24 for k in (1, 2, 3)] + [
            k * (ts.hour + 24 * ts.dayofweek) / 168 for k in (1, 2)
        ]
        fourier_terms = [
            trig_fn(2 * np.pi * phase)
            for phase in phases
            for trig_fn in (np.sin, np.cos)
        ]
        x = np.column_stack(
            [
                (ts - ts[0]) / pd.Timedelta(days=1),
                *fourier_terms,
                get_aligned_weather(data_dir, key, ts, n_train).temperature,
            ]
        )
        weights, intercept = ridge(x[:n_train], series.to_numpy()[:n_train])
        trend, daily, weekly, weather = (
            terms.sum(axis=1)
            for terms in np.split(x[n_train:] * weights, [1, 7, 11], axis=1)
        )
        components = {
            "trend": trend + intercept,
            "daily": daily,
            "weekly": weekly,
            "weather": weather,
        }
        rows = {
            "series_id": key,
            "ts": ts[n_train:],
            "y_true": series.to_numpy()[n_train:],
            **components,
            "y_pred": sum(components.values()),
        }
        expected.append(pd.DataFrame(rows))
    assert_same_rows(
        time_series.additive_seasonal_forecast(spark, data_dir),
        pd.concat(expected),
        tolerance=1e-7,
    )


def compute_arima_residuals_and_forecast(y, model):
    """Return the model's in-sample residuals and its forecast, assuming future innovations are zero."""
    values = list(np.diff(y, model.d))
    n_obs = len(values)
    residuals = np.zeros(len(values) + model.n_test)
    for t in range(model.p, len(residuals)):
        prediction = model.intercept + sum(
            weight * values[t - lag] for lag, weight in enumerate(model.ar, start=1)
        )
        prediction += sum(
            weight * residuals[t - lag]
            for lag, weight in enumerate(model.ma, start=1)
            if lag <= t
        )
        if t < n_obs:
            residuals[t] = values[t] - prediction
        else:
            values.append(prediction)
    forecast = np.array(values[n_obs:])
    for order in reversed(range(model.d)):
        forecast = np.diff(y, order)[-1] + forecast.cumsum()
    return residuals[24 - model.d : n_obs], forecast


def test_arima_forecasts_match_reported_coefficients(spark, data_dir, tmp_path):
    models = to_pandas(time_series.arima_forecast(spark, data_dir, tmp_path)).set_index(
        "series_id"
    )
    series = dict(get_series_with_min_rows(data_dir, 125, hourly=True))
    assert (
        set(models.index)
        == set(series)
        == set(pd.read_parquet(tmp_path / "test_metrics").series_id)
    )
    for key, model in models.iterrows():
        y = series[key].to_numpy()[: len(series[key]) * 4 // 5]
        assert (model.n_train, model.n_test) == (len(y), len(series[key]) - len(y))
        assert (len(model.ar), len(model.ma)) == (model.p, model.q)
        residuals, forecast = compute_arima_residuals_and_forecast(y, model)
        assert model.sigma2 == pytest.approx(np.mean(residuals**2), rel=1e-8, abs=1e-12)
        assert model.forecast == pytest.approx(forecast, rel=1e-6, abs=1e-6)
        ar1_design = np.column_stack([np.ones(len(y) - 24), y[23:-1]])
        assert model.sigma2 <= 1e-6 + 1.1 * residual_sum_of_squares(
            ar1_design, y[24:]
        ) / len(ar1_design)


def simulate_arma(ar, ma, n_samples, seed):
    """Simulate the ARMA process `ar(B) y = ma(B) e`, offset by 100."""
    ma_terms = np.convolve(np.random.default_rng(seed).normal(size=n_samples), ma)[
        :n_samples
    ]
    y = np.zeros(n_samples)
    for t in range(len(ar), n_samples):
        y[t] = ma_terms[t] - np.dot(ar[:0:-1], y[t - len(ar) + 1 : t])
    return 100 + y


def write_series(output_dir, prices, **weather):
    timestamps = awkward.hours(len(prices))
    ids = np.arange(len(prices))
    awkward.write_table(
        output_dir,
        "price_readings",
        {"reading_id": ids, "series_id": 1, "ts": timestamps, "price": prices},
    )
    observations = {"observation_id": ids, "station_id": 1, "ts": timestamps, **weather}
    awkward.write_table(output_dir, "weather_readings", observations)
    awkward.write_table(output_dir, "market_series", awkward.market_series())


def test_fixed_order_arima_recovers_coefficients_with_and_without_chunking(
    spark, tmp_path
):
    write_series(tmp_path, simulate_arma([1, -0.9, 0.2], [1, 0.5], 8000, seed=1))
    unchunked = to_pandas(time_series.arima_forecast(spark, tmp_path, order=(2, 0, 1)))
    assert [*unchunked.ar[0], *unchunked.ma[0], unchunked.sigma2[0]] == pytest.approx(
        [0.9, -0.2, 0.5, 1], abs=0.06
    )
    with row_limit(spark, 900):
        assert_same_rows(
            time_series.arima_forecast(spark, tmp_path, order=(2, 0, 1)),
            unchunked,
            tolerance=1e-7,
        )


def test_arima_recovers_near_unit_root_ma_with_and_without_chunking(spark, tmp_path):
    write_series(tmp_path, simulate_arma([1, -1], [1, -0.95], 8000, seed=1))
    unchunked = to_pandas(time_series.arima_forecast(spark, tmp_path, order=(0, 1, 1)))
    assert [unchunked.d[0], *unchunked.ma[0], unchunked.sigma2[0]] == pytest.approx(
        [1, -0.95, 1], abs=0.04
    )
    with row_limit(spark, 900):
        assert_same_rows(
            time_series.arima_forecast(spark, tmp_path, order=(0, 1, 1)),
            unchunked,
            tolerance=1e-7,
        )


def test_arima_logs_and_falls_back_to_mean_when_fit_fails(spark, tmp_path, caplog):
    explosive = 1.02 ** np.arange(300)
    write_series(tmp_path, explosive)
    model = time_series.arima_forecast(spark, tmp_path, order=(1, 0, 0)).first()
    assert (model.p, model.intercept) == (0, pytest.approx(explosive[:240].mean()))
    assert model.sigma2 == pytest.approx(
        np.mean((explosive[24:240] - model.intercept) ** 2)
    )
    assert "1 series fit none of the orders" in caplog.text


def test_sarimax_recovers_known_process_with_and_without_chunking(spark, tmp_path):
    def build_seasonal_polynomial(coefficient):
        return [1, *[0] * 23, coefficient]

    temperature, wind = np.random.default_rng(2).normal(10, 3, (2, 24_000))
    noise = simulate_arma(
        np.convolve([1, -0.6], build_seasonal_polynomial(-0.7)),
        build_seasonal_polynomial(0.4),
        24_000,
        seed=3,
    )
    write_series(
        tmp_path,
        noise + 2 * temperature - wind,
        temperature=temperature,
        wind_speed=wind,
    )
    order = (1, 0, 0, 1, 0, 1)
    unchunked = to_pandas(
        time_series.sarimax_weather_forecast(
            spark, tmp_path, tmp_path / "fixed", order=order
        )
    )
    model = pd.read_parquet(tmp_path / "fixed" / "models").iloc[0]
    fitted_params = [
        *model.ar,
        *model.seasonal_ar,
        *model.seasonal_ma,
        *model.regressor_weights,
        model.sigma2,
    ]
    assert fitted_params == pytest.approx([0.6, 0.7, 0.4, 2, -1, 1], abs=0.05)
    with row_limit(spark, 2000):
        chunked = time_series.sarimax_weather_forecast(spark, tmp_path, order=order)
        assert_same_rows(chunked, unchunked, tolerance=1e-7)
    best = time_series.sarimax_order_search(
        spark, tmp_path, largest_order=(1, 1, 0, 1, 1, 1)
    ).first()
    assert best[1:7] == order


def test_sarimax_preserves_seasonal_alignment_with_missing_hours(spark, tmp_path):
    rng = np.random.default_rng(4)
    prices = 80 + 20 * np.sin(np.arange(1500) * np.pi / 12) + rng.normal(0, 0.5, 1500)
    prices[rng.random(1500) < 0.15] = np.nan
    prices[400:707] = np.nan
    write_series(tmp_path, prices)
    result = to_pandas(time_series.sarimax_weather_forecast(spark, tmp_path))
    assert (result.y_true - result.y_pred).abs().mean() < 1.5


def test_sarimax_order_search_selects_lowest_aic(spark, data_dir, tmp_path):
    best = to_pandas(time_series.sarimax_order_search(spark, data_dir, tmp_path))
    scores = pd.read_parquet(tmp_path / "order_scores")
    eligible_series = dict(get_series_with_min_rows(data_dir, 210, hourly=True))
    assert scores.groupby("series_id").size().to_dict() == dict.fromkeys(
        eligible_series, 576
    )
    assert_same_rows(
        best[["series_id", "aic"]],
        scores.groupby("series_id", as_index=False).aic.min(),
    )
    assert len(best.merge(scores)) == len(best)


def test_sarimax_outperforms_training_mean_baseline(spark, data_dir):
    expected = []
    for key, series in get_series_with_min_rows(data_dir, 210, hourly=True):
        n_train = len(series) * 4 // 5
        weather = get_aligned_weather(data_dir, key, series.index, n_train)
        rows = weather.assign(y_true=series, y_pred=series[:n_train].mean())[
            n_train:
        ].reset_index()
        expected.append(rows.assign(series_id=key, step=rows.index + 1))
    result = to_pandas(time_series.sarimax_weather_forecast(spark, data_dir))
    baseline = pd.concat(expected)[result.columns]
    assert_same_rows(result.drop(columns="y_pred"), baseline.drop(columns="y_pred"))
    assert np.isfinite(result.y_pred).all()
    errors = [
        rows.query("step <= 24").eval("abs(y_true - y_pred)").mean()
        for rows in (result, baseline)
    ]
    assert errors[0] < 0.7 * errors[1]
