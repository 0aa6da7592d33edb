"""Check feature model backtests, multi-step forecasts and mixed ensembles against reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from panelcast.plans.backtesting.forecasters import feature_backtest_run
from panelcast.plans.forecasting.multi_step import feature_multi_step_run
from panelcast.sources.tables import read_table
from tests import awkward
from tests.helpers import (
    assert_same_rows,
    load_design_rows,
    ridge_forecast,
    row_limit,
    standardise_features,
    to_pandas,
)


def lasso_forecast(x, y, unseen, alpha=0.1):
    """Fit a lasso model by coordinate descent on centred features and return predictions for ``unseen``."""
    gram = x.T @ x / len(x)
    xty = x.T @ y / len(x)
    weights = np.zeros(x.shape[1])
    for _ in range(20_000):
        previous_weights = weights.copy()
        for index in np.flatnonzero(gram.diagonal()):
            rho = (
                xty[index] - gram[index] @ weights + gram[index, index] * weights[index]
            )
            weights[index] = (
                np.sign(rho) * max(abs(rho) - alpha, 0) / gram[index, index]
            )
        if np.abs(weights - previous_weights).max() < 1e-4:
            break
    return y.mean() + unseen @ weights


def expected_backtest(data_dir, n_train, n_test, rolling):
    expected = []
    for series_id, rows in load_design_rows(data_dir).groupby("series_id"):
        starts = range(n_train, len(rows) - (1 if rolling else n_test) + 1, n_test)
        folds = [rows[start - n_train : start + n_test] for start in starts]
        folds = [
            (standardise_features(fold, n_train), fold.price.to_numpy())
            for fold in folds
        ]
        for model, forecast in (("ridge", ridge_forecast), ("lasso", lasso_forecast)):
            expected.append(
                {"series_id": series_id, "model": model, "n_folds": len(folds)}
            )
            if folds:
                actual = np.concatenate([y[n_train:] for _, y in folds])
                errors = actual - np.concatenate(
                    [forecast(x[:n_train], y[:n_train], x[n_train:]) for x, y in folds]
                )
                rmse = np.sqrt(np.mean(errors**2))
                naive_rmse = np.sqrt(np.mean(np.diff(actual) ** 2))
                expected[-1] |= {
                    "rmse": rmse,
                    "mae": np.abs(errors).mean(),
                    "theil_u": rmse / (naive_rmse or np.nan),
                }
    return pd.DataFrame(expected)


@pytest.mark.parametrize(
    ("train", "test", "rolling"), [(300, 48, False), (60, 50, True)]
)
def test_feature_backtest_matches_per_fold_refit(
    spark, awkward_dir, tmp_path, train, test, rolling
):
    with row_limit(spark, 150 if rolling else 100_000):
        options = {"train": train, "test": test, "step": test, "rolling": rolling}
        result = to_pandas(
            feature_backtest_run(spark, awkward_dir, tmp_path, **options)
        )
    expected = expected_backtest(awkward_dir, train, test, rolling)
    for model, tolerance in (("ridge", 1e-7), ("lasso", 1e-3)):
        assert_same_rows(
            result[result.model == model],
            expected[expected.model == model],
            tolerance=tolerance,
        )
    assert len(pd.read_parquet(tmp_path / "fold_errors")) == result.n_folds.sum() > 0
    assert {"mape", "r2", "directional_accuracy", "total_return"} <= set(
        pd.read_parquet(tmp_path / "report")
    )


def expected_horizons(data_dir, horizon):
    expected = []
    for series_id, rows in load_design_rows(data_dir).groupby("series_id"):
        if not (cutoff := len(rows) * 4 // 5):
            continue
        x, prices = standardise_features(rows, cutoff), rows.set_index("ts").price
        target_times = [rows.ts + step * awkward.HOUR for step in range(1, horizon + 1)]
        train_targets = np.array(
            [prices[:cutoff].reindex(times[:cutoff]) for times in target_times]
        )
        for step, (targets, times) in enumerate(
            zip(train_targets, target_times), start=1
        ):
            train_masks = {
                "direct": ~np.isnan(targets),
                "multi_output": ~np.isnan(train_targets).any(axis=0),
            }
            forecasts = {
                (model, mask.sum()): ridge_forecast(
                    x[:cutoff][mask], targets[mask], x[cutoff:]
                )
                for model, mask in train_masks.items()
                if mask.any()
            }
            if forecasts:
                forecasts["ensemble", np.nan] = np.mean(
                    list(forecasts.values()), axis=0
                )
            for (model, n_train), forecast in forecasts.items():
                if len(errors := (prices.reindex(times[cutoff:]) - forecast).dropna()):
                    metrics = (
                        len(errors),
                        np.sqrt(np.mean(errors**2)),
                        errors.abs().mean(),
                    )
                    expected.append((series_id, model, step, n_train, *metrics))
    return pd.DataFrame(
        expected,
        columns=["series_id", "model", "horizon", "n_train", "n_rows", "rmse", "mae"],
    )


def test_multi_step_errors_match_per_horizon_models(spark, data_dir, tmp_path):
    result = feature_multi_step_run(spark, data_dir, tmp_path)
    assert_same_rows(
        result,
        expected_horizons(data_dir, 24),
        ["series_id", "model", "horizon"],
        tolerance=1e-7,
    )
    runs = to_pandas(read_table(spark, tmp_path, "horizon_forecasts"))
    assert runs.run_id.is_unique and set(map(len, runs.predictions)) == {24}


def test_targets_use_hourly_horizons_for_sub_hourly_data(spark, awkward_dir, tmp_path):
    rows = load_design_rows(awkward_dir)
    awkward.write_table(
        tmp_path,
        "model_inputs",
        rows.assign(ts=awkward.START + (rows.ts - awkward.START) / 4),
    )
    with row_limit(spark):
        result = feature_multi_step_run(spark, tmp_path, horizon=3, average="median")
    assert_same_rows(
        result,
        expected_horizons(tmp_path, 3),
        ["series_id", "model", "horizon"],
        tolerance=1e-7,
    )
    with pytest.raises(ValueError, match="Unknown strategy"):
        feature_multi_step_run(spark, tmp_path, strategies=["guessing"])


def predict_out_of_fold(design, alphas, n_folds):
    """Yield each fold's actual prices and its out-of-fold ridge predictions, one column per alpha."""
    for fold in np.array_split(np.arange(len(design.y)), n_folds):
        train_data = np.delete(design.x, fold, axis=0), np.delete(design.y, fold)
        yield design.y[fold], np.column_stack(
            [ridge_forecast(*train_data, design.x[fold], alpha) for alpha in alphas]
        )
