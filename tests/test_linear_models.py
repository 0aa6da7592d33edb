"""Compare linear models and their ensembles with reference fits on row-level data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from panelcast.models.linear import load_models
from panelcast.plans.forecasting import intervals, linear
from panelcast.sources.tables import FEATURES
from tests.awkward import write_table
from tests.helpers import (
    assert_same_rows,
    load_design_rows,
    iter_design_splits,
    ridge,
    ridge_forecast,
    standardise_features,
    to_pandas,
)


def test_least_squares_and_ridge_coefficients(spark, data_dir, tmp_path):
    coefficients, forecasts = [], []
    for design in iter_design_splits(data_dir):
        for model, alpha in (("linear_regression", 0), ("ridge", 1)):
            weights, intercept = ridge(design.x, design.y, alpha)
            terms = {
                "term": ["intercept", *FEATURES],
                "coefficient": [intercept, *weights],
            }
            coefficients.append(
                pd.DataFrame({"series_id": design.series_id, "model": model, **terms})
            )
            forecasts.append(
                design.on_test_rows(
                    model=model, y_pred=design.x_test @ weights + intercept
                )
            )
    assert_same_rows(
        linear.linear_ridge_fit(spark, data_dir, tmp_path),
        pd.concat(coefficients),
        tolerance=1e-7,
    )
    saved_forecasts = pd.read_parquet(tmp_path / "test_forecasts")[
        ["series_id", "ts", "model", "y_pred"]
    ]
    assert_same_rows(saved_forecasts, pd.concat(forecasts), tolerance=1e-7)


def test_sparse_fits_satisfy_kkt_conditions(spark, data_dir, tmp_path):
    fits = to_pandas(linear.lasso_elastic_net_fit(spark, data_dir, tmp_path)).set_index(
        ["series_id", "model"]
    )
    assert len(fits) == 2 * len(list(iter_design_splits(data_dir)))
    for design in iter_design_splits(data_dir):
        for model, l1, l2 in (("lasso", 0.1, 0.0), ("elastic_net", 0.05, 0.05)):
            fit = fits.loc[design.series_id, model]
            weights = fit.weights
            residual = design.y - fit.intercept - design.x @ fit.weights
            neg_gradient = design.x.T @ residual / len(residual) - l2 * weights
            assert np.abs(neg_gradient).max() <= l1 + 1e-7
            assert neg_gradient[weights != 0] == pytest.approx(
                l1 * np.sign(weights[weights != 0]), abs=1e-7
            )
            assert not weights[~design.x.any(axis=0)].any()
            objective = (
                np.mean(residual**2) / 2
                + l1 * np.abs(weights).sum()
                + l2 / 2 * weights @ weights
            )
            expected = (len(residual), design.y.mean(), objective)
            assert (fit.n_train, fit.intercept, fit.objective) == pytest.approx(
                expected
            )
    assert pd.read_parquet(tmp_path / "not_converged").empty


def test_saved_model_forecasts_match_refitted_models(spark, data_dir):
    expected = [
        d.on_test_rows(y_true=d.y_test, y_pred=ridge_forecast(d.x, d.y, d.x_test))
        for d in iter_design_splits(data_dir)
    ]
    assert_same_rows(
        linear.saved_model_scoring(spark, data_dir), pd.concat(expected), tolerance=1e-8
    )


def test_scoring_does_not_require_prices_or_training_rows(spark, awkward_dir, tmp_path):
    linear.train_and_save_models(
        spark, awkward_dir, tmp_path / "saved", models=["lasso", "linear_regression"]
    )
    linear.train_and_save_models(spark, awkward_dir, tmp_path / "saved")
    design = next(iter_design_splits(awkward_dir))
    write_table(
        tmp_path,
        "model_inputs",
        load_design_rows(awkward_dir).loc[design.ts_test.index].drop(columns="price"),
    )
    scored_df = linear.score_with_saved_models(
        spark, tmp_path, model_dir=tmp_path / "saved"
    )
    expected = design.on_test_rows(
        model="ridge", y_pred=ridge_forecast(design.x, design.y, design.x_test)
    )
    assert_same_rows(scored_df.select(*expected.columns), expected)


@pytest.mark.parametrize("exists", [False, True])
def test_scoring_without_saved_models_raises_file_not_found(
    spark, awkward_dir, tmp_path, exists
):
    if exists:
        (tmp_path / "models").mkdir()
    with pytest.raises(FileNotFoundError, match="No saved models"):
        linear.score_with_saved_models(spark, awkward_dir, model_dir=tmp_path)


def cross_validation_mse(design, forecast_fn):
    fold_size = len(design.y) // 6
    fold_starts = [len(design.y) - fold * fold_size for fold in range(1, 6)]
    x, y = design.x, design.y
    errors = [
        y[start : start + fold_size]
        - forecast_fn(x[:start], y[:start], x[start : start + fold_size])
        for start in fold_starts
    ]
    return np.mean(np.square(errors))


def predict_with_coordinate_descent(x, y, x_test, alpha, l1_ratio):
    x_centred = x - x.mean(axis=0)
    gram = x_centred.T @ x_centred / len(y)
    cov_xy = x_centred.T @ y / len(y)
    weights = np.zeros(x.shape[1])
    for _ in range(20_000):
        previous_weights = weights.copy()
        for j in np.flatnonzero(gram.diagonal() > 1e-12):
            rho = cov_xy[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                np.sign(rho)
                * max(abs(rho) - alpha * l1_ratio, 0)
                / (gram[j, j] + alpha * (1 - l1_ratio))
            )
        if np.abs(weights - previous_weights).max() < 1e-8:
            break
    return (x_test - x.mean(axis=0)) @ weights + y.mean()


def test_jackknife_intervals_match_leave_one_block_out_refits(spark, data_dir):
    expected = []
    for design in iter_design_splits(data_dir, min_train=10):
        blocks = np.arange(len(design.y) // 10 * 10).reshape(10, -1)
        train_indices = [np.delete(np.arange(len(design.y)), block) for block in blocks]
        forecasts = [
            ridge_forecast(design.x[indices], design.y[indices], design.x_test)
            for indices in train_indices
        ]
        mean = np.mean(forecasts, axis=0)
        margin = 1.96 * np.std(forecasts, axis=0)
        interval_columns = {
            "y_pred": mean,
            "y_lower": mean - margin,
            "y_upper": mean + margin,
        }
        expected.append(design.on_test_rows(y_true=design.y_test, **interval_columns))
    assert_same_rows(
        intervals.jackknife_intervals(spark, data_dir),
        pd.concat(expected),
        tolerance=1e-7,
    )


def get_long_nonconstant_designs(data_dir):
    return [
        design
        for design in iter_design_splits(data_dir, min_train=200)
        if np.ptp(design.y)
    ]


def test_bootstrap_intervals_approximate_reference_bootstrap(spark, data_dir):
    rng, expected = np.random.default_rng(0), []
    for design in get_long_nonconstant_designs(data_dir):
        sample_indices = rng.integers(len(design.y), size=(400, len(design.y)))
        forecasts = np.array(
            [
                ridge_forecast(design.x[indices], design.y[indices], design.x_test)
                for indices in sample_indices
            ]
        )
        lower, upper = np.quantile(forecasts, [0.025, 0.975], axis=0)
        expected.append(
            design.on_test_rows(centre=forecasts.mean(axis=0), width=upper - lower)
        )
    result = to_pandas(intervals.bootstrap_intervals(spark, data_dir))
    assert len(result) == sum(
        len(design.y_test) for design in iter_design_splits(data_dir)
    ) and result.notna().all(axis=None)
    joined = result.merge(pd.concat(expected))
    assert 0.85 < ((joined.y_upper - joined.y_lower) / joined.width).median() < 1.1
    assert ((joined.y_pred - joined.centre).abs() < joined.width / 4).mean() > 0.99


def test_quantile_forecasts_are_ordered_calibrated_and_outperform_baseline(
    spark, data_dir
):
    levels = np.array([0.05, 0.25, 0.5, 0.75, 0.95])
    quantile_columns = ["q5", "q25", "q50", "q75", "q95"]
    result = to_pandas(intervals.quantile_regression_forecast(spark, data_dir))
    baseline = pd.concat(
        design.on_test_rows(
            y_true=design.y_test,
            **dict(zip(quantile_columns, np.quantile(design.y, levels))),
        )
        for design in iter_design_splits(data_dir)
    )

    def pinball_loss(forecasts):
        errors = (
            forecasts[["y_true"]].to_numpy() - forecasts[quantile_columns].to_numpy()
        )
        return np.maximum(levels * errors, (levels - 1) * errors).sum()

    assert_same_rows(
        result.drop(columns=quantile_columns), baseline.drop(columns=quantile_columns)
    )
    assert (np.diff(result[quantile_columns]) >= 0).all()
    assert result[quantile_columns].ge(
        result.y_true, axis=0
    ).mean().to_numpy() == pytest.approx(levels, abs=0.12)
    assert pinball_loss(result) < 0.6 * pinball_loss(baseline)


def test_interval_methods_are_scored_on_the_same_rows(spark, data_dir):
    expected = []
    for design in iter_design_splits(data_dir, min_train=10):
        rows = load_design_rows(data_dir).query(f"series_id == {design.series_id}")
        n_fit = len(design.y) * 4 // 5
        x = standardise_features(rows, n_fit)
        errors = np.abs(
            rows.price - ridge_forecast(x[:n_fit], design.y[:n_fit], x)
        ).to_numpy()
        half_width = np.quantile(errors[n_fit : len(design.y)], 0.95)
        expected.append((design.series_id, len(design.y_test), 2 * half_width))
    columns = ["series_id", "n_rows", "average_interval_width"]
    result = to_pandas(intervals.interval_method_comparison(spark, data_dir))
    conformal = result.loc[result.method == "conformal", columns]
    assert_same_rows(conformal, pd.DataFrame(expected, columns=columns), tolerance=1e-7)
    assert (result.groupby(["series_id", "n_rows"]).method.nunique() == 4).all()
    coverage = (
        result.query("n_rows >= 50").groupby("method").coverage_probability.mean()
    )
    assert (
        coverage.jackknife
        < coverage.bootstrap
        < 0.8
        < min(coverage["quantile"], coverage.conformal)
    )
