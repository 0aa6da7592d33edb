"""Test metrics against hand-computed values, along with the options and exports of the reporting jobs."""

from __future__ import annotations

import pandas as pd
import pytest

from panelcast.operators.metrics import (
    metric_sort_key,
    select_best_models,
    evaluate,
    standard_metrics,
)
from panelcast.operators.panel import Panel
from panelcast.operators.readings import SERIES_MODEL_KEYS
from panelcast.plans.evaluation.accuracy import (
    business_accuracy_metrics,
    metric_rankings,
    model_leaderboard,
)
from panelcast.plans.evaluation.combination import weighted_ensembles
from panelcast.plans.forecasting.baselines import baseline_benchmark_run
from panelcast.plans.reports.prices import approximate_price_quartiles
from tests.helpers import assert_same_rows, read, read_csv, to_pandas

RISING = [1, 2, 3, 4, 5]
CASES = {
    "close": (
        RISING,
        [1.1, 1.9, 3.1, 3.9, 5.1],
        {"rmse": 0.1, "r2": 0.995, "mase": 0.1, "directional_accuracy": 100},
    ),
    "perfect": (
        RISING,
        RISING,
        {"rmse": 0, "mape": 0, "r2": 1, "directional_accuracy": 100, "safe_smape": 0},
    ),
    "falling": (
        RISING,
        [2, 1.5, 1, 0.5, 0],
        {"directional_accuracy": 0, "directional_rmse": None},
    ),
    "tenfold": (
        RISING,
        [10, 20, 30, 40, 50],
        {"r2": -444.5, "mape": 900, "directional_accuracy": 100},
    ),
    "with_zero": ([0, 1, 2], [0.1, 1.1, 2.2], {"mape": 10, "accuracy_20pct": 200 / 3}),
    "flat": (
        [1, 1, 1],
        [1.1, 1.1, 1.1],
        {"r2": 0, "directional_accuracy": 0, "mase": None, "skill_score": 0},
    ),
}


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        (1, model, ts, float(y_true), float(y_pred))
        for model, (actual, forecast, _) in CASES.items()
        for ts, (y_true, y_pred) in enumerate(zip(actual, forecast))
    ]
    forecasts_df = spark.createDataFrame(
        rows, [*SERIES_MODEL_KEYS, "ts", "y_true", "y_pred"]
    )
    return evaluate(Panel.of(forecasts_df, SERIES_MODEL_KEYS), standard_metrics())


def test_metrics_match_hand_computed_values(scores):
    scores_by_model = {row.model: row for row in scores.collect()}
    for model, (_, _, expected) in CASES.items():
        assert {
            name: scores_by_model[model][name] for name in expected
        } == pytest.approx(expected), model


@pytest.mark.parametrize(
    ("metric", "winner"),
    [("rmse", "perfect"), ("r2", "perfect"), ("directional_accuracy", "close")],
)
def test_best_model_selection_respects_metric_sort_order(scores, metric, winner):
    assert (
        select_best_models(scores, metric_sort_key(metric)).first().best_model == winner
    )


def test_approximate_quartiles_are_within_rank_error(spark, data_dir):
    series_countries = read(data_dir, "market_series").merge(
        read(data_dir, "countries")
    )[["series_id", "country_code"]]
    prices = (
        read(data_dir, "price_readings")
        .dropna()
        .merge(series_countries, how="left")
        .fillna({"country_code": "unknown"})
    )
    groups = prices.groupby(
        [prices.country_code, prices.ts.dt.strftime("%Y-%m-01")]
    ).price
    result = to_pandas(approximate_price_quartiles(spark, data_dir))
    assert len(result) == len(groups)
    for row in result.itertuples():
        group = groups.get_group((row.country_code, str(row.month_start)))
        assert (row.n_prices, row.min_price, row.max_price) == (
            len(group),
            group.min(),
            group.max(),
        )
        for level, value in (
            (0.25, row.q25_price),
            (0.5, row.median_price),
            (0.75, row.q75_price),
        ):
            assert (group < value).mean() <= level + 0.005 and (
                group <= value
            ).mean() >= level - 0.005


def test_benchmark_exports_scores_and_lists_short_series(spark, awkward_dir, tmp_path):
    result = to_pandas(
        baseline_benchmark_run(spark, awkward_dir, tmp_path, test_share=0.3)
    )
    assert set(result.query("series_id == 5").n_test) == {69}
    assert_same_rows(read_csv(tmp_path / "baseline_scores_csv"), result)
    assert set(pd.read_parquet(tmp_path / "too_short").series_id) == {7, 8}


def test_invalid_test_share_raises_value_error(spark, awkward_dir):
    with pytest.raises(ValueError, match="test share"):
        baseline_benchmark_run(spark, awkward_dir, test_share=1)


def test_leaderboard_summary_is_sorted_and_rounded(spark, awkward_dir, tmp_path):
    leaderboard = to_pandas(model_leaderboard(spark, awkward_dir, tmp_path))
    summary = read_csv(tmp_path / "summary_csv")
    assert (
        summary.rmse.is_monotonic_increasing
        and (summary.mae == summary.mae.round(4)).all()
    )
    assert_same_rows(summary, leaderboard[summary.columns], tolerance=5.1e-5)


def test_alert_thresholds_are_configurable(spark, awkward_dir):
    result = to_pandas(
        business_accuracy_metrics(spark, awkward_dir, high=1e6, critical=-1e6, low=-1e6)
    )
    assert (result.filter(like="price_accuracy") == 100).all(axis=None)


def test_explicit_weights_override_inverse_error_weights(spark, awkward_dir, tmp_path):
    result = weighted_ensembles(
        spark, awkward_dir, tmp_path, weights={"flat": 3, "perfect": 1}
    ).where("series_id = 5")
    assert to_pandas(result).weighted.to_numpy() == pytest.approx(
        0.75 * 70.7 + 0.25 * 33.3
    )
    weights = (
        pd.read_parquet(tmp_path / "model_weights")
        .query("series_id == 5")
        .set_index("model")
        .weight
    )
    assert weights.dropna().to_dict() == {"flat": 0.75, "perfect": 0.25}


def test_selection_seed_samples_three_models_reproducibly(spark, awkward_dir, tmp_path):
    selections = []
    for seed in (None, 1, 1):
        weighted_ensembles(spark, awkward_dir, tmp_path, selection_seed=seed)
        weights = pd.read_parquet(tmp_path / "model_weights").query("is_among_best")
        assert (weights.groupby("series_id").mse.count() == 3).all()
        selections.append(set(zip(weights.series_id, weights.model)))
    assert selections[0] != selections[1] == selections[2]


def test_models_can_be_ranked_by_any_standard_metric(spark, awkward_dir):
    ranked = to_pandas(
        metric_rankings(spark, awkward_dir, by=["accuracy_5pct", "peak_mae"])
    ).sort_values("place")
    by_metric = ranked.query("series_id == 1").groupby("metric").value
    assert by_metric.is_monotonic_decreasing.to_dict() == {
        "accuracy_5pct": True,
        "peak_mae": False,
    }
    with pytest.raises(ValueError, match="Unknown metric"):
        metric_rankings(spark, awkward_dir, by=["luck"])
