"""Autoregressive models: order selection and multi-step forecasting, each in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.arrow import KernelResult
from panelcast.functions.numeric import to_indicator, round_for_ranking
from panelcast.functions.options import check_choices
from panelcast.functions.scatter import RANK_CUTOFF, ScatterMatrix
from panelcast.functions.solvers import RIDGE, Penalty, least_squares, fit_linear_model
from panelcast.operators.lags import (
    PERFECT_FIT,
    LagSummary,
    differenced,
    fold_lags,
    lag_rows,
)
from panelcast.operators.outlook import HORIZON
from panelcast.operators.panel import Panel

STRATEGIES = ("direct", "multi_output")


def search_orders(prices: Panel, max_p: int = 5, max_d: int = 2) -> DataFrame:
    """Compute the AIC of every autoregressive order on the same rows and flag the best order per series.

    Only orders without differencing include an intercept. A perfect fit has a null AIC and ranks first.
    """

    def compute_sse_by_order(summary: LagSummary) -> KernelResult:
        noise_floor = RANK_CUTOFF * np.linalg.norm(summary.rows.uncentred_root)
        orders = []
        for d in range(max_d + 1):
            lags = differenced(
                summary.rows.uncentred_root if d else summary.rows.root, d
            )
            for p in range(max_p + 1):
                target, design = lags[:, 0], lags[:, 1 : p + 1]
                residuals = target - design @ least_squares(
                    design, target, noise=noise_floor
                )
                orders.append(
                    {
                        "p": p,
                        "d": d,
                        "n_used": summary.rows.count,
                        "sse": residuals @ residuals,
                    }
                )
        return orders

    fits = fold_lags(
        prices,
        lambda _: max_p + max_d + 1,
        compute_sse_by_order,
        "p int, d int, n_used bigint, sse double",
    )
    sse, n_used = F.col("sse"), F.col("n_used")
    n_parameters = F.col("p") + to_indicator(F.col("d") == 0) + 1
    aic = F.when(sse >= PERFECT_FIT, n_used * F.log(sse / n_used) + 2 * n_parameters)
    rank_window = Window.partitionBy(*prices.keys).orderBy(
        round_for_ranking("aic").asc_nulls_first(), "d", "p"
    )
    return fits.withColumn("aic", aic).withColumn(
        "is_best", F.row_number().over(rank_window) == 1
    )


def _summarise_training_examples(
    summary: LagSummary, n_lags: int, horizon: int, complete_only: bool
) -> ScatterMatrix:
    """Return the scatter matrix of the lagged inputs, newest first, and the price `horizon` rows ahead.

    `summary` covers the rows that have a target for every horizon. Unless `complete_only` is set, the few
    later rows that still have a target for this horizon are rebuilt from `summary.tail` and merged in.
    """
    first_lag_index = summary.width - n_lags
    complete_scatter = summary.rows.columns(
        [*range(first_lag_index, summary.width), first_lag_index - horizon]
    )
    if complete_only:
        return complete_scatter
    tail_rows = lag_rows(summary.tail[1:], n_lags + horizon)
    return ScatterMatrix.merge(
        [
            complete_scatter,
            ScatterMatrix.of(tail_rows[:, [*range(horizon, horizon + n_lags), 0]]),
        ]
    )


def forecast_directly(
    prices: Panel,
    strategies: Sequence[str] = STRATEGIES,
    horizon: int = HORIZON,
    n_lags: int = 24,
    penalty: Penalty = RIDGE,
) -> DataFrame:
    """Forecast from each series' last row with one model per horizon. Series need `n_lags + horizon` rows.

    'direct' trains on all rows that have the horizon's target; 'multi_output' on rows that have every target.
    """
    check_choices("strategy", strategies, STRATEGIES)

    def forecast_step(summary: LagSummary, strategy: str, step: int) -> dict:
        scatter = _summarise_training_examples(
            summary, n_lags, step, complete_only=strategy == "multi_output"
        )
        return {
            "strategy": strategy,
            "horizon": step,
            "origin_ts": summary.last_ts,
            "n_train": scatter.count,
            "y_pred": fit_linear_model(scatter, penalty).predict(
                summary.tail[::-1][:n_lags]
            ),
        }

    def finalise(summary: LagSummary) -> KernelResult:
        if not summary.rows.count:
            return []
        return [
            forecast_step(summary, strategy, step)
            for strategy in strategies
            for step in range(1, horizon + 1)
        ]

    schema = "strategy string, horizon int, origin_ts timestamp, n_train bigint, y_pred double"
    return fold_lags(prices, lambda _: n_lags + horizon, finalise, schema)


def forecast_recursively(
    prices: Panel, horizon: int = HORIZON, n_lags: int = 24, penalty: Penalty = RIDGE
) -> DataFrame:
    """Forecast recursively with a one-step model, using two lag update rules. Series need `n_lags + horizon` rows.

    `y_pred_newest_only` overwrites only the most recent lag; `y_pred_shifted` shifts all lags by one step.
    """

    def finalise(summary: LagSummary) -> KernelResult:
        if summary.rows.count < horizon:
            return []
        model = fit_linear_model(
            _summarise_training_examples(summary, n_lags, 1, complete_only=True),
            penalty,
        )
        overwritten_lags = shifted_lags = summary.tail[::-1][:n_lags]
        records = []
        for step in range(1, horizon + 1):
            overwritten_lags = np.append(
                model.predict(overwritten_lags), overwritten_lags[1:]
            )
            shifted_lags = np.append(model.predict(shifted_lags), shifted_lags[:-1])
            forecasts = {
                "y_pred_newest_only": overwritten_lags[0],
                "y_pred_shifted": shifted_lags[0],
            }
            records.append({"horizon": step, "origin_ts": summary.last_ts, **forecasts})
        return records

    schema = "horizon int, origin_ts timestamp, y_pred_newest_only double, y_pred_shifted double"
    return fold_lags(prices, lambda _: n_lags + 1, finalise, schema)
