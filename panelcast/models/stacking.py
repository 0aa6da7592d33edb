"""Stacks linear base models with a regression on their out-of-fold forecasts.

A linear model's forecasts are a linear combination of its inputs, so the scatter matrix of a fold's forecasts
can be derived from that of the fold. The base models and meta-model are therefore all fitted in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrow import KernelResult
from panelcast.functions.scatter import ScatterMatrix
from panelcast.functions.solvers import RIDGE, LinearFit, Penalty, fit_linear_model
from panelcast.models.linear import (
    PARAMETER_SCHEMA,
    Scaler,
    fit_from_parts,
    predict_linear,
)
from panelcast.models.resampling import all_but
from panelcast.operators.panel import Panel
from panelcast.operators.splits import FOLDS, N_TRAIN, contiguous_fold


@dataclass(frozen=True)
class BaseModel:
    """A linear model on a subset of the features."""

    features: Sequence[str]
    penalty: Penalty = RIDGE


def fit_stack(
    training: Panel,
    features: Sequence[str],
    base_models: Mapping[str, BaseModel],
    n_folds: int = FOLDS,
) -> DataFrame:
    """Return one row per series and base model, refitted on all rows, with `stack_weight` and `stack_intercept`."""
    masks = [
        np.diag([*(float(name in base.features) for name in features), 1.0])
        for base in base_models.values()
    ]

    def fit_base_models(scatter: ScatterMatrix) -> list[LinearFit]:
        return [
            fit_linear_model(scatter.combine(mask), base.penalty)
            for mask, base in zip(masks, base_models.values())
        ]

    def build_meta_scatter(
        scatter: ScatterMatrix, fits: list[LinearFit]
    ) -> ScatterMatrix:
        weights = np.column_stack(
            [
                *(np.append(fit.weights, 0) for fit in fits),
                np.eye(len(features) + 1)[-1],
            ]
        )
        return scatter.combine(weights, np.array([*(fit.intercept for fit in fits), 0]))

    def finalise(raw_scatters: dict[int, ScatterMatrix]) -> KernelResult:
        scaler = Scaler.fit(ScatterMatrix.merge(raw_scatters.values()))
        scatters = {
            fold: scaler.apply(scatter) for fold, scatter in raw_scatters.items()
        }
        oof_scatters = [
            build_meta_scatter(scatter, fit_base_models(all_but(scatters, fold)))
            for fold, scatter in scatters.items()
        ]
        meta_model = fit_linear_model(ScatterMatrix.merge(oof_scatters), Penalty())
        return [
            {
                "model": name,
                "stack_weight": weight,
                "stack_intercept": meta_model.intercept,
                **scaler.parameters(fit),
            }
            for name, weight, fit in zip(
                base_models,
                meta_model.weights,
                fit_base_models(ScatterMatrix.merge(scatters.values())),
            )
        ]

    schema = (
        f"model string, stack_weight double, stack_intercept double, {PARAMETER_SCHEMA}"
    )
    return fit_from_parts(
        training, features, contiguous_fold(N_TRAIN, n_folds), finalise, schema
    )


def predict_stack(
    panel: Panel, features: Sequence[str], stack: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Return each row's stacked forecast, plus the forecast and weight of each base model in `model_names`."""
    aggregations = {
        f"{prefix}_{name}": F.max(F.when(F.col("model") == name, F.col(source_col)))
        for prefix, source_col in (("pred", "y_pred"), ("weight", "stack_weight"))
        for name in model_names
    }
    aggregations["y_pred"] = F.max("stack_intercept") + F.sum(
        F.col("stack_weight") * F.col("y_pred")
    )
    return predict_linear(panel, features, stack).aggregate(
        aggregations, by=[panel.order]
    )
