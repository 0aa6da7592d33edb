"""One linear model per series: least squares, ridge, lasso and elastic net.

Training takes a single pass. Missing values enter the scatter matrix as zeros with an indicator column, so
mean imputation and standardisation reduce to a change of basis once the means are known.
Scoring is a join with the model table followed by a native column expression.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.arrow import KernelResult
from panelcast.functions.options import check_choices
from panelcast.functions.scatter import (
    RANK_CUTOFF,
    ScatterMatrix,
    merge_by_label,
    scatter_by_label,
)
from panelcast.functions.solvers import RIDGE, LinearFit, Penalty, fit_linear_model
from panelcast.operators.chunks import Chunk, aggregate_chunks
from panelcast.operators.panel import SERIES_KEYS, Panel
from panelcast.operators.scaling import scaled_feature_sql

LINEAR_MODELS = {
    "linear_regression": Penalty(),
    "ridge": RIDGE,
    "lasso": Penalty(alpha=0.1, l1_ratio=1.0),
    "elastic_net": Penalty(alpha=0.1, l1_ratio=0.5),
}

# Model columns required for scoring. Arrays are in feature order.
PARAMETERS = ("fill", "centre", "scale", "weights", "intercept")
PARAMETER_SCHEMA = "fill array<double>, centre array<double>, scale array<double>, weights array<double>, intercept double"


def linear_models(models: Sequence[str] | Mapping[str, Penalty]) -> dict[str, Penalty]:
    """Return penalties by model name, either copied from a mapping or looked up in `LINEAR_MODELS`."""
    if isinstance(models, Mapping):
        return dict(models)
    check_choices("linear model", models, LINEAR_MODELS)
    return {name: LINEAR_MODELS[name] for name in models}


def design_with_missing_indicators(chunk: Chunk, features: Sequence[str]) -> np.ndarray:
    """Build a matrix of the zero-filled features, one missing indicator per feature, and the price."""
    values = chunk.matrix(features)
    is_missing = np.isnan(values)
    return np.column_stack(
        [np.where(is_missing, 0.0, values), is_missing, chunk["price"]]
    )


@dataclass(frozen=True)
class Scaler:
    """Imputation and scaling parameters for one series. `varies` flags features that are non-constant in training."""

    fill: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    varies: np.ndarray

    @classmethod
    def fit(cls, raw_scatter: ScatterMatrix, standardise: bool = True) -> Scaler:
        """Compute means and population standard deviations from a `design_with_missing_indicators` scatter matrix."""
        n_features = len(raw_scatter.mean) // 2
        observed_rate = 1 - raw_scatter.mean[n_features:-1]
        fill = np.divide(
            raw_scatter.mean[:n_features],
            observed_rate,
            out=np.zeros(n_features),
            where=observed_rate > 0,
        )
        imputed_root = (
            raw_scatter.root[:, :n_features] + fill * raw_scatter.root[:, n_features:-1]
        )
        std = np.linalg.norm(imputed_root, axis=0) / np.sqrt(raw_scatter.count)
        varies = std > RANK_CUTOFF * np.abs(fill)
        if standardise:
            return cls(fill, fill, np.where(varies, std, 1.0), varies)
        return cls(fill, np.zeros(n_features), np.ones(n_features), varies)

    def apply(self, raw_scatter: ScatterMatrix) -> ScatterMatrix:
        """Return the scatter matrix of the imputed, scaled features and the price. Constant features become 0."""
        multiplier = self.varies / self.scale
        n_features = len(self.fill)
        basis = np.zeros((2 * n_features + 1, n_features + 1))
        basis[:-1, :-1] = np.vstack(
            [np.diag(multiplier), np.diag(multiplier * self.fill)]
        )
        basis[-1, -1] = 1
        return raw_scatter.combine(basis, np.append(-multiplier * self.centre, 0))

    def transform(self, values: np.ndarray) -> np.ndarray:
        """Impute and scale a feature matrix."""
        return (
            self.varies
            * (np.where(np.isnan(values), self.fill, values) - self.centre)
            / self.scale
        )

    def parameters(self, fit: LinearFit) -> dict:
        """Return the `PARAMETERS` of a model fitted on this scaler's output."""
        return dict(
            zip(
                PARAMETERS,
                (self.fill, self.centre, self.scale, fit.weights, fit.intercept),
            )
        )


def fit_from_parts(
    panel: Panel,
    features: Sequence[str],
    part_id: Column,
    finalise: Callable[[dict[int, ScatterMatrix]], KernelResult],
    schema: str,
) -> DataFrame:
    """Compute a scatter matrix per series and `part_id` (e.g. fold), then call `finalise` to fit the models.

    The rows are read once, regardless of the number of folds, penalties or refits.
    """
    return aggregate_chunks(
        panel.numbered().with_columns({"_part": part_id}),
        [*features, "price", "_part"],
        lambda chunk: scatter_by_label(
            design_with_missing_indicators(chunk, features), chunk["_part"]
        ),
        merge_by_label,
        finalise,
        schema,
    )


def fit_linear(
    training: Panel,
    features: Sequence[str],
    models: Mapping[str, Penalty],
    standardise: bool = True,
) -> DataFrame:
    """Fit the models and return one row per series and model with `PARAMETERS`, training error and convergence flag.

    A model that raises `LinAlgError` for a series is skipped for that series only.
    """

    def finalise(scatters: dict[int, ScatterMatrix]) -> KernelResult:
        scaler = Scaler.fit(scatters[0], standardise)
        scaled_scatter = scaler.apply(scatters[0])
        fits = {}
        for name, penalty in models.items():
            with suppress(np.linalg.LinAlgError):
                fits[name] = fit_linear_model(scaled_scatter, penalty)
        return [
            {
                "model": name,
                "n_fitted": scaled_scatter.count,
                "train_mse": fit.mse(scaled_scatter),
                "objective": models[name].objective(fit, scaled_scatter),
                "converged": fit.converged,
                **scaler.parameters(fit),
            }
            for name, fit in fits.items()
        ]

    schema = f"model string, n_fitted bigint, train_mse double, objective double, converged boolean, {PARAMETER_SCHEMA}"
    return fit_from_parts(training, features, F.lit(0), finalise, schema)


def feature_contribution(
    features: Sequence[str], subset: Sequence[str] | None = None
) -> Column:
    """Sum the forecast contributions of `subset` (default: all features). Rows must be joined with their model."""
    terms = [
        f"weights[{index}] * {scaled_feature_sql(name, index)}"
        for index, name in enumerate(features)
        if subset is None or name in subset
    ]
    return F.expr(" + ".join(terms) or "0D")


def predict_linear(
    panel: Panel, features: Sequence[str], models: DataFrame, by: Sequence[str] = ()
) -> Panel:
    """Score each row with every model of its series, returning `y_true`, `y_pred` and the model's metadata columns."""
    metadata_cols = [
        name for name in models.columns if name not in (*panel.keys, *PARAMETERS)
    ]
    forecast = F.col("intercept") + feature_contribution(features)
    return panel.join(models, by).select(
        *metadata_cols, F.col("price").alias("y_true"), forecast.alias("y_pred")
    )


def to_forecast_log(forecasts: Panel) -> DataFrame:
    """Select the columns of the forecast log schema."""
    return forecasts.rows.select(*SERIES_KEYS, "model", "ts", "y_true", "y_pred")


def coefficients(models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode each model into one row per `term` (the intercept or a feature) with its `coefficient`."""
    values = F.concat(F.array("intercept"), "weights")
    coefficients_by_term = F.map_from_arrays(F.lit(["intercept", *features]), values)
    return models.select(
        "*", F.explode(coefficients_by_term).alias("term", "coefficient")
    )


def with_feature_names(models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Store the feature names in the `weights` column metadata so they are saved with the model table."""
    return models.withMetadata("weights", {"features": list(features)})


def load_models(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Read a saved model table and the names of its features."""
    try:
        models = spark.read.parquet(path)
    except AnalysisException as error:
        raise FileNotFoundError(
            f"No saved models in {path}: train and save them first."
        ) from error
    if (
        not set(PARAMETERS) <= set(models.columns)
        or "features" not in models.schema["weights"].metadata
    ):
        raise ValueError(f"{path} does not hold saved models.")
    return models, models.schema["weights"].metadata["features"]
