"""Per-series linear price models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.options import check_choices
from panelcast.models import linear
from panelcast.models.linear import LINEAR_MODELS
from panelcast.operators.panel import Panel
from panelcast.operators.readings import SERIES_MODEL_KEYS
from panelcast.operators.splits import get_test_split, get_train_split
from panelcast.plans import inputs
from panelcast.sources.sinks import OutputWriter
from panelcast.sources.tables import FEATURES

MODELS_TABLE = "models"


def _fit_and_save(
    writer: OutputWriter, split: Panel, model_names: Sequence[str]
) -> DataFrame:
    check_choices("model", model_names, LINEAR_MODELS)
    fitted = linear.fit_linear(
        get_train_split(split),
        FEATURES,
        {name: LINEAR_MODELS[name] for name in model_names},
    )
    return writer.table(MODELS_TABLE, linear.with_feature_names(fitted, FEATURES))


def _fit_and_forecast(
    writer: OutputWriter, data_dir: str, model_names: Sequence[str]
) -> DataFrame:
    split = inputs.load_design_split(writer.spark, data_dir)
    models = _fit_and_save(writer, split, model_names)
    writer.table(
        "test_forecasts",
        linear.to_forecast_log(
            linear.predict_linear(get_test_split(split), FEATURES, models)
        ),
    )
    return models


def linear_ridge_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit least-squares and ridge models for each series and return their standardised coefficients.

    Writes `models` and `test_forecasts`.
    """
    models = _fit_and_forecast(
        OutputWriter(spark, output_dir), data_dir, ["linear_regression", "ridge"]
    )
    return linear.coefficients(models, FEATURES).select(
        *SERIES_MODEL_KEYS, "term", "coefficient"
    )


def lasso_elastic_net_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit lasso and elastic-net models for each series.

    Writes `models` and `test_forecasts`, and lists any fit that did not converge in `not_converged`.
    """
    writer = OutputWriter(spark, output_dir)
    models = _fit_and_forecast(writer, data_dir, ["lasso", "elastic_net"])
    not_converged = models.where(~F.col("converged")).select(*SERIES_MODEL_KEYS)
    writer.report(
        "not_converged", not_converged, {"fits did not converge": F.lit(True)}
    )
    return models.select(
        *SERIES_MODEL_KEYS,
        F.col("n_fitted").alias("n_train"),
        "intercept",
        "objective",
        "weights",
    )


def train_and_save_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    models: Sequence[str] = ("ridge",),
) -> DataFrame:
    """Fit linear models for each series and save them with their imputation values, scalers and training errors.

    Overwrites any models previously saved in `output_dir`.
    """
    return _fit_and_save(
        OutputWriter(spark, output_dir),
        inputs.load_design_split(spark, data_dir),
        models,
    )


def score_with_saved_models(
    spark: SparkSession, data_dir: str, *, model_dir: str, test_rows_only: bool = False
) -> DataFrame:
    """Score design-matrix rows using only the models that `train_and_save_models` saved in `model_dir`.

    Rows do not need a price. With `test_rows_only`, the input is split as in training and only the test set is scored.
    """
    models, features = linear.load_models(spark, f"{model_dir}/{MODELS_TABLE}")
    if test_rows_only:
        scoring_panel = get_test_split(inputs.load_design_split(spark, data_dir))
    else:
        scoring_panel = inputs.load_scoring_rows(spark, data_dir)
    return linear.to_forecast_log(
        linear.predict_linear(scoring_panel, features, models)
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a ridge model for each series, then reload the models and score the test set."""
    model_dir = OutputWriter(spark, output_dir).folder
    train_and_save_models(spark, data_dir, model_dir)
    return score_with_saved_models(
        spark, data_dir, model_dir=model_dir, test_rows_only=True
    ).drop("model")
