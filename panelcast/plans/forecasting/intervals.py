"""Probabilistic forecasts: prediction intervals and quantiles for the test split of every series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numeric import alias_columns
from panelcast.functions.solvers import RIDGE
from panelcast.models import quantile, resampling
from panelcast.models.linear import fit_linear, predict_linear
from panelcast.operators.intervals import Z_SCORE_95, conformal, interval_metrics
from panelcast.operators.long_series import POSITION
from panelcast.operators.metrics import CONFIDENCE, normal_quantile
from panelcast.operators.panel import SERIES_KEYS, Panel
from panelcast.operators.splits import (
    N_TRAIN,
    SEED,
    get_test_split,
    get_train_split,
    training_size,
)
from panelcast.plans import inputs
from panelcast.sources.tables import FEATURES
from panelcast.sources.workspace import staged_result

BOOTSTRAP_REFITS = 100
JACKKNIFE_BLOCKS = 10


def _predict_bootstrap_intervals(
    split: Panel, confidence: float, n_refits: int, seed: int
) -> DataFrame:
    models = resampling.fit_bootstrap(
        get_train_split(split), FEATURES, n_refits, seed=seed
    )
    return resampling.summarise_members(
        get_test_split(split), FEATURES, models, resampling.percentile_band(confidence)
    )


def _predict_jackknife_intervals(
    split: Panel, z_score: float, n_blocks: int
) -> DataFrame:
    models = resampling.fit_jackknife(get_train_split(split), FEATURES, n_blocks)
    return resampling.summarise_members(
        get_test_split(split), FEATURES, models, resampling.normal_band(z_score)
    )


def _predict_quantile_intervals(
    split: Panel, levels: Sequence[float], output_cols: Sequence[str]
) -> DataFrame:
    models = quantile.fit_quantiles(get_train_split(split), FEATURES, levels)
    return quantile.predict_quantiles(
        get_test_split(split), FEATURES, models, output_cols
    )


def _predict_conformal_intervals(split: Panel, confidence: float) -> DataFrame:
    """Compute split conformal intervals: fit on the earlier training rows and calibrate on the later ones."""
    is_fit_row = F.col(POSITION) < training_size(N_TRAIN)
    models = fit_linear(split.section(is_fit_row), FEATURES, {"ridge": RIDGE})
    return conformal(
        predict_linear(split.section(~is_fit_row), FEATURES, models), confidence
    )


def bootstrap_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    refits: int = BOOTSTRAP_REFITS,
    confidence: float = CONFIDENCE,
    seed: int = SEED,
) -> DataFrame:
    """Compute an interval for every test forecast from ridge models refitted on bootstrap samples."""
    return _predict_bootstrap_intervals(
        inputs.load_design_split(spark, data_dir), confidence, refits, seed
    )


def jackknife_intervals(
    spark: SparkSession, data_dir: str, *, blocks: int = JACKKNIFE_BLOCKS
) -> DataFrame:
    """Compute an interval for every test forecast from leave-one-block-out refits on the training split."""
    return _predict_jackknife_intervals(
        inputs.load_design_split(spark, data_dir, min_train=blocks), Z_SCORE_95, blocks
    )


def quantile_regression_forecast(
    spark: SparkSession, data_dir: str, *, levels: Sequence[float] = quantile.LEVELS
) -> DataFrame:
    """Forecast price quantiles for every test row as `q<percent>` columns, with one regression per series and level."""
    output_cols = [f"q{100 * level:g}".replace(".", "_") for level in sorted(levels)]
    return _predict_quantile_intervals(
        inputs.load_design_split(spark, data_dir), levels, output_cols
    )


@staged_result
def interval_method_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    confidence: float = CONFIDENCE,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate bootstrap, jackknife, quantile and conformal intervals on the same test split of every series.

    Bootstrap and jackknife intervals capture only the model's sampling variability, not the noise in the
    price, so their coverage is expected to be well below `confidence`.
    """
    split = inputs.load_design_split(
        spark, data_dir, min_train=JACKKNIFE_BLOCKS
    ).staged()
    interval_cols = ("y_lower", "y_pred", "y_upper")
    forecasts_by_method = {
        "bootstrap": _predict_bootstrap_intervals(
            split, confidence, BOOTSTRAP_REFITS, seed
        ),
        "jackknife": _predict_jackknife_intervals(
            split, normal_quantile(confidence), JACKKNIFE_BLOCKS
        ),
        "quantile": _predict_quantile_intervals(
            split, ((1 - confidence) / 2, 0.5, (1 + confidence) / 2), interval_cols
        ),
        "conformal": _predict_conformal_intervals(split, confidence),
    }
    labelled_dfs = [
        df.select(*SERIES_KEYS, F.lit(method).alias("method"), "y_true", *interval_cols)
        for method, df in forecasts_by_method.items()
    ]
    metric_exprs = interval_metrics(confidence).measures
    return (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy(*SERIES_KEYS, "method")
        .agg(*alias_columns(metric_exprs))
    )
