"""Multi-step price forecasting from design-matrix features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numeric import alias_columns
from panelcast.functions.solvers import Penalty
from panelcast.models.autoregression import STRATEGIES
from panelcast.models.linear import linear_models, with_feature_names
from panelcast.models.multi_step import fit_horizons, forecast_horizons
from panelcast.operators.metrics import error_metrics
from panelcast.operators.outlook import HORIZON
from panelcast.operators.readings import SERIES_MODEL_KEYS
from panelcast.operators.splits import get_test_split, get_train_split
from panelcast.plans import inputs
from panelcast.sources.sinks import OutputWriter
from panelcast.sources.tables import FEATURES
from panelcast.sources.workspace import stage, temporary_stages


@temporary_stages()
def feature_multi_step_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    regressors: Sequence[str] | Mapping[str, Penalty] = ("ridge",),
    strategies: Sequence[str] = STRATEGIES,
    horizon: int = HORIZON,
    average: str = "mean",
) -> DataFrame:
    """Generate a feature-based multi-step forecast from each test timestamp, save the runs and evaluate each horizon.

    `average` sets the ensemble aggregation: 'mean' or 'median'. Writes `models`, a `report` with additional metrics,
    and the forecast runs as the input table `horizon_forecasts`.
    """
    writer = OutputWriter(spark, output_dir)
    split = inputs.load_design_split(spark, data_dir)
    fitted = fit_horizons(
        get_train_split(split), FEATURES, linear_models(regressors), strategies, horizon
    )
    models = writer.table("models", with_feature_names(fitted, FEATURES))
    runs = stage(
        forecast_horizons(get_test_split(split), FEATURES, models, horizon, average)
    )
    run_id = F.monotonically_increasing_id().alias("run_id")
    writer.table(
        "horizon_forecasts.parquet",
        runs.select(run_id, *SERIES_MODEL_KEYS, "origin_ts", "predictions"),
    )

    pairs = F.arrays_zip(
        F.col("actuals").alias("y_true"), F.col("predictions").alias("y_pred")
    )
    exploded = runs.select(
        *SERIES_MODEL_KEYS, F.posexplode(pairs).alias("_step", "_pair")
    )
    forecasts = exploded.select(
        *SERIES_MODEL_KEYS, (F.col("_step") + 1).alias("horizon"), "_pair.*"
    ).dropna()
    keys = [*SERIES_MODEL_KEYS, "horizon"]
    metrics = error_metrics().only("n_rows", "rmse", "mae", "mse", "mape", "r2")
    scores = (
        forecasts.groupBy(*keys)
        .agg(*alias_columns(metrics.measures))
        .join(models.select(*keys, "n_train"), keys, "left")
    )
    return writer.table("report", scores).select(
        *keys, "n_train", "n_rows", "rmse", "mae"
    )
