"""Daily forecasting with a model that is updated only on drift or performance degradation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.arrow import Group
from panelcast.functions.scatter import ScatterMatrix
from panelcast.functions.solvers import fit_linear_model
from panelcast.operators.panel import SERIES_KEYS, Panel
from panelcast.sources.sinks import OutputWriter
from panelcast.sources.tables import FEATURES
from panelcast.streaming.drift import DRIFT_THRESHOLD, DailyMoments, check_drift
from panelcast.streaming.learning import (
    MODEL_SCHEMA,
    SEEN_ROWS,
    SERIES_DAY_KEYS,
    SUMMARIES,
    update_summaries,
    deserialize_summaries,
)
from panelcast.streaming.monitoring import COMPARISON_WINDOW, DEGRADATION_THRESHOLD
from panelcast.streaming.resuming import replay_days
from panelcast.streaming.tables import (
    FILES_PER_BATCH,
    MicroBatch,
    StreamTable,
    process_available_batches,
)

DAY_SCHEMA = f"""batch_day date, {MODEL_SCHEMA}, mse double, drift boolean, degraded boolean, adaptations bigint,
    n_days bigint, last_adaptation date"""

DAY_HISTORY = StreamTable(
    "day_history", f"series_id bigint, {DAY_SCHEMA}", SERIES_DAY_KEYS, time="batch_day"
)
FORECAST_HISTORY = StreamTable(
    "forecast_history",
    "series_id bigint, ts timestamp, y_true double, y_pred double",
    (*SERIES_KEYS, "ts"),
    time="ts",
)
ADAPTATION_SUMMARY = StreamTable(
    "adaptation_summary",
    "series_id bigint, total_adaptations bigint, adaptation_frequency double, last_adaptation date",
    SERIES_KEYS,
)


@dataclass(frozen=True)
class AdaptationTriggers:
    """Conditions that trigger a model update: drift, or degradation between consecutive windows of `compared` errors."""

    drift_detection: bool
    adaptation: bool
    compared: int

    def has_drifted(self, state: dict, day: int, scatter: ScatterMatrix) -> bool:
        """Return whether drift detection is enabled and the day shows drift."""
        moments = DailyMoments(
            day, scatter.count, scatter.mean, scatter.sample_variance()
        )
        return (
            self.drift_detection
            and check_drift(state, moments, DRIFT_THRESHOLD)["drift"]
        )

    def has_degraded(self, errors: Sequence[float]) -> bool:
        """Return whether adaptation is enabled and mean daily error has degraded relative to the previous window."""
        if not self.adaptation or len(errors) < 2 * self.compared:
            return False
        return fmean(errors[-self.compared :]) > (1 + DEGRADATION_THRESHOLD) * fmean(
            errors[-2 * self.compared : -self.compared]
        )


def _forecast_and_adapt(
    state: dict, day: int, summary: Group, triggers: AdaptationTriggers
) -> list[dict]:
    """Score a day with the prior model, then adapt if triggered. Return a `DAY_SCHEMA` row except on a series' first day."""
    day_scatter = deserialize_summaries(summary)[day]
    has_drifted = triggers.has_drifted(state, day, day_scatter)
    if "learned" not in state:
        state.update(
            learned=astuple(day_scatter),
            errors=[],
            counts={"adaptations": 0, "n_days": 0, "last_adaptation": None},
        )
        return []
    count, mean, root = state["learned"]
    training_scatter = ScatterMatrix(
        count, np.array(mean), np.reshape(root, (-1, len(mean)))
    )
    counts = state["counts"]
    model = fit_linear_model(training_scatter)
    state["errors"] = [*state["errors"], model.mse(day_scatter)][
        -2 * triggers.compared :
    ]
    flags = {"drift": has_drifted, "degraded": triggers.has_degraded(state["errors"])}
    counts["n_days"] += 1
    if any(flags.values()):
        counts.update(
            adaptations=counts["adaptations"] + sum(flags.values()), last_adaptation=day
        )
        state["learned"] = astuple(ScatterMatrix.merge([training_scatter, day_scatter]))
    model_fields = {
        "n_rows": day_scatter.count,
        "intercept": model.intercept,
        "weights": model.weights,
    }
    return [
        {
            "batch_day": day,
            **model_fields,
            "mse": state["errors"][-1],
            **flags,
            **counts,
        }
    ]


def _forecast_rows(batch: MicroBatch, daily_df: DataFrame) -> DataFrame:
    """Forecast every row of the given days using the corresponding day's model."""
    terms = [
        "intercept",
        *(f"weights[{index}] * {name}" for index, name in enumerate(FEATURES)),
    ]
    inputs_df = batch.on_days(SEEN_ROWS, SEEN_ROWS.days_of(daily_df))
    joined_df = Panel.of(inputs_df).join(daily_df, by=["batch_day"]).rows
    return joined_df.select(
        *SERIES_KEYS,
        "ts",
        F.col("price").alias("y_true"),
        F.expr(" + ".join(terms)).alias("y_pred"),
    )


def _summarise_adaptations(daily_df: DataFrame) -> DataFrame:
    return daily_df.groupBy(*SERIES_KEYS).agg(
        F.max("adaptations").alias("total_adaptations"),
        (F.max("adaptations") / F.max("n_days")).alias("adaptation_frequency"),
        F.max("last_adaptation").alias("last_adaptation"),
    )


def realtime_forecast_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    drift_detection: bool = True,
    adaptation: bool = True,
    compared: int = COMPARISON_WINDOW,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Forecast each new day, and train on it only if drift or performance degradation is detected.

    Also maintains row-level forecasts in `forecast_history` and one row per series in `adaptation_summary`.
    """
    step = partial(
        _forecast_and_adapt,
        triggers=AdaptationTriggers(drift_detection, adaptation, compared),
    )

    def process_batch(batch: MicroBatch) -> None:
        changed_df = update_summaries(batch, F.unix_date("batch_day"))
        daily_df = batch.replace(
            DAY_HISTORY, replay_days(batch, SUMMARIES, changed_df, step, DAY_SCHEMA)
        )
        batch.replace(FORECAST_HISTORY, _forecast_rows(batch, daily_df))
        batch.replace(ADAPTATION_SUMMARY, _summarise_adaptations(daily_df))

    output = OutputWriter(spark, output_dir)
    process_available_batches(
        output, data_dir, "model_inputs", process_batch, files_per_batch
    )
    return DAY_HISTORY.read(output).drop(
        "intercept", "weights", "n_days", "last_adaptation"
    )
