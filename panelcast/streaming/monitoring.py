"""Forecast error monitoring for deployed models, updated as actuals arrive."""

from __future__ import annotations

from functools import partial
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions.arrow import Group
from panelcast.functions.clock import hour_start, utc_date
from panelcast.functions.numeric import EPSILON, TIE_DECIMALS, alias_columns
from panelcast.operators.long_series import LENGTH, POSITION
from panelcast.operators.metrics import error
from panelcast.operators.panel import SERIES_KEYS, Panel
from panelcast.operators.readings import SERIES_MODEL_KEYS, clean_forecast_log
from panelcast.sources.sinks import OutputWriter
from panelcast.sources.workspace import stage
from panelcast.streaming.resuming import replay_days
from panelcast.streaming.tables import (
    FILES_PER_BATCH,
    MicroBatch,
    StreamTable,
    process_available_batches,
)

# A model has degraded if its mean error in the latest window exceeds the previous window's by this relative threshold.
COMPARISON_WINDOW = 100
DEGRADATION_THRESHOLD = 0.1
LOOKBACK_RETENTION_FACTOR = 4

SEEN_FORECASTS = StreamTable(
    "seen_forecasts",
    "series_id bigint, model string, ts timestamp, y_true double, y_pred double",
    (*SERIES_MODEL_KEYS, "ts"),
    time="ts",
    append_only=True,
)
HOURLY_ERRORS = StreamTable(
    "hourly_errors",
    "series_id bigint, model string, hour_start timestamp, n_rows bigint, mse double",
    (*SERIES_MODEL_KEYS, "hour_start"),
    time="hour_start",
)
PERFORMANCE_HISTORY = StreamTable(
    "performance_history",
    f"{HOURLY_ERRORS.schema}, recent_mse double, previous_mse double, needs_adaptation boolean",
    HOURLY_ERRORS.keys,
    time="hour_start",
)
# The first hour of each model's history and the sorted hours of its most recent updates.
LATEST_UPDATES = StreamTable(
    "latest_updates",
    "series_id bigint, model string, first_hour timestamp, hours array<timestamp>",
    SERIES_MODEL_KEYS,
)
DAILY_ERRORS = StreamTable(
    "daily_errors",
    "series_id bigint, model string, batch_day date, n_rows bigint, mse double",
    (*SERIES_MODEL_KEYS, "batch_day"),
    time="batch_day",
)
WEIGHT_SCHEMA = (
    "batch_day date, model string, avg_mse double, removed boolean, weight double"
)
WEIGHT_HISTORY = StreamTable(
    "weight_history",
    f"series_id bigint, {WEIGHT_SCHEMA}",
    (*SERIES_KEYS, "batch_day"),
    time="batch_day",
)
ACTIVE_MODELS = StreamTable(
    "active_models",
    "series_id bigint, batch_day date, model string, weight double",
    SERIES_KEYS,
)


def _update_error_metrics(
    batch: MicroBatch, table: StreamTable, period: Column
) -> DataFrame:
    """Merge the batch's new forecasts into the per-period mean squared error and return the updated rows."""
    count = F.col("n_rows")
    row_metrics = {
        table.keys[-1]: period,
        "n_rows": F.lit(1).cast("bigint"),
        "mse": error() * error(),
    }
    aggregates = {
        "n_rows": F.sum(count),
        "mse": F.sum(count * F.col("mse")) / F.sum(count),
    }
    errors_df = batch.add_unseen(SEEN_FORECASTS, clean_forecast_log(batch.rows)).select(
        *SERIES_MODEL_KEYS, *alias_columns(row_metrics)
    )
    return batch.merge(
        table,
        errors_df,
        lambda df: df.groupBy(*table.keys).agg(*alias_columns(aggregates)),
    )


def flag_degradation(
    updates: Panel,
    window_size: int = COMPARISON_WINDOW,
    threshold: float = DEGRADATION_THRESHOLD,
) -> DataFrame:
    """Add the rolling mean `mse` of the latest and previous windows, and flag relative increases above `threshold`."""

    def build_rolling_means(window: WindowSpec) -> dict[str, Column]:
        recent_mse = F.when(
            F.col(POSITION) >= window_size - 1,
            F.avg("mse").over(window.rowsBetween(1 - window_size, 0)),
        )
        return {
            "recent_mse": recent_mse,
            "previous_mse": F.lag(recent_mse, window_size).over(window),
        }

    is_degraded = F.coalesce(
        F.col("recent_mse") > (1 + threshold) * F.col("previous_mse"), F.lit(False)
    )
    rolling_df = updates.with_windows(
        build_rolling_means, before=2 * window_size - 1
    ).rows
    return rolling_df.withColumn("needs_adaptation", is_degraded).drop(POSITION, LENGTH)


def _get_updates_to_recompute(
    batch: MicroBatch, changed_df: DataFrame, reach: int
) -> DataFrame:
    """Return each model's hourly errors starting `reach` rows before its earliest changed hour, added as `_since`.

    The latest `LOOKBACK_RETENTION_FACTOR * reach` update hours are retained. Only a lookback past them reads the full history.
    """
    keys = list(SERIES_MODEL_KEYS)
    hour = F.col("hour_start")
    affected_df = changed_df.groupBy(keys).agg(
        F.min(hour).alias("_since"), F.collect_list(hour).alias("_changed")
    )
    lookback_df = affected_df.join(
        batch.read(LATEST_UPDATES, affected_df.select(keys)), keys, "left"
    )
    lookback_start = F.try_element_at(
        F.filter("hours", lambda hour: hour < F.col("_since")), F.lit(-reach)
    )
    hours = F.sort_array(F.coalesce(F.array_union("hours", "_changed"), "_changed"))
    first_hour = F.least("first_hour", "_since")
    columns = {
        "_first_day": F.unix_date(utc_date(F.coalesce(lookback_start, first_hour))),
        "_last_day": F.unix_date(utc_date(F.array_max(hours))),
        "first_hour": first_hour,
        "hours": F.reverse(
            F.slice(F.reverse(hours), 1, LOOKBACK_RETENTION_FACTOR * reach)
        ),
    }
    spans_df = stage(lookback_df.select(*keys, "_since", *alias_columns(columns)))
    batch.replace(LATEST_UPDATES, spans_df.select(*keys, "first_hour", "hours"))
    return batch.read_spans(HOURLY_ERRORS, spans_df, keys).join(
        spans_df.select(*keys, "_since"), keys
    )


def stream_performance_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    compared: int = COMPARISON_WINDOW,
    worsening: float = DEGRADATION_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each model's hourly error history and flag the hours with degraded performance."""

    def process_batch(batch: MicroBatch) -> None:
        updates_df = _get_updates_to_recompute(
            batch,
            _update_error_metrics(batch, HOURLY_ERRORS, hour_start()),
            reach=2 * compared - 1,
        )
        history_df = flag_degradation(
            Panel.of(updates_df, SERIES_MODEL_KEYS, "hour_start"), compared, worsening
        )
        batch.replace(
            PERFORMANCE_HISTORY, history_df.where("hour_start >= _since").drop("_since")
        )

    output = OutputWriter(spark, output_dir)
    process_available_batches(
        output, data_dir, "forecast_log", process_batch, files_per_batch
    )
    return PERFORMANCE_HISTORY.read(output)


def _update_ensemble_weights(
    state: dict, day: int, errors: Group, memory_days: int, worst_ratio: float
) -> list[dict]:
    """Compute one day's weights for a series' active models. `state` tracks recent errors and retired models."""
    recent_errors = state.setdefault("recent", {})
    retired_models = state.setdefault("retired", [])
    for model, mse in sorted(zip(errors["model"], errors["mse"].tolist())):
        if model not in retired_models:
            recent_errors[model] = [*recent_errors.get(model, ()), mse][-memory_days:]
    avg_mse = {model: fmean(history) for model, history in recent_errors.items()}
    if 0 < worst_ratio * min(avg_mse.values()) < max(avg_mse.values()):
        retired_models.append(
            max((round(mse, TIE_DECIMALS), model) for model, mse in avg_mse.items())[1]
        )
        del recent_errors[retired_models[-1]]
    raw_weights = {
        model: 0.0 if model in retired_models else 1 / (mse + EPSILON)
        for model, mse in avg_mse.items()
    }
    total_weight = sum(raw_weights.values())
    return [
        {
            "batch_day": day,
            "model": model,
            "avg_mse": avg_mse[model],
            "removed": not weight,
            "weight": weight / total_weight,
        }
        for model, weight in raw_weights.items()
    ]


def stream_adaptive_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    memory_days: int = 50,
    worst_ratio: float = 1.2,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Weight each series' models daily by inverse recent MSE, retiring the worst if it exceeds `worst_ratio` times the best.

    After every micro-batch, `active_models` holds the remaining models and their weights.
    """
    if worst_ratio < 1:
        raise ValueError(
            "The worst ratio must be at least 1, or even the best model would be retired."
        )
    reweight = partial(
        _update_ensemble_weights, memory_days=memory_days, worst_ratio=worst_ratio
    )

    def process_batch(batch: MicroBatch) -> None:
        changed_df = _update_error_metrics(batch, DAILY_ERRORS, utc_date())
        weights_df = batch.replace(
            WEIGHT_HISTORY,
            replay_days(batch, DAILY_ERRORS, changed_df, reweight, WEIGHT_SCHEMA),
        )
        last_days_df = weights_df.groupBy(*SERIES_KEYS).agg(
            F.max("batch_day").alias("batch_day")
        )
        active_df = weights_df.join(last_days_df, [*SERIES_KEYS, "batch_day"]).where(
            ~F.col("removed")
        )
        batch.replace(ACTIVE_MODELS, active_df.drop("avg_mse", "removed"))

    output = OutputWriter(spark, output_dir)
    process_available_batches(
        output, data_dir, "forecast_log", process_batch, files_per_batch
    )
    return WEIGHT_HISTORY.read(output)
