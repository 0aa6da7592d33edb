"""Drift detection for the feature and price distributions of each series.

A day's reference day depends on all preceding days. A late row therefore updates its day's moments and
triggers a replay from that day onward. The replay reads one aggregate row per day, regardless of input volume.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.arrow import Group
from panelcast.sources.sinks import OutputWriter
from panelcast.streaming.learning import (
    COLUMNS,
    SEEN_ROWS,
    SERIES_DAY_KEYS,
    ingest_new_rows,
)
from panelcast.streaming.resuming import replay_days
from panelcast.streaming.tables import (
    FILES_PER_BATCH,
    MicroBatch,
    StreamTable,
    process_available_batches,
)

DRIFT_THRESHOLD = 0.1
DRIFT_SCHEMA = "batch_day date, reference_day date, drift_score double, drift boolean"

DAILY_MOMENTS = StreamTable(
    "daily_moments",
    "series_id bigint, batch_day date, n_rows bigint, mean array<double>, variance array<double>",
    SERIES_DAY_KEYS,
    time="batch_day",
)
DRIFT_HISTORY = StreamTable(
    "drift_history",
    f"series_id bigint, {DRIFT_SCHEMA}",
    SERIES_DAY_KEYS,
    time="batch_day",
)


class DailyMoments(NamedTuple):
    """Row count and per-column mean and sample variance for one epoch day."""

    day: int
    n_rows: int
    mean: np.ndarray
    variance: np.ndarray

    def distance(self, other: DailyMoments) -> float | None:
        """Return the mean absolute difference in means plus that in variances, or None if either day has under two rows."""
        if min(self.n_rows, other.n_rows) < 2:
            return None
        return float(
            np.abs(self.mean - other.mean).mean()
            + np.abs(self.variance - other.variance).mean()
        )


def check_drift(state: dict, current: DailyMoments, threshold: float) -> dict:
    """Compare a day with the last drift-free day, tracked in `state`, and return a `DRIFT_SCHEMA` row."""
    reference = DailyMoments(*state["last_calm"]) if "last_calm" in state else None
    score = current.distance(reference) if reference else None
    has_drifted = score is not None and score > threshold
    if not has_drifted:
        state["last_calm"] = current
    comparison = {
        "reference_day": reference.day if reference else None,
        "drift_score": score,
    }
    return {"batch_day": current.day, **comparison, "drift": has_drifted}


def _update_moments(batch: MicroBatch) -> DataFrame:
    """Recompute, store and return the moments of each series and day with new rows in the batch."""
    affected_keys_df = ingest_new_rows(batch).select(*SERIES_DAY_KEYS).distinct()
    inputs_df = batch.on_days(SEEN_ROWS, SEEN_ROWS.days_of(affected_keys_df))
    moments_df = inputs_df.groupBy(*SERIES_DAY_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.array(*map(F.avg, COLUMNS)).alias("mean"),
        F.array(*map(F.var_samp, COLUMNS)).alias("variance"),
    )
    # Join after aggregating to avoid skew: a high-volume day would otherwise land in a single task.
    return batch.replace(
        DAILY_MOMENTS, moments_df.join(affected_keys_df, list(SERIES_DAY_KEYS))
    )


def stream_drift_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = DRIFT_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a history of daily feature and price drift scores, measured against the last drift-free day."""

    def check_day(state: dict, day: int, moments: Group) -> list[dict]:
        return [
            check_drift(
                state,
                DailyMoments(day, *map(moments.first, ("n_rows", "mean", "variance"))),
                threshold,
            )
        ]

    def process_batch(batch: MicroBatch) -> None:
        batch.replace(
            DRIFT_HISTORY,
            replay_days(
                batch, DAILY_MOMENTS, _update_moments(batch), check_day, DRIFT_SCHEMA
            ),
        )

    output = OutputWriter(spark, output_dir)
    process_available_batches(
        output, data_dir, "model_inputs", process_batch, files_per_batch
    )
    return DRIFT_HISTORY.read(output)
