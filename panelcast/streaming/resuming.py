"""State snapshots and replay for computations that process each series' days in order.

Each series keeps a snapshot of its state before its latest day, and increasingly sparse snapshots for older days.
A batch resumes from the latest snapshot before its earliest change: one day back for in-order rows, and a small
multiple of the delay for late rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.arrow import Group, KernelResult, apply_to_groups
from panelcast.operators.panel import SERIES_KEYS
from panelcast.sources.workspace import stage
from panelcast.streaming.tables import MicroBatch, StreamTable

RESUME_POINT_SCHEMA = "before_day int, last_day int, state string"
RESUME_POINTS = StreamTable(
    "resume_points", f"series_id bigint, {RESUME_POINT_SCHEMA}", SERIES_KEYS
)

# Updates the state (initially empty) in place from one epoch day's rows and returns that day's results.
DayStep = Callable[[dict[str, Any], int, Group], list[dict]]


def select_days_to_retain(days: Iterable[int], last_day: int) -> set[int]:
    """Bucket days by age in powers of two and return the earliest and latest day of each bucket."""
    day_buckets = [(day, (last_day - day).bit_length()) for day in sorted(days)]
    return {
        day
        for pairs in (day_buckets, reversed(day_buckets))
        for day in {bucket: day for day, bucket in pairs}.values()
    }


def _replay_series(series: Group, time_col: str, step: DayStep) -> KernelResult:
    """Replay a series and return its results from the earliest changed day onward, followed by its new resume points."""
    first_changed_day = series.side.first("_since")
    first_day = series.side.first("_first_day")
    snapshots = {
        int(day): state
        for day, state in zip(series.side["before_day"], series.side["state"])
        if day <= first_changed_day
    }
    sorted_table = series.table.sort_by(time_col)
    days, offsets, counts = np.unique(
        sorted_table[time_col].cast(pa.int32()).to_numpy(),
        return_index=True,
        return_counts=True,
    )
    days = days.tolist()

    state = json.loads(snapshots.get(first_day, "{}"))
    retained_days = select_days_to_retain([*snapshots, *days], days[-1])
    results = []
    for day, offset, count in zip(days, offsets, counts):
        if day in retained_days:
            snapshots[day] = json.dumps(state, default=lambda array: array.tolist())
        day_results = step(state, day, Group(sorted_table.slice(offset, count)))
        if day >= first_changed_day:
            results += day_results
    return results + [
        {"before_day": day, "last_day": days[-1], "state": snapshots[day]}
        for day in retained_days
    ]


def replay_days(
    batch: MicroBatch,
    table: StreamTable,
    changed_df: DataFrame,
    step: DayStep,
    schema: str,
) -> DataFrame:
    """Apply `step` to `table` day by day and return each series' results from its earliest day in `changed_df` onward.

    Expects only a few rows per series and day. State must be JSON-serializable; arrays are restored as lists.
    """
    affected_df = changed_df.groupBy(*SERIES_KEYS).agg(
        F.min(table.day()).alias("_since"), F.max(table.day()).alias("_until")
    )
    resume_points_df = affected_df.join(
        batch.read(RESUME_POINTS, affected_df.select(*SERIES_KEYS)),
        list(SERIES_KEYS),
        "left",
    )
    valid_resume_day = F.when(
        F.col("before_day") <= F.col("_since"), F.col("before_day")
    )
    first_day = F.coalesce(
        F.max(valid_resume_day).over(Window.partitionBy(*SERIES_KEYS)), "_since"
    )
    spans_df = stage(
        resume_points_df.withColumns(
            {"_first_day": first_day, "_last_day": F.greatest("last_day", "_until")}
        )
    )

    inputs_df = batch.read_spans(table, spans_df, SERIES_KEYS)
    combined_schema = f"{schema}, {RESUME_POINT_SCHEMA}"
    replayed_df = stage(
        apply_to_groups(
            inputs_df,
            SERIES_KEYS,
            lambda series: _replay_series(series, table.time, step),
            combined_schema,
            spans_df,
        )
    )
    resume_point_columns = ("before_day", "last_day", "state")
    batch.replace(
        RESUME_POINTS,
        replayed_df.where("state is not null").select(
            *SERIES_KEYS, *resume_point_columns
        ),
    )
    return replayed_df.where("state is null").drop(*resume_point_columns)
