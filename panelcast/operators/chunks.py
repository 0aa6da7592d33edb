"""Array kernels on panels, for operations that are slow or impossible with windows and aggregates.

A kernel receives one `Chunk`: either an entire short series, or a bounded slice of a long series plus
the overlap rows it requested. `map_chunks` and `with_kernel_columns` return the kernel's output for each
chunk; `aggregate_chunks` and `aggregate_in_passes` reduce the chunks of a series to one small state.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from panelcast.functions.arrow import Group, KernelResult, apply_to_groups
from panelcast.functions.numeric import coalesce_zero
from panelcast.operators.long_series import CHUNK, LENGTH, POSITION, LongSeries
from panelcast.operators.panel import Panel
from panelcast.sources.workspace import stage

# Maximum number of states merged per task; series with more chunks use a multi-level tree merge.
MERGE_FAN_IN = 64
STATE_SCHEMA = "_state binary"
# Rows per block in `with_kernel_columns`. A trailing window can need hundreds of intermediate values per row.
BLOCK_ROWS = 4096


class Chunk(Group):
    """Consecutive rows of one series, sorted by position.

    The series has `length` rows and is split every `stride` rows. The `own` slice selects this chunk's rows,
    excluding the overlap from neighbouring chunks.
    """

    def __init__(self, group: Group, stride: int | None = None):
        positions = group[POSITION]
        is_sorted = bool((positions[:-1] < positions[1:]).all())
        super().__init__(
            group.table if is_sorted else group.table.take(np.argsort(positions)),
            group.side,
        )
        self.positions = self[POSITION]
        self.length = int(self.first(LENGTH))
        self.stride = stride or self.length
        start = self.first(CHUNK) * stride if stride else 0
        self.own = slice(
            *np.searchsorted(self.positions, [start, start + self.stride]).tolist()
        )

    def passed_on(self, *names: str) -> dict[str, Any]:
        """Return the named columns without overlap rows, for use as pass-through output."""
        return {name: self.table[name][self.own] for name in names}


Kernel = Callable[[Chunk], KernelResult]
Merge = Callable[[list], Any]
Schema = str | StructType


def _make_whole_series_runner(
    panel: Panel, kernel: Kernel, schema: Schema, side: DataFrame | None = None
) -> Callable:
    """Return a function that applies `kernel` to each short series as a single chunk."""

    def run_kernel(group: Group) -> KernelResult:
        return kernel(Chunk(group))

    return lambda df: apply_to_groups(
        df, panel.keys, run_kernel, schema, side, panel.is_gathered
    )


def _run_in_chunks(
    series: LongSeries,
    kernel: Kernel,
    schema: Schema,
    side: DataFrame | None = None,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    stride = series.chunk_rows

    def run_kernel(group: Group) -> KernelResult:
        chunk = Chunk(group, stride)
        return kernel(chunk) if chunk.own.stop > chunk.own.start else []

    side = None if side is None else series.per_chunk(side, series.keys)
    return apply_to_groups(
        series.dealt(series.chunks(before, after), CHUNK),
        [*series.keys, CHUNK],
        run_kernel,
        schema,
        side,
    )


def _project_columns(panel: Panel, columns: Sequence[str]) -> Panel:
    names = list(dict.fromkeys([*panel.keys, POSITION, LENGTH, *columns]))
    return panel.numbered().transform(lambda df: df.select(*names))


def map_chunks(
    panel: Panel,
    columns: Sequence[str],
    kernel: Kernel,
    schema: Schema,
    before: int = 0,
    after: int = 0,
    side: DataFrame | None = None,
) -> DataFrame:
    """Apply `kernel` to each chunk and return its output with the series keys.

    `side` is a side input with a few rows per series, passed to every chunk of that series.
    """
    side = None if side is None else panel.shared(side)
    return _project_columns(panel, columns).gather(
        _make_whole_series_runner(panel, kernel, schema, side),
        lambda series: _run_in_chunks(series, kernel, schema, side, before, after).drop(
            CHUNK
        ),
    )


def with_kernel_columns(
    panel: Panel,
    kernel: Callable[[Chunk], Mapping[str, np.ndarray]],
    output_columns: Sequence[str],
    before: int,
) -> Panel:
    """Add `output_columns` as doubles computed by `kernel`, which returns one value per input row for each.

    The kernel runs on one block at a time, so a value may depend only on its row and the `before` preceding rows.
    """

    def append_columns(chunk: Chunk) -> KernelResult:
        outputs = np.empty((len(output_columns), len(chunk)))
        for start in range(chunk.own.start, chunk.own.stop, BLOCK_ROWS):
            lookback_start = max(start - before, 0)
            end = start + BLOCK_ROWS
            block_result = kernel(Chunk(Group(chunk.table[lookback_start:end])))
            for column, name in zip(outputs, output_columns):
                column[start:end] = block_result[name][start - lookback_start :]
        return {
            **chunk.passed_on(*chunk.table.column_names),
            **dict(zip(output_columns, outputs[:, chunk.own])),
        }

    panel = panel.numbered()
    non_key_fields = [
        field for field in panel.short.schema if field.name not in panel.keys
    ]
    schema = StructType(
        non_key_fields + [StructField(name, DoubleType()) for name in output_columns]
    )
    result = panel.change(
        _make_whole_series_runner(panel, append_columns, schema),
        lambda series: series.shuffled_into(
            _run_in_chunks(series, append_columns, schema, before=before).drop(CHUNK)
        ),
    )
    return replace(result, is_gathered=True)


def _serialise_state(state: Any) -> KernelResult:
    return [{"_state": cloudpickle.dumps(state)}]


def _merge_states(
    panel: Panel,
    states: DataFrame,
    merge: Merge,
    finalise: Callable[[Any], KernelResult],
    schema: str,
) -> DataFrame:
    """Merge each series' chunk states in order, at most `MERGE_FAN_IN` at a time, and finalise the result."""

    def merge_group(group: Group) -> Any:
        return merge(
            [
                cloudpickle.loads(state)
                for state in group["_state"][np.argsort(group["_part"])]
            ]
        )

    states = states.withColumnRenamed(CHUNK, "_part")
    max_part_index = panel.longest // panel.long.chunk_rows
    while max_part_index >= MERGE_FAN_IN:
        states = states.withColumn(CHUNK, F.expr(f"_part div {MERGE_FAN_IN}"))
        states = apply_to_groups(
            states,
            [*panel.keys, CHUNK],
            lambda group: _serialise_state(merge_group(group)),
            STATE_SCHEMA,
        )
        states = states.withColumnRenamed(CHUNK, "_part")
        max_part_index //= MERGE_FAN_IN
    return apply_to_groups(
        states, panel.keys, lambda group: finalise(merge_group(group)), schema
    )


def aggregate_chunks(
    panel: Panel,
    columns: Sequence[str],
    summarise: Callable[[Chunk], Any],
    merge: Merge,
    finalise: Callable[[Any], KernelResult],
    schema: str,
    before: int = 0,
    build_side_input: Callable[[LongSeries], DataFrame] | None = None,
) -> DataFrame:
    """Compute a custom aggregate per series.

    `summarise` reduces a chunk to a state whose size is independent of the row count, `merge` combines
    the states of consecutive chunks, and `finalise` converts the merged state to output rows.
    For long series, `build_side_input` computes series-level data that each chunk receives as `side`.
    """

    def aggregate_long_series(series: LongSeries) -> DataFrame:
        side = None
        if build_side_input:
            series = series.stored()
            side = stage(build_side_input(series))
        states = _run_in_chunks(
            series,
            lambda chunk: _serialise_state(summarise(chunk)),
            STATE_SCHEMA,
            side,
            before,
        )
        return _merge_states(panel, states, merge, finalise, schema)

    aggregate_short_series = _make_whole_series_runner(
        panel, lambda chunk: finalise(summarise(chunk)), schema
    )
    return _project_columns(panel, columns).gather(
        aggregate_short_series, aggregate_long_series
    )


@dataclass(frozen=True)
class AggregationPass:
    """One pass over a series, as in `aggregate_chunks`, given the previous pass's result (initially None).

    Given this pass's result, `again` returns whether to repeat the pass and `next_reach` returns the number of
    lookback rows the next pass needs. All long series run each pass together, so repeating a pass must leave
    a converged result unchanged.
    """

    summarise: Callable[[Chunk, Any], Any]
    merge: Merge
    conclude: Callable[[Any, Any], Any]
    again: Callable[[Any], bool] = lambda result: False
    next_reach: Callable[[Any], int] = lambda result: 0


def aggregate_in_passes(
    panel: Panel,
    columns: Sequence[str],
    passes: Sequence[AggregationPass],
    schema: str,
    before: int = 0,
) -> DataFrame:
    """Compute a multi-pass aggregate per series. The last pass runs once and produces the output rows.

    Short series run all passes in a single task. Long series need one Spark job per pass.
    """

    def run_all_passes(chunk: Chunk) -> KernelResult:
        result = None
        for agg_pass in passes:
            should_repeat = True
            while should_repeat:
                result = agg_pass.conclude(agg_pass.summarise(chunk, result), result)
                should_repeat = agg_pass.again(result)
        return result

    def run_pass(
        series: LongSeries,
        agg_pass: AggregationPass,
        previous_results: DataFrame | None,
        lookback: int,
        is_last: bool,
    ) -> DataFrame:
        def summarise(chunk: Chunk) -> KernelResult:
            previous_result = (
                None
                if chunk.side is None
                else cloudpickle.loads(chunk.side.first("_state"))
            )
            return _serialise_state(
                (agg_pass.summarise(chunk, previous_result), previous_result)
            )

        def merge(pairs: list) -> tuple:
            return agg_pass.merge([state for state, _ in pairs]), pairs[0][1]

        def finalise(pair: tuple) -> KernelResult:
            result = agg_pass.conclude(*pair)
            if is_last:
                return result
            return [
                {
                    **_serialise_state(result)[0],
                    "_again": agg_pass.again(result),
                    "_reach": agg_pass.next_reach(result),
                }
            ]

        states = _run_in_chunks(
            series,
            summarise,
            STATE_SCHEMA,
            previous_results,
            min(max(before, lookback), panel.longest),
        )
        result_schema = (
            schema if is_last else f"{STATE_SCHEMA}, _again boolean, _reach bigint"
        )
        return _merge_states(panel, states, merge, finalise, result_schema)

    def aggregate_long_series(series: LongSeries) -> DataFrame:
        series = series.stored()
        results = None
        lookback = 0
        for agg_pass in passes[:-1]:
            should_repeat = True
            while should_repeat:
                results = stage(
                    run_pass(series, agg_pass, results, lookback, is_last=False)
                )
                should_repeat, lookback = results.agg(
                    F.bool_or("_again"), coalesce_zero(F.max("_reach"))
                ).first()
        return run_pass(series, passes[-1], results, lookback, is_last=True)

    return _project_columns(panel, columns).gather(
        _make_whole_series_runner(panel, run_all_passes, schema), aggregate_long_series
    )
