"""Ordered operations on series that are too large for a single task.

Range partitioning distributes a long series across the cluster regardless of time skew, and the
per-range row counts determine each row's position. The series is then processed in *chunks*:
fixed-size blocks of consecutive positions. Bounded windows use overlapping rows replicated from
neighbouring chunks; running aggregates are computed within each chunk and combined with a carry-over
derived from one summary row per chunk.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions.numeric import interpolate, alias_columns, coalesce_zero
from panelcast.sources.workspace import stage, get_staged_size_bytes

POSITION = "position"
LENGTH = "length"
CHUNK = "_chunk"

MAX_BROADCAST_BYTES = 4 * 2**20

RankFn = Callable[[Any], Any]
Transform = Callable[[DataFrame], DataFrame]
WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of `value` from the start of the series, or from its end if `backward`."""

    kind: Literal["sum", "max", "last"]
    value: Column
    backward: bool = False

    def over(
        self, partition_cols: Sequence[str], order: str, end: int = Window.currentRow
    ) -> Column:
        """Return the aggregate as a window expression."""
        sort_order = F.desc(order) if self.backward else F.asc(order)
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, end)
        )
        return (
            F.last(self.value, ignorenulls=True)
            if self.kind == "last"
            else self.total(order)
        ).over(window)

    def total(self, order: str) -> Column:
        """Return the aggregate expression for an entire chunk, which requires no sort."""
        if self.kind == "last":
            return (F.min_by if self.backward else F.max_by)(
                self.value, F.when(self.value.isNotNull(), F.col(order))
            )
        return F.sum(self.value) if self.kind == "sum" else F.max(self.value)

    def resume(self, carry: Column, local: Column) -> Column:
        """Merge the carry-over from all preceding chunks with the chunk-local running aggregate."""
        if self.kind == "max":
            return F.greatest(carry, local)
        return (
            F.coalesce(carry + local, local, carry)
            if self.kind == "sum"
            else F.coalesce(local, carry)
        )


def _stage_range_partitions(
    rows: DataFrame, columns: Sequence[str], size: int, tasks: int | None = None
) -> DataFrame:
    """Range-partition by `columns` and stage, adding a `_serial` row ID and an ordered `_range` of at most `size` rows.

    Spark samples the data to choose partition boundaries. Materializing keeps them consistent for all readers.
    """
    partitioned_df = (
        rows.repartitionByRange(tasks, *columns)
        if tasks
        else rows.repartitionByRange(*columns)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*columns)
    indexed_df = sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    return stage(indexed_df).withColumn("_range", F.expr(f"_serial div {size}"))


def _with_range_offsets(ranges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each range's starting offset and the total series length, both derived from `_range_size`."""
    size = F.col("_range_size")
    offset = coalesce_zero(RunningAggregate("sum", size).over(keys, "_range", end=-1))
    return ranges_df.withColumns(
        {"_range_offset": offset, LENGTH: F.sum(size).over(Window.partitionBy(*keys))}
    )


@dataclass(frozen=True)
class LongSeries:
    """The subset of a panel that holds its long series.

    `member` is a predicate that selects these series from any table with their keys. `is_stored` means `rows`
    can be read without a shuffle; otherwise they are staged before any step that reads them twice. `tasks` is
    an explicit partition count, set when one partition per core would be too large.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: str
    longest: int
    chunk_rows: int
    member: Column
    is_stored: bool = False
    tasks: int | None = None

    @property
    def rows_per_summary(self) -> int:
        """The chunk size for partial aggregation, chosen so that it also bounds the number of chunks per series."""
        return max(self.chunk_rows, math.isqrt(self.longest))

    def transform(self, step: Transform) -> LongSeries:
        """Apply a row-wise transformation."""
        return replace(self, rows=step(self.rows))

    def shuffled_into(self, rows: DataFrame) -> LongSeries:
        """Return a copy with the given rows, marked as requiring a shuffle to recompute."""
        return replace(self, rows=rows, is_stored=False)

    def dealt(self, rows: DataFrame, split_col: str) -> DataFrame:
        """Repartition into `tasks` partitions, if set, by the series keys and a fine-grained `split_col`."""
        return (
            rows.repartition(self.tasks, *self.keys, split_col) if self.tasks else rows
        )

    def stored(self) -> LongSeries:
        """Stage the rows for reuse, unless they can already be read without a shuffle."""
        return (
            self
            if self.is_stored
            else replace(self, rows=stage(self.rows), is_stored=True)
        )

    def numbered(self) -> LongSeries:
        """Add each row's zero-based position in its series and the series length, if not already present."""
        if POSITION in self.rows.columns:
            return self
        # Row IDs start at a multiple of 2^33 in each partition, so each range is exactly one partition.
        staged_df = _stage_range_partitions(
            self.rows, [*self.keys, self.order], 2**33, self.tasks
        )
        range_keys = [*self.keys, "_range"]
        sizes = staged_df.groupBy(*range_keys).agg(
            F.count("*").alias("_range_size"), F.min("_serial").alias("_first")
        )
        shift = (F.col("_range_offset") - F.col("_first")).alias("_shift")
        shifts = stage(
            _with_range_offsets(sizes, self.keys).select(*range_keys, shift, LENGTH)
        )
        position = (F.col("_serial") + F.col("_shift")).alias(POSITION)
        indexed_df = staged_df.join(shifts, range_keys, "left").select(
            *self.rows.columns, position, LENGTH
        )
        return replace(self, rows=indexed_df, is_stored=True)

    def chunks(self, before: int = 0, after: int = 0) -> DataFrame:
        """Assign numbered rows to chunks, replicating each row to every other chunk whose window frames include it."""
        first = f"greatest({POSITION} - {after}, 0) div {self.chunk_rows}"
        last = f"least({POSITION} + {before}, {LENGTH} - 1) div {self.chunk_rows}"
        return self.rows.withColumn(
            CHUNK,
            F.expr(f"explode(sequence({first}, {last}))" if before or after else first),
        )

    def per_chunk(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Replicate each row of `df` once per matching chunk. The series must already be numbered."""
        return (
            self.chunks().select(*join_keys, CHUNK).distinct().join(df, list(join_keys))
        )

    def with_windows(
        self, columns: WindowColumns, before: int, after: int
    ) -> LongSeries:
        """Add window columns with bounded frames."""
        window = Window.partitionBy(*self.keys, CHUNK).orderBy(POSITION)
        windowed_df = self.dealt(
            self.numbered().chunks(before, after), CHUNK
        ).withColumns(dict(columns(window)))
        return self.shuffled_into(
            windowed_df.where(f"{POSITION} div {self.chunk_rows} = {CHUNK}").drop(CHUNK)
        )

    def with_running(self, columns: Mapping[str, RunningAggregate]) -> LongSeries:
        """Add running aggregates, carrying partial results across chunk boundaries."""
        chunked_df = replace(
            self.numbered().stored(), chunk_rows=self.rows_per_summary
        ).chunks()
        chunk_keys = [*self.keys, CHUNK]
        aggs, carries, merged_cols = {}, {}, {}
        for name, running_agg in columns.items():
            aggs[name] = running_agg.total(POSITION)
            carries[f"_carried_{name}"] = replace(running_agg, value=F.col(name)).over(
                self.keys, CHUNK, end=-1
            )
            merged_cols[name] = running_agg.resume(
                F.col(f"_carried_{name}"), running_agg.over(chunk_keys, POSITION)
            )
        carry_df = (
            chunked_df.groupBy(*chunk_keys)
            .agg(*alias_columns(aggs))
            .select(*chunk_keys, *alias_columns(carries))
        )
        joined_df = self.dealt(chunked_df, CHUNK).join(
            carry_df.hint("shuffle_hash"), chunk_keys
        )
        return self.shuffled_into(
            joined_df.withColumns(merged_cols).drop(CHUNK, *carries)
        )

    def with_totals(
        self, aggs: Mapping[str, Column], group_keys: Sequence[str]
    ) -> LongSeries:
        """Aggregate by `group_keys` and join the results back to each row."""
        series = self.stored()
        return series.join(
            stage(series.rows.groupBy(*group_keys).agg(*alias_columns(aggs))),
            group_keys,
            "left",
        )

    def join(self, staged_df: DataFrame, on: Sequence[str], how: str) -> LongSeries:
        """Join a staged table without shuffling an entire series into one partition.

        The table is broadcast if its rows for these series fit the size limit; otherwise it is replicated per chunk.
        """
        if get_staged_size_bytes(staged_df) > MAX_BROADCAST_BYTES:
            staged_df = stage(staged_df.where(self.member))
        if get_staged_size_bytes(staged_df) <= MAX_BROADCAST_BYTES:
            return self.transform(
                lambda rows: rows.join(
                    F.broadcast(staged_df.where(self.member)), list(on), how
                )
            )
        series = self.numbered().stored()
        joined_df = series.chunks().join(
            series.per_chunk(staged_df, on).hint("shuffle_hash"), [*on, CHUNK], how
        )
        return self.shuffled_into(
            joined_df.drop(*{CHUNK, POSITION, LENGTH} - set(self.rows.columns))
        )

    def order_statistics(
        self, columns: Sequence[str], ranks: Mapping[str, RankFn]
    ) -> DataFrame:
        """Compute exact order statistics by searching only the distinct-value ranges that contain the given ranks."""
        column_keys = [*self.keys, "_column"]
        range_keys = [*column_keys, "_range"]
        cell = F.posexplode(F.array(*columns).cast("array<double>")).alias(
            "_column", "_value"
        )
        counts = (
            self.rows.select(*self.keys, cell)
            .groupBy(*column_keys, "_value")
            .agg(F.count("_value").alias("_n"))
        )
        values = _stage_range_partitions(
            counts, [*column_keys, "_value"], self.rows_per_summary
        )

        target_ranks = {name: rank_fn(F.col(LENGTH)) for name, rank_fn in ranks.items()}
        start = F.col("_range_offset")
        size = F.col("_range_size")
        ranges = _with_range_offsets(
            values.groupBy(*range_keys).agg(F.sum("_n").alias("_range_size")),
            column_keys,
        )
        contains_rank = reduce(
            operator.or_,
            [rank.between(start - 1, start + size) for rank in target_ranks.values()],
        )
        running_count = start + RunningAggregate("sum", F.col("_n")).over(
            range_keys, "_value"
        )
        candidates = values.join(
            stage(ranges.where(contains_rank)), range_keys
        ).withColumn("_through", running_count)

        def value_at(rank: Column) -> Column:
            return F.min(F.when(F.col("_through") > rank, F.col("_value")))

        stats = {
            name: interpolate(
                value_at(F.floor(rank)),
                value_at(F.ceil(rank)),
                F.max(rank - F.floor(rank)),
            )
            for name, rank in target_ranks.items()
        }
        column_stats = F.sort_array(F.collect_list(F.struct("_column", *ranks))).alias(
            "_found"
        )
        stats_df = (
            candidates.groupBy(*column_keys)
            .agg(*alias_columns(stats))
            .groupBy(*self.keys)
            .agg(column_stats)
        )
        return stats_df.select(
            *self.keys, *[F.col("_found")[name].alias(name) for name in ranks]
        )
