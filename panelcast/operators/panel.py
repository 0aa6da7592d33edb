"""Skew-tolerant ordered operations on a table that contains many series.

`Panel.of` counts the rows of each series once. Series within the row limit are *short*: each is
processed in one partition by standard window functions that share a single shuffle. The rest are *long*
and use `LongSeries`, where each task processes only a bounded part of a series. Both paths produce the
same result, so callers do not need to know which one is used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions.numeric import alias_columns
from panelcast.operators.long_series import (
    LENGTH,
    POSITION,
    LongSeries,
    RunningAggregate,
    Transform,
    WindowColumns,
)
from panelcast.sources.workspace import stage

SERIES_KEYS = ("series_id",)

ROW_LIMIT_SETTING = "spark.panelcast.maxRowsPerGroup"
DEFAULT_ROW_LIMIT = 100_000
# Even a series just over the limit is split into this many chunks, so they distribute evenly across tasks.
CHUNKS_PER_LIMIT = 4
# Long series are selected by an `isin` filter on their IDs. Above this count, all series are treated as long.
MAX_LISTED_SERIES = 2_000
ROWS_PER_TASK = 500_000


def _bounded_task_count(rows: DataFrame, row_count: int) -> int | None:
    n_tasks = -(-row_count // ROWS_PER_TASK)
    return (
        n_tasks if n_tasks > rows.sparkSession.sparkContext.defaultParallelism else None
    )


def repartition_by_row_count(
    rows: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition by `keys` to about `ROWS_PER_TASK` rows per partition, if one partition per core would exceed that.

    Spark sizes partitions by compressed bytes, but narrow rows use many times more memory in sorts and hash tables.
    """
    n_tasks = _bounded_task_count(rows, row_count)
    return rows.repartition(n_tasks, *keys) if n_tasks else rows


@dataclass(frozen=True)
class Panel:
    """A collection of series identified by non-null `keys`, with unique `order` values within each series.

    `longest` is an upper bound on series length. `n_short` is the total row count of the short series at creation.
    `is_gathered` indicates that the rows of each short series are contiguous within a single partition.
    """

    keys: tuple[str, ...]
    order: str
    short: DataFrame
    long: LongSeries | None
    longest: int
    n_short: int = 0
    is_gathered: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str] = SERIES_KEYS,
        order: str = "ts",
        outline: DataFrame | None = None,
    ) -> Panel:
        """Build a panel, splitting the series into short and long by row count.

        `outline` is an optional table that is cheaper to count. It must have at least as many rows per series,
        such as the raw table before deduplication.
        """
        keys, missing_cols = tuple(keys), [
            name for name in (*keys, order) if name not in rows.columns
        ]
        if missing_cols:
            raise ValueError(
                f"A panel needs its key and order columns; missing: {', '.join(missing_cols)}."
            )
        row_limit = int(
            rows.sparkSession.conf.get(ROW_LIMIT_SETTING, str(DEFAULT_ROW_LIMIT))
        )
        counts_df = (rows if outline is None else outline).groupBy(*keys).count()
        # All short series are aggregated into a single row, which sorts first.
        totals = counts_df.groupBy(
            F.when(F.col("count") > row_limit, F.struct(*keys)).alias("long")
        )
        totals = totals.agg(F.sum("count").alias("count")).orderBy(
            F.isnotnull("long"), F.desc("count")
        )
        count_rows = totals.take(MAX_LISTED_SERIES + 2)
        long_counts = [row for row in count_rows if row["long"]]
        n_short = sum(row["count"] for row in count_rows if not row["long"])
        if not long_counts:
            return cls(keys, order, rows, None, row_limit, n_short)
        use_id_filter = len(long_counts) <= MAX_LISTED_SERIES
        is_long = (
            F.col(keys[0]).isin({row["long"][0] for row in long_counts})
            if use_id_filter
            else F.lit(True)
        )
        max_length = long_counts[0]["count"]
        chunk_rows = max(row_limit // CHUNKS_PER_LIMIT, 1)
        n_long = (
            sum(row["count"] for row in long_counts)
            if use_id_filter
            else counts_df.agg(F.sum("count")).first()[0]
        )
        n_tasks = _bounded_task_count(rows, n_long)
        long = LongSeries(
            rows.where(is_long),
            keys,
            order,
            max_length,
            chunk_rows,
            is_long,
            tasks=n_tasks,
        )
        return cls(keys, order, rows.where(~is_long), long, max_length, n_short)

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return self.short.columns

    @property
    def rows(self) -> DataFrame:
        """All rows as one DataFrame."""
        return self.gather(lambda rows: rows, lambda series: series.rows)

    def gather(
        self, short: Transform, long: Callable[[LongSeries], DataFrame]
    ) -> DataFrame:
        """Apply separate functions to the short and long series and union the results."""
        result = short(self.short)
        return result if self.long is None else result.unionByName(long(self.long))

    def gather_apart(
        self, short: Callable[[Panel], DataFrame], long: Callable[[Panel], DataFrame]
    ) -> DataFrame:
        """Like `gather`, but pass each function a panel containing only the short or only the long series."""
        return self.gather(
            lambda _: short(replace(self, long=None)),
            lambda _: long(replace(self, short=self.short.limit(0), n_short=0)),
        )

    def change(
        self, short: Transform, long: Callable[[LongSeries], LongSeries]
    ) -> Panel:
        """Return a panel with separate transformations applied to the short and long series."""
        short_df = short(self.short)
        return replace(
            self,
            short=short_df,
            long=None if self.long is None else long(self.long),
            is_gathered=False,
        )

    def transform(self, step: Transform) -> Panel:
        """Apply a row-wise transformation."""
        return replace(
            self.change(step, lambda series: series.transform(step)),
            is_gathered=self.is_gathered,
        )

    def looked_up(self, lookup: Transform) -> Panel:
        """Apply a lookup join, which must add columns without adding or removing rows."""
        return self.change(
            lookup, lambda series: series.shuffled_into(lookup(series.rows))
        )

    def with_columns(self, columns: Mapping[str, Column]) -> Panel:
        """Add or replace columns using row-wise expressions."""
        return self.transform(lambda rows: rows.withColumns(dict(columns)))

    def select(self, *columns: Column | str) -> Panel:
        """Select the given columns plus the keys, the order column, and `position` and `length` if present."""
        index_cols = [name for name in (POSITION, LENGTH) if name in self.columns]
        return self.transform(
            lambda rows: rows.select(*self.keys, self.order, *index_cols, *columns)
        )

    def drop(self, *names: str) -> Panel:
        """Drop the given columns."""
        return self.transform(lambda rows: rows.drop(*names))

    def where(self, condition: Column) -> Panel:
        """Filter rows and drop `position` and `length`, since the numbering would have gaps."""
        return self.section(condition).drop(POSITION, LENGTH)

    def section(self, condition: Column) -> Panel:
        """Filter each series to one contiguous, possibly empty, slice, preserving the row numbering."""
        return self.transform(lambda rows: rows.where(condition))

    def subdivided(self, key: str) -> Panel:
        """Add `key` to the series keys, after the rows have been replicated once per value of `key`."""
        keys = (*self.keys, key)
        long = None if self.long is None else replace(self.long, keys=keys)
        return replace(self, keys=keys, long=long, is_gathered=False)

    def reordered(self, order: str) -> Panel:
        """Set a new order column, whose values must be unique within each series."""
        long = None if self.long is None else replace(self.long, order=order)
        return replace(self, order=order, long=long).drop(POSITION, LENGTH)

    def collapsed(self, aggs: Mapping[str, Column]) -> Panel:
        """Aggregate to one row per series and value of the order column."""

        def apply_aggs(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*self.keys, self.order).agg(*alias_columns(aggs))

        return self.change(
            lambda rows: apply_aggs(rows.repartition(*self.keys)),
            lambda series: series.shuffled_into(apply_aggs(series.rows)),
        )

    def dealt(self) -> Panel:
        """Repartition short series read from a table into bounded partitions that later windows and kernels reuse."""
        return self.change(
            lambda rows: repartition_by_row_count(rows, self.n_short, self.keys),
            lambda series: series,
        )

    def staged(self) -> Panel:
        """Materialize the panel for reuse by multiple downstream steps."""
        return self.change(stage, LongSeries.stored)

    def numbered(self) -> Panel:
        """Add the zero-based `position` and the series `length`, if not already present."""
        if POSITION in self.columns:
            return self
        window = self._ordered()
        index_cols = {
            POSITION: F.row_number().over(window).cast("bigint") - 1,
            LENGTH: F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
        return self.change(
            lambda rows: rows.withColumns(index_cols), LongSeries.numbered
        )

    def with_windows(
        self, columns: WindowColumns, before: int = 0, after: int = 0
    ) -> Panel:
        """Add window columns whose frames span at most `before` preceding and `after` following rows."""
        return self.numbered().change(
            lambda rows: rows.withColumns(dict(columns(self._ordered()))),
            lambda series: series.with_windows(columns, before, after),
        )

    def with_running(self, columns: Mapping[str, RunningAggregate]) -> Panel:
        """Add running aggregates, accumulated from the start or end of each series."""
        exprs = {
            name: running_agg.over(self.keys, self.order)
            for name, running_agg in columns.items()
        }
        return self.numbered().change(
            lambda rows: rows.withColumns(exprs),
            lambda series: series.with_running(columns),
        )

    def with_totals(self, aggs: Mapping[str, Column], by: Sequence[str] = ()) -> Panel:
        """Add aggregates to each row, grouped by the series keys and any `by` columns."""
        group_keys = [*self.keys, *by]
        exprs = {
            name: agg.over(Window.partitionBy(*group_keys))
            for name, agg in aggs.items()
        }
        return self.change(
            lambda rows: rows.withColumns(exprs),
            lambda series: series.with_totals(aggs, group_keys),
        )

    def join(
        self, other: DataFrame, by: Sequence[str] = (), how: str = "inner"
    ) -> Panel:
        """Join a table that has a few rows per series, on the keys and the `by` columns."""
        on, other = [*self.keys, *by], self.shared(other)
        # Use sort-merge for inner joins: Spark might otherwise underestimate the panel's size and broadcast it.
        hinted_df = other.hint("merge") if how == "inner" else other
        return self.change(
            lambda rows: rows.join(hinted_df, on, how),
            lambda series: series.join(other, on, how),
        )

    def aggregate(
        self, aggs: Mapping[str, Column], by: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate by the series keys and any `by` columns, returning one row per group."""

        def apply_aggs(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*self.keys, *by).agg(*alias_columns(aggs))

        return self.gather(apply_aggs, lambda series: apply_aggs(series.rows))

    def shared(self, df: DataFrame) -> DataFrame:
        """Stage `df` if both the short and long paths will read it, to avoid recomputation."""
        return df if self.long is None else stage(df)

    def _ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.order)
