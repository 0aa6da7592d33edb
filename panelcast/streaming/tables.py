"""Parquet tables with exactly-once streaming updates whose cost does not grow with table history.

Rows can arrive arbitrarily late, so previously seen data is stored in these tables rather than in streaming state that
could never be evicted. A micro-batch reads only the layers and row groups for the affected days, and writes only
changed rows. When a day has too many layers, its current rows are compacted into the new layer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.sources.sinks import OutputWriter
from panelcast.sources.tables import stream_table
from panelcast.sources.workspace import resolve_hadoop_path, stage, temporary_stages
from panelcast.streaming.layers import (
    Layers,
    Manifest,
    contiguous_day_ranges,
    days_to_compact,
)

VERSION = "version"
FILES_PER_BATCH = 1000
# Maximum number of layers per day. Append-only tables have no superseded rows, so their limit is higher.
MAX_LAYERS = 4
MAX_APPENDED_LAYERS = 32

# SQL templates, keyed by time column type, that convert a value to its epoch day and an epoch day to its start time.
_TO_EPOCH_DAY_SQL = {
    "timestamp": "int(floor(unix_seconds({}) / 86400))",
    "date": "unix_date({})",
    "int": "{}",
}
_FROM_EPOCH_DAY_SQL = {
    "timestamp": "timestamp_seconds({}L * 86400)",
    "date": "date_from_unix_date({})",
    "int": "{}",
}


@dataclass(frozen=True)
class StreamTable:
    """A table in a job's output directory. A batch replaces all rows for the `keys` it writes.

    `time` names a column that is functionally dependent on the keys. A table without one stores bounded state per
    key, all on day 0. In an `append_only` table, each key is written at most once.
    """

    name: str
    schema: str
    keys: Sequence[str]
    time: str | None = None
    append_only: bool = False

    def read(self, output: OutputWriter) -> DataFrame:
        """Read the latest committed snapshot of the table."""
        return self.current(
            output.spark, output, Manifest.latest(output).tables.get(self.name, {})
        )

    def day(self) -> Column:
        """Return an expression for each row's epoch day."""
        return F.expr(_TO_EPOCH_DAY_SQL[self._time_type()].format(self.time))

    def days_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct epoch days in `rows`. The result size is bounded by the date range."""
        return set(rows.agg(F.collect_set(self.day())).first()[0]) if self.time else {0}

    def current(
        self,
        spark: SparkSession,
        output: OutputWriter,
        layers: Layers,
        days: set[int] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest rows for each key, optionally filtered to `days` and semi-joined with `keys_df`."""
        versions = [
            version
            for version, live_days in layers.items()
            if days is None or live_days & days
        ]
        if not versions:
            return spark.createDataFrame([], self.schema).limit(0)
        table_path = output.path(self.name)
        reader = spark.read.schema(f"{self.schema}, {VERSION} bigint").option(
            "basePath", table_path
        )
        df = reader.parquet(
            *(f"{table_path}/{VERSION}={version}" for version in versions)
        )
        if self.time and days is not None:
            df = df.where(self._lies_on(days))
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        if self.append_only and days is not None:
            # An append-only key appears in two layers only if its day was compacted from one into the other.
            filters = (
                f"{VERSION} = {version} AND ({self._lies_on(layers[version] & days)})"
                for version in versions
            )
            df = df.where(" OR ".join(filters))
        elif len(versions) > 1:
            version_rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc(VERSION))
            )
            df = df.withColumn("_age", version_rank).where(F.col("_age") == 1)
        return df.select(*StructType.fromDDL(self.schema).names)

    def _time_type(self) -> str:
        return StructType.fromDDL(self.schema)[self.time].dataType.simpleString()

    def _lies_on(self, days: set[int]) -> str:
        """Build a SQL filter for `days` on the raw time column to allow predicate pushdown."""
        day_start = _FROM_EPOCH_DAY_SQL[self._time_type()].format
        filters = (
            f"{self.time} >= {day_start(start)} AND {self.time} < {day_start(end)}"
            for start, end in contiguous_day_ranges(days)
        )
        return " OR ".join(filters)


class TableStore:
    """Manages the tables in an output directory for a single job run."""

    def __init__(self, output: OutputWriter):
        self.output = output
        self.manifest = Manifest.latest(output)
        self._written: set[tuple[str, int]] = set()

    def layers(self, table: StreamTable) -> Layers:
        """Return a table's layers, including uncommitted ones."""
        return self.manifest.tables.get(table.name, {})

    def write_layer(
        self, table: StreamTable, rows: DataFrame, compacted_days: set[int]
    ) -> DataFrame:
        """Write a layer for the next commit and return its rows. It supersedes older layers on `compacted_days`."""
        version = self.manifest.version + 1
        path = self._folder(table.name, version)
        # Sort by time so that row groups cover narrow ranges, even in a large layer, and lookups can skip them.
        (rows.sortWithinPartitions(table.time) if table.time else rows).write.parquet(
            path
        )
        self._written.add((table.name, version))
        written_df = rows.sparkSession.read.schema(table.schema).parquet(path)
        layers = {
            old_version: days - compacted_days
            for old_version, days in self.layers(table).items()
        }
        layers[version] = table.days_of(written_df)
        self.manifest.tables[table.name] = {
            layer_version: days for layer_version, days in layers.items() if days
        }
        return written_df

    def commit(self, last_batch_id: int | None = None) -> None:
        """Atomically commit pending layers, then delete any superseded layers written by this run."""
        self.manifest.version += 1
        if last_batch_id is not None:
            self.manifest.last_batch = last_batch_id
        self.manifest.write(self.output)
        for name, version in [
            layer
            for layer in self._written
            if layer[1] not in self.manifest.tables[layer[0]]
        ]:
            file_system, path = resolve_hadoop_path(
                self.output.spark, self._folder(name, version)
            )
            file_system.delete(path, True)
            self._written.remove((name, version))

    def obsolete_folders(self) -> list[str]:
        """List unreferenced layer directories from earlier runs. Jobs never delete them, but their owner may."""
        paths = []
        for name, layers in self.manifest.tables.items():
            fs, pattern = resolve_hadoop_path(
                self.output.spark, self._folder(name, "*")
            )
            versions = (
                int(status.getPath().getName().partition("=")[2])
                for status in fs.globStatus(pattern)
            )
            obsolete = (
                version
                for version in versions
                if version <= self.manifest.version and version not in layers
            )
            paths += [self._folder(name, version) for version in sorted(obsolete)]
        return paths

    def _folder(self, name: str, version: int | str) -> str:
        return f"{self.output.path(name)}/{VERSION}={version}"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's input rows and table operations. Each table may be written at most once per batch."""

    rows: DataFrame
    store: TableStore

    def replace(self, table: StreamTable, rows: DataFrame) -> DataFrame:
        """Write `rows`, replacing any existing rows with the same keys, and return them as stored."""
        layers = self.store.layers(table)
        max_layers = MAX_APPENDED_LAYERS if table.append_only else MAX_LAYERS
        if len(layers) < max_layers:
            return self.store.write_layer(table, rows, set())
        rows = stage(rows)
        compacted_days = days_to_compact(layers, table.days_of(rows), max_layers)
        unchanged_df = self.on_days(table, compacted_days).join(
            rows, list(table.keys), "left_anti"
        )
        self.store.write_layer(table, rows.unionByName(unchanged_df), compacted_days)
        return rows

    def add_unseen(self, table: StreamTable, rows: DataFrame) -> DataFrame:
        """Insert and return the rows whose keys are not yet in the table. `rows` must be unique by key."""
        if self.store.layers(table):
            rows = rows.join(
                self.on_days(table, table.days_of(rows)), list(table.keys), "left_anti"
            )
        return self.replace(table, rows)

    def merge(
        self,
        table: StreamTable,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert `rows`, using `combine` to reduce new and matching existing rows to one row per key."""
        if self.store.layers(table):
            rows = stage(combine(rows))
            rows = rows.unionByName(self.read(table, rows.select(*table.keys)))
        return self.replace(table, combine(rows))

    def read(self, table: StreamTable, keys_df: DataFrame) -> DataFrame:
        """Read the current rows matching `keys_df`, which holds the time column and other key columns."""
        return self.on_days(table, table.days_of(keys_df), keys_df)

    def read_spans(
        self, table: StreamTable, spans_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Read the current rows for each key in `spans_df`, from epoch day `_first_day` to `_last_day` inclusive."""
        day_ranges = spans_df.groupBy("_first_day").agg(F.max("_last_day")).collect()
        df = self.on_days(
            table, {day for first, last in day_ranges for day in range(first, last + 1)}
        )
        joined_df = df.join(
            spans_df.select(*join_keys, "_first_day", "_last_day").distinct(),
            list(join_keys),
        )
        return joined_df.where(
            table.day().between(F.col("_first_day"), F.col("_last_day"))
        ).select(*df.columns)

    def on_days(
        self, table: StreamTable, days: set[int], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows for the given epoch days, optionally semi-joined with `keys_df`."""
        return table.current(
            self.rows.sparkSession,
            self.store.output,
            self.store.layers(table),
            days,
            keys_df,
        )


def process_available_batches(
    output: OutputWriter,
    data_dir: str,
    source: str,
    handler: Callable[[MicroBatch], None],
    files_per_batch: int,
) -> TableStore:
    """Call `handler` on each micro-batch of source rows that have arrived since the last call."""
    store = TableStore(output)
    # An empty commit skips the version where a failed run may have left layers, so nothing is ever overwritten.
    store.commit()

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        # Spark replays a batch if the job failed between the manifest commit and Spark's checkpoint commit.
        if batch_id > store.manifest.last_batch:
            with temporary_stages():
                handler(MicroBatch(rows, store))
            store.commit(batch_id)

    writer = stream_table(
        output.spark, data_dir, source, files_per_batch
    ).writeStream.foreachBatch(process_batch)
    writer.option("checkpointLocation", output.path("checkpoint")).trigger(
        availableNow=True
    ).start().awaitTermination()
    return store
