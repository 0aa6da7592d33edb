"""Manifest for a stream's output directory, tracking which Parquet directories hold each day's current rows.

Each commit adds at most one *layer* (a `version=<n>` directory) per table and finishes by writing a new manifest.
Until then, its data is invisible to readers and to retries of the same batch after a failure.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

from panelcast.sources.sinks import OutputWriter
from panelcast.sources.workspace import resolve_hadoop_path

MANIFESTS = "_manifests"

# Maps each version to the epoch days for which its layer holds live data.
Layers = dict[int, set[int]]


def contiguous_day_ranges(days: Iterable[int]) -> list[tuple[int, int]]:
    """Collapse consecutive days into half-open `[start, end)` ranges."""
    days = set(days)
    return list(
        zip(
            sorted(day for day in days if day - 1 not in days),
            sorted({day + 1 for day in days} - days),
        )
    )


def days_to_compact(
    layers: Layers, affected_days: set[int], max_layers: int
) -> set[int]:
    """Return affected days that have reached `max_layers`, plus the rest of any layer that would lose most of its days."""
    layer_counts = Counter(
        day for days in layers.values() for day in days & affected_days
    )
    compaction_days = {
        day for day, count in layer_counts.items() if count >= max_layers
    }
    while sparse_layers := [
        days
        for days in layers.values()
        if 0 < len(days - compaction_days) < len(days) / 2
    ]:
        compaction_days = compaction_days.union(*sparse_layers)
    return compaction_days


@dataclass
class Manifest:
    """Snapshot of each table's layers at `version`, with the ID of the last micro-batch they include."""

    version: int = -1
    last_batch: int = -1
    tables: dict[str, Layers] = field(default_factory=dict)

    @classmethod
    def latest(cls, output: OutputWriter) -> Manifest:
        """Load the latest committed manifest, or return an empty one if none exists."""
        file_system, pattern = resolve_hadoop_path(
            output.spark, f"{output.path(MANIFESTS)}/*.json"
        )
        if not (manifest_files := file_system.globStatus(pattern)):
            return cls()
        stream = file_system.open(manifest_files[len(manifest_files) - 1].getPath())
        try:
            payload = json.loads(stream.readAllBytes())
        finally:
            stream.close()
        tables = {
            name: {
                version: {day for day_range in day_ranges for day in range(*day_range)}
                for version, day_ranges in layers
            }
            for name, layers in payload.pop("tables").items()
        }
        return cls(**payload, tables=tables)

    def write(self, output: OutputWriter) -> None:
        """Commit this manifest by writing a temporary file and renaming it, so readers never see a partial write."""
        tables = {
            name: [
                (version, contiguous_day_ranges(days))
                for version, days in layers.items()
            ]
            for name, layers in self.tables.items()
        }
        file_system, path = resolve_hadoop_path(
            output.spark, f"{output.path(MANIFESTS)}/{self.version:012d}.json"
        )
        stream = file_system.create(path.suffix(".unfinished"))
        try:
            stream.write(json.dumps({**vars(self), "tables": tables}).encode())
        finally:
            stream.close()
        if not file_system.rename(path.suffix(".unfinished"), path):
            raise OSError(
                f"Could not commit {path.toString()}; is another job writing to the same folder?"
            )
