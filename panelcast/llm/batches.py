"""Helpers for running array kernels over size-limited Arrow batches, plus shared array utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.sources.workspace import default_setting

# Kernels allocate arrays roughly 20 times the size of their input text.
TEXT_BYTES_PER_BATCH = 1 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size for jobs run in this context, unless the session already sets a limit.

    Spark defaults to 64 MB batches, and both the JVM and Python hold several off-heap copies. Results are unaffected.
    """
    return default_setting(spark, ARROW_BATCH_BYTES_CONF, 4 * TEXT_BYTES_PER_BATCH)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a kernel that yields mappings of column names to values."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        for columns in kernel(batches):
            yield pa.record_batch(dict(columns), schema=arrow_schema)
        # Python workers are reused and would otherwise hold this task's peak memory on top of what later tasks need.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `kernel` to batches of limited text size. Rows are never split, so one long text can exceed the limit."""
    return map_partitions(
        df, lambda batches: map(kernel, split_text_batches(batches)), schema
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `TEXT_BYTES_PER_BATCH` across all string columns."""
    for batch in batches:
        text_columns = (
            column
            for column in batch.columns
            if column.type in (pa.string(), pa.large_string())
        )
        row_bytes = sum(
            pc.binary_length(column).fill_null(0).to_numpy() for column in text_columns
        )
        for start, end in pairwise(
            run_offsets(sizes_to_offsets(row_bytes)[:-1] // TEXT_BYTES_PER_BATCH)
        ):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield each run of rows with equal integer keys. Much cheaper than `applyInArrow` for many small groups."""

    def iter_keyed_slices():
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(run_offsets(*key_columns)):
                yield tuple(column[start] for column in key_columns), batch.slice(
                    start, end - start
                )

    for _, group in groupby(iter_keyed_slices(), key=itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in group])


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def list_array(offsets: np.ndarray, values: Any) -> pa.ListArray:
    """Build an Arrow list array from `offsets` and flat `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists within `lists.flatten()`. Null lists are treated as empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
