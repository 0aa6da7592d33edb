"""Helpers for applying numpy kernels to bounded groups of rows via Arrow.

A kernel takes a `Group` and returns either a mapping of columns (scalars are repeated for every row) or a
list of row mappings. Nulls are converted to NaN on input, and NaN is converted to null on output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

KernelResult = Mapping[str, Any] | list[Mapping[str, Any]]


class Group:
    """The rows of one group. `side` holds the matching rows of the cogrouped table, if there is one."""

    def __init__(self, table: pa.Table, side: Group | None = None):
        self.table = table
        self.side = side

    def __len__(self) -> int:
        return self.table.num_rows

    def __getitem__(self, name: str) -> np.ndarray:
        return self.table[name].to_numpy()

    def first(self, name: str) -> Any:
        """Return the first value of a column. For an array column, this is an array."""
        return self.table[name].slice(0, 1).to_numpy()[0]

    def matrix(self, names: Sequence[str]) -> np.ndarray:
        """Return the given numeric columns as a float matrix of shape (rows, columns)."""
        return (
            np.array([self[name] for name in names], dtype=float)
            .reshape(len(names), len(self))
            .T
        )


def _to_array(
    values: Any, data_type: pa.DataType, num_rows: int
) -> pa.Array | pa.ChunkedArray:
    if isinstance(values, (pa.Array, pa.ChunkedArray)):
        return values.cast(data_type)
    if isinstance(values, pa.Scalar):
        return pa.repeat(values, num_rows).cast(data_type)
    if np.isscalar(values):
        values = np.full(num_rows, values)
    if pa.types.is_list(data_type):
        values = list(values)
    elif pa.types.is_timestamp(data_type):
        values = np.asarray(values)
    return pa.array(values, data_type, from_pandas=True)


def _to_table(
    result: KernelResult, group_key: Mapping[str, pa.Scalar], schema: pa.Schema
) -> pa.Table:
    if not result:
        return schema.empty_table()
    if isinstance(result, list):
        result = {
            name: [row.get(name) for row in result]
            for name in schema.names
            if name not in group_key
        }
    num_rows = next(
        (len(values) for values in result.values() if not np.isscalar(values)), 1
    )
    columns = {**result, **group_key}
    return pa.table(
        [_to_array(columns[field.name], field.type, num_rows) for field in schema],
        schema=schema,
    )


def _consecutive_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    def iter_keyed_slices():
        for batch in batches:
            run_ends = {
                end
                for key in keys
                for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
            }
            for start, end in pairwise([0, *sorted(run_ends)]):
                yield [batch[key][start].as_py() for key in keys], batch.slice(
                    start, end - start
                )

    for _, group in groupby(iter_keyed_slices(), key=itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in group])


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Group], KernelResult],
    schema: str | StructType,
    side: DataFrame | None = None,
    is_pregrouped: bool = False,
) -> DataFrame:
    """Apply `kernel` to each group and return the grouping keys followed by the columns of `schema`.

    Each group is loaded into memory, so the caller must ensure its size is bounded. With `side`, groups missing from
    either table are skipped. Without it, set `is_pregrouped` to skip the shuffle when each group is already
    contiguous within a single partition.
    """
    keys = list(keys)
    result_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = [*(df.schema[key] for key in keys), *result_schema]
    spark_schema = StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(group: Group) -> pa.Table:
        return _to_table(
            kernel(group), {key: group.table[key][0] for key in keys}, arrow_schema
        )

    def process_group(table):
        return apply_kernel(Group(table))

    def process_cogroup(left, right):
        return (
            apply_kernel(Group(left, Group(right)))
            if left.num_rows and right.num_rows
            else arrow_schema.empty_table()
        )

    def process_partition(batches):
        for table in _consecutive_groups(batches, keys):
            yield from process_group(table).to_batches()

    if side is None and is_pregrouped:
        return df.mapInArrow(process_partition, spark_schema)
    if side is None:
        return df.groupBy(*keys).applyInArrow(process_group, spark_schema)
    # Re-alias the columns to avoid ambiguous references when both DataFrames share a source.
    side = side.toDF(*side.columns)
    return (
        df.groupBy(*keys)
        .cogroup(side.groupBy(*keys))
        .applyInArrow(process_cogroup, spark_schema)
    )
