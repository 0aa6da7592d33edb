"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Queries and vectors are partitioned into blocks, and each pair of blocks is processed by one task. Each dimension is a
sorted list, scanned from both ends towards the middle. Unread values lie between the two cursors, which gives a lower
and an upper bound on each vector's score. A query terminates once no upper bound outside its top k reaches the k-th
best lower bound. A final sequential pass computes the exact top-k scores, and Spark merges the results across blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.arrow import Group, apply_to_groups
from panelcast.llm.batches import list_offsets, segment_ids, concat_ranges
from panelcast.llm.tables import (
    deduplicate_by_key,
    choose_num_partitions,
    select_typed_columns,
)
from panelcast.sources.workspace import stage

# Fraction of each list that has been scanned at each check of the bounds.
CHECKPOINTS = (1 / 2, 3 / 4, 7 / 8, 15 / 16, 31 / 32, 1)
QUERIES_PER_TILE = 128
CELLS_PER_TASK = 4
# Squared norms below this limit guarantee that every inner product fits in a long.
MAX_SQUARED_LENGTH = 9e18


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return vec_id and vector, quantizing each component x of `embedding` to floor(scale * x).

    Drops vectors that are null, contain a null or non-finite component, or could overflow a 64-bit score.
    """
    df = select_typed_columns(embeddings, "vec_id", "embedding")
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(scale * x) + 1, 2)
    )
    valid_df = df.where(squared_norm < MAX_SQUARED_LENGTH)
    return valid_df.select(
        "vec_id", F.transform("embedding", lambda x: F.floor(scale * x)).alias("vector")
    )


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return query_id, rank (1-based), vec_id and score for up to `k` highest inner products per query.

    Both inputs have vec_id and an integer vector, as returned by `quantize`. Ties go to the smaller vec_id, and shorter
    vectors are zero-padded. Rows with a null id, vector or component are dropped, and duplicate ids keep the vector
    that sorts last. With `exclude_self`, a query never matches the vector with the same id.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _clean_vectors(queries)
    vectors = _clean_vectors(vectors)
    num_blocks = {
        "query_block": queries.count() // block_rows + 1,
        "vector_block": vectors.count() // block_rows + 1,
    }
    num_tasks = choose_num_partitions(
        vectors, num_blocks["query_block"] * num_blocks["vector_block"], CELLS_PER_TASK
    )

    def replicate_blocks(df: DataFrame, block_col: str, other_col: str) -> DataFrame:
        bucketed = df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), num_blocks[block_col]).cast("int")
        )
        replicated = bucketed.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(num_blocks[other_col] - 1)))
        )
        return replicated.repartition(num_tasks, *num_blocks)

    def search_block(query_block: Group) -> dict:
        vector_block = query_block.side.table.sort_by("vec_id")
        query_ids = query_block["vec_id"]
        vec_ids = vector_block["vec_id"].to_numpy()
        self_rows = np.minimum(np.searchsorted(vec_ids, query_ids), len(vec_ids) - 1)
        exclude = np.where(
            exclude_self & (vec_ids[self_rows] == query_ids), self_rows, -1
        )
        query_matrix, vector_matrix = _to_matrices(
            query_block.table["vector"], vector_block["vector"]
        )
        query_idx, row_idx, scores = SortedLists(vector_matrix).search(
            query_matrix, k, exclude
        )
        return {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[row_idx],
            "score": scores,
        }

    block_top_k = apply_to_groups(
        replicate_blocks(queries, "query_block", "vector_block"),
        list(num_blocks),
        search_block,
        "query_id bigint, vec_id bigint, score bigint",
        side=replicate_blocks(vectors, "vector_block", "query_block"),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    valid_df = select_typed_columns(df, "vec_id", "vector").where(
        F.forall("vector", lambda x: x.isNotNull())
    )
    return deduplicate_by_key(stage(valid_df), "vec_id")


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert integer list columns to matrices, zero-padded to the same width."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [np.diff(list_offsets(column)) for column in arrays]
    matrices = [
        np.zeros((len(column), max(1, *map(np.max, lengths))), np.int64)
        for column in arrays
    ]
    for matrix, column, sizes in zip(matrices, arrays, lengths):
        matrix[segment_ids(sizes), concat_ranges(0, sizes)] = (
            column.flatten().to_numpy()
        )
    return matrices


class SortedLists:
    """A block of vectors stored as one ascending (row, value) list per dimension, accessed only sequentially."""

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rows, axis=0)
        self.size, self.dimensions = vectors.shape

    def search(
        self, queries: np.ndarray, k: int, exclude: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, row indices and scores of each query's top `k` rows.

        `exclude` holds the row to exclude for each query, or -1 for none.
        """
        query_idx, row_idx, _ = self.winners(queries, k, exclude)
        unique_rows, inverse = np.unique(row_idx, return_inverse=True)
        row_positions = np.full(self.size, -1)
        row_positions[unique_rows] = np.arange(len(unique_rows))
        # Values of unselected rows are written to a scratch row at the end.
        top_vectors = np.zeros((len(unique_rows) + 1, self.dimensions), np.int64)
        top_vectors[row_positions[self.rows], np.arange(self.dimensions)] = self.values
        return (
            query_idx,
            row_idx,
            np.einsum("ij,ij->i", queries[query_idx], top_vectors[inverse]),
        )

    def winners(
        self, queries: np.ndarray, k: int, exclude: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the top-k query and row indices, and the scan depth from each end at which the query terminated."""
        dtype = self._exact_type(queries)
        queries = queries.astype(dtype)
        dimensions = np.arange(self.dimensions)
        seen_values = np.zeros(self.rows.shape, dtype)
        unseen = np.ones(self.rows.shape, bool)
        active_queries, results, depth = np.arange(len(queries)), [], 0
        for fraction in CHECKPOINTS:
            prev_depth, depth = depth, int(np.ceil(fraction * self.size / 2))
            for entries in (
                slice(prev_depth, depth),
                slice(self.size - depth, self.size - prev_depth),
            ):
                seen_values[self.rows[entries], dimensions] = self.values[entries]
                unseen[self.rows[entries], dimensions] = False
            lower, upper = (
                np.where(unseen, self.values[i].astype(dtype), seen_values)
                for i in (depth - 1, -depth)
            )
            bounds = np.hstack([lower, upper]).T

            still_active = []
            for tile in np.array_split(
                active_queries, len(active_queries) // QUERIES_PER_TILE + 1
            ):
                candidates = _candidate_mask(
                    queries[tile], bounds, k, exclude[tile], is_exact=fraction == 1
                )
                is_done = np.count_nonzero(candidates, axis=1) <= k
                query_idx, row_idx = np.nonzero(candidates[is_done])
                results.append(
                    (tile[is_done][query_idx], row_idx, np.full(len(row_idx), depth))
                )
                still_active.append(tile[~is_done])
            if not len(active_queries := np.concatenate(still_active)):
                break
        return tuple(map(np.concatenate, zip(*results)))

    def _exact_type(self, queries: np.ndarray) -> type:
        """Return the fastest dtype that represents every score bound exactly."""
        max_score = (
            np.abs(queries.astype(float))
            @ np.abs(self.values[[0, -1]].astype(float)).max(axis=0)
        ).max()
        return (
            np.float32
            if max_score < 2**24
            else np.float64 if max_score < 2**52 else object
        )


def _candidate_mask(
    queries: np.ndarray, bounds: np.ndarray, k: int, exclude: np.ndarray, is_exact: bool
) -> np.ndarray:
    """Return a mask of the rows that can still be in each query's top k. `bounds` stacks lower, then upper bounds."""
    positive = np.maximum(queries, 0)
    negative = np.minimum(queries, 0)
    lower = np.hstack([positive, negative]) @ bounds
    upper = lower if is_exact else np.hstack([negative, positive]) @ bounds
    excluded_idx = np.flatnonzero(exclude >= 0), exclude[exclude >= 0]
    lower[excluded_idx] = -np.inf
    kth = max(lower.shape[1] - k, 0)
    threshold = np.partition(lower, kth, axis=1)[:, [kth]]
    candidates = upper >= threshold
    if is_exact:
        above_threshold = upper > threshold
        tie_slots = k - np.count_nonzero(above_threshold, axis=1, keepdims=True)
        candidates &= above_threshold | (
            np.cumsum(candidates & ~above_threshold, axis=1, dtype=np.int32)
            <= tie_slots
        )
    candidates[excluded_idx] = False
    return candidates
