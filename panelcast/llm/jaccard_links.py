"""All matching pairs from the parity-sketch join, with their overlap.

Useful for audits and for deduplication policies other than keeping one document per cluster.

Candidates are the same as in `jaccard_join`, but all are verified, even if the documents are already connected.
Documents with identical shingle sets share one representative, so exact duplicates never inflate the pair count.
Large clusters of distinct but similar texts still produce many pairs; `near_copy_groups` is cheaper if only the
clusters are needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import (
    Columns,
    sizes_to_offsets,
    list_offsets,
    concat_ranges,
    limit_arrow_batch_size,
)
from panelcast.llm.jaccard_join import (
    SimilarityConfig,
    build_filter_sketches,
    map_tiles,
    neighbourhoods,
    set_profiles,
)
from panelcast.llm.tables import deduplicate_by_key, select_typed_columns
from panelcast.sources.workspace import stage, staged_result

PAIR_SCHEMA = "doc_id bigint, other_id bigint, n_common bigint, n_union bigint"


@dataclass(frozen=True)
class SimilarityJoinResult:
    """Output of the similarity join.

    pairs: matching representatives (doc_id < other_id), with the n_common and n_union of their shingle sets.
    documents: doc_id, n_shingles, representative, and n_links (number of matches, including exact duplicates).
    """

    pairs: DataFrame
    documents: DataFrame


def find_near_duplicate_links(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 1000,
) -> SimilarityJoinResult:
    """Find all matching pairs of distinct shingle sets, along with each document's representative.

    The representative is the smallest doc_id with an identical set. The similarity threshold is inclusive. A document
    with null or blank text is its own representative and has no matches, and empty input yields empty DataFrames.
    Text and rows are otherwise handled as in `near_copy_groups`.
    """
    docs = deduplicate_by_key(select_typed_columns(docs, "doc_id", "text"), "doc_id")
    with limit_arrow_batch_size(docs.sparkSession):
        profiles = set_profiles(docs, similarity)
        pairs = _find_verified_pairs(docs, profiles, similarity, block_size)
    return SimilarityJoinResult(pairs, _with_link_counts(profiles, pairs))


@staged_result
def _find_verified_pairs(
    docs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    def verify_candidates(tile_tables: Iterator[pa.Table]) -> Iterator[Columns]:
        for tile in tile_tables:
            shingle_sets = tile["shingles"].combine_chunks()
            doc_ids = tile["doc_id"].to_numpy()
            matches = _iter_similar_pairs(
                shingle_sets.flatten().to_numpy(),
                list_offsets(shingle_sets),
                tile["side"].to_numpy(),
                similarity,
            )
            left_idx, right_idx, n_common, n_union = map(np.concatenate, zip(*matches))
            min_ids, max_ids = np.sort([doc_ids[left_idx], doc_ids[right_idx]], axis=0)
            yield {
                "doc_id": min_ids,
                "other_id": max_ids,
                "n_common": n_common,
                "n_union": n_union,
            }

    tiles = _build_tiles(neighbourhoods(docs, profiles, similarity, block_size))
    # Deduplicate, since the same pair can appear in multiple neighbourhoods.
    return map_tiles(
        docs, tiles, ["doc_id", "side"], similarity, verify_candidates, PAIR_SCHEMA
    ).distinct()


def _build_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block pair in a neighbourhood. Any two members differ in `side` in exactly one tile."""
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    partner_block = F.col("partner")
    return members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        "leader",
        F.least(block, partner_block).alias("low_block"),
        F.greatest(block, partner_block).alias("high_block"),
        "doc_id",
        F.when(block == partner_block, F.col("doc_id")).otherwise(block).alias("side"),
    )


def _iter_similar_pairs(
    shingles: np.ndarray,
    offsets: np.ndarray,
    sides: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each set in a tile, yield its matches among later sets on a different side.

    Each item holds arrays of left indices, right indices, intersection sizes and union sizes.
    """
    sizes = np.diff(offsets)
    sketches = build_filter_sketches(shingles, sizes)
    for i, size in enumerate(sizes):
        candidates = i + np.flatnonzero(sides[i:] != sides[i])
        hamming_distance = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            hamming_distance <= similarity.max_difference(size + sizes[candidates])
        ]
        query_shingles = shingles[offsets[i] : offsets[i + 1]]
        candidate_shingles = shingles[
            concat_ranges(offsets[candidates], sizes[candidates])
        ]
        is_shared = (
            query_shingles.take(
                np.searchsorted(query_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        n_common = np.diff(
            sizes_to_offsets(is_shared)[sizes_to_offsets(sizes[candidates])]
        )
        n_union = size + sizes[candidates] - n_common
        match_idx = np.flatnonzero(100 * n_common >= similarity.percent * n_union)
        yield np.full(len(match_idx), i), candidates[match_idx], n_common[
            match_idx
        ], n_union[match_idx]


def _with_link_counts(profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add n_links, counting a document's exact duplicates plus all documents whose representative matches its own."""
    group_sizes = stage(profiles.groupBy("representative").agg(F.count("*").alias("n")))
    edges = pairs.select("doc_id", "other_id")
    symmetric_edges = edges.union(edges.select("other_id", "doc_id")).toDF(
        "representative", "partner"
    )
    neighbour_counts = symmetric_edges.join(
        group_sizes.toDF("partner", "n"), "partner"
    ).drop("partner")
    duplicate_counts = group_sizes.withColumn("n", F.col("n") - 1).where("n > 0")
    link_counts = stage(
        neighbour_counts.unionByName(duplicate_counts)
        .groupBy("representative")
        .agg(F.sum("n").alias("n_links"))
    )
    return (
        profiles.join(link_counts, "representative", "left")
        .select(*profiles.columns, "n_links")
        .fillna(0, ["n_links"])
    )
