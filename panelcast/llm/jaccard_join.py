"""Exact near-duplicate clustering by Jaccard similarity of word shingles, using a parity-sketch join.

A parity sketch XORs each shingle hash into one of its cells. Shingles common to two sets cancel out, so the
Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.

1. Documents with identical shingle sets are deduplicated to one representative, the one with the smallest doc_id.
2. Set sizes are bucketed into bands with power-of-two upper bounds. Each document is sketched for its own band and
   for every larger band that could contain a match.
3. Matching sets differ in at most d shingles, so they agree on at least one of any d + 1 cells (pigeonhole
   principle). Each document joins on its d + 1 rarest cells, which prevents boilerplate from generating candidates.
4. Candidates are grouped by the first document containing the cell (the leader) and split into bounded-size tiles.
   Within a tile, a wider one-bit-per-cell sketch prunes most pairs, and the rest are verified on their shingle sets.

There are no false negatives, but pairs already known to be in the same component are not compared. To get the
matching pairs themselves, see `jaccard_links`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import (
    Columns,
    sizes_to_offsets,
    list_array,
    list_offsets,
    map_partitions,
    map_texts,
    segment_ids,
    run_offsets,
    limit_arrow_batch_size,
    iter_sorted_groups,
    split_text_batches,
)
from panelcast.llm.components import connected_components
from panelcast.llm.shared_keys import shared_keys
from panelcast.llm.tables import (
    semi_join_documents,
    deduplicate_by_key,
    select_typed_columns,
)
from panelcast.llm.words import WordBatch, mix64
from panelcast.sources.workspace import stage, staged_result, eager_shuffle_cleanup

# Sets of up to 2**5 shingles share one band, which has enough cells to make collisions rare.
MIN_BAND = 5
MIN_BAND_CELLS = 1 << 16
FILTER_BITS_PER_SHINGLE = 4
# For block sizing, a document takes one slot plus one more per this many shingles.
SHINGLES_PER_SLOT = 1000
TILE_KEYS = ("leader", "low_block", "high_block")


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard settings: sets of `shingle_words`-word shingles match when 100 * intersection >= `percent` * union."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words at least 1."
            )

    def max_difference(self, size_sum):
        """Return the largest symmetric difference at which two sets with combined size `size_sum` still match."""
        return size_sum * (100 - self.percent) // (100 + self.percent)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes in one flat array, along with the count per text."""
        shingles, counts = WordBatch.of(texts).shingles(self.shingle_words)
        for start, end in pairwise(sizes_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        doc_idx = segment_ids(counts)
        distinct_idx = run_offsets(shingles, doc_idx)[:-1]
        return shingles[distinct_idx], np.bincount(
            doc_idx[distinct_idx], minlength=len(counts)
        )


@staged_result
def near_copy_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 1000,
) -> DataFrame:
    """Cluster near-duplicates and return doc_id, n_shingles and component_id for every document.

    component_id is the smallest doc_id in the cluster. ASCII letters are lowercased. Text shorter than a shingle
    becomes a single shingle; null or blank text has no shingles and matches nothing. Shingles are compared by 64-bit
    hash. Rows with a null doc_id are dropped, and duplicate doc_ids keep the row with the greatest text. A task holds
    at most two blocks of roughly `block_size` documents each.
    """
    docs = deduplicate_by_key(select_typed_columns(docs, "doc_id", "text"), "doc_id")
    with limit_arrow_batch_size(docs.sparkSession), eager_shuffle_cleanup(
        docs.sparkSession
    ):
        profiles = set_profiles(docs, similarity)
        members = neighbourhoods(docs, profiles, similarity, block_size)
        components = connected_components(
            _find_label_edges(docs, _tiles_within_blocks(members), similarity)
        )
        if not (multi_block_members := members.where("blocks > 1")).isEmpty():
            cross_block_edges = _find_label_edges(
                docs,
                _tiles_across_blocks(multi_block_members, components, block_size),
                similarity,
            )
            components = connected_components(components.union(cross_block_edges))

    labelled_profiles = profiles.join(
        components.withColumnRenamed("doc_id", "representative"),
        "representative",
        "left",
    )
    return labelled_profiles.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "representative").alias("component_id"),
    )


@staged_result
def set_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return doc_id, n_shingles and representative (the smallest doc_id with an identical shingle set).

    A document with no shingles is its own representative.
    """

    def compute_digests(batch: pa.RecordBatch) -> Columns:
        shingles, sizes = similarity.sets(batch["text"])
        low, high = (
            np.diff(
                sizes_to_offsets(mix64(shingles, seed).view(np.int64))[
                    sizes_to_offsets(sizes)
                ]
            )
            for seed in (1, 2)
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "digest_low": low,
            "digest_high": high,
        }

    digest_cols = ["digest_low", "digest_high"]
    schema = "doc_id bigint, n_shingles bigint, digest_low bigint, digest_high bigint"
    digests = stage(map_texts(docs, compute_digests, schema))
    digest_counts = (
        digests.where("n_shingles > 0")
        .groupBy(digest_cols)
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    duplicate_digests = stage(digest_counts.where("n > 1"))
    return digests.join(duplicate_digests, digest_cols, "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("representative")
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1)[1], MIN_BAND).astype(np.int64)


def sketch_cells(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    """Emit a join key for every non-empty sketch cell, per document and size band.

    `needed` is the minimum number of these cells that a match in that band must share. Sketches too sparse to
    guarantee a shared cell also get a fallback key common to all such sketches in the band.
    """
    shingles, sizes = similarity.sets(batch["text"])
    doc_idx = segment_ids(sizes)
    max_match_size = sizes * 100 // similarity.percent
    base_band = _size_band(sizes)
    n_extra_bands = _size_band(max_match_size) - base_band
    band_results = []
    for band_offset in range(n_extra_bands.max() + 1):
        in_band = n_extra_bands[doc_idx] >= band_offset
        shingles = shingles[in_band]
        doc_idx = doc_idx[in_band]
        band = base_band + band_offset
        # Allocate 1.5x the number of cells that can differ, so a document can skip its most frequent ones.
        n_cells = np.where(
            band > MIN_BAND,
            similarity.max_difference(2 << band) * 3 // 2 + 2,
            MIN_BAND_CELLS,
        )
        cell_starts = run_offsets(
            doc_idx, (shingles >> np.uint64(33)).view(np.int64) * n_cells[doc_idx] >> 31
        )[:-1]
        n_filled = np.bincount(doc_idx[cell_starts], minlength=len(sizes))
        min_overlap = n_filled - similarity.max_difference(
            sizes + np.minimum(max_match_size, 1 << band)
        )
        sparse_doc_idx = np.flatnonzero((n_filled > 0) & (min_overlap <= 0))
        key_doc_idx = np.concatenate([doc_idx[cell_starts], sparse_doc_idx])
        parity = np.pad(
            np.bitwise_xor.reduceat(mix64(shingles), cell_starts),
            (0, len(sparse_doc_idx)),
        )
        band_results.append(
            (
                parity ^ mix64(band)[key_doc_idx],
                batch["doc_id"].to_numpy()[key_doc_idx],
                band[key_doc_idx],
                min_overlap[key_doc_idx],
            )
        )
    return dict(
        zip(
            ("key", "doc_id", "band", "needed"), map(np.concatenate, zip(*band_results))
        )
    )


@staged_result
def neighbourhoods(
    docs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Group representatives into candidate neighbourhoods, keyed by leader, so that every matching pair shares one.

    Each row has the member's slot count (`places`), plus its neighbourhood's block count (`blocks`) and smallest
    doc_id (`pivot`).
    """
    n_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    cells = shared_keys(
        docs,
        lambda batch: sketch_cells(batch, similarity),
        ("band", "needed"),
        n_shingles,
    )
    cell_counts = cells.groupBy(
        "doc_id", "band", "needed", "holders", F.col("origin.doc_id").alias("leader")
    ).count()
    representatives = profiles.where("doc_id = representative").select(
        "doc_id", (1 + F.col("n_shingles") / SHINGLES_PER_SLOT).alias("places")
    )
    # Prefix filtering: a match shares at least `needed` cells, so the `needed - 1` most frequent can be skipped.
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("holders"), F.desc("leader")
    )
    ranked = cell_counts.join(representatives, "doc_id").withColumn(
        "reached", F.sum("count").over(frequency_window)
    )
    members = stage(
        ranked.where("reached >= needed")
        .select("leader", "doc_id", "places")
        .distinct()
    )

    neighbourhood_stats = members.groupBy("leader").agg(
        F.count("*").alias("n"),
        F.min("doc_id").alias("pivot"),
        _count_blocks(F.col("places"), block_size).alias("blocks"),
    )
    return members.join(stage(neighbourhood_stats.where("n > 1").drop("n")), "leader")


def _count_blocks(slots: Column, block_size: int) -> Column:
    return F.ceil(F.sum(slots) / block_size)


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot to each so that close duplicates connect in linear time."""
    assigned_block = F.array(F.pmod(F.xxhash64("doc_id"), "blocks"))
    blocks = F.when(
        F.col("doc_id") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(assigned_block)
    tiles = members.select("leader", F.explode(blocks).alias("low_block"), "doc_id")
    return tiles.withColumns(
        {"high_block": F.col("low_block"), "label": F.col("doc_id")}
    )


def _tiles_across_blocks(
    members: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles that pair each member outside its neighbourhood's largest known component with all other members."""
    labelled = stage(
        members.join(components, "doc_id", "left").withColumn(
            "label", F.coalesce("component_id", "doc_id")
        )
    )
    label_sizes = labelled.groupBy("leader", "label").agg(
        F.sum("places").alias("places")
    )
    block_layout = label_sizes.groupBy("leader").agg(
        F.count("*").alias("n_labels"),
        F.max(F.struct("places", "label"))["label"].alias("main_label"),
        F.ceil(F.max("places") / block_size).alias("main_blocks"),
        F.ceil((F.sum("places") - F.max("places")) / block_size).alias("other_blocks"),
    )
    in_main = F.col("label") == F.col("main_label")
    n_other_blocks = F.col("other_blocks")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(in_main, n_other_blocks + F.pmod(doc_hash, "main_blocks")).otherwise(
        F.pmod(doc_hash, n_other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_main, n_other_blocks).otherwise(n_other_blocks + F.col("main_blocks"))
        - 1,
    )
    block_pairs = labelled.join(
        stage(block_layout.where("n_labels > 1")), "leader"
    ).select(
        "leader",
        "doc_id",
        "label",
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    return block_pairs.where("block != partner").select(
        "leader",
        F.least("block", "partner").alias("low_block"),
        F.greatest("block", "partner").alias("high_block"),
        "doc_id",
        "label",
    )


def map_tiles(
    docs: DataFrame,
    tiles: DataFrame,
    columns: Sequence[str],
    similarity: SimilarityConfig,
    kernel: Callable[[Iterator[pa.Table]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to each partition's tiles, passed as Arrow tables of their members' `columns` and `shingles`."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, sizes = similarity.sets(batch["text"])
            yield batch.drop_columns("text").append_column(
                "shingles", list_array(sizes_to_offsets(sizes), shingles)
            )

    tiles = stage(tiles)
    tiles_with_text = tiles.join(semi_join_documents(docs, tiles), "doc_id").select(
        *TILE_KEYS, *columns, "text"
    )
    partitioned_tiles = tiles_with_text.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS
    )
    return map_partitions(
        partitioned_tiles,
        lambda batches: kernel(iter_sorted_groups(add_shingles(batches), TILE_KEYS)),
        schema,
    )


def _find_label_edges(
    docs: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between labels that are connected by verified matches within a tile."""

    def find_edges(tile_tables: Iterator[pa.Table]) -> Iterator[Columns]:
        edges = set()
        for tile in tile_tables:
            shingle_sets = tile["shingles"].combine_chunks()
            labels = tile["label"].to_numpy()
            merged = label_connected_components(
                shingle_sets.flatten().to_numpy(),
                list_offsets(shingle_sets),
                labels,
                similarity,
            )
            edges.update(
                zip(
                    labels[merged != labels].tolist(), merged[merged != labels].tolist()
                )
            )
        yield {
            "label": [edge[0] for edge in edges],
            "merged": [edge[1] for edge in edges],
        }

    return map_tiles(
        docs, tiles, ["label"], similarity, find_edges, "label bigint, merged bigint"
    )


def build_parity_bitmaps(
    shingles: np.ndarray, sizes: np.ndarray, n_words: int
) -> np.ndarray:
    """Build a bitmap of `n_words` 64-bit words for each set by toggling one bit per shingle."""
    sketches = np.zeros(len(sizes) * n_words, np.uint64)
    word_idx = (
        segment_ids(sizes) * n_words
        + (shingles >> np.uint64(6)).view(np.int64) % n_words
    )
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (shingles & np.uint64(63)))
    return sketches.reshape(len(sizes), n_words)


def build_filter_sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build parity bitmaps wide enough to distinguish the sets in a tile."""
    return build_parity_bitmaps(
        shingles, sizes, int(sizes.mean()) * FILTER_BITS_PER_SHINGLE // 64 + 1
    )


def label_connected_components(
    shingles: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return, for each set in a tile, the minimum label reachable through matches and shared labels."""
    sizes = np.diff(offsets)
    shingle_sets = np.split(shingles, offsets[1:-1])
    labels = labels.copy()
    sketches = build_filter_sketches(shingles, sizes)
    for i in range(len(sizes) - 1):
        candidates = i + np.flatnonzero(labels[i:] != labels[i])
        max_diffs = similarity.max_difference(sizes[i] + sizes[candidates])
        slack = max_diffs - np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        pending = np.flatnonzero(slack >= 0)
        pending = pending[np.argsort(-slack[pending])]
        while len(pending):
            j = candidates[pending[0]]
            max_diff = max_diffs[pending[0]]
            pending = pending[1:]
            if (
                len(np.setxor1d(shingle_sets[i], shingle_sets[j], assume_unique=True))
                <= max_diff
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label
                pending = pending[labels[candidates[pending]] != min_label]
    return labels
