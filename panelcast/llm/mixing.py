"""Mix sources to target weights with Sainte-Lague apportionment, using only DataFrame functions.

1. Compute a target word count per source. Targets are capped at a number of epochs, and the excess is redistributed.
2. Order each source's documents by a seeded hash, repeat them for each epoch, and split them into fixed-size blocks.
3. Apportion output positions ("seats") to sources in descending quotient order, where a source's k-th block
   (zero-based) has the quotient target / (2k + 1). Consecutive seats form a shard, so each shard has an integer quota
   per source, and a training run that stops after any shard has seen the intended mix.
4. Fill each source's seats from a seeded shuffle of its blocks. Each epoch is exhausted before the next begins.
5. Unless a block size is given, end each source with one partial block that holds the remainder of its target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.expressions import WHITESPACE_PATTERN, WORD_PATTERN, let
from panelcast.llm.tables import deduplicate_by_key, select_typed_columns
from panelcast.sources.workspace import broadcast_if_small, stage

MAX_BLOCK_WORDS = 1024
# Reduce the block size until the smallest target spans this many blocks, so it is spread across shards.
BLOCKS_PER_TARGET = 50
# Limit that reduction by capping the total block count at a base value plus a per-document allowance.
BASE_BLOCKS, BLOCKS_PER_DOCUMENT = 1_000_000, 4
INDICES_PER_ROW = 1024


@dataclass(frozen=True)
class SourceMix:
    """DataFrames that describe a source mix.

    documents: doc_id, size, source_size, target (per source) and taken (words sampled, including repeats).
    quotas: shard, source and blocks.
    pieces: seat, shard, doc_id, epoch, first_word (zero-based) and n_words.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame
    block_words: int


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return source and weight, assigning `cycle` round-robin to sources sorted by code point with nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in cycle])[position % len(cycle)]
    return select_typed_columns(docs, "source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int | None = None,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> SourceMix:
    """Sample `budget` times the corpus word count by `weights` (source, weight), using at most `max_epochs` epochs.

    A null source is treated as its own source, and sources without a positive weight are not sampled. Texts that are
    null or have no words have size 0. Quotient ties are broken by source in code point order. Rows with a null doc_id
    are dropped, and the rest are deduplicated by doc_id, keeping the maximum text. The result depends on the seed but
    not on input partitioning. Targets are met to the nearest word, unless `block_words` is set, in which case blocks
    are not truncated and targets are rounded to whole blocks.
    """
    docs = deduplicate_by_key(
        select_typed_columns(docs, "doc_id", "text", "source"), "doc_id"
    )
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("bigint")
    doc_sizes = stage(docs.select("doc_id", "source", word_count.alias("size")))
    sources = stage(compute_source_targets(doc_sizes, weights, budget, max_epochs))
    sized_docs = doc_sizes.join(
        broadcast_if_small(sources), doc_sizes["source"].eqNullSafe(sources["source"])
    )

    active_sources = sources.where("target > 0")
    total, min_target, n_documents = (
        active_sources.agg(F.sum("target"), F.min("target"), F.sum("n_documents"))
        .fillna(0)
        .first()
    )
    use_whole_blocks = bool(block_words)
    block_words = block_words or _choose_block_size(total, min_target, n_documents)
    n_seats = round(total / block_words)

    blocks = stage(
        _explode_indices(
            active_sources, F.ceil(F.col("source_size") * max_epochs / block_words)
        )
    )
    seats = _apportion(blocks, total, n_seats)
    if use_whole_blocks:
        capacity = F.when(F.col("seat") < n_seats, block_words)
    else:
        capacity = F.least(
            F.round("target").cast("bigint") - F.col("turn") * block_words,
            F.lit(block_words),
        )
    seats = seats.withColumn("room", capacity).where("room > 0").drop("target")
    seats = stage(seats.withColumn("shard", F.expr(f"seat div {blocks_per_shard}")))
    sampled_blocks = _draw(blocks, block_words, n_seats, seed).join(
        seats, ["source_number", "turn"]
    )
    pieces = _split_into_blocks(
        sized_docs.where("size > 0 and target > 0"),
        block_words,
        max_epochs,
        n_documents,
        seed,
    )
    pieces = pieces.join(sampled_blocks, ["source_number", "block"]).where(
        "words_before < room"
    )
    pieces = pieces.withColumn(
        "n_words", F.least("n_words", F.col("room") - F.col("words_before")).cast("int")
    )
    pieces = stage(
        pieces.select("seat", "shard", "doc_id", "epoch", "first_word", "n_words")
    )

    sampled_counts = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    documents = sized_docs.join(sampled_counts, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", "taken"
    )
    quotas = (
        seats.groupBy("shard", "source_number")
        .agg(F.count("*").alias("blocks"))
        .join(sources, "source_number")
    )
    return SourceMix(
        documents.fillna(0, ["taken"]),
        quotas.select("shard", "source", "blocks"),
        pieces,
        block_words,
    )


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return source, source_number, n_documents, source_size and target for each source.

    Only this aggregated table, with one row per source, is processed in a single partition.
    """
    source_weights = (
        select_typed_columns(weights, "source", "weight")
        .groupBy("source")
        .max("weight")
        .toDF("name", "weight")
    )
    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("n_documents"), F.sum("size").alias("source_size")
    )
    sources = totals.join(
        source_weights, F.col("source").eqNullSafe(F.col("name")), "left"
    ).withColumns(
        {
            "weight": F.when(F.nanvl("weight", F.lit(0.0)) > 0, F.col("weight")),
            "source_number": F.row_number().over(
                Window.orderBy(F.asc_nulls_last("source"))
            ),
        }
    )
    # Water-filling: sources reach their caps in order of cap / weight. For each source, assume all earlier ones are
    # capped and compute the level (words per unit weight) for the rest. The maximum level exhausts the budget.
    cap = F.when(
        F.col("weight").isNotNull(), F.col("source_size") * max_epochs
    ).otherwise(0)
    fill_window = Window.orderBy(cap / F.col("weight"), "source_number")
    global_window = Window.partitionBy()
    remaining_budget = budget * F.sum("source_size").over(global_window) - (
        F.sum(cap).over(fill_window) - cap
    )
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(fill_window)
        + F.col("weight")
    )
    allocation = F.coalesce(
        F.max("level").over(global_window) * F.col("weight"), F.lit(0.0)
    )
    return sources.withColumn(
        "level", F.try_divide(remaining_budget, remaining_weight)
    ).select(
        "source",
        "source_number",
        "n_documents",
        "source_size",
        F.least(cap.cast("double"), allocation).alias("target"),
    )


def build_mixed_texts(
    docs: DataFrame, mix: SourceMix, carry: Sequence[str] = ()
) -> DataFrame:
    """Return doc_id, epoch, text and the `carry` columns, with one row per sampled document and epoch.

    Fully sampled texts are unchanged. Partially sampled texts keep only the sampled words and their trailing whitespace.
    """
    spans = F.sort_array(F.collect_list(F.struct("first_word", "n_words")))
    doc_spans = mix.pieces.groupBy("doc_id", "epoch").agg(
        spans.alias("runs"), F.sum("n_words").alias("n_words")
    )
    partial_spans = F.when(F.col("n_words") < F.col("size"), F.col("runs")).alias(
        "runs"
    )
    doc_spans = stage(
        doc_spans.join(mix.documents, "doc_id").select("doc_id", "epoch", partial_spans)
    )

    def concat_spans(words: Column) -> Column:
        slices = F.transform(
            "runs", lambda span: F.slice(words, span.first_word + 1, span.n_words)
        )
        return F.array_join(F.flatten(slices), "")

    words_with_whitespace = F.regexp_extract_all(
        "text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    text = F.when(F.col("runs").isNull(), F.col("text")).otherwise(
        let(words_with_whitespace, concat_spans)
    )
    docs = deduplicate_by_key(
        select_typed_columns(docs, "doc_id", "text", *carry), "doc_id"
    )
    return docs.join(broadcast_if_small(doc_spans), "doc_id").select(
        "doc_id", "epoch", text.alias("text"), *carry
    )


def _choose_block_size(total: float, min_target: float, n_documents: int) -> int:
    min_block_words = math.ceil(
        total / (BASE_BLOCKS + BLOCKS_PER_DOCUMENT * n_documents)
    )
    return max(
        1, min_block_words, min(MAX_BLOCK_WORDS, int(min_target / BLOCKS_PER_TARGET))
    )


def _explode_indices(sources: DataFrame, count: Column) -> DataFrame:
    """Explode each source into `count` rows with a zero-based `number`.

    Explodes in two steps with a repartition in between, so a large source is spread across many tasks.
    """
    chunk_starts = F.explode(F.sequence(F.lit(0), count - 1, F.lit(INDICES_PER_ROW)))
    chunks = sources.withColumn("first", chunk_starts).repartition(
        "source_number", "first"
    )
    indices = F.explode(
        F.sequence("first", F.least(F.col("first") + INDICES_PER_ROW, count) - 1)
    )
    return chunks.select(
        "source_number", "source_size", "target", indices.alias("number")
    )


def _with_prefix_sum(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `amount` partitioned by `keys` and ordered by `bucket`, then `order`.

    One window runs within each bucket and another over the bucket totals, so neither processes all rows of a key.
    """
    rows = rows.withColumns({"bucket": bucket, "amount": amount})
    bucket_keys = [*keys, "bucket"]
    bucket_totals = rows.groupBy(*bucket_keys).agg(F.sum("amount").alias("amount"))
    bucket_offset = F.sum("amount").over(
        Window.partitionBy(*keys).orderBy("bucket")
    ) - F.col("amount")
    row_offset = F.sum("amount").over(
        Window.partitionBy(*bucket_keys).orderBy(*order)
    ) - F.col("amount")
    with_offsets = rows.join(
        bucket_totals.select(*bucket_keys, bucket_offset.alias("base")), bucket_keys
    )
    return with_offsets.withColumn("before", F.col("base") + row_offset)


def _apportion(blocks: DataFrame, total: float, n_seats: int) -> DataFrame:
    """Rank by descending quotient, returning source_number, target, turn (rank within source) and seat (global rank).

    Includes more candidates per source than it can be allocated out of `n_seats`.
    """
    divisor = 2 * F.col("number") + 1
    # The estimate decreases as the quotient increases and is close to the actual seat, so it yields balanced range buckets.
    estimated_seat = divisor / F.col("target") * (total / 2)
    bucket = F.floor(
        F.least(estimated_seat, F.lit(2.0 * n_seats)) / (math.isqrt(n_seats) + 1)
    )
    candidates = blocks.where(
        F.col("number") <= 2 * F.col("target") / (total or 1) * n_seats + 1
    )
    ranked = _with_prefix_sum(
        candidates, [], bucket, [divisor / F.col("target"), "source_number"], F.lit(1)
    )
    return ranked.select(
        "source_number",
        "target",
        F.col("number").alias("turn"),
        F.col("before").alias("seat"),
    )


def _draw(blocks: DataFrame, block_words: int, n_seats: int, seed: int) -> DataFrame:
    """Return source_number, block and turn, the block's position in its source's seeded sampling order."""
    last_word = (F.col("number") + 1) * block_words - 1
    # A block that spans two epochs sorts between them, and a partial final block sorts last.
    epoch_key = F.floor(F.col("number") * block_words / F.col("source_size")) + F.floor(
        last_word / F.col("source_size")
    )
    sort_hash = F.xxhash64(F.lit(seed), "source_number", "number")
    n_buckets = math.isqrt(n_seats) + 1
    ranked = _with_prefix_sum(
        blocks,
        ["source_number"],
        epoch_key * n_buckets + F.pmod(sort_hash, n_buckets),
        [sort_hash, "number"],
        F.lit(1),
    )
    return ranked.select(
        "source_number", F.col("number").alias("block"), F.col("before").alias("turn")
    )


def _split_into_blocks(
    sized_docs: DataFrame,
    block_words: int,
    max_epochs: int,
    n_documents: int,
    seed: int,
) -> DataFrame:
    """Split documents into word spans at block boundaries. `words_before` is each span's offset within its block."""
    sort_hash = F.xxhash64(F.lit(seed), "doc_id")
    doc_sizes = sized_docs.select("source_number", "source_size", "doc_id", "size")
    bucket = F.pmod(sort_hash, math.isqrt(n_documents) + 1)
    doc_offsets = _with_prefix_sum(
        doc_sizes, ["source_number"], bucket, [sort_hash, "doc_id"], F.col("size")
    )
    doc_epochs = doc_offsets.withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    )
    doc_starts = doc_epochs.withColumn(
        "start", F.col("epoch") * F.col("source_size") + F.col("before")
    )
    block_ids = F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words - F.col("start")
    first_word = F.greatest(block_start, F.lit(0))
    end_word = F.least(block_start + block_words, "size")
    span_columns = first_word.cast("int").alias("first_word"), (
        end_word - first_word
    ).cast("int").alias("n_words")
    words_before = (first_word - block_start).alias("words_before")
    pieces = doc_starts.withColumn("block", F.explode(block_ids))
    return pieces.select(
        "source_number", "block", "doc_id", "epoch", *span_columns, words_before
    )
