"""Find duplicate hash keys in a corpus, along with the first occurrence of each.

Near-duplicate detection generates a key every few words, and nearly all keys are unique. One row per key would be
many times the size of the text, so keys are shuffled as packed arrays and only duplicates are expanded into rows.

Skew is handled by salting: a hot key sends one pre-aggregated entry per batch to its bucket. Its other entries go to
a salted bucket and get their totals through a join, so no single task collects every occurrence of a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import (
    Columns,
    list_array,
    map_partitions,
    run_offsets,
    split_text_batches,
)
from panelcast.llm.tables import choose_num_partitions
from panelcast.llm.words import mix64
from panelcast.sources.workspace import stage

ENTRIES_PER_BUCKET = 750_000
ENTRIES_PER_FLUSH = 300_000
# A key with more than this many entries in a single flush is treated as hot.
HOT_KEY_THRESHOLD = 4


def shared_keys(
    texts: DataFrame,
    entries_of: Callable[[pa.RecordBatch], Columns],
    fields: Sequence[str],
    expected: int,
) -> DataFrame:
    """Return the entries whose key occurs more than once.

    `entries_of` maps a batch of `texts` to the arrays key (unsigned 64-bit), doc_id and the 32-bit `fields`.
    `expected` is the estimated total entry count. The result has doc_id, the fields, `holders` (the number of
    entries with the key) and `origin` (doc_id and fields of the first entry, ordered by doc_id and the first field).
    """
    dtype = np.dtype(
        [
            ("key", "u8"),
            ("weight", "i4"),
            ("doc_id", "i8"),
            *((name, "i4") for name in fields),
        ]
    )
    num_buckets = choose_num_partitions(texts, expected, ENTRIES_PER_BUCKET)

    def pack_partition(batches):
        for entries in _buffer_entries(
            map(entries_of, split_text_batches(batches)), dtype
        ):
            yield _pack_entries(entries, num_buckets)

    def group_bucket(batches):
        chunks = [
            _unpack_entries(payload.as_buffer(), dtype)
            for batch in batches
            for payload in batch["entries"]
        ]
        return _iter_key_groups(np.concatenate(chunks)) if chunks else ()

    # Hot key detection depends on row order, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions(
        *(name for name in texts.columns if name != "text")
    )
    bucketed = map_partitions(
        sorted_texts, pack_partition, "bucket int, entries binary"
    ).repartitionById(num_buckets, "bucket")
    member_ddl = ", ".join(["doc_id bigint", *(f"`{name}` int" for name in fields)])
    groups = stage(
        map_partitions(
            bucketed,
            group_bucket,
            f"key bigint, holders bigint, members array<struct<{member_ddl}>>",
        )
    )

    counted = groups.where("holders is not null").withColumn(
        "origin", F.col("members")[0]
    )
    salted = (
        groups.where("holders is null")
        .select("key", "members")
        .join(counted.drop("members"), "key")
    )
    return counted.unionByName(salted).select(F.inline("members"), "holders", "origin")


def _buffer_entries(
    batches: Iterable[Columns], dtype: np.dtype
) -> Iterator[np.ndarray]:
    buffer = []
    for columns in batches:
        entries = np.empty(len(columns["key"]), dtype)
        for name, values in {"weight": 1, **columns}.items():
            entries[name] = values
        buffer.append(entries)
        if sum(map(len, buffer)) >= ENTRIES_PER_FLUSH:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _frequent_key_mask(keys: np.ndarray, threshold: int) -> np.ndarray:
    sorted_keys = np.sort(keys)
    frequent_keys = sorted_keys[threshold:][
        sorted_keys[threshold:] == sorted_keys[:-threshold]
    ]
    return pc.is_in(keys, pa.array(frequent_keys)).to_numpy(zero_copy_only=False)


def _group_by_key(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries sorted by key, doc_id and the first field, along with the offsets of the key groups."""
    first_field = entries.dtype.names[3]
    entries = entries.take(
        np.lexsort((entries[first_field], entries["doc_id"], entries["key"]))
    )
    return entries, run_offsets(entries["key"])


def _pack_entries(entries: np.ndarray, num_buckets: int) -> Columns:
    """Bucket and serialize entries. A hot key's first entry is weighted by the key's count; the rest get weight 0."""
    is_hot = _frequent_key_mask(entries["key"], HOT_KEY_THRESHOLD)
    hot_entries, offsets = _group_by_key(entries.compress(is_hot))
    group_starts = offsets[:-1]
    group_sizes = np.diff(offsets)
    hot_entries["weight"] = 0
    hot_entries["weight"][group_starts] = group_sizes
    salts = np.repeat(mix64(hot_entries["doc_id"][group_starts]), group_sizes)
    salts[group_starts] = 0

    entries = np.concatenate([hot_entries, entries.compress(~is_hot)])
    partition_keys = entries["key"].copy()
    partition_keys[: len(hot_entries)] ^= salts
    bucket = (partition_keys % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    raw = entries.take(order).view(np.uint8).reshape(-1, entries.itemsize)
    offsets = run_offsets(bucket)
    # Transpose the bytes (byte stream split) so that shuffle compression removes nearly everything but the keys.
    return {
        "bucket": bucket[offsets[:-1]],
        "entries": [raw[start:end].T.tobytes() for start, end in pairwise(offsets)],
    }


def _unpack_entries(payload: pa.Buffer, dtype: np.dtype) -> np.ndarray:
    return (
        np.frombuffer(payload, np.uint8)
        .reshape(dtype.itemsize, -1)
        .T.copy()
        .view(dtype)
        .ravel()
    )


def _iter_key_groups(entries: np.ndarray) -> Iterator[Columns]:
    """Yield one row per duplicate key in a bucket, then one row per salted key with null `holders`."""
    is_salted = entries["weight"] == 0
    unsalted = entries.compress(~is_salted)
    dups, offsets = _group_by_key(
        unsalted.compress(
            _frequent_key_mask(unsalted["key"], 1) | (unsalted["weight"] > 1)
        )
    )
    key_counts = np.add.reduceat(dups["weight"], offsets[:-1], dtype=np.int64)
    # Only hot keys are needed for the join, and nulling out the others halves the size of the staged table.
    keys = pa.array(
        dups["key"][offsets[:-1]].view(np.int64), mask=key_counts == np.diff(offsets)
    )
    yield {
        "key": keys,
        "holders": key_counts,
        "members": _build_member_lists(dups, offsets),
    }

    salted, offsets = _group_by_key(entries.compress(is_salted))
    keys = salted["key"][offsets[:-1]].view(np.int64)
    yield {
        "key": keys,
        "holders": pa.nulls(len(keys), pa.int64()),
        "members": _build_member_lists(salted, offsets),
    }


def _build_member_lists(entries: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    names = entries.dtype.names[2:]
    return list_array(
        offsets, pa.StructArray.from_arrays([entries[name] for name in names], names)
    )
