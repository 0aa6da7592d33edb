"""Store document token ids as raw binary shards, with a minimal perfect hash index on doc_id.

    store.json            token dtype, end-of-document id and number of index partitions; written last
    manifest/             Parquet: shard, start (global token offset), n_documents, n_tokens
    shards/000000.bin     raw little-endian token ids, sorted by doc_id within and across shards
    index/000000.mph      a perfect hash function followed by one record per slot (see `RECORD`)

The hash of a doc_id selects the index partition, the perfect hash selects its record, and the record points to a byte
range in a shard. A lookup therefore takes two small reads regardless of store size. The record's fingerprint detects
unknown doc_ids; it is a bijective hash of the doc_id, so there are no false positives.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import (
    Columns,
    list_offsets,
    map_partitions,
    iter_sorted_groups,
    split_text_batches,
)
from panelcast.llm.perfect_hash import PerfectHash
from panelcast.llm.tables import (
    deduplicate_by_key,
    choose_num_partitions,
    select_typed_columns,
)
from panelcast.llm.tokenizing import CachingEncoder, load_tokenizer, cache_per_worker
from panelcast.llm.words import mix64
from panelcast.sources.workspace import (
    broadcast_if_small,
    exists,
    qualify_path,
    stage,
    temporary_stages,
)

# `offset` is the document's token offset within its shard; `start` is its token offset within the whole store.
RECORD = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<i4"),
        ("n_tokens", "<i4"),
    ]
)
LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens int"
KEYS_PER_INDEX_PART = 500_000
TOKENS_PER_READ = 1 << 20
# The seed used by Spark's xxhash64.
SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class StoreLayout:
    """Metadata required to read a token store."""

    id_type: str
    end_id: int
    index_parts: int


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", location))


def _open(location: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def _atomic_write(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never publish a partial file."""
    file_system, path = _resolve_filesystem(location)
    folder, _, name = path.rpartition("/")
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, path)


class TokenStore:
    """Reader for the token store in `folder`, an absolute path or URI. `get` does not require a Spark session."""

    def __init__(self, folder: str, layout: StoreLayout | None = None):
        self.folder = folder
        if layout is None:
            with _open(f"{folder}/store.json") as file:
                layout = StoreLayout(**json.loads(file.read()))
        self.layout = layout
        self.id_type = np.dtype(layout.id_type)
        self._functions: dict[int, tuple[PerfectHash, int]] = {}

    def shard_file(self, shard: int) -> str:
        """Return the file path of a shard."""
        return f"{self.folder}/shards/{shard:06d}.bin"

    def index_file(self, partition_id: int) -> str:
        """Return the file path of an index partition."""
        return f"{self.folder}/index/{partition_id:06d}.mph"

    def index_part(self) -> Column:
        """Return an expression that maps doc_id to its index partition."""
        return F.pmod(F.xxhash64("doc_id"), self.layout.index_parts).cast("int")

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, including the end-of-document id, or None if it is not found."""
        key = np.array([doc_id], "<i8")
        digest = xxhash.xxh64_digest(key.tobytes(), SPARK_HASH_SEED)
        partition_id = (
            int.from_bytes(digest, "big", signed=True) % self.layout.index_parts
        )
        _, records = self._find(partition_id, key)
        return (
            self._ids(records["shard"][0], records["offset"][0], records["n_tokens"][0])
            if len(records)
            else None
        )

    def read(self, keys: DataFrame) -> DataFrame:
        """Return doc_id, start and `ids` (little-endian uint32) for each distinct doc_id of `keys` in the store."""

        def look_up_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                matches, records = self._find(
                    batch["part"][0].as_py(), batch["doc_id"].to_numpy()
                )
                yield {"doc_id": batch["doc_id"].take(matches)} | {
                    name: records[name] for name in RECORD.names[1:]
                }

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in iter_sorted_groups(batches, ("shard", "stretch")):
                base_offset, sizes = (
                    chunk["offset"][0].as_py(),
                    chunk["n_tokens"].to_numpy(),
                )
                starts = chunk["offset"].to_numpy() - base_offset
                ids = self._ids(
                    chunk["shard"][0].as_py(), base_offset, starts[-1] + sizes[-1]
                ).astype("<u4")
                payloads = [
                    ids[start : start + size].tobytes()
                    for start, size in zip(starts, sizes)
                ]
                yield {
                    "doc_id": chunk["doc_id"].to_numpy(),
                    "start": chunk["start"].to_numpy(),
                    "ids": payloads,
                }

        lookup_keys = (
            select_typed_columns(keys, "doc_id")
            .dropna()
            .distinct()
            .withColumn("part", self.index_part())
        )
        partitioned_keys = lookup_keys.repartitionById(self.layout.index_parts, "part")
        locations = map_partitions(
            partitioned_keys, look_up_records, f"{LOCATION_SCHEMA}, start bigint"
        )
        chunked_locations = locations.withColumn(
            "stretch", F.expr(f"offset div {TOKENS_PER_READ}")
        )
        partitioned_locations = chunked_locations.repartition(
            self.layout.index_parts, "shard", "stretch"
        )
        sorted_locations = partitioned_locations.sortWithinPartitions("shard", "offset")
        return map_partitions(
            sorted_locations, read_tokens, "doc_id bigint, start bigint, ids binary"
        )

    def _find(
        self, partition_id: int, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up `doc_ids` in an index partition and return the positions of the matches and their records."""
        with _open(self.index_file(partition_id)) as file:
            if partition_id not in self._functions:
                self._functions[partition_id] = PerfectHash.read(file), file.tell()
            perfect_hash, records_offset = self._functions[partition_id]
            fingerprints = mix64(doc_ids)
            slots = perfect_hash.slots(fingerprints)
            candidates = np.flatnonzero(slots >= 0)
            low, high = (
                (slots[candidates].min(), slots.max() + 1)
                if len(candidates)
                else (0, 0)
            )
            record_bytes = file.read_at(
                (high - low) * RECORD.itemsize, records_offset + low * RECORD.itemsize
            )
        records = np.frombuffer(record_bytes, RECORD)[slots[candidates] - low]
        is_match = records["fingerprint"] == fingerprints[candidates]
        return candidates[is_match], records[is_match]

    def _ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        itemsize = self.id_type.itemsize
        with _open(self.shard_file(shard)) as file:
            return np.frombuffer(
                file.read_at(int(count) * itemsize, int(offset) * itemsize),
                self.id_type,
            )


def _build_library_encoder(definition: str) -> CachingEncoder:
    tokenizer = load_tokenizer(definition)

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return CachingEncoder(tokenizer, encode)


@temporary_stages()
def write_token_store(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> TokenStore:
    """Tokenize each text in full, append `end_id`, and write a new store to a folder shared by all executors.

    Each shuffle partition becomes a shard. A null or empty text is stored as just `end_id`, and empty input produces
    an empty store. Rows with a null doc_id are dropped, and duplicate doc_ids keep the text that sorts last.
    """
    spark = docs.sparkSession
    if any(exists(spark, f"{folder}/{name}") for name in ("store.json", "shards")):
        raise FileExistsError(f"{folder} already holds a token store, or part of one.")
    with open(tokenizer_path, encoding="utf-8") as file:
        max_token_id = max(end_id, *load_tokenizer(file.read()).get_vocab().values())
    docs = deduplicate_by_key(select_typed_columns(docs, "doc_id", "text"), "doc_id")
    num_index_partitions = choose_num_partitions(
        docs, docs.count(), KEYS_PER_INDEX_PART
    )
    layout = StoreLayout(
        "<u2" if max_token_id < 2**16 else "<u4", end_id, num_index_partitions
    )
    store = TokenStore(qualify_path(spark, folder), layout)

    locations = stage(_write_shards(docs, store, tokenizer_path))
    shards = locations.groupBy("shard").agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    manifest = stage(
        shards.withColumn(
            "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
        )
    )
    manifest.write.parquet(f"{folder}/manifest")
    with_shard_start = locations.join(
        broadcast_if_small(manifest).select("shard", "start"), "shard"
    )
    _write_index(
        with_shard_start.withColumn("start", F.col("start") + F.col("offset")), store
    )
    with _atomic_write(f"{store.folder}/store.json") as file:
        file.write(json.dumps(asdict(layout)).encode())
    return store


def _write_shards(docs: DataFrame, store: TokenStore, tokenizer_path: str) -> DataFrame:
    """Return the location of each document. Shards are written as a side effect of evaluating the result."""
    get_encoder = cache_per_worker(
        docs.sparkSession, tokenizer_path, _build_library_encoder
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = first_batch["shard"][0].as_py()
        tokens_written = 0
        with _atomic_write(store.shard_file(shard)) as file:
            for batch in split_text_batches(chain([first_batch], batches)):
                ids = get_encoder()(batch["text"])
                bounds = list_offsets(ids)
                file.write(
                    np.insert(
                        ids.flatten().to_numpy().astype(store.id_type),
                        bounds[1:],
                        store.layout.end_id,
                    )
                )
                offsets = tokens_written + bounds + np.arange(len(bounds))
                tokens_written, sizes = offsets[-1], np.diff(offsets)
                yield {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": offsets[:-1],
                    "n_tokens": sizes,
                }

    sorted_docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return map_partitions(
        sorted_docs.withColumn("shard", F.spark_partition_id()),
        write_partition,
        LOCATION_SCHEMA,
    )


def _write_index(locations: DataFrame, store: TokenStore) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> tuple:
        for partition in iter_sorted_groups(batches, ["part"]):
            entries = partition.drop_null()
            fingerprints = mix64(entries["doc_id"].to_numpy())
            fields = (entries[name].to_numpy() for name in RECORD.names[1:])
            records = np.rec.fromarrays([fingerprints, *fields], RECORD)
            perfect_hash = PerfectHash.build(fingerprints)
            with _atomic_write(store.index_file(partition["part"][0].as_py())) as file:
                file.write(
                    perfect_hash.to_bytes()
                    + records[np.argsort(perfect_hash.slots(fingerprints))].tobytes()
                )
        return ()

    # Add a null placeholder row per index partition so that empty partitions are written too.
    placeholders = locations.sparkSession.range(store.layout.index_parts).select(
        F.col("id").cast("int").alias("part")
    )
    index_df = locations.withColumn("part", store.index_part()).unionByName(
        placeholders, allowMissingColumns=True
    )
    map_partitions(
        index_df.repartitionById(store.layout.index_parts, "part"),
        write_partition,
        "part int",
    ).count()
