"""Corpus tables and the helpers that operators use to read, project, deduplicate and filter them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.workspace import is_broadcastable, stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# At 64 bits per word, this gives a 3% false positive rate for a million ids.
BITMAP_WORDS = 1 << 19

COLUMN_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
    "token_ids": "array<int>",
    "weight": "double",
    "vec_id": "bigint",
    "embedding": "array<double>",
    "vector": "array<bigint>",
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "blocked": "boolean",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_typed_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the first exact match for each name and cast it per `COLUMN_TYPES`. Tolerates ambiguous column names."""
    positional_df = df.toDF(
        *(f"column_{position}" for position in range(len(df.columns)))
    )
    return positional_df.select(
        *(
            F.col(f"column_{df.columns.index(name)}")
            .cast(COLUMN_TYPES[name])
            .alias(name)
            for name in names
        )
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and keep the maximum row per key, comparing the other columns in order.

    If the duplicate keys are small enough to broadcast, only the key column and the duplicate rows are shuffled.
    """
    df = df.where(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().where("count > 1").select(key)
    if duplicate_keys.count() == 0:
        return df
    if not is_broadcastable(duplicate_keys := stage(duplicate_keys)):
        return _max_row_per_key(df, key)
    unique_df, duplicate_df = (
        df.join(F.broadcast(duplicate_keys), key, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(_max_row_per_key(duplicate_df, key))


def _max_row_per_key(df: DataFrame, key: str) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name != key))
    return stage(
        df.groupBy(key).agg(F.max(value_struct).alias("row")).select(key, "row.*")
    )


def semi_join_documents(
    docs: DataFrame, staged_df: DataFrame, column: str = "doc_id"
) -> DataFrame:
    """Return the documents whose doc_id appears in `column` of a staged table.

    A small table is broadcast, so no text is shuffled. For a larger one, a broadcast bitmap of the hashed ids (a
    single-hash Bloom filter) drops most non-matching documents before the shuffle.
    """
    ids = staged_df.select(F.col(column).alias("doc_id"))
    if is_broadcastable(staged_df):
        return docs.join(F.broadcast(ids), "doc_id", "left_semi")
    word_index = F.pmod(F.shiftright(F.xxhash64("doc_id"), 6), F.lit(BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(doc_id) & 63))")
    bitmap = ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_match = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return docs.join(F.broadcast(bitmap), might_match, "left_semi").join(
        ids, "doc_id", "left_semi"
    )


def choose_num_partitions(df: DataFrame, total_size: int, partition_size: int) -> int:
    """Return enough partitions to split `total_size` into at most `partition_size` each and keep every core busy."""
    return max(
        -(-total_size // partition_size),
        2 * df.sparkSession.sparkContext.defaultParallelism,
    )
