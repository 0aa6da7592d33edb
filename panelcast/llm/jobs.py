"""Jobs that apply a single operator to a full table in a data directory and return per-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bpe import encode_documents
from panelcast.llm.jaccard_join import near_copy_groups
from panelcast.llm.mixing import SourceMix, assign_cyclic_weights, mix_sources
from panelcast.llm.passage_dedup import cut_passages, repeated_passages
from panelcast.llm.quality_classifier import fit_quality_classifier, score_quality
from panelcast.llm.quality_rules import apply_quality_rules
from panelcast.llm.tables import read_corpus_table
from panelcast.llm.token_store import TokenStore, write_token_store
from panelcast.llm.tokenizing import resolve_tokenizer_path
from panelcast.llm.top_k import quantize, top_k_inner_products
from panelcast.sources.workspace import create_scratch_dir

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
WEIGHT_CYCLE = (5, 2, 1)


def token_store_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, read each back via the index, and return its offset, size and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store_dir = output_dir or create_scratch_dir(spark)
    written_store = write_token_store(
        docs, store_dir, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    stored_docs = TokenStore(written_store.folder).read(docs)
    return stored_docs.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """For each embedding whose id is divisible by `query_every`, find the top `k` other embeddings by inner product."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_inner_products(
        vectors.where(F.col("vec_id") % query_every == 0), vectors, k
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text for external comparison."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster documents whose five-word shingle sets have a Jaccard similarity of at least 80%."""
    return near_copy_groups(read_corpus_table(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against quality thresholds learned for its language and source."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))


def standard_mix(docs: DataFrame) -> SourceMix:
    """Mix sources with cyclic weights 5, 2, 1 and a budget of 1.5x the corpus size, capped at two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), budget=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that `standard_mix` takes from each document."""
    return standard_mix(read_corpus_table(spark, data_dir, "documents")).documents


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier using only the corpus, then score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_classifier(docs))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of text in an earlier document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cut_passages(docs, repeated_passages(docs))
