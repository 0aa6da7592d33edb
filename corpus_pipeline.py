"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into a training corpus.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage but the last
returns doc_id, text, lang, source and n_chars, and ignores and drops any other column regardless of its name. These
stages also drop rows with a null doc_id and deduplicate on doc_id, keeping the row whose text sorts last. Null lang
and source are treated as ordinary values, long texts are processed in full, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bpe import encode_documents
from panelcast.llm.expressions import WORD_PATTERN
from panelcast.llm.jaccard_join import near_copy_groups
from panelcast.llm.jobs import TOKENIZER, standard_mix
from panelcast.llm.mixing import build_mixed_texts
from panelcast.llm.passage_dedup import cut_passages, repeated_passages
from panelcast.llm.quality_rules import apply_quality_rules
from panelcast.llm.tables import (
    DOCUMENT_COLUMNS,
    deduplicate_by_key,
    select_typed_columns,
    read_corpus_table,
)
from panelcast.llm.tokenizing import resolve_tokenizer_path
from panelcast.sources.workspace import broadcast_if_small, stage, staged_result


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(select_typed_columns(docs, *DOCUMENT_COLUMNS), "doc_id")


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return docs.join(
        broadcast_if_small(stage(rejected_df.select("doc_id"))), "doc_id", "left_anti"
    )


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source. Null and empty texts always fail."""
    docs = _deduplicate_documents(docs)
    return _exclude_rejected(docs, apply_quality_rules(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster. Texts that are null or have no words are always kept."""
    docs = _deduplicate_documents(docs)
    return _exclude_rejected(
        docs, near_copy_groups(docs).where("doc_id != component_id")
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document. Drop a document only if this removes all of its words."""
    docs = _deduplicate_documents(docs)
    trimmed_df = cut_passages(docs, repeated_passages(docs), carry=("lang", "source"))
    return _recompute_char_counts(
        trimmed_df.where((F.col("n_passages") == 0) | F.col("text").rlike(WORD_PATTERN))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with its selected words. Skip texts with no words."""
    docs = _deduplicate_documents(docs)
    return _recompute_char_counts(
        build_mixed_texts(docs, standard_mix(docs), carry=("lang", "source"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, token_ids and n_tokens for every row, including upsampled copies. Null text yields no tokens."""
    encoded_df = encode_documents(docs, resolve_tokenizer_path(TOKENIZER))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


@staged_result
def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    *upstream, (_, last_stage) = stages
    docs = (
        _run_stages(upstream, spark, sf_dir)
        if upstream
        else read_corpus_table(spark, sf_dir, "documents")
    )
    return last_stage(spark, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written to the shared directory as Parquet and deleted once the next stage finishes.
    """
    return _run_stages(STAGES, spark, sf_dir)
