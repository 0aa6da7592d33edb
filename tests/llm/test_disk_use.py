"""Test that duplicate detection shuffles little text and cleans up shuffle files it no longer needs."""

from __future__ import annotations

from pathlib import Path

from panelcast.llm import jaccard_join
from panelcast.llm.tables import semi_join_documents
from panelcast.sources.workspace import stage
from tests.llm import corpus


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def measure_leftover_shuffle_bytes(spark, action):
    existing_files = list_shuffle_files(spark)
    action()
    return sum(
        path.stat().st_size
        for path in list_shuffle_files(spark) - existing_files
        if path.exists()
    )


def test_semi_join_without_broadcast_does_not_shuffle_unmatched_texts(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    with corpus.without_broadcasts(spark):
        matched_df = semi_join_documents(
            docs_df, stage(spark.range(0, 20_000, 100)), "id"
        )
        assert (
            measure_leftover_shuffle_bytes(spark, matched_df.collect)
            < 20_000 * 128 / 10
        )
        assert sorted(row.doc_id for row in matched_df.collect()) == list(
            range(0, 20_000, 100)
        )


def test_jaccard_join_deletes_sketch_shuffle_files_before_next_step(spark, monkeypatch):
    original_shared_keys = jaccard_join.shared_keys
    leftover_bytes = []

    def shared_keys_spy(*args):
        results = []
        leftover_bytes.append(
            measure_leftover_shuffle_bytes(
                spark, lambda: results.append(original_shared_keys(*args))
            )
        )
        return results[0]

    monkeypatch.setattr(jaccard_join, "shared_keys", shared_keys_spy)
    texts = [corpus.prose(seed, 2000) for seed in range(40)]
    jaccard_join.near_copy_groups(corpus.documents(spark, enumerate(texts)))
    assert leftover_bytes == [0]
