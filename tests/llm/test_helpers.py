"""Test word hashing, ID deduplication, shared keys and connected components against plain Python."""

from __future__ import annotations

import random
from collections import Counter
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.batches import (
    TEXT_BYTES_PER_BATCH,
    iter_sorted_groups,
    split_text_batches,
)
from panelcast.llm.components import connected_components
from panelcast.llm.shared_keys import shared_keys
from panelcast.llm.tables import deduplicate_by_key
from panelcast.llm.words import WordBatch, mix64
from tests.llm.corpus import ASCII_LOWER, split, table, without_broadcasts


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbé \n\x00\u00a0", max_size=60), min_size=1, max_size=6
    )
)
def test_shingle_hashes_match_iff_shingles_are_equal(texts):
    expected = []
    for words in (split(text and text.translate(ASCII_LOWER)) for text in texts):
        expected.append(
            [
                tuple(words[start : start + 3])
                for start in range(max(len(words) - 2, bool(words)))
            ]
        )
    hashes, counts = WordBatch.of(
        pa.array(["sliced off", *texts], pa.string())[1:]
    ).shingles(3)
    all_shingles = sum(expected, [])
    assert counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_shingles, hashes)))
        == len(set(all_shingles))
        == len(set(hashes))
    )


def test_batches_split_on_row_boundaries_and_groups_merge_across_batches():
    oversized_text = "x" * (TEXT_BYTES_PER_BATCH + 1)
    batch = pa.record_batch(
        {"key": [1, 1, 1, 2], "text": [None, oversized_text, "short", oversized_text]}
    )
    assert list(map(len, split_text_batches([batch]))) == [2, 2]
    assert list(map(len, iter_sorted_groups(split_text_batches([batch]), ["key"]))) == [
        3,
        1,
    ]


def test_shared_keys_returns_document_count_and_first_occurrence(spark):
    rng = random.Random(1)
    keys = [
        rng.choice((0, rng.randrange(40), rng.randrange(3000))) for _ in range(3000)
    ]
    df = table(
        spark,
        [(doc_id, str(key)) for doc_id, key in enumerate(keys)],
        "doc_id bigint, text string",
    )

    def extract_keys(batch):
        numbers = batch["text"].cast(pa.int64()).to_numpy()
        return {
            "key": mix64(numbers),
            "doc_id": batch["doc_id"].to_numpy(),
            "number": numbers,
        }

    actual = shared_keys(df.repartition(5), extract_keys, ["number"], len(keys)).select(
        "doc_id", "holders", "origin.*"
    )
    counts = Counter(keys)
    expected = [
        (doc_id, counts[key], keys.index(key), key)
        for doc_id, key in enumerate(keys)
        if counts[key] > 1
    ]
    assert sorted(map(tuple, actual.collect())) == expected


def test_connected_components_labels_path_and_star_graphs_by_min_node(spark):
    path = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (700, 700),
        (500, 100),
    ]
    labels = dict(
        connected_components(table(spark, edges, "one bigint, other bigint")).collect()
    )
    assert labels == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_deduplicating_few_ids_does_not_rewrite_all_rows(spark):
    unique_rows = [(doc_id, "single") for doc_id in range(2, 50)]
    duplicate_rows = [
        (0, "a"),
        (0, "b"),
        (0, None),
        (1, None),
        (1, None),
        (None, "no id"),
    ]
    df = table(spark, duplicate_rows + unique_rows, "doc_id bigint, text string")
    for broadcast_context, n_rewritten in (
        (nullcontext(), 2),
        (without_broadcasts(spark), 50),
    ):
        with broadcast_context:
            deduplicated_df = deduplicate_by_key(df, "doc_id")
            assert deduplicated_df.orderBy("doc_id").collect() == [
                (0, "b"),
                (1, None),
                *unique_rows,
            ]
            assert (
                spark.read.parquet(*deduplicated_df.inputFiles())
                .select("doc_id")
                .distinct()
                .count()
                == n_rewritten
            )
