"""Test the parity-sketch join's clusters against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.jaccard_join import (
    SimilarityConfig,
    near_copy_groups,
    build_parity_bitmaps,
    sketch_cells,
)
from tests.llm import corpus
from tests.llm.corpus import documents, apply_random_edits, prose


def shingle_set(text, width=5):
    words = corpus.split(text and text.translate(corpus.ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, config=SimilarityConfig()):
    shingle_sets = [shingle_set(text, config.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        n_common = len(left & right)
        if n_common and 100 * n_common >= config.percent * (
            len(left) + len(right) - n_common
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicate_texts():
    """Generate near-duplicates around the threshold and band boundaries, a chain, boilerplate and a skewed cluster."""
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "É b",
        "é b",
    ]
    for n_words in (9, 36, 68, 132, 260):
        texts += [
            apply_random_edits(prose(n_words, n_words), n_words + i, i * n_words // 250)
            for i in range(12)
        ]
    chain_words = corpus.random_words(1, 300)
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 190, 10)]
    texts += [
        " ".join(corpus.random_words(2, 104)[:n_words]) for n_words in (104, 84, 68, 55)
    ]
    texts += [f"{prose(3, 70)} {prose(100 + i, 4 + i)}" for i in range(25)]
    texts += [apply_random_edits(prose(4, 120), i, 1 + i % 5) for i in range(80)] + [
        prose(5, 30)
    ] * 30
    texts += [prose(6, 30_000), apply_random_edits(prose(6, 30_000), 7, 300)]
    random.Random(0).shuffle(texts)
    return texts


def groups(docs_df, **options):
    return sorted(map(tuple, near_copy_groups(docs_df, **options).collect()))


def test_clusters_match_brute_force_with_duplicate_ids_and_conflicting_columns(spark):
    texts = make_near_duplicate_texts()
    duplicate_rows = [(0, texts[0]), (1, None), (None, texts[2])]
    docs_df = corpus.with_conflicting_columns(
        documents(spark, [*enumerate(texts), *duplicate_rows])
    )
    assert groups(docs_df) == brute_force_clusters(texts)


def test_clusters_match_brute_force_with_small_block_size(spark):
    texts = make_near_duplicate_texts()
    config = SimilarityConfig(percent=85, shingle_words=3)
    with corpus.without_broadcasts(spark):
        actual = groups(
            documents(spark, enumerate(texts)), similarity=config, block_size=6
        )
    assert actual == brute_force_clusters(texts, config)


def test_empty_input_returns_no_clusters(spark):
    assert groups(documents(spark, [])) == []


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.integers(0, 9),
    st.sampled_from([30, 80, 100]),
    st.integers(0, 10**6),
)
def test_sketches_have_no_false_negatives(n_words, n_edits, percent, seed):
    config = SimilarityConfig(percent)
    texts = [
        prose(seed, n_words),
        apply_random_edits(prose(seed, n_words), seed, n_edits),
    ]
    left, right = map(shingle_set, texts)
    bitmaps = build_parity_bitmaps(*config.sets(pa.array(texts)), n_words=4)
    assert np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum() <= len(left ^ right)

    if 100 * len(left & right) >= percent * len(left | right):
        cells = sketch_cells(pa.record_batch({"doc_id": [0, 1], "text": texts}), config)
        band = max(cells["band"][cells["doc_id"] == doc_id].min() for doc_id in (0, 1))
        left_mask, right_mask = (
            (cells["doc_id"] == doc_id) & (cells["band"] == band) for doc_id in (0, 1)
        )
        matching_keys = np.intersect1d(
            cells["key"][left_mask], cells["key"][right_mask]
        )
        assert len(matching_keys) >= max(
            1, cells["needed"][left_mask | right_mask].max()
        )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)
