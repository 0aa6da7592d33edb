"""No-random-access (NRA) top-k search matches brute-force search."""

from __future__ import annotations

import math
from operator import mul

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.top_k import SortedLists, quantize, top_k_inner_products
from tests.llm import corpus

SCHEMA = "vec_id bigint, embedding array<float>"
MAGNITUDES = (1, 50, 10**4, 10**9)


def brute_force_top_k(query, vectors, k, excluded_id):
    scores = [
        (sum(map(mul, query, vector)), key)
        for key, vector in vectors.items()
        if key != excluded_id
    ]
    return [
        (key, score)
        for score, key in sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 40),
    st.integers(1, 5),
    st.integers(1, 7),
    st.sampled_from(MAGNITUDES),
    st.integers(0, 999),
)
def test_sorted_lists_match_brute_force_at_any_magnitude(
    size, dimensions, k, magnitude, seed
):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-magnitude, magnitude + 1, (n_rows, dimensions))
        for n_rows in (size, 4)
    )
    excluded_ids = rng.integers(-1, size, 4)
    expected = [
        (query_index, *hit)
        for query_index, query in enumerate(queries.tolist())
        for hit in brute_force_top_k(
            query, dict(enumerate(vectors.tolist())), k, excluded_ids[query_index]
        )
    ]
    assert sorted(
        zip(*SortedLists(vectors).search(queries, k, excluded_ids))
    ) == sorted(expected)


def test_search_stops_early_once_top_k_is_determined():
    vectors = np.random.default_rng(0).integers(-10, 10, (1000, 8))
    vectors[[3, 500]] = 100
    _, rows, depths = SortedLists(vectors).winners(
        np.ones((1, 8), np.int64), 2, np.array([-1])
    )
    assert (rows.tolist(), depths.tolist()) == ([3, 500], [250, 250])


def test_handles_multiple_blocks_ties_and_edge_case_rows(spark):
    valid = dict(
        enumerate(
            np.random.default_rng(1).normal(size=(60, 4)).astype(np.float32).tolist(),
            start=-10,
        )
    )
    valid |= dict.fromkeys(range(100, 130), valid[0]) | {
        200: [0.0] * 4,
        205: [],
        210: [9.5],
        215: [1.0] * 900,
    }
    invalid = [None, [1.0, None], [math.nan], [math.inf, 1.0], [3e38]]
    rows = [
        *valid.items(),
        *zip(range(300, 400, 5), invalid),
        (None, [5.0]),
        (5, valid[5]),
    ]
    vectors = corpus.with_conflicting_columns(
        quantize(corpus.with_conflicting_columns(corpus.table(spark, rows, SCHEMA)))
    )
    queries = quantize(corpus.table(spark, rows, SCHEMA).where("vec_id % 5 = 0"))

    quantized = {
        key: [math.floor(256 * x) for x in vector] for key, vector in valid.items()
    }
    expected = [
        (key, rank, *hit)
        for key in sorted(quantized)
        if key % 5 == 0
        for rank, hit in enumerate(
            brute_force_top_k(quantized[key], quantized, 5, key), start=1
        )
    ]
    assert (
        sorted(
            map(
                tuple, top_k_inner_products(queries, vectors, 5, block_rows=8).collect()
            )
        )
        == expected
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    pair_df, empty_df = (
        quantize(corpus.table(spark, rows, SCHEMA))
        for rows in ([(1, [1.0]), (2, [-0.5])], [])
    )
    assert sorted(top_k_inner_products(pair_df, pair_df, 5).collect()) == [
        (1, 1, 2, -32768),
        (2, 1, 1, -32768),
    ]
    assert (
        top_k_inner_products(pair_df, empty_df, 5).collect()
        == top_k_inner_products(empty_df, empty_df, 5).collect()
        == []
    )
