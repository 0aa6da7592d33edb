"""Test the parity-sketch join's links and link counts against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from panelcast.llm.jaccard_links import find_near_duplicate_links
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.llm.test_jaccard_join import make_near_duplicate_texts, shingle_set


def test_links_and_counts_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    texts += texts[::7]
    shingle_sets = list(map(shingle_set, texts))
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    expected_pairs, n_links = [], Counter()
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        n_common = len(left & right)
        if n_common and 100 * n_common >= 80 * (
            n_union := len(left) + len(right) - n_common
        ):
            n_links.update((left_id, right_id))
            if (canonical_ids[left_id], canonical_ids[right_id]) == (left_id, right_id):
                expected_pairs.append((left_id, right_id, n_common, n_union))
    assert any(
        100 * n_common == 80 * n_union for *_, n_common, n_union in expected_pairs
    )

    rows = [*enumerate(texts), (0, texts[0]), (1, None), (None, texts[2])]
    links = find_near_duplicate_links(
        corpus.with_conflicting_columns(documents(spark, rows)), block_size=20
    )
    assert sorted(links.pairs.collect()) == expected_pairs
    expected_docs = [
        (i, len(shingles), canonical_ids[i], n_links[i])
        for i, shingles in enumerate(shingle_sets)
    ]
    assert sorted(links.documents.collect()) == expected_docs


def test_empty_input_returns_no_links(spark):
    links = find_near_duplicate_links(documents(spark, []))
    assert links.pairs.collect() == links.documents.collect() == []
