"""Source targets, shard quotas and selected words match pure-Python reference implementations."""

from __future__ import annotations

from collections import Counter

import pytest

from panelcast.llm import mixing
from panelcast.llm.jobs import source_mix, standard_mix
from panelcast.llm.mixing import mix_sources, build_mixed_texts
from tests.llm import corpus
from tests.llm.corpus import documents, prose, split


def compute_redistributed_targets(sizes, weights, budget=1.5, max_epochs=2):
    capped = {}
    while True:
        remaining, uncapped = (
            budget * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def assert_meets_targets(result, rows):
    sources = {row[0]: row[3] for row in rows}
    sizes = Counter()
    selected_counts = Counter()
    for row in rows:
        sizes[row[3]] += len(split(row[1]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_redistributed_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert sorted((row.doc_id, row.size) for row in result) == sorted(
        (row[0], len(split(row[1]))) for row in rows
    )
    for row in result:
        source = sources[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        selected_counts[source] += row.taken
    assert selected_counts == pytest.approx(targets, rel=0.02, abs=1)


def test_sample_mix_meets_targets(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in corpus.load_sample_rows(sample_dir, "documents")
    ]
    assert_meets_targets(source_mix(spark, sample_dir).collect(), rows)


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    sources = ["hot", "hot", "hot", None, "Zed", "é", "", "\U0001f642", "\uff5e"]
    rows = [
        (doc_id, prose(doc_id, doc_id % 50), None, sources[doc_id % 9])
        for doc_id in range(200)
    ]
    rows += [
        (300 + index, text, "en", "odd")
        for index, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    rows += [(400, None, "en", "wordless"), (401, prose(1, 20_000), "en", "hot")]
    result = standard_mix(documents(spark, rows)).documents.collect()
    assert_meets_targets(result, rows)

    repartitioned = documents(
        spark, [*reversed(rows), rows[7], (None, "no id", "en", "hot")]
    ).repartition(3)
    with corpus.without_broadcasts(spark):
        assert sorted(
            standard_mix(
                corpus.with_conflicting_columns(repartitioned)
            ).documents.collect()
        ) == sorted(result)


def test_small_sources_meet_their_targets_when_blocks_cannot_shrink(spark, monkeypatch):
    # Simulate a large table, where the document count alone bounds the block count.
    monkeypatch.setattr(mixing, "BASE_BLOCKS", 0)
    rows = [
        (doc_id, prose(doc_id, 400), "en", "abc"[doc_id % 3]) for doc_id in range(60)
    ]
    rows += [
        (60, prose(60, 20), "en", "tiny"),
        (61, prose(61, 100), "en", "small"),
        (62, prose(62, 330), "en", "z"),
    ]
    mix = standard_mix(documents(spark, rows))
    assert mix.block_words > 100
    assert_meets_targets(mix.documents.collect(), rows)


def test_shard_quotas_follow_sainte_lague_and_use_full_blocks(spark):
    weights = {"a": 6.0, "b": 3.0, "c": 3.0, "d": 1.0}
    block_words = 16
    blocks_per_shard = 7
    rows = [
        (doc_id, prose(doc_id, 40), "en", "abcde"[doc_id % 5]) for doc_id in range(50)
    ]
    docs = documents(spark, rows)
    weights_df = corpus.table(spark, weights.items(), "source string, weight double")
    mix = mix_sources(docs, weights_df, 0.65, 2, block_words, blocks_per_shard)

    allocated, quotas = Counter(), Counter()
    for seat in range(round(1300 / block_words)):
        source = max(
            weights, key=lambda source: weights[source] / (2 * allocated[source] + 1)
        )
        allocated[source] += 1
        quotas[seat // blocks_per_shard, source] += 1
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas.collect()
    } == quotas

    pieces = mix.pieces.orderBy("first_word").collect()
    block_sizes = Counter()
    words = {}
    for piece in pieces:
        block_sizes[piece.seat, rows[piece.doc_id][3]] += piece.n_words
        selected_words = split(rows[piece.doc_id][1])[
            piece.first_word : piece.first_word + piece.n_words
        ]
        words.setdefault((piece.doc_id, piece.epoch), []).extend(selected_words)
    assert list(block_sizes.values()) == [block_words] * allocated.total()
    assert {
        (row.doc_id, row.epoch): split(row.text)
        for row in build_mixed_texts(docs, mix).collect()
    } == words
    assert all(len(words[doc_id, 0]) == 40 for doc_id in range(0, 50, 5))
    assert max(epoch for _, epoch in words) == 1

    reseeded = mix_sources(
        docs, weights_df, 0.65, 2, block_words, blocks_per_shard, seed=1
    )
    assert sorted(reseeded.pieces.collect()) != sorted(pieces)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    result = standard_mix(documents(spark, rows)).documents.collect()
    assert sorted(result) == [(doc_id, 0, 0, 0.0, 0) for doc_id, _ in rows]
