"""Text statistics are exact, and quality thresholds adapt to each language and source."""

from __future__ import annotations

import random
from collections import Counter

from panelcast.llm.jobs import quality_rule_verdicts
from panelcast.llm.quality_rules import BASE_COUNTS, apply_quality_rules
from panelcast.llm.text_statistics import with_text_statistics
from tests.llm import corpus
from tests.llm.corpus import documents, prose, split


def compute_reference_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\nx\r\nx\n \n \nx",
        prose(1, 100_000),
        prose(2, 20_000) * 2,
    ]
    texts += [
        f"{prose(3, 15)} {prose(4, filler_length)} {prose(3, 15)}"
        for filler_length in (69, 70)
    ]
    texts += [
        "".join(rng.choices(["a ", "<b>\n"], k=rng.randrange(60))) for _ in range(100)
    ]
    rows = [
        (*row, rng.choice(["en", None]), rng.choice(["web", None]))
        for row in enumerate(texts)
    ]
    rows += [rows[4], (None, prose(5, 30), "en", "web")]
    result = apply_quality_rules(
        corpus.with_conflicting_columns(documents(spark, rows))
    ).collect()

    expected = Counter((row[0], *compute_reference_counts(row[1])) for row in rows)
    assert Counter(row[: len(BASE_COUNTS) + 2] for row in result) == expected
    assert all(
        row.kept == (not row.base_failed and not row.broken_rules) for row in result
    )


def test_thresholds_depend_on_language_and_source(spark):
    def make_code_text(seed):
        return prose(seed, 100).replace(" ", "* ", 30)

    def make_long_words(seed):
        return prose(seed, 100, lengths=(9, 14))

    inliers = [(prose(seed, 100), "en", "web") for seed in range(400)]
    inliers += [(make_code_text(seed), "en", "code") for seed in range(60)] + [
        (make_long_words(seed), "de", None) for seed in range(60)
    ]
    cases = {
        (make_code_text(0), "en", "web"): ["symbols_per_word"],
        (make_long_words(0), "en", "web"): ["word_length"],
        (prose(0, 100), "de", None): ["word_length"],
        (prose(0, 100).upper(), "en", "web"): ["capital_share"],
        (" ".join(sorted(split(prose(0, 25)) * 4)), "en", "web"): ["stutter_share"],
        (make_long_words(0), "de", "rare source"): [],
        (prose(0, 100), "rare language", "web"): [],
        (make_long_words(0), "rare language", "web"): ["word_length"],
    }
    rows = [(doc_id, *row) for doc_id, row in enumerate([*inliers, *cases])]
    with corpus.without_broadcasts(spark):
        result = apply_quality_rules(documents(spark, rows)).orderBy("doc_id").collect()
    assert all(row.kept for row in result[: len(inliers)])
    assert [row.broken_rules for row in result[len(inliers) :]] == list(cases.values())


def test_sample_verdicts_agree_with_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in quality_rule_verdicts(spark, sample_dir).collect()
    }
    labelled = [
        (row["quality"], verdicts[row["doc_id"]])
        for row in corpus.load_sample_rows(sample_dir, "labels")
    ]
    good_kept = [
        verdict.kept
        for quality, verdict in labelled
        if quality == 1 and not verdict.base_failed
    ]
    bad_kept = [verdict.kept for quality, verdict in labelled if quality == 0]
    assert sum(good_kept) >= 0.98 * len(good_kept)
    assert sum(bad_kept) <= 0.05 * len(bad_kept)


def test_statistics_avoid_python_udfs_and_rules_handle_empty_input(
    spark, sample_dir, capsys
):
    with_text_statistics(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    assert "Python" not in capsys.readouterr().out
    assert apply_quality_rules(documents(spark, [])).collect() == []
