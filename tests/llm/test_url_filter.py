"""Matching rules take precedence, and the model classifies unseen URLs. All test URLs are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from panelcast.llm.logistic import HashedFeatures, fit_logistic, seeded_sample
from panelcast.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, fit_url_model
from panelcast.llm.words import mix64
from tests.llm import corpus

LABELLED = "url string, blocked boolean"
PAGES = "page_id bigint, url string"


def make_labelled_urls(seed, count):
    rng, rows = random.Random(seed), []
    for filler in corpus.random_words(seed, count):
        blocked = rng.random() < 0.4
        word = rng.choice(
            ["casino", "pills", "jackpot"]
            if blocked
            else ["garden", "library", "science", ""]
        )
        host, path = rng.sample([word + filler, filler[::-1]], 2)
        rows.append((f"https://{host}.example/{path}/{rng.randrange(999)}", blocked))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_urls(1, 600),
        (None, True),
        ("https://unlabelled.example/", None),
    ]
    return fit_url_model(
        corpus.with_conflicting_columns(corpus.table(spark, rows, LABELLED))
    )


def test_classifies_unseen_urls_by_ngrams(spark, model):
    urls, labels = zip(*make_labelled_urls(2, 300))
    result = (
        filter_urls(corpus.table(spark, enumerate(urls), PAGES), model)
        .orderBy("page_id")
        .collect()
    )
    assert (
        np.mean([(row.verdict == BLOCK) == label for row, label in zip(result, labels)])
        >= 0.97
    )
    assert {row.rule for row in result} == {None}


def test_longest_matching_rule_takes_precedence(spark, model):
    rules = [UrlRule(BLOCK, "net", "/"), UrlRule(ALLOW, "example.net", "/en/")]
    rules += [UrlRule(ALLOW, "org"), UrlRule(BLOCK, "org")]
    expected = {
        "HTTP://Casino.EXAMPLE.net/en/Pills?x=/y#z": (
            "casino.example.net",
            "/en/Pills",
            "example.net/en/",
            ALLOW,
        ),
        "https://myexample.net/en/garden": (
            "myexample.net",
            "/en/garden",
            "net/",
            BLOCK,
        ),
        "https://example.net/EN/a\nb": ("example.net", "/EN/a\nb", "net/", BLOCK),
        "x://net/?next=https://example.org/": ("net", "/", "net/", BLOCK),
        "https://garden.net?path=/en/": ("garden.net", "", None, ALLOW),
        "https://garden.net:80/": ("garden.net:80", "/", None, ALLOW),
        "https://É.org#/": ("É.org", "", "org", BLOCK),
        "https://casino.example/"
        + "pills" * 50_000: ("casino.example", "/" + "pills" * 50_000, None, BLOCK),
        "example.net/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = corpus.table(
        spark, [*enumerate(expected), (None, None), (None, None)], PAGES
    )
    result = (
        filter_urls(corpus.with_conflicting_columns(pages), model, rules)
        .orderBy("page_id")
        .collect()
    )
    assert [row[1:5] for row in result] == [
        expected[None],
        expected[None],
        *expected.values(),
    ]
    assert filter_urls(corpus.table(spark, [], PAGES), model, rules).collect() == []


@pytest.mark.parametrize("rows", [[], [("https://a.example/", True)]])
def test_fitting_model_requires_both_classes(spark, rows):
    with pytest.raises(ValueError, match="both"):
        fit_url_model(corpus.table(spark, rows, LABELLED))


def test_logistic_regression_fits_soft_targets():
    features = HashedFeatures.count(3, 10, np.arange(3), mix64(np.arange(3)))
    targets = np.array([0.1, 0.5, 0.8])
    assert fit_logistic(features, targets, 1e-8).probabilities(
        features
    ) == pytest.approx(targets, abs=1e-3)


def test_seeded_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        seeded_sample(spark.range(0, 5000, 1, partitions), 100, 3).collect()
        for partitions in (1, 7)
    )
    assert len(first) == 100
    assert first == second
