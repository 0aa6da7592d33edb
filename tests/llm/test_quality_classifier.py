"""The label model recovers accuracies without ground truth, and the classifier agrees with held-out labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from panelcast.llm.quality_classifier import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_quality_classifier,
    score_quality,
)
from panelcast.llm.tables import read_corpus_table
from tests.llm import corpus
from tests.llm.corpus import documents, prose


@pytest.fixture(scope="module")
def classifier(spark, sample_dir):
    train_df = read_corpus_table(spark, sample_dir, "documents").where("doc_id % 2 = 0")
    return fit_quality_classifier(train_df, sample_size=450)


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.65, 0.6, 0.55])
    is_good = rng.random(50_000) < 0.7
    votes = np.where(
        (rng.random((50_000, 5)) < accuracies) == is_good[:, None], GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))

    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean(majority_vote == is_good) + 0.03
    )


def test_held_out_predictions_agree_with_labels(spark, sample_dir, classifier):
    test_df = read_corpus_table(spark, sample_dir, "documents").where("doc_id % 2 = 1")
    predicted = dict(
        score_quality(test_df, classifier).select("doc_id", "kept").collect()
    )
    labelled = [
        row
        for row in corpus.load_sample_rows(sample_dir, "labels")
        if row["doc_id"] in predicted
    ]
    for label, min_recall in ((1, 0.95), (0, 0.85)):
        assert (
            np.mean(
                [
                    predicted[row["doc_id"]] == label
                    for row in labelled
                    if row["quality"] == label
                ]
            )
            >= min_recall
        )


def test_scores_every_edge_case_row(spark, classifier):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, prose(1, 200)),
        (20, prose(2, 100_000)),
        (21, "buy now " * 5000),
    ] * 2
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    result = score_quality(docs, classifier).collect()
    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
    scores = {row.doc_id: row.quality_score for row in result}
    assert scores[0] == scores[1] == scores[2] == 0
    assert scores[21] < 0.5 < min(scores[None], scores[20])
    assert all(
        0 <= row.quality_score <= 1
        for row in score_quality(docs, fit_quality_classifier(docs)).collect()
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(
        spark, [(doc_id, prose(doc_id, 20 + doc_id)) for doc_id in range(60)]
    )
    assert all(
        row.kept for row in score_quality(docs, fit_quality_classifier(docs)).collect()
    )


def test_classifier_fitted_on_empty_table_returns_neutral_score(spark):
    classifier = fit_quality_classifier(documents(spark, []))
    assert score_quality(documents(spark, []), classifier).collect() == []
    assert (
        score_quality(documents(spark, [(1, "any text")]), classifier)
        .first()
        .quality_score
        == 0.5
    )
