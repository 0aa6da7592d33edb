"""A weakly supervised quality classifier that requires no manual labels.

1. Overlapping heuristics (labeling functions) vote on every document: good, bad or abstain.
2. Spark counts the distinct vote patterns across the corpus. There are at most 3 ** n_heuristics patterns.
3. Expectation-maximisation uses these counts to estimate each heuristic's vote probabilities for each class.
4. Posterior labels for a bounded sample are used to train a linear scorer on hashed text features. The scorer
   generalises to documents on which the heuristics abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import (
    Columns,
    sizes_to_offsets,
    list_array,
    list_offsets,
    map_texts,
    segment_ids,
)
from panelcast.llm.logistic import (
    HashedFeatures,
    LinearScorer,
    fit_logistic,
    seeded_sample,
    sigmoid,
)
from panelcast.llm.tables import select_typed_columns
from panelcast.llm.text_statistics import text_ratios, with_text_statistics
from panelcast.llm.words import WordBatch, mix64
from panelcast.operators.parallel import repartition_small_scan
from panelcast.sources.workspace import stage, temporary_stages

BAD, ABSTAIN, GOOD = 0, 1, 2
FEATURE_BITS = 18
PENALTY = 1e-5
MAX_ITERATIONS = 200
TOLERANCE = 1e-8
# Pseudocounts for each heuristic's votes on bad and good documents. They prevent label switching and keep a
# single-class corpus from being split in two.
PRIOR_VOTES = np.array([[4.0, 4.0, 2.0], [0.1, 4.0, 6.0]])

# Lowercase letters, uppercase letters, digits and non-ASCII bytes each form one class; punctuation maps to itself.
_BYTE_CLASSES = np.arange(256)
for _first, _last in ("az", "AZ", "09", "\x80\xff"):
    _BYTE_CLASSES[ord(_first) : ord(_last) + 1] = ord(_first)


def _build_vote(is_bad: Column, is_good: Column | None = None) -> Column:
    vote = F.when(is_bad, BAD)
    return (vote if is_good is None else vote.when(is_good, GOOD)).otherwise(ABSTAIN)


def default_heuristics() -> dict[str, Column]:
    """Return vote expressions keyed by heuristic name, based on `text` and the counts from `with_text_statistics`."""
    ratios, n_words = text_ratios(), F.col("n_words")
    word_length = ratios["word_length"]
    symbols = ratios["symbols_per_word"]
    non_letters = ratios["non_letter_share"]
    capitals = ratios["capital_share"]
    duplicates = ratios["duplicate_line_share"]
    repeats = F.greatest(ratios["repeated_word_share"], ratios["stutter_share"])
    n_effective_words = (
        n_words - F.greatest("n_repeat_words", "n_stutters") - F.col("n_symbols")
    )
    return {
        "too_short": _build_vote(n_words < 20),
        "symbols": _build_vote(symbols > 0.1),
        "shouting": _build_vote(capitals > 0.3),
        "repeated_phrases": _build_vote(repeats > 0.3),
        "repeated_lines": _build_vote(duplicates > 0.4),
        "odd_word_length": _build_vote((word_length < 3) | (word_length > 10)),
        "lettering": _build_vote(
            non_letters + capitals > 0.35, non_letters + capitals < 0.12
        ),
        "substance": _build_vote(
            (n_effective_words < 20) | (n_effective_words < 0.7 * n_words),
            n_effective_words > 0.9 * n_words,
        ),
        "prose": _build_vote(
            (symbols > 0.25) | (capitals > 0.5) | (repeats > 0.6) | (n_words < 10),
            (symbols < 0.02) & (capitals < 0.15) & (repeats < 0.2) & (n_words >= 30),
        ),
    }


@dataclass(frozen=True)
class LabelModel:
    """A label model with class prior `good_share` and `vote_rates[heuristic, class, vote]` for classes bad and good."""

    good_share: float
    vote_rates: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation on distinct vote patterns, assuming heuristics are independent given the class."""
        one_hot_votes = patterns[:, :, None] == np.array([BAD, ABSTAIN, GOOD])
        posterior = sigmoid(
            (patterns == GOOD).sum(axis=1) - 2.0 * (patterns == BAD).sum(axis=1)
        )
        for _ in range(MAX_ITERATIONS):
            class_counts = np.array([1 - posterior, posterior]) * counts
            vote_counts = (
                np.einsum("cp,phv->hcv", class_counts, one_hot_votes) + PRIOR_VOTES
            )
            model = cls(
                (class_counts[1].sum() + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            previous = posterior
            posterior = model.posterior(patterns)
            if np.abs(posterior - previous).max(initial=0) < TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good for each row of votes."""
        log_likelihood_ratios = np.log(self.vote_rates[:, 1] / self.vote_rates[:, 0])
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + log_likelihood_ratios[np.arange(len(log_likelihood_ratios)), votes].sum(
                axis=1
            )
        )

    def accuracies(self) -> np.ndarray:
        """Return each heuristic's estimated accuracy, excluding abstentions."""
        joint = self.vote_rates * np.array([[1 - self.good_share], [self.good_share]])
        return (joint[:, 0, BAD] + joint[:, 1, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(1, 2)
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A trained scorer and the estimated accuracy of each heuristic used to label its training data."""

    scorer: LinearScorer
    accuracies: dict[str, float]


def extract_text_features(texts: pa.Array) -> HashedFeatures:
    """Extract hashed features for word identity, word shape, and shingle novelty bucketed by text length."""
    words = WordBatch.of(texts, fold_case=False)
    word_rows = segment_ids(words.counts)
    first_class = _BYTE_CLASSES[words.data[words.starts]]
    last_class = _BYTE_CLASSES[words.data[words.ends - 1]]
    shapes = (
        first_class << 16 | last_class << 8 | np.frexp(words.ends - words.starts)[1]
    )

    shingles, n_shingles = words.shingles(4)
    shingle_rows = segment_ids(n_shingles)
    sorted_keys = np.sort(
        shingle_rows << 40 | (shingles >> np.uint64(24)).view(np.int64)
    )
    is_repeat = np.diff(sorted_keys, prepend=-1) == 0
    novelty = np.where(
        is_repeat, 0, np.minimum(np.frexp(words.counts // 5)[1], 4)[shingle_rows] + 1
    )

    hashes = np.concatenate([words.hashes, mix64(shapes, 1), mix64(novelty, 2)])
    return HashedFeatures.count(
        len(texts),
        FEATURE_BITS,
        np.concatenate([word_rows, word_rows, shingle_rows]),
        hashes,
    )


def _vote_matrix(votes: pa.ChunkedArray, n_heuristics: int) -> np.ndarray:
    return votes.combine_chunks().flatten().to_numpy().reshape(-1, n_heuristics)


@temporary_stages()
def fit_quality_classifier(
    docs: DataFrame,
    heuristics: Mapping[str, Column] | None = None,
    sample_size: int = 5000,
    seed: int = 0,
) -> QualityClassifier:
    """Estimate heuristic accuracies on all rows, and train the scorer on at most `sample_size` rows.

    The sample is collected to the driver as hashed features, not text. Null texts are treated as empty, rows are not
    deduplicated, and an empty input yields a neutral scorer.
    """
    heuristics = heuristics or default_heuristics()
    docs = select_typed_columns(docs, "doc_id", "text")

    def apply_heuristics(df: DataFrame) -> DataFrame:
        return with_text_statistics(repartition_small_scan(df, "doc_id")).select(
            "text", F.array(*heuristics.values()).alias("votes")
        )

    def featurize(batch: pa.RecordBatch) -> Columns:
        features = extract_text_features(batch["text"])
        offsets = sizes_to_offsets(
            np.bincount(features.rows, minlength=features.n_rows)
        )
        columns = features.columns.astype(np.int32)
        values = features.values.astype(np.float32)
        return {
            "votes": batch["votes"],
            "columns": list_array(offsets, columns),
            "values": list_array(offsets, values),
        }

    pattern_counts = apply_heuristics(docs).groupBy("votes").count().toArrow()
    label_model = LabelModel.fit(
        _vote_matrix(pattern_counts["votes"], len(heuristics)),
        pattern_counts["count"].to_numpy(),
    )

    schema = "votes array<int>, columns array<int>, values array<float>"
    sample = map_texts(
        apply_heuristics(stage(seeded_sample(docs, sample_size, seed))),
        featurize,
        schema,
    ).toArrow()
    rows = segment_ids(np.diff(list_offsets(sample["columns"])))
    columns, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("columns", "values")
    )
    features = HashedFeatures(
        len(sample), FEATURE_BITS, rows, columns.astype(np.intp), values
    )
    scorer = fit_logistic(
        features,
        label_model.posterior(_vote_matrix(sample["votes"], len(heuristics))),
        PENALTY,
    )
    return QualityClassifier(
        scorer, dict(zip(heuristics, label_model.accuracies().tolist()))
    )


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return doc_id, quality_score (0 to 1, over the full text) and kept (score >= `threshold`) for every row.

    Texts that are null or have no words score 0. Duplicate rows and rows with a null doc_id are each scored.
    No shuffle is required.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        scores = classifier.scorer.scores(extract_text_features(batch["text"]))
        return {
            "doc_id": batch["doc_id"],
            "quality_score": scores,
            "kept": scores >= threshold,
        }

    return map_texts(
        select_typed_columns(docs, "doc_id", "text"),
        score_batch,
        "doc_id bigint, quality_score double, kept boolean",
    )
