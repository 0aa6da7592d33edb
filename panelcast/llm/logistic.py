"""Logistic regression on hashed features, trained on a bounded sample and applied in batches on the executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import run_offsets

MAX_STEPS = 500
TOLERANCE = 1e-5


@dataclass(frozen=True)
class HashedFeatures:
    """A sparse matrix with `n_rows` rows and 2 ** `bits` columns, in coordinate (COO) format sorted by row."""

    n_rows: int
    bits: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def count(
        cls, n_rows: int, bits: int, rows: np.ndarray, hashes: np.ndarray
    ) -> HashedFeatures:
        """Build the matrix from (row, hash) occurrences.

        Each value is the square root of the feature's relative frequency in its row, so rows have unit L2 norm.
        """
        flat_idx = np.sort(
            rows << bits | (hashes >> np.uint64(64 - bits)).view(np.int64)
        )
        offsets = run_offsets(flat_idx)
        row_idx, col_idx = np.divmod(flat_idx[offsets[:-1]], 1 << bits)
        return cls(
            n_rows,
            bits,
            row_idx,
            col_idx,
            np.sqrt(np.diff(offsets) / np.bincount(rows, minlength=n_rows)[row_idx]),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`, given one weight per column."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X.T @ row_weights`, given one weight per row."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], 1 << self.bits
        )


@dataclass(frozen=True)
class LinearScorer:
    """A linear model with one weight per hashed feature. Its size depends only on the number of hash bits."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, features: HashedFeatures) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(features.times(self.weights) + self.intercept)

    def scores(self, features: HashedFeatures) -> np.ndarray:
        """Return `probabilities`, but score rows with no features as 0, since they carry no positive evidence."""
        return self.probabilities(features) * (
            np.bincount(features.rows, minlength=features.n_rows) > 0
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on extreme values."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: HashedFeatures, targets: np.ndarray, l2_penalty: float
) -> LinearScorer:
    """Fit a logistic regression by minimising mean cross-entropy plus l2_penalty / 2 * |weights| ** 2.

    `targets` may be probabilities. Rows have unit L2 norm, so the gradient's Lipschitz constant is at most
    1/2 + l2_penalty, which sets the step size for Nesterov accelerated gradient descent.
    """
    step_size = 1 / (0.5 + l2_penalty)
    params = lookahead = np.zeros((1 << features.bits) + 1)
    for iteration in range(MAX_STEPS):
        errors = (
            LinearScorer(lookahead[:-1], lookahead[-1]).probabilities(features)
            - targets
        ) / max(len(targets), 1)
        gradient = np.append(
            features.transposed_times(errors) + l2_penalty * lookahead[:-1],
            errors.sum(),
        )
        prev_params = params
        params = lookahead - step_size * gradient
        lookahead = params + iteration / (iteration + 3) * (params - prev_params)
        if np.abs(gradient).max() < TOLERANCE:
            break
    return LinearScorer(params[:-1].astype(np.float32), float(params[-1]))


def seeded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to `max_rows` rows by content hash, so the result is independent of partitioning."""
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    # Pre-filter to slightly more rows than needed, so each task does not send `max_rows` rows of its own.
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(max_rows)
    )
