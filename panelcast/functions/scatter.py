"""Mergeable sufficient statistics used by every regression and correlation matrix in the library.

Rows are reduced to a count, column means and a square root of the centred cross-product matrix (the R factor
of a tall-skinny QR decomposition). Unlike the cross-products themselves, the root keeps full precision
for nearly collinear columns, and a constant column stays exactly zero through any number of merges.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Singular values below this fraction of the largest are treated as rounding noise.
RANK_CUTOFF = 1e-11
# Cholesky keeps about twelve digits if this fraction of each column's variance is unexplained by earlier columns.
MIN_OWN_VARIANCE = 1e-4


def _compress_rows(rows: np.ndarray) -> np.ndarray:
    """Reduce a matrix to at most one row per non-zero column using QR, preserving its cross-products."""
    nonzero_cols = np.flatnonzero(rows.any(axis=0))
    if len(rows) <= len(nonzero_cols):
        return rows
    root = np.zeros((len(nonzero_cols), rows.shape[1]))
    root[:, nonzero_cols] = np.linalg.qr(rows[:, nonzero_cols], mode="r")
    return root


@dataclass(frozen=True)
class ScatterMatrix:
    """A scatter matrix in factored form: `root.T @ root` gives the cross-products of the mean-centred columns."""

    count: int
    mean: np.ndarray
    root: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, counts: np.ndarray | None = None) -> ScatterMatrix:
        """Build the scatter matrix of `rows`, with `counts` as optional frequency weights."""
        if counts is None:
            counts = np.ones(len(rows))
        else:
            rows = rows[counts > 0]
            counts = counts[counts > 0]
        if not len(rows):
            return cls(0, np.zeros(rows.shape[1]), np.zeros(rows.shape))
        mean = rows[0] + counts @ (rows - rows[0]) / counts.sum()
        return cls(
            int(counts.sum()),
            mean,
            _compress_rows((rows - mean) * np.sqrt(counts)[:, None]),
        )

    @classmethod
    def of_noisy(cls, rows: np.ndarray) -> ScatterMatrix:
        """Build via Cholesky, for many columns that are rarely collinear. Fall back to `of` if ill-conditioned."""
        if len(rows) > rows.shape[1]:
            centred = rows - rows[0]
            offset = centred.mean(axis=0)
            centred -= offset
            cross_products = centred.T @ centred
            with suppress(np.linalg.LinAlgError):
                root = np.linalg.cholesky(cross_products, upper=True)
                if (
                    root.diagonal() ** 2 > MIN_OWN_VARIANCE * cross_products.diagonal()
                ).all():
                    return cls(len(rows), rows[0] + offset, root)
        return cls.of(rows)

    @classmethod
    def merge(cls, parts: Iterable[ScatterMatrix]) -> ScatterMatrix:
        """Merge partial scatter matrices into one that covers all their rows."""
        parts = list(parts)
        if len(parts) == 1:
            return parts[0]
        between = cls.of(
            np.array([part.mean for part in parts]),
            np.array([part.count for part in parts]),
        )
        return cls(
            between.count,
            between.mean,
            _compress_rows(np.vstack([between.root, *[part.root for part in parts]])),
        )

    def combine(
        self, weights: np.ndarray, offset: np.ndarray | float = 0.0
    ) -> ScatterMatrix:
        """Return the scatter matrix of `rows @ weights + offset`."""
        return ScatterMatrix(
            self.count, self.mean @ weights + offset, self.root @ weights
        )

    def columns(self, indices: Sequence[int]) -> ScatterMatrix:
        """Return the scatter matrix of the selected columns."""
        return ScatterMatrix(
            self.count, self.mean[list(indices)], self.root[:, list(indices)]
        )

    @property
    def uncentred_root(self) -> np.ndarray:
        """A square root of the uncentred cross-product matrix, for regressions without an intercept."""
        return np.vstack([np.sqrt(self.count) * self.mean, self.root])

    @cached_property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix."""
        return self.root.T @ self.root / self.count

    def variance(self) -> np.ndarray:
        """Return each column's population variance."""
        return np.square(self.root).sum(axis=0) / self.count

    def sample_variance(self) -> np.ndarray:
        """Return each column's sample variance, or NaN if there is only one row."""
        return np.square(self.root).sum(axis=0) / (self.count - 1 or np.nan)

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for constant columns."""
        std = np.sqrt(self.variance())
        std[std == 0] = np.nan
        return np.clip(self.covariance / np.outer(std, std), -1, 1)


def scatter_by_label(rows: np.ndarray, labels: np.ndarray) -> dict:
    """Group rows by label and return the scatter matrix of each group."""
    order = np.argsort(labels, kind="stable")
    distinct, starts = np.unique(labels[order], return_index=True)
    return {
        label: ScatterMatrix.of(rows[indices])
        for label, indices in zip(distinct.tolist(), np.split(order, starts[1:]))
    }


def merge_by_label(parts: Sequence[Mapping]) -> dict:
    """Merge several results of `scatter_by_label`."""
    labels = sorted({label for part in parts for label in part})
    return {
        label: ScatterMatrix.merge(part[label] for part in parts if label in part)
        for label in labels
    }
