"""Allow or block pages by URL using explicit rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path, so it generalizes to spelling
variants and compound words that are not in the training data.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import Columns, map_texts, segment_ids
from panelcast.llm.logistic import (
    HashedFeatures,
    LinearScorer,
    fit_logistic,
    seeded_sample,
)
from panelcast.llm.tables import select_typed_columns
from panelcast.llm.words import mix64

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
FEATURE_BITS = 18
PENALTY = 1e-4
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path

    def fits(self) -> Column:
        """Return a predicate that is true when the rule matches a row's host and path."""
        host_matches = (F.col("host") == self.host) | F.col("host").endswith(
            f".{self.host}"
        )
        return host_matches & F.col("path").startswith(self.path)


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return df.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def extract_url_features(urls: pa.RecordBatch | pa.Table) -> HashedFeatures:
    """Extract hashed character n-grams from `host` and `path`, each with boundary markers and its own hash seed.

    Digits are normalized to 0 so that the model does not overfit to page numbers in the training URLs.
    """
    rows, hashes = [], []
    for seed, column in enumerate(("host", "path")):
        normalized = [
            f"^{text}$"
            for text in pc.replace_substring_regex(
                urls[column], "[1-9]", "0"
            ).to_pylist()
        ]
        code_points = np.frombuffer(
            "".join(normalized).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        row_idx = segment_ids(np.array(list(map(len, normalized))))
        ngram_hashes = mix64(code_points, seed)
        for length in range(2, max(GRAM_LENGTHS) + 1):
            ngram_hashes = mix64(ngram_hashes[:-1] + code_points[length - 1 :])
            if length in GRAM_LENGTHS:
                is_same_row = row_idx[: len(ngram_hashes)] == row_idx[length - 1 :]
                rows.append(row_idx[length - 1 :][is_same_row])
                hashes.append(ngram_hashes[is_same_row])
    return HashedFeatures.count(
        len(urls), FEATURE_BITS, np.concatenate(rows), np.concatenate(hashes)
    )


def fit_url_model(
    training_df: DataFrame, sample_size: int = 50_000, seed: int = 0
) -> LinearScorer:
    """Train on at most `sample_size` rows of `url` and `blocked`, dropping rows where either is null."""
    sample_df = seeded_sample(
        select_typed_columns(training_df, "url", "blocked").dropna(), sample_size, seed
    )
    examples = _with_host_and_path(sample_df).toArrow()
    labels = examples["blocked"].to_numpy().astype(float)
    if len(set(labels)) < 2:
        raise ValueError("The labelled table needs both blocked and allowed URLs.")
    return fit_logistic(extract_url_features(examples), labels, PENALTY)


def filter_urls(
    pages: DataFrame,
    model: LinearScorer,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and the model's block_score for every row, without a shuffle.

    The host follows the first `://` and is ASCII-lowercased; the path ends before `?` or `#`. For a null URL or one
    without `://`, both are empty and the score is 0. The longest matching rule takes precedence, and block rules win
    ties. If no rule matches, a score above `threshold` blocks the page. Duplicate rows and rows with a null page_id
    are preserved.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        columns = {name: batch[name] for name in ("page_id", "host", "path")}
        return columns | {"block_score": model.scores(extract_url_features(batch))}

    schema = "page_id bigint, host string, path string, block_score double"
    scored = map_texts(
        _with_host_and_path(select_typed_columns(pages, "page_id", "url")),
        score_batch,
        schema,
    )
    by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        F.coalesce(
            *(F.when(rule.fits(), rule.name) for rule in by_priority),
            F.lit(None).cast("string"),
        ).alias("rule"),
        F.coalesce(
            *(F.when(rule.fits(), rule.verdict) for rule in by_priority), model_verdict
        ).alias("verdict"),
        "block_score",
    )
