"""Extracts the main text of web pages as their maximum-scoring subsequence.

Words get positive scores and tags negative ones. The magnitude depends on the token's context and is learned from
labelled pages: words in contexts that are mostly content score high and others near zero, while tags incur a small
penalty inside content and a large one outside it. A linear scan (Kadane's algorithm) then finds the contiguous region
with the highest sum.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import Columns, map_texts
from panelcast.llm.page_tokens import Context, Token, tokenize_page
from panelcast.llm.tables import select_typed_columns
from panelcast.operators.parallel import repartition_small_scan

# Penalty for a tag that is never content, relative to a score of 1 for a word that is always content.
TAG_COST = 2.0
# Minimum weight magnitude, which keeps words positive and tags negative when the labels suggest the opposite sign.
MIN_WEIGHT = 1e-4
# Pseudo-count, in tokens, for smoothing a context's content ratio towards that of its parent context.
SMOOTHING = 2


@dataclass(frozen=True)
class TokenWeights:
    """The fraction of tokens that are content, for each context in the training data and each of its prefixes."""

    content_shares: dict[Context, float]

    def lean(self, context: Context) -> float:
        """Score a context from -1 (never content) to 1 (always content), backing off to its longest known prefix."""
        while context and context not in self.content_shares:
            context = context[:-1]
        return 2 * self.content_shares.get(context, 0.5) - 1

    def score(self, token: Token) -> float:
        """Return a positive score for a text block and a negative score for a tag."""
        context_score = self.lean(token.context)
        return (
            token.size * max(context_score, MIN_WEIGHT)
            if token.text
            else TAG_COST * min(context_score, -MIN_WEIGHT)
        )


def find_max_sum_region(scores: Iterable[float]) -> slice:
    """Return the contiguous slice with the highest sum (the first on ties), or an empty one if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, position + 1)
            best_sum = running_sum
    return best_region


def extract_page_text(html: str, weights: TokenWeights) -> str:
    """Return the text blocks in a page's highest-scoring region, one per line, skipping boilerplate such as ads."""
    tokens = tokenize_page(html)
    region = tokens[find_max_sum_region(map(weights.score, tokens))]
    return "\n".join(
        token.text for token in region if token.text and weights.lean(token.context) > 0
    )


def _labelled_contexts(html: str, main_text: str) -> Iterable[tuple[Context, bool]]:
    """Yield (context, is_content) for each token.

    A text block is content if it matches a line of `main_text`. A tag is content if it lies between two such blocks.
    """
    tokens = tokenize_page(html)
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    content_positions = [
        position
        for position, token in enumerate(tokens)
        if token.text and token.text in lines
    ]
    content_span = (
        range(content_positions[0], content_positions[-1]) if content_positions else ()
    )
    for position, token in enumerate(tokens):
        yield token.context, (
            token.text in lines if token.text else position in content_span
        )


def fit_token_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights on all rows of `html` and its main `text` (one block per line). Rows with nulls are dropped."""

    def count_contexts(batch: pa.RecordBatch) -> Columns:
        token_counts = Counter()
        content_counts = Counter()
        for page in batch.to_pylist():
            for context, is_content in _labelled_contexts(page["html"], page["text"]):
                for length in range(1, len(context) + 1):
                    token_counts[context[:length]] += 1
                    content_counts[context[:length]] += is_content
        return {
            "context": list(token_counts),
            "seen": list(token_counts.values()),
            "content": [content_counts[key] for key in token_counts],
        }

    pages = select_typed_columns(labelled_pages, "html", "text").dropna()
    partial_counts = map_texts(
        pages, count_contexts, "context array<string>, seen bigint, content bigint"
    )
    totals = (
        partial_counts.groupBy("context").agg(F.sum("seen"), F.sum("content")).collect()
    )
    if not totals:
        raise ValueError("There are no labelled pages to learn from.")
    content_shares = {}
    for context, n_tokens, n_content in sorted(
        totals, key=lambda row: len(row.context)
    ):
        prior = content_shares.get(tuple(context[:-1]), 0.5)
        content_shares[tuple(context)] = (n_content + SMOOTHING * prior) / (
            n_tokens + SMOOTHING
        )
    return TokenWeights(content_shares)


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Extract the main text from each row's full HTML and return page_id, url, text and n_chars.

    Null, empty or boilerplate-only pages yield empty text. Duplicate rows and rows with a null page_id or url are
    preserved.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            extract_page_text(html or "", weights) for html in batch["html"].to_pylist()
        ]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": list(map(len, texts)),
        }

    pages = repartition_small_scan(
        select_typed_columns(pages, "page_id", "url", "html"), "page_id"
    )
    return map_texts(
        pages, extract_batch, "page_id bigint, url string, text string, n_chars bigint"
    )
