"""Column expressions for text processing that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(
        F.split(F.coalesce(text, F.lit("")), f"{WHITESPACE_PATTERN}+"), ""
    )


def count_characters(text: Column, character_class: str) -> Column:
    """Count the characters in `text` that match a regex character class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once, including their first occurrence."""

    def count_repeated_words(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - ngram_size)
        # Equal n-grams match at every offset, so hashing a few words rules out repeats in most texts without a sort.
        probe_hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                *(words[start + offset] for offset in _probe_offsets(ngram_size))
            ),
        )
        windows = F.transform(
            starts,
            lambda start: F.struct(
                F.concat_ws(
                    " ", *(words[start + offset] for offset in range(ngram_size))
                ).alias("text"),
                start.alias("start"),
            ),
        )
        duplicate_starts = let(F.sort_array(windows), _duplicate_window_starts)
        return (
            F.when(F.size(words) <= ngram_size, 0)
            .when(
                F.size(F.array_distinct(probe_hashes)) > F.size(words) - ngram_size, 0
            )
            .otherwise(
                let(
                    duplicate_starts,
                    lambda starts: _count_covered_words(starts, ngram_size),
                )
            )
        )

    return let(words, count_repeated_words)


def _probe_offsets(ngram_size: int) -> list[int]:
    return sorted({0, ngram_size // 4, 5 * ngram_size // 8, ngram_size - 1})


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return (window.text == F.get(windows, index - 1).text) | (
            window.text == F.get(windows, index + 1).text
        )

    return F.sort_array(F.filter(windows, is_duplicate).start)


def _count_covered_words(starts: Column, ngram_size: int) -> Column:
    """Count the words covered by the n-grams at the sorted positions in `starts`, counting overlaps once."""
    covered_lengths = F.transform(
        starts,
        lambda start, index: F.least(
            F.lit(ngram_size), F.get(starts, index + 1) - start
        ),
    )
    return F.aggregate(covered_lengths, F.lit(0), lambda acc, length: acc + length)
