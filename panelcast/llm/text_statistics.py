"""Word, line and character class counts, and the text quality ratios derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.expressions import (
    WORD_PATTERN,
    count_characters,
    count_repeated_ngram_words,
    split_words,
)

REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"


def with_text_statistics(df: DataFrame) -> DataFrame:
    """Add count columns computed from `text`, treating null as empty.

    Adds n_words and word_chars (code points in words); n_symbols, n_capitals and n_non_letters (within words);
    n_lines (lines containing a word) and n_dup_lines (duplicates of an earlier line); n_repeat_words (words in a
    repeated 8-gram) and n_stutters (words equal to the previous word).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    lines = F.col("lines")
    splits = {
        "words": split_words(text),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_characters(text, SYMBOLS),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": count_repeated_ngram_words(words, REPEAT_WINDOW),
        "n_stutters": F.size(
            F.filter(words, lambda word, index: word == F.get(words, index - 1))
        ),
        "n_lines": F.size(lines),
        "n_capitals": count_characters(text, r"\p{Lu}"),
        "n_non_letters": count_characters(text, r"[^\p{L}\s\p{M}]"),
    }
    count_columns = (count.cast("bigint").alias(name) for name, count in counts.items())
    return df.withColumns(splits).select(*df.columns, *count_columns)


def text_ratios() -> dict[str, Column]:
    """Return named ratio expressions over the `with_text_statistics` counts. They are null for texts with no words."""
    return {
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "capital_share": F.try_divide("n_capitals", "word_chars"),
        "non_letter_share": F.try_divide("n_non_letters", "word_chars"),
        "duplicate_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_word_share": F.try_divide("n_repeat_words", "n_words"),
        "stutter_share": F.try_divide("n_stutters", "n_words"),
    }
