"""Quality rules with adaptive thresholds per language and source, using only DataFrame functions.

Long words are normal in German and symbols in source code, so fixed cutoffs reject the wrong texts. Instead, each
ratio's quartiles are computed per language and source from mergeable quantile sketches: each task aggregates its own
partition and only the sketches are shuffled, regardless of source size. A document fails a rule if its ratio is an
outlier far beyond its group's quartiles. Unlike a percentile cutoff, this rejects nothing from a fully clean source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import select_typed_columns
from panelcast.llm.text_statistics import text_ratios, with_text_statistics
from panelcast.operators.parallel import repartition_small_scan
from panelcast.sources.workspace import broadcast_if_small, stage

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
QUARTILES = (0.25, 0.5, 0.75)
# A quartile's relative rank error is at most 1 / SKETCH_ACCURACY. Higher values produce larger sketches.
SKETCH_ACCURACY = 200
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRule:
    """Limits a ratio from `text_ratios` to `reach` interquartile ranges plus `margin` beyond its group's quartiles.

    The margin adds tolerance when most documents have the same value, such as zero symbols.
    """

    ratio: str
    margin: float
    two_sided: bool = False
    reach: float = 3.0


RULES = (
    QualityRule("word_length", margin=0.75, two_sided=True),
    QualityRule("symbols_per_word", margin=0.1),
    QualityRule("capital_share", margin=0.15),
    QualityRule("non_letter_share", margin=0.15),
    QualityRule("duplicate_line_share", margin=0.35),
    QualityRule("stutter_share", margin=0.2),
)


def compute_group_quartiles(
    doc_stats: DataFrame, rules: Sequence[QualityRule], min_group_size: int
) -> DataFrame:
    """Return lang, source and `quartiles`, a struct with the quartiles of n_words and of each rule's ratio.

    Groups with fewer than `min_group_size` texts fall back to language-level quartiles, then to corpus-level ones.
    """
    metrics = {"n_words": F.nullif("n_words", F.lit(0))} | {
        rule.ratio: text_ratios()[rule.ratio] for rule in rules
    }
    sketches = (
        F.percentile_approx(metric, QUARTILES, SKETCH_ACCURACY).alias(name)
        for name, metric in metrics.items()
    )
    rollup_stats = stage(
        doc_stats.rollup("lang", "source").agg(
            F.grouping_id().alias("level"),
            F.count_if(F.col("n_words") > 0).alias("n_texts"),
            F.struct(*sketches).alias("quartiles"),
        )
    )
    valid_quartiles = F.when(F.col("n_texts") >= min_group_size, F.col("quartiles"))
    group_quartiles = rollup_stats.where("level = 0").select(
        "lang", "source", valid_quartiles.alias("of_group")
    )
    lang_quartiles = rollup_stats.where("level = 1").select(
        F.col("lang").alias("language"), valid_quartiles.alias("of_language")
    )
    corpus_quartiles = rollup_stats.where("level = 3").select("quartiles").scalar()
    return group_quartiles.join(
        lang_quartiles, F.col("lang").eqNullSafe(F.col("language"))
    ).select(
        "lang",
        "source",
        F.coalesce("of_group", "of_language", corpus_quartiles).alias("quartiles"),
    )


def _violates_rule(rule: QualityRule) -> Column:
    ratio = text_ratios()[rule.ratio]
    quartiles = F.col("quartiles")[rule.ratio]
    # A ratio's standard error scales with 1 / sqrt(n_words), so widen the tolerance for unusually short texts.
    length_factor = F.sqrt(
        F.greatest(
            F.lit(1.0), F.try_divide(F.col("quartiles.n_words")[0], F.col("n_words"))
        )
    )
    tolerance = (
        rule.reach * (quartiles[2] - quartiles[0]) + rule.margin
    ) * length_factor
    too_high = ratio > quartiles[2] + tolerance
    return too_high | (ratio < quartiles[0] - tolerance) if rule.two_sided else too_high


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_group_size: int = 50
) -> DataFrame:
    """Return doc_id, the `BASE_COUNTS` columns, base_failed, kept and broken_rules (violated rule names) for every row.

    base_failed is true for texts with fewer than 20 words (including null and empty texts) or with over 30% of their
    words in repeated n-grams. A row is kept unless it fails these checks or violates a rule; a ratio exactly at a
    threshold passes. A null language or source forms its own group. Duplicate rows and rows with a null doc_id are
    included in both the statistics and the output.
    """
    docs = repartition_small_scan(
        select_typed_columns(docs, "doc_id", "text", "lang", "source"), "doc_id"
    )
    doc_stats = stage(with_text_statistics(docs).drop("text"))
    quartiles = broadcast_if_small(
        stage(compute_group_quartiles(doc_stats, rules, min_group_size))
    )
    join_condition = doc_stats["lang"].eqNullSafe(quartiles["lang"]) & doc_stats[
        "source"
    ].eqNullSafe(quartiles["source"])

    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    violations = F.array_compact(
        F.array(*(F.when(_violates_rule(rule), rule.ratio) for rule in rules)).cast(
            "array<string>"
        )
    )
    return doc_stats.join(quartiles, join_condition).select(
        "doc_id",
        *BASE_COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(violations) == 0)).alias("kept"),
        violations.alias("broken_rules"),
    )
