"""Per-series feature profiling and selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import selection
from panelcast.operators.cleaning import MIN_MODEL_ROWS, build_clean_panel
from panelcast.operators.features import PRICE_FEATURES, priced_feature_rows
from panelcast.operators.splits import (
    TEST_FRACTION,
    split_chronologically,
    get_train_split,
)
from panelcast.plans import inputs
from panelcast.sources.sinks import OutputWriter
from panelcast.sources.tables import FEATURES
from panelcast.sources.workspace import stage, temporary_stages


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per series and feature, and flag low-variance features."""
    return selection.describe_features(
        inputs.load_design_rows(spark, data_dir), FEATURES
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations within each series."""
    return selection.correlation_pairs(
        inputs.load_design_rows(spark, data_dir), FEATURES
    )


def correlated_feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify features to drop per series for low variance or high correlation with a more relevant feature."""
    return selection.prune_features(inputs.load_design_rows(spark, data_dir), FEATURES)


def feature_relevance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' features by mutual information and by correlation with the price."""
    return selection.rank_features(inputs.load_design_rows(spark, data_dir), FEATURES)


@temporary_stages()
def priority_feature_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_features: int = selection.MAX_FEATURES,
) -> DataFrame:
    """Select from the 95 features of each cleaned series by variance, redundancy, priority and mutual information.

    Writes `selection_stages` and `selected_features`. Use `operators.selection.apply_selection` to apply
    the selection to other data.
    """
    writer = OutputWriter(spark, output_dir)
    labelled_rows = priced_feature_rows(
        build_clean_panel(inputs.load_all_prices(spark, data_dir))
    )
    assessments = stage(
        selection.assess_features(labelled_rows, PRICE_FEATURES, max_features)
    )
    writer.table("selection_stages", selection.selection_stages(assessments))
    return writer.table("selected_features", selection.selected(assessments))


def correlation_feature_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    max_features: int = selection.MAX_FEATURES,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Select from the 95 features of each cleaned series those most correlated with its training prices.

    Faster than `priority_feature_selection`, but does not remove redundant features.
    """
    labelled_rows = priced_feature_rows(
        build_clean_panel(inputs.load_all_prices(spark, data_dir))
    )
    train_split = get_train_split(
        split_chronologically(labelled_rows, test_share, min_rows=MIN_MODEL_ROWS)
    )
    return selection.select_by_correlation(train_split, PRICE_FEATURES, max_features)
