"""Imputes and scales features using statistics fitted on training data.

Statistics are DataFrames with one row per series and array columns in feature order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import coalesce_zero
from panelcast.operators.panel import Panel
from panelcast.operators.quantiles import QUARTILES, quantiles
from panelcast.operators.splits import is_training
from panelcast.sources.workspace import stage

# Features with a spread below this threshold are treated as constant and get a scale of 1.
MIN_SCALE = 1e-9

# Output columns of `unpivot_features`.
INDEX = "_index"
VALUE = "_value"


def unpivot_features(
    panel: Panel, features: Sequence[str], *passthrough_cols: str
) -> Panel:
    """Unpivot features to (index, value) rows. A few aggregates on these are faster than hundreds on wide rows."""
    return panel.select(
        *passthrough_cols,
        F.posexplode(F.array(*features).cast("array<double>")).alias(INDEX, VALUE),
    )


def _aggregate_features(
    panel: Panel, features: Sequence[str], agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate `VALUE` per series and feature, returning one array in feature order for each aggregate."""
    feature_stats = unpivot_features(panel, features).aggregate(agg_exprs, by=[INDEX])
    sorted_stats = F.sort_array(F.collect_list(F.struct(INDEX, *agg_exprs)))
    return feature_stats.groupBy(*panel.keys).agg(
        *[sorted_stats[name].alias(name) for name in agg_exprs]
    )


def _mean_or_zero() -> Column:
    # Clamp the mean to [min, max]; otherwise floating-point error could give a constant feature non-zero variance.
    return coalesce_zero(F.least(F.greatest(F.avg(VALUE), F.min(VALUE)), F.max(VALUE)))


def compute_mean_fill_values(panel: Panel, features: Sequence[str]) -> DataFrame:
    """Return each series' feature means in the `fill` column."""
    return _aggregate_features(panel, features, {"fill": _mean_or_zero()})


def compute_median_fill_values(panel: Panel, features: Sequence[str]) -> DataFrame:
    """Return each series' exact feature medians in the `fill` column."""
    return quantiles(panel, features, {"fill": 0.5})


def _imputation_exprs(features: Sequence[str]) -> dict[str, Column]:
    return {
        name: F.expr(f"coalesce(`{name}`, fill[{index}], 0)")
        for index, name in enumerate(features)
    }


def impute_features(
    panel: Panel, features: Sequence[str], fill_values: DataFrame
) -> Panel:
    """Impute null features with the series' fill values, falling back to 0."""
    return (
        panel.join(fill_values, how="left")
        .with_columns(_imputation_exprs(features))
        .drop("fill")
    )


def impute_with_training_means(split: Panel, features: Sequence[str]) -> Panel:
    """Impute nulls with training means, or 0, in a single pass. Suits a few features whose means are not reused."""
    means = {
        f"_mean_{name}": F.avg(F.when(is_training(), F.col(name))) for name in features
    }
    imputed_cols = {
        name: coalesce_zero(F.coalesce(name, f"_mean_{name}")) for name in features
    }
    return split.with_totals(means).with_columns(imputed_cols).drop(*means)


def fit_scalers(training: Panel, features: Sequence[str]) -> DataFrame:
    """Fit two scalers per series on mean-imputed features, each as a row with `fill`, `centre` and `scale`.

    The 'standard' scaler uses the mean and population standard deviation; 'robust' uses the median and IQR.
    """
    # Mean imputation increases the row count but not the sum of squared deviations.
    stddev = F.sqrt(coalesce_zero(F.var_pop(VALUE)) * F.count(VALUE) / F.count("*"))
    moments = stage(
        _aggregate_features(
            training, features, {"fill": _mean_or_zero(), "deviation": stddev}
        )
    )
    imputed = impute_features(training, features, moments.drop("deviation"))
    statistics = moments.join(
        quantiles(imputed, features, QUARTILES), list(training.keys)
    )

    def build_scaler(name: str, centre_col: str, spread: Column) -> Column:
        scale = F.transform(
            spread, lambda value: F.when(value < MIN_SCALE, 1.0).otherwise(value)
        )
        return F.struct(
            F.lit(name).alias("scaler"),
            "fill",
            F.col(centre_col).alias("centre"),
            scale.alias("scale"),
        )

    standard = build_scaler("standard", "fill", F.col("deviation"))
    robust = build_scaler(
        "robust", "median", F.zip_with("q75", "q25", lambda upper, lower: upper - lower)
    )
    return statistics.select(*training.keys, F.inline(F.array(standard, robust)))


def scaled_feature_sql(name: str, index: int) -> str:
    """Return a SQL expression that imputes and scales a feature. Rows must already be joined with their scaler."""
    return f"(coalesce(`{name}`, fill[{index}]) - centre[{index}]) / scale[{index}]"


def scale_features(
    panel: Panel, features: Sequence[str], scalers: DataFrame
) -> DataFrame:
    """Impute and scale features, returning each input row once per scaler of its series."""
    scaled_cols = {
        name: F.expr(scaled_feature_sql(name, index))
        for index, name in enumerate(features)
    }
    return (
        panel.join(scalers)
        .with_columns(scaled_cols)
        .drop("fill", "centre", "scale")
        .rows
    )
