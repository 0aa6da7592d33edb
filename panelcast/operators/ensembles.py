"""Combines forecasts from multiple models for the same timestamp."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import (
    EPSILON,
    finite_or_null,
    is_finite,
    sorted_quantile,
)
from panelcast.operators.intervals import Z_SCORE_95
from panelcast.operators.metrics import metric_sort_key, error, place
from panelcast.operators.panel import SERIES_KEYS, Panel
from panelcast.operators.quantiles import QUARTILES
from panelcast.operators.readings import SCORING_COLUMNS, SERIES_MODEL_KEYS
from panelcast.operators.splits import (
    N_TRAIN,
    TEST_FRACTION,
    is_training,
    split_chronologically,
)

TOP_K_MODELS = 3


def weighted_mean(weight: Column) -> Column:
    """Aggregate forecasts into a weighted mean, ignoring null weights. The result is null if all weights are."""
    return F.try_divide(F.sum(weight * F.col("y_pred")), F.sum(weight))


def collect_sorted_forecasts() -> Column:
    """Aggregate one timestamp's forecasts into an ascending array. Expects at most one forecast per model."""
    return F.sort_array(F.collect_list("y_pred"))


def _offers(forecast_log: DataFrame) -> DataFrame:
    return forecast_log.where(is_finite("y_pred")).select(
        *SERIES_MODEL_KEYS, "ts", finite_or_null("y_true").alias("y_true"), "y_pred"
    )


def split_forecast_log(
    forecast_log: DataFrame, test_fraction: float = TEST_FRACTION
) -> Panel:
    """Split the distinct finite forecasts chronologically, using the same cutoff for all models of a series."""
    by_timestamp = Panel.of(_offers(forecast_log)).collapsed(
        {"_offers": F.collect_set(F.struct("model", *SCORING_COLUMNS))}
    )
    return split_chronologically(by_timestamp, test_fraction, min_train=0).select(
        N_TRAIN, F.inline("_offers")
    )


def model_weights(
    split: Panel,
    fixed_weights: Mapping[str, float] | None = None,
    top_k: int = TOP_K_MODELS,
    seed: int | None = None,
) -> DataFrame:
    """Compute the training `mse`, normalised weight and `top_k` membership per series and model.

    `split` is the output of `split_forecast_log`. Models are weighted by inverse MSE unless `fixed_weights`
    supplies weights by model name. With a `seed`, the `top_k` models are selected at random, as a baseline
    for error-based selection.
    """
    model_errors = split.aggregate(
        {"mse": F.avg(F.when(is_training(), error() * error()))}, by=["model"]
    )
    if fixed_weights:
        weight_map = F.create_map(
            *[
                F.lit(item)
                for name, value in fixed_weights.items()
                for item in (name, float(value))
            ]
        )
        weight = F.try_element_at(weight_map, F.col("model"))
    else:
        weight = 1 / (F.col("mse") + EPSILON)
    sort_key = (
        metric_sort_key("mse")
        if seed is None
        else F.xxhash64(F.lit(seed), *SERIES_MODEL_KEYS)
    )
    has_mse = F.col("mse").isNotNull()
    return model_errors.withColumns(
        {
            "weight": F.try_divide(
                weight, F.sum(weight).over(Window.partitionBy(*SERIES_KEYS))
            ),
            "is_among_best": has_mse & (place(F.when(has_mse, sort_key)) <= top_k),
        }
    )


def combine(forecasts: Panel, weights: DataFrame) -> DataFrame:
    """Compute the simple, weighted and top-k weighted means per series and timestamp, using `model_weights` output."""
    weight = F.col("weight")
    ensemble_aggs = {
        "n_models": F.count("*"),
        "voting": F.avg("y_pred"),
        "weighted": weighted_mean(weight),
        "best_three": weighted_mean(F.when(F.col("is_among_best"), weight)),
    }
    return forecasts.join(weights, by=["model"], how="left").aggregate(
        ensemble_aggs, by=["ts"]
    )


def compute_ensemble_spread(forecast_log: DataFrame) -> DataFrame:
    """Summarise the finite forecasts per series and timestamp, with a 95% normal interval around their mean."""
    # Collecting a set of (model, forecast) deduplicates before the shuffle but keeps equal forecasts across models.
    distinct_forecasts = F.sort_array(
        F.collect_set(F.struct("model", "y_pred"))["y_pred"]
    )
    by_timestamp = (
        _offers(forecast_log)
        .groupBy(*SERIES_KEYS, "ts")
        .agg(distinct_forecasts.alias("_sorted"))
    )
    n_models = F.size("_sorted").cast("bigint")
    mean = F.col("mean_pred")
    stddev = F.col("std_pred")

    def average(transform: Callable[[Column], Column]) -> Column:
        return (
            F.aggregate(
                "_sorted", F.lit(0.0), lambda acc, value: acc + transform(value)
            )
            / n_models
        )

    spread_columns = {
        "min_pred": F.array_min("_sorted"),
        **{
            f"{name}_pred": sorted_quantile("_sorted", level)
            for name, level in QUARTILES.items()
        },
        "max_pred": F.array_max("_sorted"),
        "lower_bound": mean - Z_SCORE_95 * stddev,
        "upper_bound": mean + Z_SCORE_95 * stddev,
    }
    return (
        by_timestamp.withColumns(
            {"n_models": n_models, "mean_pred": average(lambda value: value)}
        )
        .withColumn(
            "std_pred", F.sqrt(average(lambda value: (value - mean) * (value - mean)))
        )
        .withColumns(spread_columns)
        .drop("_sorted")
    )
