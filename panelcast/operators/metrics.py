"""Forecast evaluation metrics over a panel with finite `y_true` and `y_pred`, usually keyed by series and model.

A `Metrics` object bundles aggregate expressions with the preprocessing steps that add their input columns.
Metric sets combine with `|`; `evaluate` runs each step once and computes all metrics in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions.clock import HOURS_PER_DAY
from panelcast.functions.numeric import (
    EPSILON,
    average_rank,
    correlation,
    coalesce_zero,
    percent,
    root_mean_square,
    value_range,
    round_for_ranking,
)
from panelcast.operators.long_series import POSITION, RunningAggregate
from panelcast.operators.panel import SERIES_KEYS, Panel
from panelcast.operators.quantiles import with_quantile

CONFIDENCE = 0.95
# Prices at or above this quantile are peak prices.
PEAK_QUANTILE = 0.75
# Error margins as a percentage of the actual price.
MARGINS = (5, 10, 20)
# Caps, in percent, for `safe_mape` and `safe_smape`.
MAPE_CAP = 1000.0
SMAPE_CAP = 200.0
# Metrics where higher is better; lower is better for all others.
HIGHER_IS_BETTER = (
    "r2",
    "directional_accuracy",
    "skill_score",
    "volatility_correlation",
    *(f"accuracy_{margin}pct" for margin in MARGINS),
)

PreprocessingStep = Callable[[Panel], Panel]


@dataclass(frozen=True)
class Metrics:
    """Named aggregate expressions and the preprocessing steps, if any, that each requires."""

    measures: Mapping[str, Column]
    needs: Mapping[str, Sequence[PreprocessingStep]] = field(default_factory=dict)

    @classmethod
    def after(
        cls, steps: Sequence[PreprocessingStep], measures: Mapping[str, Column]
    ) -> Metrics:
        """Create a metric set whose measures share the same preprocessing steps."""
        return cls(measures, dict.fromkeys(measures, steps))

    def __or__(self, other: Metrics) -> Metrics:
        return Metrics(
            {**self.measures, **other.measures}, {**self.needs, **other.needs}
        )

    def only(self, *names: str) -> Metrics:
        """Select the named measures, in the given order."""
        return Metrics({name: self.measures[name] for name in names}, self.needs)


def evaluate(forecasts: Panel, metrics: Metrics) -> DataFrame:
    """Compute the given metrics, returning one row per series."""
    steps = [step for name in metrics.measures for step in metrics.needs.get(name, ())]
    for preprocess in dict.fromkeys(steps):
        forecasts = preprocess(forecasts)
    return forecasts.aggregate(metrics.measures)


def error() -> Column:
    """Return the forecast error: actual minus predicted price."""
    return F.col("y_true") - F.col("y_pred")


def relative_error() -> Column:
    """Return the absolute relative error, or null where the actual price is 0."""
    return F.abs(F.try_divide(error(), "y_true"))


def is_within_margin(margin: float) -> Column:
    """Check whether |error| / price is at most `margin`. Always true for a negative price and false for 0."""
    return F.coalesce(F.try_divide(F.abs(error()), "y_true") <= margin, F.lit(False))


def normal_quantile(confidence: float) -> float:
    """Return the two-sided critical z-score for a confidence level."""
    return round(NormalDist().inv_cdf((1 + confidence) / 2), 6)


def with_changes(forecasts: Panel) -> Panel:
    """Add the lagged price, the first differences of price and forecast, and the 24-row price difference."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "_previous": F.lag("y_true").over(window),
            "_true_change": F.col("y_true") - F.lag("y_true").over(window),
            "_pred_change": F.col("y_pred") - F.lag("y_pred").over(window),
            "_daily_change": F.col("y_true")
            - F.lag("y_true", HOURS_PER_DAY).over(window),
        }

    return forecasts.with_windows(build_lag_columns, before=HOURS_PER_DAY)


def with_peak_price(forecasts: Panel) -> Panel:
    """Add each series' peak price threshold."""
    return with_quantile(forecasts, "_peak_price", "y_true", PEAK_QUANTILE)


def with_drawdown(panel: Panel, name: str, value: Column) -> Panel:
    """Add the drawdown: the cumulative sum of `value` minus its running maximum, which is never positive."""
    with_cumsum = panel.with_running({"_total": RunningAggregate("sum", value)})
    with_cummax = with_cumsum.with_running(
        {"_highest": RunningAggregate("max", F.col("_total"))}
    )
    return with_cummax.with_columns({name: F.col("_total") - F.col("_highest")}).drop(
        "_total", "_highest"
    )


def _with_volatilities(forecasts: Panel) -> Panel:
    def build_rolling_stddevs(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - HOURS_PER_DAY, 0)
        is_full = F.col(POSITION) >= HOURS_PER_DAY - 1
        return {
            f"_{col}_volatility": F.when(is_full, F.stddev_samp(col).over(frame))
            for col in ("y_true", "y_pred")
        }

    return forecasts.with_windows(build_rolling_stddevs, before=HOURS_PER_DAY - 1)


def _with_stddevs(forecasts: Panel) -> Panel:
    return forecasts.with_totals(
        {"_true_std": F.stddev_pop("y_true"), "_error_std": F.stddev_pop(error())}
    )


def error_metrics() -> Metrics:
    """Return the basic error metrics. They are order-independent, so they also work in any `groupBy`."""
    mse = F.avg(error() * error())
    magnitude = F.abs("y_true") + F.abs("y_pred")
    r2 = F.when(value_range("y_true") > 0, 1 - F.try_divide(mse, F.var_pop("y_true")))
    return Metrics(
        {
            "n_rows": F.count("*"),
            "mae": F.avg(F.abs(error())),
            "mse": mse,
            "rmse": F.sqrt(mse),
            "mape": 100 * F.avg(relative_error()),
            "smape": 100 * F.avg(F.try_divide(2 * F.abs(error()), magnitude)),
            "r2": F.when(
                F.count("*") > 1, r2.otherwise(F.bool_and(error() == 0).cast("double"))
            ),
        }
    )


def skill_metrics() -> Metrics:
    """Return error metrics relative to the naive (lag 1) and seasonal naive (lag 24) baselines."""
    mae = F.avg(F.abs(error()))
    measures = {
        "mase": F.try_divide(mae, F.avg(F.abs("_true_change"))),
        "theil_u": F.try_divide(
            root_mean_square(error()), root_mean_square(F.col("_true_change"))
        ),
        "skill_score": coalesce_zero(
            1 - F.try_divide(mae, F.avg(F.abs("_daily_change")))
        ),
    }
    return Metrics.after([with_changes], measures)


def direction_metrics() -> Metrics:
    """Return the percentage and RMSE of rows where price and forecast move strictly in the same direction."""
    is_same_direction = F.signum("_true_change") * F.signum("_pred_change") > 0
    measures = {
        "directional_accuracy": coalesce_zero(percent(is_same_direction)),
        "directional_rmse": root_mean_square(F.when(is_same_direction, error())),
    }
    return Metrics.after([with_changes], measures)


def volatility_metrics(min_range: float = 1e-6) -> Metrics:
    """Return the correlation of the 24-row rolling standard deviations of price and forecast, if both vary."""
    actual = F.col("_y_true_volatility")
    predicted = F.col("_y_pred_volatility")
    both_vary = (value_range(actual) >= min_range) & (
        value_range(predicted) >= min_range
    )
    measure = F.when(F.count(actual) == 0, 0.0).when(
        both_vary, correlation(actual, predicted)
    )
    return Metrics.after([_with_volatilities], {"volatility_correlation": measure})


def cost_metrics() -> Metrics:
    """Return accuracy within each margin, error cost assuming 1 MWh per row, and errors at peak prices."""
    abs_error = F.abs(error())
    is_peak = F.col("y_true") >= F.col("_peak_price")
    measures = {
        **{
            f"accuracy_{margin}pct": percent(is_within_margin(margin / 100))
            for margin in MARGINS
        },
        "total_cost_error": F.sum(abs_error),
        "avg_cost_error": F.avg(abs_error),
        "peak_mae": F.avg(F.when(is_peak, abs_error)),
        "peak_mape": 100 * F.avg(F.when(is_peak, relative_error())),
    }
    return Metrics.after([with_peak_price], measures)


def agreement_pct(predicate: Callable[[Column], Column]) -> Column:
    """Return an aggregate for the percentage of rows where `predicate` gives the same result for price and forecast."""
    return percent(predicate(F.col("y_true")) == predicate(F.col("y_pred")))


def alarm_metrics(
    high: float = 80.0, critical: float = 100.0, low: float = 20.0
) -> Metrics:
    """Return the classification accuracy for each price alarm. Thresholds are in EUR/MWh."""
    return Metrics(
        {
            "high_price_accuracy": agreement_pct(lambda price: price >= high),
            "critical_price_accuracy": agreement_pct(lambda price: price >= critical),
            "low_price_accuracy": agreement_pct(lambda price: price <= low),
        }
    )


def safe_percentage_metrics() -> Metrics:
    """Return percentage errors that guard against near-zero denominators."""
    abs_error = F.abs(error())
    epsilon = F.lit(EPSILON)
    safe_price = F.greatest(F.abs("y_true"), epsilon, 0.01 * F.col("_true_std"))
    safe_magnitude = F.greatest(F.abs("y_true") + F.abs("y_pred"), epsilon)
    measures = {
        "eps_mape": 100
        * F.avg(F.abs(F.try_divide(error(), F.col("y_true") + epsilon))),
        "safe_mape": F.least(100 * F.avg(abs_error / safe_price), F.lit(MAPE_CAP)),
        "safe_smape": F.least(
            100 * F.avg(2 * abs_error / safe_magnitude), F.lit(SMAPE_CAP)
        ),
    }
    return Metrics.after([_with_stddevs], measures)


def risk_metrics(confidence: float = CONFIDENCE) -> Metrics:
    """Return the bias, tail risk, drawdown and normal confidence interval coverage of the errors."""
    label = f"{100 * confidence:.0f}"
    tail_level = round(1 - confidence, 12)

    def with_risk_columns(forecasts: Panel) -> Panel:
        with_threshold = with_quantile(
            forecasts.with_columns({"_error": error()}), "_tail", "_error", tail_level
        )
        return with_drawdown(with_threshold, "_error_drawdown", error())

    in_tail = error() <= F.col("_tail") + 1e-9
    ci_half_width = normal_quantile(confidence) * F.col("_error_std")
    measures = {
        "mean_error": F.avg(error()),
        "error_std": F.max("_error_std"),
        f"var_{label}": F.max("_tail"),
        f"expected_shortfall_{label}": F.avg(F.when(in_tail, error())),
        "max_drawdown": F.min("_error_drawdown"),
        "error_stability": 1 / (F.max("_error_std") ** 2 + EPSILON),
        "ci_width": F.max(ci_half_width),
        "coverage": percent(F.abs(error()) <= ci_half_width),
    }
    return Metrics.after([_with_stddevs, with_risk_columns], measures)


def standard_metrics() -> Metrics:
    """Return all metrics reported in a model comparison."""
    statistical = (
        error_metrics() | skill_metrics() | direction_metrics() | volatility_metrics()
    )
    return statistical | cost_metrics() | safe_percentage_metrics()


def rolling_errors(forecasts: Panel, window_size: int = 24) -> DataFrame:
    """Compute MAE, RMSE and MAPE over the preceding `window_size` rows, dropping rows without a full window."""

    def build_rolling_metrics(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-window_size, -1)
        return {
            "mae": F.avg("_size").over(frame),
            "rmse": F.sqrt(F.avg(F.col("_size") * F.col("_size")).over(frame)),
            "mape": 100 * F.avg("_share").over(frame),
        }

    errors = forecasts.select(
        F.abs(error()).alias("_size"), relative_error().alias("_share")
    )
    result = errors.with_windows(build_rolling_metrics, before=window_size).rows.where(
        F.col(POSITION) >= window_size
    )
    return result.select(
        *forecasts.keys,
        forecasts.order,
        F.col(POSITION).alias("row_index"),
        "mae",
        "rmse",
        "mape",
    )


def metric_sort_key(metric: str) -> Column:
    """Return the metric rounded for ranking and negated if needed so that lower is better."""
    return (
        -round_for_ranking(metric)
        if metric in HIGHER_IS_BETTER
        else round_for_ranking(metric)
    )


def with_ranks(
    scores: DataFrame, metrics: Sequence[str], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add `<metric>_rank` for each metric, where 1 is best. Ties receive their average rank."""
    return scores.withColumns(
        {
            f"{metric}_rank": average_rank(metric_sort_key(metric), keys)
            for metric in metrics
        }
    )


def place(score: Column, keys: Sequence[str] = SERIES_KEYS) -> Column:
    """Rank models from 1 by ascending score, breaking ties by model name."""
    return F.row_number().over(
        Window.partitionBy(*keys).orderBy(score.asc_nulls_last(), "model")
    )


def rank_models_by_metric(
    scores: DataFrame, metrics: Sequence[str], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Unpivot to one row per model and `metric` with a non-null `value`, adding the rank as `place` (1 is best)."""
    unpivoted_df = scores.unpivot(
        [*keys, "model"], list(metrics), "metric", "value"
    ).dropna(subset="value")
    sign = F.when(F.col("metric").isin(*HIGHER_IS_BETTER), -1).otherwise(1)
    return unpivoted_df.withColumn(
        "place", place(sign * round_for_ranking("value"), [*keys, "metric"])
    )


def select_best_models(
    scores: DataFrame, score: Column, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the lowest-scoring row for each series, with `model` renamed to `best_model`."""
    ranked_df = scores.withColumn("_place", place(score, keys))
    return (
        ranked_df.where(F.col("_place") == 1)
        .drop("_place")
        .withColumnRenamed("model", "best_model")
    )
