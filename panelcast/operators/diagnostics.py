"""Stationarity transforms and tests, and the autocorrelation of forecast errors."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions import trailing
from panelcast.functions.arrow import KernelResult
from panelcast.functions.clock import HOURS_PER_DAY
from panelcast.functions.options import check_choices
from panelcast.functions.scatter import RANK_CUTOFF, ScatterMatrix
from panelcast.operators.chunks import Chunk, aggregate_chunks, map_chunks
from panelcast.operators.lags import (
    PERFECT_FIT,
    LagSummary,
    differenced,
    fold_lags,
    lag_rows,
)
from panelcast.operators.long_series import LENGTH, POSITION, RunningAggregate
from panelcast.operators.panel import Panel

# The 5% critical values of the two tests, both with a constant and no trend.
ADF_CRITICAL = -2.8615
KPSS_CRITICAL = 0.463
# The Bartlett-kernel constant in the automatic bandwidth of Hobijn, Franses and Ooms.
BARTLETT_CONSTANT = 1.1447
MIN_TEST_ROWS = 30

DIFFERENCES = ("diff", "seasonal_diff", "log_diff")


def apply_transforms(
    prices: Panel, methods: Sequence[str] = DIFFERENCES, period: int = HOURS_PER_DAY
) -> Panel:
    """Return one transformed series per input series and `method`, dropping rows where `price` is undefined.

    Supported methods are those in `DIFFERENCES` and 'level', the identity transform.
    """
    price = F.col("price")
    transforms = {
        "level": price,
        "diff": price - F.col("_previous"),
        "seasonal_diff": price - F.col("_season_ago"),
        "log_diff": F.log(price) - F.log("_previous"),
    }
    check_choices("transform", methods, transforms)

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "_previous": F.lag(price).over(window),
            "_season_ago": F.lag(price, period).over(window),
        }

    method_structs = F.array(
        *[
            F.struct(F.lit(name).alias("method"), transforms[name].alias("price"))
            for name in methods
        ]
    )
    stacked = prices.with_windows(build_lag_columns, before=period).select(
        F.inline(method_structs)
    )
    return stacked.where(price.isNotNull()).subdivided("method")


def _adf_max_lag(n_rows: int) -> int:
    """Return the maximum ADF lag from Schwert's rule, capped for short series."""
    return min(math.ceil(12 * (n_rows / 100) ** 0.25), n_rows // 2 - 2)


def _adf_design_matrix(scatter_root: np.ndarray) -> np.ndarray:
    """Convert lagged price columns to the lagged level, the lagged differences and the target difference."""
    diffs = differenced(scatter_root)
    return np.column_stack([scatter_root[:, 1], diffs[:, 1:], diffs[:, 0]])


def _select_adf_lag(summary: LagSummary) -> int | None:
    """Return the lag order with the lowest AIC, or None if the maximum-lag regression is degenerate."""
    n_rows, width = summary.rows.count, summary.width
    r_factor = np.linalg.qr(
        np.vstack([_adf_design_matrix(summary.rows.root), np.zeros((width, width))]),
        mode="r",
    )
    # The models are nested, so one QR decomposition gives the residual sum of squares for every lag.
    rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][1:]
    singular_values = np.linalg.svd(r_factor[:, :-1], compute_uv=False)
    if singular_values[-1] <= RANK_CUTOFF * singular_values[0] or rss[-1] < PERFECT_FIT:
        return None
    return int(np.argmin(n_rows * np.log(rss / n_rows) + 2 * np.arange(width - 1)))


def _adf_statistic(summary: LagSummary, lag: int) -> float:
    """Return the lagged level's t-statistic, refitting with the leading rows that the shorter lag makes usable."""
    head_scatter = ScatterMatrix.of(lag_rows(summary.head[:-1], lag + 2))
    scatter = ScatterMatrix.merge([head_scatter, summary.rows.columns(range(lag + 2))])
    # With the lagged level as the last regressor, its t-statistic follows from the bottom-right block of R.
    r_factor = np.linalg.qr(
        _adf_design_matrix(scatter.root)[:, [*range(1, lag + 1), 0, lag + 1]], mode="r"
    )
    residual_stddev = abs(r_factor[-1, -1]) / math.sqrt(scatter.count - lag - 2)
    return float(np.sign(r_factor[-2, -2]) * r_factor[-2, -1] / residual_stddev)


def adf(prices: Panel) -> DataFrame:
    """Run the augmented Dickey-Fuller test with AIC lag selection. Degenerate regressions give a null result."""

    def finalise(summary: LagSummary) -> KernelResult:
        lag = _select_adf_lag(summary)
        statistic = None if lag is None else _adf_statistic(summary, lag)
        return [
            {
                "n_rows": summary.rows.count + summary.width - 1,
                "used_lag": lag,
                "statistic": statistic,
            }
        ]

    eligible_series = prices.numbered().section(F.col(LENGTH) >= MIN_TEST_ROWS)
    schema = "n_rows bigint, used_lag int, statistic double"
    results = fold_lags(
        eligible_series, lambda length: _adf_max_lag(length) + 2, finalise, schema
    )
    return results.withColumn("is_stationary", F.col("statistic") < ADF_CRITICAL)


def _centred(panel: Panel, column: str, min_rows: int, min_span: float) -> Panel:
    """Mean-centre `column` as `_centred`, keeping non-constant series that meet `min_rows` and `min_span`."""
    with_stats = panel.numbered().with_totals(
        {"_mean": F.avg(column), "_low": F.min(column), "_high": F.max(column)}
    )
    value_range = F.col("_high") - F.col("_low")
    eligible_series = with_stats.section(
        (F.col(LENGTH) >= min_rows) & (value_range > 0) & (value_range >= min_span)
    )
    return eligible_series.select((F.col(column) - F.col("_mean")).alias("_centred"))


def _lagged_products(values: np.ndarray, row_slice: slice, max_lag: int) -> np.ndarray:
    """Return the sum of lagged products over `row_slice` for each lag from 0 to `max_lag`."""
    return np.array(
        [
            values[row_slice] @ trailing.shift_values(values, lag, fill=0.0)[row_slice]
            for lag in range(max_lag + 1)
        ]
    )


def _aggregate_autocovariances(
    centred: Panel,
    max_lag: Callable[[int], int],
    finalise: Callable[[int, np.ndarray], KernelResult],
    schema: str,
) -> DataFrame:
    """Call `finalise` with each series' length and its sums of lagged products for lags 0 to `max_lag(length)`."""

    def summarise(chunk: Chunk) -> tuple[int, np.ndarray]:
        return chunk.length, _lagged_products(
            chunk["_centred"], chunk.own, max_lag(chunk.length)
        )

    def merge(states: list) -> tuple[int, np.ndarray]:
        lengths, products = zip(*states)
        return lengths[0], sum(products)

    lookback = max_lag(centred.longest)
    return aggregate_chunks(
        centred,
        ["_centred"],
        summarise,
        merge,
        lambda state: finalise(*state),
        schema,
        lookback,
    )


def _kpss_pilot_lags(length: int) -> int:
    """Return the number of autocovariance lags used for bandwidth selection."""
    return int(length ** (2 / 9))


def _kpss_bandwidth(length: int, products: np.ndarray) -> int:
    zeroth_moment = 2 * products.sum() - products[0]
    first_moment = 2 * np.arange(len(products)) @ products
    bandwidth = (
        BARTLETT_CONSTANT * (length * (first_moment / zeroth_moment) ** 2) ** (1 / 3)
        if zeroth_moment
        else length
    )
    return int(min(bandwidth, length - 1))


def _kpss_bandwidths(centred: Panel) -> DataFrame:
    def finalise(length: int, products: np.ndarray) -> KernelResult:
        return [{"used_lags": _kpss_bandwidth(length, products)}]

    return _aggregate_autocovariances(
        centred, _kpss_pilot_lags, finalise, "used_lags bigint"
    )


def _kpss_short_series(prices: Panel) -> DataFrame:
    """Run KPSS in one pass on series that fit in a single task, without materialising window sums as rows."""

    def compute_kpss(series: Chunk) -> KernelResult:
        price, length = series["price"], series.length
        if length < MIN_TEST_ROWS or not np.ptp(price):
            return []
        centred = price - price.mean()
        lags = _kpss_bandwidth(
            length, _lagged_products(centred, series.own, _kpss_pilot_lags(length))
        )
        cumulative_sums = np.append(centred.cumsum(), np.zeros(lags + 1))
        window_sums = cumulative_sums - trailing.shift_values(
            cumulative_sums, lags + 1, fill=0.0
        )
        denominator = (window_sums @ window_sums) * length
        statistic = (
            (cumulative_sums @ cumulative_sums) * (lags + 1) / denominator
            if denominator
            else None
        )
        return [{"n_rows": length, "used_lags": lags, "statistic": statistic}]

    return map_chunks(
        prices,
        ["price"],
        compute_kpss,
        "n_rows bigint, used_lags bigint, statistic double",
    )


def _kpss_long_series(prices: Panel) -> DataFrame:
    """Run KPSS on chunked series.

    A window can span any number of chunks, so a shuffle pairs the cumulative sums at its two endpoints.
    """
    centred = _centred(prices, "price", MIN_TEST_ROWS, min_span=0)
    with_cumsum = centred.with_running(
        {"_total": RunningAggregate("sum", F.col("_centred"))}
    ).join(_kpss_bandwidths(centred))
    window_size = F.col("used_lags") + 1
    # Add each cumulative sum to the window ending at its row and subtract it from the one starting at the next row.
    terms = F.array(
        F.struct(F.col(POSITION).alias("_end"), F.col("_total").alias("_term")),
        F.struct(
            (F.col(POSITION) + window_size).alias("_end"),
            (-F.col("_total")).alias("_term"),
        ),
    )
    endpoints = with_cumsum.select("used_lags", F.inline(terms)).long
    by_window = endpoints.dealt(endpoints.rows, "_end").groupBy(
        *prices.keys, LENGTH, "used_lags", "_end"
    )
    window_sums = by_window.agg(
        F.sum("_term").alias("_run"), (F.sum(F.col("_term") ** 2) / 2).alias("_squares")
    )
    statistic = F.try_divide(
        F.sum("_squares") * window_size, F.sum(F.col("_run") ** 2) * F.col("n_rows")
    )
    by_series = window_sums.withColumnRenamed(LENGTH, "n_rows").groupBy(
        *prices.keys, "n_rows", "used_lags"
    )
    return by_series.agg(statistic.alias("statistic"))


def kpss(prices: Panel) -> DataFrame:
    """Run the KPSS test for level stationarity with automatic bandwidth selection.

    The bandwidth L can be as large as the series, so the Bartlett-weighted autocovariances are not
    summed lag by lag. Their sum is derived from the squared sums of all sliding windows of L + 1 rows,
    where each window sum is the difference of two cumulative sums.
    """
    results = prices.gather_apart(_kpss_short_series, _kpss_long_series)
    return results.withColumn("is_stationary", F.col("statistic") < KPSS_CRITICAL)


def compare_transforms(
    prices: Panel, methods: Sequence[str] = ("level", *DIFFERENCES)
) -> DataFrame:
    """Run ADF and KPSS per series and method, marking the first method that passes both as `is_recommended`.

    Both statistics are null when the Dickey-Fuller regression is degenerate, e.g. for a constant series.
    """
    transformed = apply_transforms(prices, methods).numbered()
    keys = list(transformed.keys)
    adf_results = adf(transformed).select(
        *keys, "n_rows", F.col("statistic").alias("adf_statistic")
    )
    kpss_results = kpss(transformed).select(
        *keys, F.col("statistic").alias("kpss_statistic")
    )
    is_stationary = F.coalesce(
        (F.col("adf_statistic") < ADF_CRITICAL)
        & (F.col("kpss_statistic") < KPSS_CRITICAL),
        F.lit(False),
    )
    method_rank = F.array_position(F.lit(list(methods)), F.col("method"))
    first_stationary_rank = F.min(F.when(is_stationary, method_rank)).over(
        Window.partitionBy(*prices.keys)
    )
    return adf_results.join(kpss_results, keys, "left").withColumns(
        {
            "kpss_statistic": F.when(
                F.col("adf_statistic").isNotNull(), F.col("kpss_statistic")
            ),
            "is_stationary": is_stationary,
            "is_recommended": method_rank.eqNullSafe(first_stationary_rank),
        }
    )


def _partial_autocorrelations(acf: np.ndarray) -> list[float]:
    """Compute the PACF with the Durbin-Levinson recursion. `acf` starts at lag 1."""
    ar_coeffs = np.zeros(0)
    pacf = []
    for order, correlation in enumerate(acf):
        pacf.append(
            (correlation - ar_coeffs @ acf[:order][::-1])
            / (1 - ar_coeffs @ acf[:order])
        )
        ar_coeffs = np.append(ar_coeffs - pacf[-1] * ar_coeffs[::-1], pacf[-1])
    return pacf


def autocorrelations(panel: Panel, column: str, max_lag: int = 40) -> DataFrame:
    """Compute the ACF and PACF for non-constant series with more than `2 * max_lag` rows."""

    def finalise(_: int, products: np.ndarray) -> KernelResult:
        acf = products[1:] / products[0]
        return {
            "lag_rows": np.arange(1, max_lag + 1),
            "acf": acf,
            "pacf": _partial_autocorrelations(acf),
        }

    centred = _centred(panel, column, 2 * max_lag + 1, min_span=1e-9)
    return _aggregate_autocovariances(
        centred, lambda _: max_lag, finalise, "lag_rows int, acf double, pacf double"
    )
