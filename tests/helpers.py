"""Assertion helpers and pandas reference implementations of job inputs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.panel import ROW_LIMIT_SETTING
from panelcast.sources.tables import FEATURES

# Small enough to split the longer test series into many chunks, and shorter than the longest window.
SMALL_ROW_LIMIT = 150


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


@contextmanager
def row_limit(spark: SparkSession, rows: int = SMALL_ROW_LIMIT) -> Iterator[None]:
    """Temporarily chunk series longer than `rows` and stop AQE from coalescing small shuffle partitions."""
    with (
        setting(spark, ROW_LIMIT_SETTING, rows),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        yield


def to_pandas(rows: DataFrame | pd.DataFrame | list) -> pd.DataFrame:
    """Convert rows to pandas with UTC timestamps. Fail on NaN in a Spark result, since missing values must be null."""
    if not isinstance(rows, DataFrame):
        return pd.DataFrame(rows)
    arrow_table = rows.toArrow()
    pdf = arrow_table.to_pandas()
    for name in arrow_table.column_names:
        assert (
            pdf[name].isna().sum() == arrow_table[name].null_count
        ), f"{name} holds NaN"
    return pdf


def read(data_dir: Path | str, name: str) -> pd.DataFrame:
    """Read an input table, replacing infinities with NaN."""
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    float_cols = pdf.select_dtypes("float").columns
    pdf[float_cols] = pdf[float_cols].where(np.isfinite(pdf[float_cols]))
    return pdf


def read_csv(output_dir: Path) -> pd.DataFrame:
    """Read and concatenate the CSV part files in a Spark output directory, in filename order."""
    return pd.concat(
        [pd.read_csv(path) for path in sorted(output_dir.glob("*.csv"))],
        ignore_index=True,
    )


def run_sql(data_dir: Path | str, query: str) -> pd.DataFrame:
    """Run a query in DuckDB with each input table registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table().to_pandas()


def assert_same_rows(
    actual, expected, keys: Sequence[str] | None = None, tolerance: float = 1e-9
) -> None:
    """Assert that two tables match, ignoring row order. `keys` defaults to the non-float, non-array columns."""
    actual = to_pandas(actual)
    expected = to_pandas(expected)
    assert len(expected), "the expected table is empty"
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    array_cols = [
        name for name in actual if isinstance(actual[name].iloc[0], np.ndarray)
    ]
    exact_cols = [
        name
        for name in actual
        if actual[name].dtype.kind != "f" and name not in array_cols
    ]
    actual, expected = (
        pdf.sort_values(list(keys or exact_cols), ignore_index=True)
        for pdf in (actual, expected)
    )
    for name in actual:
        left, right = actual[name], expected[name]
        if name in exact_cols:
            matches = (left == right) | (left.isna() & right.isna())
        else:
            left, right = (
                np.array(values.tolist(), dtype=float).reshape(len(actual), -1)
                for values in (left, right)
            )
            matches = np.isclose(
                left, right, rtol=tolerance, atol=tolerance, equal_nan=True
            ).all(axis=1)
        diff_cols = list(dict.fromkeys([*exact_cols[:4], name]))
        assert (
            matches.all()
        ), f"{name} differs:\n{actual.loc[~matches, diff_cols]}\n{expected.loc[~matches, diff_cols]}"


def load_valid_prices(data_dir: str, hourly: bool = False) -> dict[int, pd.Series]:
    """Load the first in-range price for each timestamp, keyed by series ID."""
    pdf = read(data_dir, "price_readings").query("-100 <= price <= 1000")
    pdf = pdf[pdf.ts == pdf.ts.dt.floor("h")] if hourly else pdf
    pdf = (
        pdf.sort_values("reading_id")
        .drop_duplicates(["series_id", "ts"])
        .sort_values("ts")
    )
    return {
        series_id: series.set_index("ts").price
        for series_id, series in pdf.groupby("series_id")
    }


def load_design_rows(data_dir: str) -> pd.DataFrame:
    """Load deduplicated design-matrix rows that have a price, sorted by timestamp."""
    return (
        read(data_dir, "model_inputs")
        .dropna(subset="price")
        .drop_duplicates(["series_id", "ts"])
        .sort_values("ts")
    )


def load_scored_forecasts(data_dir: str) -> pd.DataFrame:
    """Load deduplicated forecasts that have actuals, sorted by timestamp, and add an `error` column."""
    pdf = read(data_dir, "forecast_log").dropna(subset=["y_true", "y_pred"])
    return (
        pdf.drop_duplicates(["series_id", "model", "ts"])
        .sort_values("ts")
        .eval("error = y_true - y_pred")
    )


@dataclass
class DesignSplit:
    """Train/test split for one series, imputed and standardised using training statistics."""

    series_id: int
    x: np.ndarray
    y: np.ndarray
    x_test: np.ndarray
    y_test: np.ndarray
    ts_test: pd.Series

    def on_test_rows(self, **columns) -> pd.DataFrame:
        """Build a DataFrame from the test rows' keys and the given columns."""
        return pd.DataFrame(
            {"series_id": self.series_id, "ts": self.ts_test, **columns}
        )


def standardise_features(rows: pd.DataFrame, n_train: int) -> np.ndarray:
    """Mean-impute and standardise one series' features using statistics from its first `n_train` rows."""
    x = rows[list(FEATURES)]
    has_variance = x[:n_train].nunique() > 1
    x = x.fillna(x[:n_train].mean().fillna(0))
    return (
        (x - x[:n_train].mean()) / x[:n_train].std(ddof=0).where(has_variance, np.inf)
    ).to_numpy()


def iter_design_splits(
    data_dir: str, min_train: int = 1, train_fifths: int = 4
) -> Iterator[DesignSplit]:
    """Yield a train/test split for each series with at least `min_train` training rows."""
    for series_id, pdf in load_design_rows(data_dir).groupby("series_id"):
        n_train = len(pdf) * train_fifths // 5
        if n_train >= min_train:
            x = standardise_features(pdf, n_train)
            y = pdf.price.to_numpy()
            yield DesignSplit(
                series_id,
                x[:n_train],
                y[:n_train],
                x[n_train:],
                y[n_train:],
                pdf.ts[n_train:],
            )


def ridge(x: np.ndarray, y: np.ndarray, alpha: float = 1.0) -> tuple[np.ndarray, float]:
    """Return ridge weights and intercept, fitted by least squares on data augmented with one penalty row per weight."""
    x_augmented = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        x_augmented, np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=1e-11
    )[0]
    return weights, y.mean() - x.mean(axis=0) @ weights


def ridge_forecast(
    x: np.ndarray, y: np.ndarray, unseen: np.ndarray, alpha: float = 1.0
) -> np.ndarray:
    """Fit `ridge` on `x` and `y`, then predict on `unseen`."""
    weights, intercept = ridge(x, y, alpha)
    return unseen @ weights + intercept
