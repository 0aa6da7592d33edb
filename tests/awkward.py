"""Builders for small input tables that cover edge cases. All values are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.sources.tables import FEATURES, MEASUREMENTS, SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}
START = pd.Timestamp("2023-11-20", tz="UTC")
HOUR = pd.Timedelta(hours=1)
HOT_SERIES = 1


def write_table(
    data_dir: Path, name: str, rows: pd.DataFrame | list[dict], part: str | None = None
) -> None:
    """Write an input table, or one part file of it. Missing columns and about half of the NaNs are written as null."""
    rows, columns = pd.DataFrame(rows), {}
    for column, data_type in (field.split() for field in SCHEMAS[name].split(", ")):
        if column not in rows:
            columns[column] = pa.nulls(len(rows), ARROW_TYPES[data_type])
        elif data_type == "double":
            values = rows[column].to_numpy(float)
            has_even_hash = (
                pd.util.hash_pandas_object(
                    rows.get("ts", rows[column]), index=False
                ).to_numpy()
                % 2
                == 0
            )
            columns[column] = pa.array(values, mask=np.isnan(values) & has_even_hash)
        else:
            columns[column] = pa.array(
                rows[column], ARROW_TYPES[data_type], from_pandas=True
            )
    path = (
        data_dir / f"{name}.parquet" / f"{part}.parquet"
        if part
        else data_dir / f"{name}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def hours(count: int, start: pd.Timestamp = START) -> pd.DatetimeIndex:
    """Return `count` consecutive hourly timestamps from `start`."""
    return pd.date_range(start, periods=count, freq="h")


def generate_daily_prices(
    count: int, rng: np.random.Generator, level: float = 80.0
) -> np.ndarray:
    """Generate hourly prices with daily seasonality and autocorrelated noise."""
    noise = np.convolve(rng.normal(0, 3, count), 0.7 ** np.arange(20))[:count]
    return np.round(level + 20 * np.sin(np.arange(count) * np.pi / 12) + noise, 2)


def _with_duplicates(pdf: pd.DataFrame) -> pd.DataFrame:
    """Duplicate 5% of the rows, add 200 copies of one row, and shuffle the result."""
    parts = [pdf, pdf.sample(frac=0.05, random_state=1), pdf.iloc[[7] * 200]]
    return pd.concat(parts).sample(frac=1, random_state=2).reset_index(drop=True)


def _generate_price_series(rng: np.random.Generator) -> dict[int, tuple]:
    burst_times = (
        START + 600 * HOUR + pd.to_timedelta(np.arange(1, 501) * 1_234_567, unit="us")
    )
    hot_key_prices = generate_daily_prices(1700, rng)
    hot_key_prices[[0, 1, -1]] = np.nan
    hot_key_prices[700:1010] = np.nan
    hot_key_prices[[50, 60, 70, 80]] = [9999, -999, np.inf, -np.inf]
    anomalous_prices = generate_daily_prices(260, rng, level=15)
    anomalous_prices[[5, 6, 30, 31, 40, 41, -2, -1]] = [0, 0, 0, 700, 0.05, 0.6, 0, 0]
    stale_prices = generate_daily_prices(420, rng)
    stale_prices[100:330] = 61.1
    sparse_indices = np.sort(rng.choice(2000, 300, replace=False))
    return {
        HOT_SERIES: (hours(1200).union(burst_times), hot_key_prices),
        2: (hours(260, START + 650 * HOUR), anomalous_prices),
        3: (hours(420, pd.Timestamp("2024-03-25", tz="UTC")), stale_prices),
        4: (hours(2000)[sparse_indices], generate_daily_prices(300, rng, level=160)),
        5: (hours(230), np.full(230, 33.3)),
        6: (hours(40), np.zeros(40)),
        7: (hours(200), np.full(200, np.nan)),
        8: (hours(1), [12.5]),
        9: (hours(2) + pd.Timedelta(minutes=20), [0.5, 1000.0]),
        10: (hours(250), np.resize(generate_daily_prices(24, rng), 250)),
        11: (hours(60), np.round(np.arange(60) * 0.1 - 100, 1)),
        12: (
            hours(30).union(hours(31, START + 364 * 24 * HOUR)),
            generate_daily_prices(61, rng),
        ),
        -13: (
            hours(50, pd.Timestamp("1969-12-31", tz="UTC"))
            - pd.Timedelta(microseconds=1),
            generate_daily_prices(50, rng),
        ),
    }


def price_readings() -> pd.DataFrame:
    """Generate price readings with duplicates, revisions, late arrivals, and a burst of trades within one hour."""
    rng = np.random.default_rng(1)
    series = _generate_price_series(rng)
    pdf = pd.concat(
        pd.DataFrame({"series_id": key, "ts": ts, "price": price})
        for key, (ts, price) in series.items()
    )
    revisions = pdf[pdf.series_id.between(1, 4)].sample(120, random_state=3)
    revisions["price"] = np.resize([np.nan, 55.55, 5000.0], len(revisions))
    pdf = pd.concat([pdf, revisions], ignore_index=True)
    pdf["reading_id"] = rng.permutation(len(pdf))
    pdf["received_at"] = pdf.ts + pd.to_timedelta(
        rng.choice([-12, 1, 72, 73], len(pdf)), unit="h"
    )
    return _with_duplicates(pdf)


def weather_readings() -> pd.DataFrame:
    """Generate data for three stations with gaps, off-hour reports, conflicting observations and an offline sensor."""
    rng = np.random.default_rng(2)
    times = {
        1: hours(900).delete(range(300, 340)).union(hours(5) + HOUR / 3),
        2: hours(30) + HOUR / 2,
        3: hours(1),
    }
    pdf = pd.concat(
        pd.DataFrame({"station_id": station_id, "ts": ts})
        for station_id, ts in times.items()
    )
    pdf = pd.concat([pdf, pdf.iloc[:40]], ignore_index=True)
    for column in MEASUREMENTS:
        values = np.round(
            rng.uniform(0, 100 if column == "cloud_cover" else 30, len(pdf))
        )
        pdf[column] = np.where(
            rng.random(len(pdf)) < 0.1, rng.choice([np.nan, np.inf], len(pdf)), values
        )
    pdf.loc[pdf.station_id == 2, "pressure"] = np.nan
    pdf["weather_description"] = rng.choice(["clear", "überzogen", None], len(pdf))
    pdf["observation_id"] = rng.permutation(len(pdf))
    return _with_duplicates(pdf)


def model_inputs() -> pd.DataFrame:
    """Generate design matrices with collinear, constant, missing and badly scaled features, some with too few rows."""
    rng, parts = np.random.default_rng(3), []
    for series_id, n_rows in {
        HOT_SERIES: 900,
        2: 300,
        3: 60,
        4: 45,
        5: 12,
        6: 2,
        7: 1,
        8: 120,
    }.items():
        x = rng.normal(size=(n_rows, len(FEATURES))).round(3)
        x[:, 5], x[:, 6], x[:, 9] = x[:, 0] + 0.1 * x[:, 5], 0.1, -2 * x[:, 1]
        x[:, 7], x[:, 8], x[:, 10] = (
            0.04 * x[:, 7],
            x[:, 8] > 1,
            24_000 + 1500 * x[:, 10],
        )
        if series_id == 8:
            x = np.resize(x[:24], x.shape)
        noise = rng.normal(0, 0.01 if series_id == 8 else 2, n_rows)
        y = (
            np.full(n_rows, 42.1)
            if series_id == 4
            else (60 + 9 * x[:, 0] - 6 * x[:, 1] + 4 * x[:, 12] + noise).round(2)
        )
        if series_id <= 5:
            missing_mask = rng.random(x.shape) < 0.02
            missing_mask[:, [1, 9]] = False
            x[missing_mask] = rng.choice([np.nan, np.inf, -np.inf], missing_mask.sum())
            y[3::50] = np.nan
        if series_id == 2:
            x[:, 3] = np.nan
        parts.append(
            pd.DataFrame(x, columns=FEATURES).assign(
                series_id=series_id, ts=hours(n_rows), price=y
            )
        )
    return _with_duplicates(pd.concat(parts))


def forecast_log() -> pd.DataFrame:
    """Generate logged forecasts for accurate, identical, constant, perfect, degrading and partly missing models."""
    rng, parts = np.random.default_rng(4), []
    actuals = {
        HOT_SERIES: generate_daily_prices(700, rng),
        2: np.round(generate_daily_prices(130, rng, level=5), -1),
        5: np.full(90, 33.3),
        6: np.zeros(30),
        8: np.array([12.5]),
        99: generate_daily_prices(24, rng, level=190),
    }
    for series_id, y in actuals.items():
        accurate_pred = y + rng.normal(0, 2, len(y))
        predictions_by_model = {
            "elm": accurate_pred,
            "Elm": accurate_pred,
            "lärche": y + rng.normal(0, 1.5, len(y)) * np.linspace(1, 3, len(y)),
            "flat": np.full(len(y), 70.7),
            "patchy": np.where(
                np.arange(len(y)) % 3 == 0, np.nan, y + rng.normal(1, 2, len(y))
            ),
            "late": np.where(np.arange(len(y)) < 0.9 * len(y), np.inf, y + 1),
        }
        if series_id in (5, 6):
            predictions_by_model["perfect"] = y
        y_true = np.where(np.arange(len(y)) % 41 == 40, np.nan, y)
        for model, pred in predictions_by_model.items():
            margin = rng.normal(3, 2, len(y)).round(2) if model == "elm" else np.nan
            columns = {
                "y_true": y_true,
                "y_pred": pred.round(3),
                "y_lower": pred - margin,
                "y_upper": pred + margin,
            }
            parts.append(
                pd.DataFrame(
                    {
                        "series_id": series_id,
                        "model": model,
                        "ts": hours(len(y)),
                        **columns,
                    }
                )
            )
    return _with_duplicates(pd.concat(parts))


def horizon_forecasts() -> list[dict]:
    """Generate forecast runs, including reissued runs and empty, null or partly missing prediction arrays."""
    rng, runs = np.random.default_rng(5), []
    for run_id in range(400):
        predictions = rng.normal(80, 15, rng.choice([0, 6, 24, 50])).round(2).tolist()
        predictions[2:4] = [None, float("nan")][: len(predictions)]
        runs.append(
            {
                "run_id": run_id,
                "series_id": rng.choice([HOT_SERIES] * 6 + [4, 5, 6, 8, 99]),
                "model": rng.choice(["elm"] * 4 + ["Elm", "oak"]),
                "origin_ts": START + (6 * rng.integers(0, 60) - 1) * HOUR,
                "predictions": None if run_id % 17 == 0 else predictions,
            }
        )
    return runs


def market_series() -> list[dict]:
    """Return requests with unknown countries, reversed or open date ranges, and missing stations and consumption."""
    columns = (
        "series_id",
        "country_code",
        "market_type",
        "station_id",
        "start_date",
        "end_date",
        "consumption_mwh",
    )
    rows = [
        (HOT_SERIES, "DE", "intraday", 1, date(2023, 11, 25), None, 1200.0),
        (2, "IT", "day_ahead", 1, date(2023, 12, 1), date(2023, 12, 31), np.inf),
        (3, "de", "day_ahead", 2, date(2024, 4, 1), date(2024, 4, 1), np.nan),
        (4, None, "day_ahead", None, date(2023, 12, 1), date(2024, 1, 1), 0.0),
        (5, "IT", "day_ahead", 77, date(2024, 1, 2), date(2024, 1, 1), 5.0),
        (6, "IT", "day_ahead", 3, date(2024, 4, 11), None, None),
    ]
    return [dict(zip(columns, row)) for row in rows]


def countries() -> list[dict]:
    """Return one country with an area code and one without."""
    return [
        {"country_code": "DE", "country_name": "Germany", "domain_code": "AREA-DE"},
        {"country_code": "IT", "country_name": "Italy", "domain_code": None},
    ]


def write_all_tables(data_dir: Path) -> None:
    """Write all input tables that contain parsed rows."""
    builders = [
        price_readings,
        weather_readings,
        model_inputs,
        forecast_log,
        horizon_forecasts,
    ]
    builders += [market_series, countries]
    for builder in builders:
        write_table(data_dir, builder.__name__, builder())
