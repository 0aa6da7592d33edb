"""Tests for the full feature table and feature selection."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from panelcast.operators.cleaning import CleaningRules, flag_prices
from panelcast.operators.panel import Panel
from panelcast.plans.features.preparation import sequence_windows
from tests import awkward
from tests.helpers import row_limit, to_pandas


def test_causal_z_scores_match_expanding_window_with_and_without_chunking(spark):
    price = np.append(
        [7.0, 7.0, 7.0, 1e200],
        awkward.generate_daily_prices(296, np.random.default_rng(0)),
    )
    series = pd.DataFrame({"ts": awkward.hours(300), "price": price})
    window = series.price.where(series.price < 1e200).expanding()
    expected = ((series.price - window.mean()).abs() / window.std()).where(
        window.min() < window.max()
    )
    df = spark.createDataFrame(
        pd.concat([series[:80].assign(series_id=1), series.assign(series_id=2)])
    )
    with row_limit(spark, 100):
        result = to_pandas(
            flag_prices(Panel.of(df), CleaningRules(judge_by_past=True)).rows
        )
    assert np.allclose(
        result.sort_values(["series_id", "ts"]).z_score,
        [*expected[:80], *expected],
        equal_nan=True,
    )


def test_sequence_windows_support_multiple_inputs_and_targets(spark, tmp_path):
    rows = {
        "reading_id": range(6),
        "series_id": 1,
        "ts": awkward.hours(6),
        "price": np.arange(10.0, 16),
    }
    awkward.write_table(tmp_path, "price_readings", rows)
    windows = (
        sequence_windows(
            spark, tmp_path, length=2, targets=3, columns=["price", "hour"]
        )
        .orderBy("ts")
        .collect()
    )
    assert [
        ([tuple(row) for row in window.history], window.target, window.split)
        for window in windows
    ] == [
        ([(10, 0), (11, 1)], [12, 13, 14], "train"),
        ([(11, 1), (12, 2)], [13, 14, 15], "validation"),
    ]
