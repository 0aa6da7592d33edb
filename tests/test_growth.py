"""Per-task memory and work must stay bounded regardless of table size or series length."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from panelcast.operators import chunks, diagnostics, panel, readings
from panelcast.operators.gaps import add_missing_hours
from panelcast.operators.panel import Panel
from panelcast.operators.splits import split_chronologically
from tests.helpers import assert_same_rows, setting, to_pandas

ROWS_PER_TASK = 200


@pytest.fixture(scope="module")
def prices() -> pd.DataFrame:
    """Return two synthetic random-walk price series of 600 and 100 hours."""
    hours = np.arange(700)
    random_walk = 100 + np.random.default_rng(0).normal(size=len(hours)).cumsum()
    return pd.DataFrame(
        {
            "series_id": hours // 600,
            "ts": pd.to_datetime(hours, unit="h", utc=True),
            "price": random_walk,
        }
    )


@pytest.fixture
def crowd(spark, monkeypatch):
    """Return a factory that takes a series_id SQL expression and builds hourly readings for three tasks per core."""
    monkeypatch.setattr(panel, "ROWS_PER_TASK", ROWS_PER_TASK)
    hours_df = spark.range(3 * ROWS_PER_TASK * spark.sparkContext.defaultParallelism)
    columns = (
        "id AS reading_id",
        "timestamp_seconds(3600 * id) AS ts",
        "double(id % 7) AS price",
    )
    return lambda series_expr: hours_df.selectExpr(
        f"{series_expr} AS series_id", *columns
    )


def assert_bounded_task_sizes(df):
    partition_sizes = to_pandas(
        df.withColumn("task", F.spark_partition_id())
    ).task.value_counts()
    assert partition_sizes.max() < 2.5 * ROWS_PER_TASK


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_each_stationarity_test_scans_transformed_rows_once(spark, prices, capsys):
    plan = get_query_plan(
        diagnostics.compare_transforms(Panel.of(spark.createDataFrame(prices))), capsys
    )
    assert plan.count("Generate") == 2 and "HashAggregate" not in plan


def test_gap_filling_for_seasonal_models_has_bounded_task_sizes(crowd):
    assert_bounded_task_sizes(
        add_missing_hours(split_chronologically(Panel.of(crowd("id div 10")))).rows
    )


def test_hot_series_kpss_aggregation_has_bounded_task_sizes(spark, crowd, capsys):
    df = crowd("0L")
    with setting(spark, panel.ROW_LIMIT_SETTING, ROWS_PER_TASK):
        chunked_df = diagnostics.kpss(Panel.of(df))
    assert re.findall(r"_end#\d+L, (\d+)\)", get_query_plan(chunked_df, capsys)) == [
        str(df.count() // ROWS_PER_TASK)
    ]
    assert_same_rows(chunked_df, diagnostics.kpss(Panel.of(df)))


def test_hot_series_sort_and_kernels_have_bounded_task_sizes(spark, crowd):
    with setting(spark, panel.ROW_LIMIT_SETTING, 40):
        hot_panel = Panel.of(crowd("0L")).numbered()
    assert (
        max(len(pd.read_parquet(path)) for path in hot_panel.long.rows.inputFiles())
        < 2.5 * ROWS_PER_TASK
    )
    assert_bounded_task_sizes(
        chunks.map_chunks(
            hot_panel, ["price"], lambda chunk: chunk.passed_on("price"), "price double"
        )
    )


def test_hot_series_deduplication_has_bounded_task_sizes(spark, crowd):
    original_df = crowd("0L")
    duplicates_df = original_df.where("price = 0").withColumns(
        {"reading_id": F.col("reading_id") + 10**9, "price": F.lit(-1.0)}
    )
    with setting(spark, panel.ROW_LIMIT_SETTING, ROWS_PER_TASK):
        deduplicated_df = readings.price_panel(
            duplicates_df.unionByName(original_df)
        ).rows
    assert_bounded_task_sizes(deduplicated_df)
    assert_same_rows(deduplicated_df, original_df.drop("reading_id"))
