"""Tests for Panel operations on long series and the size limits that split a hot (skewed) series across tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators import chunks, long_series, panel, readings
from panelcast.operators.long_series import RunningAggregate
from panelcast.operators.panel import Panel
from panelcast.operators.quantiles import quantiles
from tests.helpers import assert_same_rows, row_limit, setting, to_pandas

LIMIT = 200
CHUNK_ROWS = LIMIT // panel.CHUNKS_PER_LIMIT


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Return many short series and one hot series with most of its rows in a narrow time range."""
    rng = np.random.default_rng(0)
    hot_series = pd.DataFrame(
        {
            "series_id": 0,
            "ts": np.append(
                np.arange(1, 1001) * 10**9, 5 * 10**11 + np.arange(1, 5001)
            ),
        }
    )
    short_series = pd.DataFrame(
        {"series_id": 1 + np.arange(900) // 30, "ts": np.arange(900)}
    )
    rows = pd.concat([hot_series, short_series]).sort_values(
        ["series_id", "ts"], ignore_index=True
    )
    rows["value"] = rng.integers(-50, 50, len(rows)).astype(float)
    rows["sparse"] = rows.value.where(rng.random(len(rows)) < 0.002)
    return rows


@pytest.fixture
def hot_panel(spark, rows):
    with row_limit(spark, LIMIT):
        yield Panel.of(spark.createDataFrame(rows.sample(frac=1, random_state=0)))


def test_hot_series_chunks_stay_within_row_limit(hot_panel):
    assert (
        hot_panel.short.groupBy("series_id").count().agg(F.max("count")).first()[0]
        == 30
    )
    chunk_sizes_df = chunks.map_chunks(
        hot_panel,
        [],
        lambda chunk: {"size": len(chunk)},
        "size bigint",
        before=7,
        after=3,
    )
    assert chunk_sizes_df.agg(F.max("size")).first()[0] == CHUNK_ROWS + 10


def test_row_numbering_balances_partitions_with_skewed_timestamps(hot_panel, rows):
    numbered_panel = hot_panel.numbered()
    partition_sizes = [
        len(pd.read_parquet(path)) for path in numbered_panel.long.rows.inputFiles()
    ]
    assert max(partition_sizes) < 6000 / 4
    assert_same_rows(
        numbered_panel.rows.drop("length"),
        rows.assign(position=rows.groupby("series_id").cumcount()),
    )


@pytest.mark.parametrize("broadcast_bytes", [long_series.MAX_BROADCAST_BYTES, 0])
def test_totals_and_joins_work_with_and_without_broadcast(
    spark, hot_panel, rows, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(long_series, "MAX_BROADCAST_BYTES", broadcast_bytes)
    labels = pd.DataFrame({"series_id": [0, 0, 2], "label": ["a", "b", "c"]})
    result = (
        hot_panel.with_totals({"total": F.sum("value")})
        .join(spark.createDataFrame(labels))
        .rows
    )
    assert_same_rows(
        result,
        rows.assign(total=rows.groupby("series_id").value.transform("sum")).merge(
            labels
        ),
    )


@pytest.mark.parametrize("listed", [panel.MAX_LISTED_SERIES, 0])
def test_running_aggregates_cross_chunk_boundaries(spark, rows, monkeypatch, listed):
    monkeypatch.setattr(panel, "MAX_LISTED_SERIES", listed)
    aggregates = {
        "total": RunningAggregate("sum", F.col("value")),
        "highest": RunningAggregate("max", F.col("sparse")),
        "earlier": RunningAggregate("last", F.col("sparse")),
        "later": RunningAggregate("last", F.col("sparse"), backward=True),
    }
    with row_limit(spark, LIMIT):
        result = (
            Panel.of(spark.createDataFrame(rows))
            .numbered()
            .with_running(aggregates)
            .rows
        )
    by_series = rows.groupby("series_id")
    expected = rows.assign(
        position=by_series.cumcount(),
        length=by_series.ts.transform("size"),
        total=by_series.value.cumsum(),
        highest=by_series["sparse"].cummax().groupby(rows.series_id).ffill(),
        earlier=by_series["sparse"].ffill(),
        later=by_series["sparse"].bfill(),
    )
    assert_same_rows(result, expected)


def test_window_functions_span_multiple_chunks(hot_panel, rows):
    def build_lag_lead_columns(window):
        return {
            "back": F.lag("value", 450).over(window),
            "ahead": F.lead("value", 201).over(window),
        }

    result = hot_panel.with_windows(
        build_lag_lead_columns, before=450, after=201
    ).rows.drop("position", "length")
    values = rows.groupby("series_id").value
    assert_same_rows(
        result, rows.assign(back=values.shift(450), ahead=values.shift(-201))
    )


def test_quantiles_are_exact_with_ties_and_all_null_columns(hot_panel, rows):
    levels = {"lowest": 0.0, "third": 1 / 3, "median": 0.5, "highest": 1.0}
    columns = ["value", "sparse", "ts"]
    expected = [
        {
            "series_id": series_id,
            **{
                name: series[columns].quantile(level).to_numpy()
                for name, level in levels.items()
            },
        }
        for series_id, series in rows.groupby("series_id")
    ]
    assert_same_rows(quantiles(hot_panel, columns, levels), expected)


def test_chunk_states_merge_in_order_with_bounded_fan_in(hot_panel, monkeypatch):
    monkeypatch.setattr(chunks, "MERGE_FAN_IN", 3)
    aggregated_df = chunks.aggregate_chunks(
        hot_panel,
        [],
        lambda chunk: ([int(chunk.positions[0])], 1),
        lambda states: (
            sum((starts for starts, _ in states), []),
            max(len(states), *(fan_in for _, fan_in in states)),
        ),
        lambda state: [{"starts": state[0], "most_merged": state[1]}],
        "starts array<bigint>, most_merged int",
    )
    hot_series_row = to_pandas(aggregated_df).set_index("series_id").loc[0]
    assert (hot_series_row.starts.tolist(), hot_series_row.most_merged) == (
        list(range(0, 6000, CHUNK_ROWS)),
        3,
    )


def test_panel_requires_timestamp_column(spark, rows):
    with pytest.raises(ValueError, match="missing: ts"):
        Panel.of(spark.createDataFrame(rows.drop(columns="ts")))


def get_max_rows_per_task(spark, monkeypatch, deduplicate):
    monkeypatch.setattr(panel, "ROWS_PER_TASK", 200)
    source_df = spark.range(600 * spark.sparkContext.defaultParallelism)
    deduplicated_df = deduplicate(
        source_df.selectExpr(
            "id AS reading_id", "id div 5 AS series_id", "id % 4 AS ts", "1D AS price"
        )
    )
    partition_sizes = to_pandas(
        deduplicated_df.withColumn("task", F.spark_partition_id())
    ).task.value_counts()
    assert partition_sizes.sum() == source_df.count() * 4 // 5
    return partition_sizes.max()


def test_short_series_have_bounded_task_sizes(spark, monkeypatch):
    assert (
        get_max_rows_per_task(
            spark, monkeypatch, lambda rows: readings.price_panel(rows).rows
        )
        < 300
    )


def test_deduplication_has_bounded_task_sizes(spark, monkeypatch):
    assert get_max_rows_per_task(spark, monkeypatch, readings.first_prices) < 300


def test_chained_kernels_pass_columns_without_extra_shuffle(spark, rows, capsys):
    input_panel = Panel.of(spark.createDataFrame(rows))
    enriched_panel = chunks.with_kernel_columns(
        input_panel, lambda chunk: {"twice": 2 * chunk["value"]}, ["twice"], before=0
    )
    filtered_panel = enriched_panel.section(F.col("position") > 0)
    totals_df = chunks.map_chunks(
        filtered_panel,
        ["twice"],
        lambda chunk: {"total": chunk["twice"].sum()},
        "total double",
    )
    totals_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    expected = (
        rows.groupby("series_id")
        .value.agg(total=lambda values: 2 * values.iloc[1:].sum())
        .reset_index()
    )
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 1000):
        assert_same_rows(totals_df, expected)
