"""Tests for the CLI, staging storage and the physical query plans of jobs."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pytest

from panelcast import cli
from panelcast.catalog import discover_jobs
from panelcast.operators.long_series import LongSeries
from panelcast.operators.parallel import run_concurrently
from panelcast.session import TUNING_SETTINGS, apply_tuning_defaults
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import (
    CHECKPOINT_SETTING,
    ensure_checkpoint_dir,
    stage,
    staged_result,
    temporary_stages,
)
from tests.helpers import row_limit, setting


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_passes_options_and_writes_result(run, awkward_dir, tmp_path):
    run(
        "download_request_plan",
        "--input",
        awkward_dir,
        "--output",
        tmp_path,
        "--set",
        "run_date=2023-11-30",
    )
    run(
        "price_histogram",
        "--input",
        awkward_dir,
        "--output",
        tmp_path / "histogram",
        "--set",
        "bins=3",
    )
    assert (
        len(pd.read_parquet(tmp_path / "result")) == 2
        and (tmp_path / "rejected_series").is_dir()
    )
    assert set(pd.read_parquet(tmp_path / "histogram" / "result").bin) == {0, 1, 2}


def test_cli_rejects_unknown_option(run, awkward_dir, capsys):
    with pytest.raises(SystemExit):
        run("price_histogram", "--input", awkward_dir, "--set", "colour=red")
    assert "colour" in capsys.readouterr().err


def test_help_and_readme_list_every_job(run, capsys):
    with pytest.raises(SystemExit):
        run("--help")
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_stage_writes_to_checkpoint_dir(spark):
    staged = stage(spark.range(3))
    assert staged.count() == 3 and all(
        spark.conf.get(CHECKPOINT_SETTING) in path for path in staged.inputFiles()
    )


def test_temporary_stages_deletes_only_tables_staged_in_scope(spark):
    def exists(staged):
        return Path(urlparse(staged.inputFiles()[0]).path).exists()

    outer_df = stage(spark.range(3))
    with temporary_stages():
        temporary_dfs = [
            stage(outer_df),
            *run_concurrently(spark, [lambda: stage(outer_df)]),
        ]
        assert all(map(exists, temporary_dfs))
    assert exists(outer_df) and not any(map(exists, temporary_dfs))


def test_tuning_defaults_preserve_user_overrides(spark):
    session = spark.newSession()
    overridden_key, *default_keys = TUNING_SETTINGS
    session.conf.set(overridden_key, "12345")
    assert apply_tuning_defaults(session).conf.get(overridden_key) == "12345"
    assert all(session.conf.get(key) == TUNING_SETTINGS[key] for key in default_keys)


def test_job_does_not_modify_session_config(spark, awkward_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    discover_jobs()["hourly_price_profile"](session, awkward_dir).count()
    assert session.conf.getAll == original_conf


def test_staged_result_is_readable_after_intermediate_cleanup(spark):
    intermediates = []

    @staged_result
    def double_ids():
        intermediates.append(stage(spark.range(3)))
        return intermediates[0].selectExpr("2 * id AS twice")

    assert sorted(double_ids().collect()) == [(0,), (2,), (4,)]
    assert not Path(urlparse(intermediates[0].inputFiles()[0]).path).exists()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["error_risk_metrics"])
def test_short_series_use_one_shuffle_for_deduplication_and_windows(
    spark, awkward_dir, capsys, name
):
    assert (
        get_query_plan(discover_jobs()[name](spark, awkward_dir), capsys).count(
            "Exchange"
        )
        == 1
    )


def test_baselines_scan_and_shuffle_readings_once(spark, awkward_dir, capsys):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_query_plan(
            discover_jobs()["baseline_forecasts"](spark, awkward_dir), capsys
        )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_interval_methods_reuse_one_input_split(spark, awkward_dir):
    result = discover_jobs()["interval_method_comparison"].__wrapped__(
        spark, awkward_dir
    )
    assert not any("model_inputs" in path for path in result.inputFiles())


@pytest.mark.parametrize(
    "name", ["approximate_price_quartiles", "price_weather_features"]
)
def test_long_series_attributes_use_panel_join(spark, awkward_dir, monkeypatch, name):
    original_join = LongSeries.join
    joined_columns = []

    def join_spy(series, other, *args):
        joined_columns.extend(other.columns)
        return original_join(series, other, *args)

    monkeypatch.setattr(LongSeries, "join", join_spy)
    with row_limit(spark):
        discover_jobs()[name](spark, awkward_dir)
    assert {"country_code", "station_id"} & set(joined_columns)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, capsys):
    plan = get_query_plan(
        discover_jobs()["recursive_multi_step_forecast"](spark, awkward_dir), capsys
    )
    assert "GreaterThanOrEqual(price,-100.0)" in plan and "received_at" not in plan


def test_long_series_rows_are_only_shuffled_by_chunk(spark, awkward_dir, capsys):
    with row_limit(spark):
        plan = get_query_plan(
            discover_jobs()["stationary_transforms"](spark, awkward_dir), capsys
        )
    window_partition_keys = re.findall(
        r"windowspecdefinition\(([^()]*), (?:ts|position)#\w+ ASC", plan
    )
    assert {re.sub(r"#\w+", "", keys) for keys in window_partition_keys} == {
        "series_id",
        "series_id, _chunk",
    }
    assert "NestedLoop" not in plan and "Cartesian" not in plan
