"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

from __future__ import annotations

import pytest

from panelcast.catalog import discover_jobs, load_reference_sql
from tests.helpers import assert_same_rows, run_sql, setting

JOBS = {name: job for name, job in discover_jobs().items() if load_reference_sql(job)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(data_dir, load_reference_sql(JOBS[name]))
    )


@pytest.mark.parametrize("name", ["backfill_coverage"])
def test_result_does_not_depend_on_session_time_zone(spark, awkward_dir, name):
    with setting(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"):
        assert_same_rows(
            JOBS[name](spark, awkward_dir),
            run_sql(awkward_dir, load_reference_sql(JOBS[name])),
        )
