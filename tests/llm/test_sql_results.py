"""Corpus jobs that have a reference SQL query match its results in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from panelcast.catalog import load_reference_sql
from panelcast.llm.jobs import near_copy_components, nearest_embeddings


@pytest.mark.parametrize(
    ("job", "table"),
    [(nearest_embeddings, "embeddings"), (near_copy_components, "documents")],
)
def test_job_matches_reference_sql(spark, sample_dir, job, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_reference_sql(job))
        result = job(spark, sample_dir)
        assert result.columns == expected.columns
        assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())
