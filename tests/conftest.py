"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os

import pytest

from panelcast.session import build_session
from panelcast.sources.workspace import CHECKPOINT_SETTING
from tests import awkward
from tests.helpers import row_limit


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory for the scale factor set by TEST_DATA_SIZE."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SIZE", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the edge-case tables from `tests.awkward` and return their directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_all_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark):
    """Yield each dataset directory. Longer edge-case series are split to cover both chunked and unchunked paths."""
    if request.param == "sample":
        yield request.getfixturevalue("sample_dir")
    else:
        with row_limit(spark):
            yield request.getfixturevalue("awkward_dir")
