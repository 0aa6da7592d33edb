"""SparkSession creation and performance tuning for the jobs."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.workspace import default_setting

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every expression is slow on plans with hundreds of columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An end-to-end run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # There is only one session, and a per-session class loader would slow down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Use small pages: a task has many sorters, and each zeroes a full memory page before its first row.
    "spark.buffer.pageSize": "4m",
}

# On wide rows, Spark would otherwise generate methods too large for the JVM to JIT-compile, which run 10x slower.
WIDE_ROW_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "60",
}

# Performance settings that do not affect results and can be set at runtime.
TUNING_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    # A panel bounds the size of its window partitions, so they do not need a spillable buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "131072",
    # Allow small partitions: shuffled rows are narrow but expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike the default INT96, this type has min/max statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply any `TUNING_SETTINGS` that are not already set. Jobs never call this on a caller-provided session."""
    for key, value in TUNING_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def wide_row_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any `WIDE_ROW_SETTINGS` that are not already set on the session."""
    with ExitStack() as stack:
        for key, value in WIDE_ROW_SETTINGS.items():
            stack.enter_context(default_setting(spark, key, value))
        yield


def use_wide_row_settings(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run within `wide_row_settings`. Intended for jobs that materialise their result."""

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with wide_row_settings(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("panelcast").config(
        map={**SETTINGS, **(settings or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )
