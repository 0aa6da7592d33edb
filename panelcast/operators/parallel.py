"""Parallelism helpers for workloads where data size is a poor proxy for compute cost."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.workspace import resolve_hadoop_path

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 10
# Matches Spark's minimum file split size.
SMALL_BYTES_PER_CORE = 4 << 20


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive parsing; leave others unchanged."""
    spark, files = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < n_cores:
        return df
    resolved_paths = (resolve_hadoop_path(spark, unquote(uri)) for uri in files)
    total_bytes = sum(
        file_system.getFileStatus(path).getLen() for file_system, path in resolved_paths
    )
    return (
        df.repartition(n_cores, key)
        if total_bytes < n_cores * SMALL_BYTES_PER_CORE
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
