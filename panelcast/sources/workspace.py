"""Scratch storage shared by all executors, used to truncate lineage in a way that survives executor loss."""

from __future__ import annotations

import atexit
import functools
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.panelcast.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 16 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Directories created by `stage` inside the innermost `temporary_stages` context.
_temp_dirs: ContextVar[list | None] = ContextVar("temporary_folders", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir`, and set it as the SparkContext's checkpoint directory if it has none.

    If neither is configured, a local session falls back to a temporary directory and any other session raises.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="panelcast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI, for readers that do not know Spark's default file system."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique subdirectory of the checkpoint directory. It is deleted on application exit."""
    scratch_dir = f"{ensure_checkpoint_dir(spark)}/panelcast-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a scratch Parquet table so that downstream steps can reuse the result.

    The table is deleted when the enclosing `temporary_stages` context exits or, without one, on application exit.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    if (temp_dirs := _temp_dirs.get()) is not None:
        temp_dirs.append(resolve_hadoop_path(spark, scratch_dir))
    # Computed values rarely repeat, so dictionary encoding would only add overhead.
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        f"{scratch_dir}/rows"
    )
    return spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables staged in this context on exit. Can also decorate jobs that persist their output."""
    temp_dirs = []
    token = _temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _temp_dirs.reset(token)
        for file_system, path in temp_dirs:
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


@contextmanager
def default_setting(
    spark: SparkSession, name: str, value: str | int | bool
) -> Iterator[None]:
    """Set a Spark config for the duration of the context, unless the session already sets it."""
    if was_unset := spark.conf.get(name, None) is None:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(name)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when a query ends, without waiting for garbage collection."""
    return default_setting(spark, SHUFFLE_CLEANUP_SETTING, True)


def staged_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to stage its result and delete its intermediate staged tables."""

    @functools.wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with temporary_stages():
            result_df = stage(build(*args, **kwargs))
            result_dir = _temp_dirs.get().pop()
        if (temp_dirs := _temp_dirs.get()) is not None:
            temp_dirs.append(result_dir)
        return result_df

    return wrapper


def get_staged_size_bytes(staged_df: DataFrame) -> int:
    """Return the total file size in bytes of a table returned by `stage`."""
    directories = {unquote(posixpath.dirname(uri)) for uri in staged_df.inputFiles()}
    hadoop_paths = (
        resolve_hadoop_path(staged_df.sparkSession, directory)
        for directory in directories
    )
    return sum(
        file_system.getContentSummary(path).getLength()
        for file_system, path in hadoop_paths
    )


def is_broadcastable(staged_df: DataFrame) -> bool:
    """Return whether a staged table's file size is within the broadcast threshold."""
    return get_staged_size_bytes(staged_df) <= int(
        staged_df.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged table if it `is_broadcastable`. Larger tables fall back to a shuffle join."""
    return staged_df.hint("broadcast") if is_broadcastable(staged_df) else staged_df
