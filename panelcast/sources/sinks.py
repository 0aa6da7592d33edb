"""Writer for a job's output tables and models."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.workspace import create_scratch_dir

logger = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class OutputWriter:
    """Writes each of a job's tables to a subdirectory of the same name. A rerun overwrites only those tables.

    If `output_dir` is omitted, tables go to a scratch directory that lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.is_scratch = not output_dir
        self.folder = (
            str(output_dir).rstrip("/") if output_dir else create_scratch_dir(spark)
        )

    def path(self, name: str) -> str:
        """Return the output path of the named table."""
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        df: DataFrame,
        use_dictionary: bool = True,
        compression: str | None = None,
    ) -> DataFrame:
        """Write `df` as Parquet and read it back, so that downstream steps do not recompute it.

        High-cardinality tables are written much faster with dictionary encoding (`use_dictionary`) disabled.
        `compression` overrides the session's codec.
        """
        writer = df.write.mode("overwrite").option(
            "parquet.enable.dictionary", use_dictionary
        )
        writer.parquet(self.path(name), compression=compression)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def csv(self, name: str, df: DataFrame) -> None:
        """Write `df` as CSV with a header and UTC timestamps."""
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(self.path(name))

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and a CSV copy in `<name>_csv`; return the saved table."""
        saved_df = self.table(name, df)
        self.csv(f"{name}_csv", saved_df)
        return saved_df

    def model(self, name: str, model: MLWritable) -> None:
        """Save a Spark ML model for its class's `load`. Skipped for scratch directories, which users cannot locate."""
        if not self.is_scratch:
            model.write().overwrite().save(self.path(name))

    def report(
        self, name: str, df: DataFrame, warnings: Mapping[str, Column]
    ) -> DataFrame:
        """Write a table and log a warning with the row count for each condition in `warnings` that matches any rows."""
        saved_df = self.table(name, df)
        counts = saved_df.agg(
            *[F.count_if(condition) for condition in warnings.values()]
        ).first()
        for description, count in zip(warnings, counts):
            if count:
                logger.warning("%d %s; see %s", count, description, self.path(name))
        return saved_df
