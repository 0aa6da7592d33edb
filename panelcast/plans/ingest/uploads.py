"""Jobs that parse uploaded CSV files into typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.parallel import repartition_small_scan
from panelcast.sources.csv_files import (
    explode_csv_records,
    describe_csv_files,
    parse_csv_files,
)
from panelcast.sources.parsed import rejected
from panelcast.sources.sinks import OutputWriter
from panelcast.sources.tables import MEASUREMENTS, read_table
from panelcast.sources.workspace import stage

RECORD_COLUMNS = ("upload_id", "line_no", "series_id", "ts")


def _load_uploads(
    writer: OutputWriter,
    data_dir: str,
    kind: str,
    value_cols: Sequence[str],
    required: Sequence[str] = (),
) -> DataFrame:
    uploads = read_table(writer.spark, data_dir, "csv_uploads").where(
        F.col("kind") == kind
    )
    parsed = stage(
        parse_csv_files(
            repartition_small_scan(uploads, "upload_id"), value_cols, required
        )
    )
    writer.table("quarantine", rejected(parsed))
    writer.table("file_report", describe_csv_files(parsed, required))
    return explode_csv_records(parsed)


def price_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded price files, with the timestamp and local wall-clock time of each record.

    A single malformed line rejects the whole file. Writes `quarantine` and, for accepted files, `file_report`.
    """
    records = _load_uploads(
        OutputWriter(spark, output_dir),
        data_dir,
        "price",
        ["price"],
        required=["price"],
    )
    return records.select(*RECORD_COLUMNS, "wall_time", "price")


def weather_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded weather files; measurement columns missing from a file are null.

    A single malformed line rejects the whole file. Writes `quarantine` and, for accepted files, `file_report`.
    """
    return _load_uploads(
        OutputWriter(spark, output_dir), data_dir, "weather", MEASUREMENTS
    ).select(*RECORD_COLUMNS, *MEASUREMENTS)
