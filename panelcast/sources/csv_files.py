"""Parser for time-series CSV files whose headers vary between files.

Spark's CSV reader applies one column order to all files and cannot reject a file as a whole, so each
file is loaded as a single row and its columns are resolved against its own header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numeric import alias_columns
from panelcast.functions.text import DECIMAL, full_iso_time, matches, to_decimal
from panelcast.sources.parsed import REASON, RECORDS, flag_faults

TIME_COLUMN = "datetime"
BYTE_ORDER_MARK = "\ufeff"

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_LINE_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under `path` as one row with `file_name` and `content`, as input for `parse_csv_files`."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"^{_QUOTED_PATTERN}\z"), unquoted).otherwise(field)


def _split_fields(line: Column) -> Column:
    fields = F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
        ),
        _unquote,
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def parse_csv_files(
    files: DataFrame, value_cols: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Parse each file into one row holding a record per data line, or a rejection reason.

    Each record has the timestamp `ts`, the `wall_time` as written, and the numeric `value_cols`. The header
    must contain the time column and all `required` columns; other value columns are null when missing.
    """
    columns = [TIME_COLUMN, *value_cols]
    text = F.ltrim("content", F.lit(BYTE_ORDER_MARK))
    lines = F.filter(
        F.regexp_extract_all(text, F.lit(_LINE_PATTERN), 0),
        lambda line: line.rlike(r"\S"),
    )
    header = F.col("_header")
    data_rows = F.col("_data")

    def get_field(fields: Column, name: str) -> Column:
        return F.get(fields, F.col("_places")[columns.index(name)])

    def parse_record(fields: Column) -> Column:
        iso_time = full_iso_time(get_field(fields, TIME_COLUMN))
        numeric_values = [
            to_decimal(get_field(fields, name)).alias(name) for name in value_cols
        ]
        timestamps = {
            "ts": iso_time.try_cast("timestamp"),
            "wall_time": iso_time.try_cast("timestamp_ntz"),
        }
        return F.struct(*alias_columns(timestamps), *numeric_values)

    def has_invalid_number(fields: Column) -> Column:
        raw_values = F.array(*[get_field(fields, name) for name in value_cols])
        return F.exists(
            raw_values,
            lambda value: value.isNotNull() & ~matches(value, f"{DECIMAL}|(?i:NaN)|"),
        )

    column_indices = F.array(
        *[(F.array_position(header, name) - 1).cast("int") for name in columns]
    )
    parsed = (
        files.withColumn("_lines", F.transform(lines, _split_fields))
        .withColumn("_header", F.get("_lines", 0))
        .withColumn(
            "_data", F.slice("_lines", 2, F.greatest(F.size("_lines"), F.lit(0)))
        )
        .withColumn("_places", column_indices)
        .withColumn(RECORDS, F.transform(data_rows, parse_record))
    )
    rejection_rules = {
        "empty_file": header.isNull(),
        "missing_column": F.size(
            F.array_except(F.lit([TIME_COLUMN, *required]), header)
        )
        > 0,
        "surplus_fields": F.exists(
            data_rows, lambda fields: F.size(fields) > F.size(header)
        ),
        "unreadable_time": F.exists(RECORDS, lambda record: record["ts"].isNull()),
        "unreadable_number": F.exists(data_rows, has_invalid_number),
    }
    return flag_faults(parsed, "content", rejection_rules).drop(
        "_lines", "_header", "_data", "_places"
    )


def explode_csv_records(parsed: DataFrame) -> DataFrame:
    """Explode accepted files into one row per data line, with a 1-based `line_no`."""
    exploded = parsed.where(F.col(REASON).isNull()).select(
        "*", F.posexplode(RECORDS).alias("_index", "_record")
    )
    metadata_cols = [
        name for name in parsed.columns if name not in ("content", RECORDS, REASON)
    ]
    return exploded.select(
        *metadata_cols, (F.col("_index") + 1).alias("line_no"), "_record.*"
    )


def describe_csv_files(parsed: DataFrame, value_cols: Sequence[str] = ()) -> DataFrame:
    """Summarise each accepted file: record count, time range, and the mean, min and max of `value_cols`."""
    records = F.col(RECORDS)
    timestamps = records["ts"]
    stats = {
        "n_records": F.size(records),
        "first_ts": F.array_min(timestamps),
        "last_ts": F.array_max(timestamps),
    }
    for name in value_cols:
        non_null_values = F.array_compact(records[name])
        total = F.aggregate(non_null_values, F.lit(0.0), lambda acc, value: acc + value)
        stats |= {
            f"mean_{name}": F.try_divide(total, F.size(non_null_values)),
            f"min_{name}": F.array_min(non_null_values),
            f"max_{name}": F.array_max(non_null_values),
        }
    return (
        parsed.where(F.col(REASON).isNull())
        .withColumns(stats)
        .drop("content", RECORDS, REASON)
    )
