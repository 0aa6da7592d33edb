"""Streaming jobs that incrementally update price tables as readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.clock import hour_start, add_hours, utc_date
from panelcast.functions.numeric import finite_or_null, alias_columns
from panelcast.operators.panel import SERIES_KEYS, Panel
from panelcast.operators.readings import deduplicate_by_arrival, filter_finite_prices
from panelcast.sources.sinks import OutputWriter
from panelcast.sources.workspace import stage, temporary_stages
from panelcast.streaming.tables import (
    FILES_PER_BATCH,
    MicroBatch,
    StreamTable,
    process_available_batches,
)

ALLOWED_DELAY_HOURS = 72
PRICE_AGGREGATES = {"mean_price": F.avg, "min_price": F.min, "max_price": F.max}

READING_SCHEMA = "series_id bigint, ts timestamp, reading_id bigint, price double, received_at timestamp"
PRICES = StreamTable("prices", READING_SCHEMA, (*SERIES_KEYS, "ts"), time="ts")
SEEN_READINGS = StreamTable(
    "seen_readings", READING_SCHEMA, ("reading_id",), time="ts", append_only=True
)
LATE_READINGS = StreamTable(
    "late_readings", "series_id bigint, n_late bigint", SERIES_KEYS
)
HOURLY_PRICES = StreamTable(
    "hourly_prices",
    "series_id bigint, hour_start timestamp, n_readings bigint, mean_price double, min_price double, max_price double",
    (*SERIES_KEYS, "hour_start"),
    time="hour_start",
)
FINALIZED_HOURS = StreamTable(
    "settled_hours",
    HOURLY_PRICES.schema,
    HOURLY_PRICES.keys,
    "hour_start",
    append_only=True,
)
DROPPED_READINGS = StreamTable(
    "left_out_readings", READING_SCHEMA, ("reading_id",), time="ts", append_only=True
)
# Per series: min and max event time, watermark (start of the first open hour) and number of dropped readings.
PROGRESS = StreamTable(
    "progress",
    "series_id bigint, oldest timestamp, newest timestamp, settled_until timestamp, n_left_out bigint",
    SERIES_KEYS,
)


def stream_price_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert readings by series and timestamp, keeping the lowest `reading_id` regardless of arrival order."""

    def deduplicate_readings(rows: DataFrame) -> DataFrame:
        return deduplicate_by_arrival(rows, SERIES_KEYS, "reading_id")

    def process_batch(batch: MicroBatch) -> None:
        batch.merge(
            PRICES,
            batch.rows.withColumn("price", finite_or_null("price")),
            deduplicate_readings,
        )

    output = OutputWriter(spark, output_dir)
    process_available_batches(
        output, data_dir, "price_readings", process_batch, files_per_batch
    )
    return PRICES.read(output)


def _merge_hourly_aggregates(rows: DataFrame) -> DataFrame:
    count = F.col("n_readings")
    return rows.groupBy(*HOURLY_PRICES.keys).agg(
        F.sum(count).alias("n_readings"),
        (F.sum(count * F.col("mean_price")) / F.sum(count)).alias("mean_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def _update_hourly_prices(batch: MicroBatch, readings_df: DataFrame) -> None:
    row_metrics = {
        "hour_start": hour_start(),
        "n_readings": F.lit(1),
        **dict.fromkeys(PRICE_AGGREGATES, F.col("price")),
    }
    batch.merge(
        HOURLY_PRICES,
        readings_df.select(*SERIES_KEYS, *alias_columns(row_metrics)),
        _merge_hourly_aggregates,
    )


def _ingest_new_readings(batch: MicroBatch) -> DataFrame:
    return batch.add_unseen(
        SEEN_READINGS, filter_finite_prices(batch.rows).dropDuplicates(["reading_id"])
    )


def stream_hourly_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    allowed_delay_hours: int = ALLOWED_DELAY_HOURS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate deduplicated readings and trades into hourly prices.

    Readings received more than `allowed_delay_hours` after their event time are dropped and counted per
    series in `late_readings`.
    """

    def process_batch(batch: MicroBatch) -> None:
        new_readings_df = _ingest_new_readings(batch)
        is_late = F.col("received_at") > add_hours("ts", F.lit(allowed_delay_hours))
        _update_hourly_prices(batch, new_readings_df.where(~is_late))
        late_df = new_readings_df.where(is_late).select(
            *SERIES_KEYS, F.lit(1).alias("n_late")
        )
        batch.merge(
            LATE_READINGS,
            late_df,
            lambda rows: rows.groupBy(*SERIES_KEYS).agg(
                F.sum("n_late").alias("n_late")
            ),
        )

    output = OutputWriter(spark, output_dir)
    process_available_batches(
        output, data_dir, "price_readings", process_batch, files_per_batch
    )
    return HOURLY_PRICES.read(output)


def _merge_progress(rows: DataFrame) -> DataFrame:
    aggregates = {
        "oldest": F.min,
        "newest": F.max,
        "settled_until": F.max,
        "n_left_out": F.sum,
    }
    return rows.groupBy(*SERIES_KEYS).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )


def _update_open_hours(batch: MicroBatch) -> None:
    new_readings_df = _ingest_new_readings(batch)
    watermarks_df = batch.read(
        PROGRESS, new_readings_df.select(*SERIES_KEYS).distinct()
    ).select(*SERIES_KEYS, "settled_until")
    joined_df = stage(Panel.of(new_readings_df).join(watermarks_df, how="left").rows)
    is_late = F.coalesce(F.col("ts") < F.col("settled_until"), F.lit(False))
    _update_hourly_prices(batch, joined_df.where(~is_late))
    batch.replace(DROPPED_READINGS, joined_df.where(is_late).drop("settled_until"))
    progress_columns = {
        "oldest": F.col("ts"),
        "newest": F.col("ts"),
        "n_left_out": is_late.cast("bigint"),
    }
    batch.merge(
        PROGRESS,
        joined_df.select(
            *SERIES_KEYS, "settled_until", *alias_columns(progress_columns)
        ),
        _merge_progress,
    )


def _finalize_hours(progress_batch: MicroBatch, allowed_delay_hours: int) -> None:
    """Advance each series' watermark and publish the hours it has passed. The batch consists of `PROGRESS` rows."""
    watermarks_df = progress_batch.rows.withColumns(
        {
            "_from": F.coalesce("settled_until", hour_start("oldest")),
            "settled_until": hour_start(
                add_hours("newest", F.lit(-allowed_delay_hours))
            ),
        }
    )
    day_bounds = {
        "_first_day": F.unix_date(utc_date("_from")),
        "_last_day": F.unix_date(utc_date("settled_until")),
    }
    spans_df = stage(
        watermarks_df.where(F.col("_from") < F.col("settled_until")).withColumns(
            day_bounds
        )
    )
    hourly_df = progress_batch.read_spans(HOURLY_PRICES, spans_df, SERIES_KEYS)
    finalized_df = hourly_df.join(spans_df, list(SERIES_KEYS)).where(
        "hour_start >= _from and hour_start < settled_until"
    )
    progress_batch.replace(FINALIZED_HOURS, finalized_df.select(*hourly_df.columns))
    progress_batch.replace(PROGRESS, spans_df.select(*progress_batch.rows.columns))


@temporary_stages()
def stream_settled_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    allowed_delay_hours: int = ALLOWED_DELAY_HOURS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish each hourly price once, after its series' watermark has passed it, and never revise it.

    An append-only variant of `stream_hourly_prices` for consumers that cannot handle updates. Hours are finalized only
    after all available files are read, using each series' latest event time minus the allowed delay as its watermark.
    Readings for hours finalized by an earlier run are stored in `left_out_readings` and counted per series in `progress`.
    """
    output = OutputWriter(spark, output_dir)
    store = process_available_batches(
        output, data_dir, "price_readings", _update_open_hours, files_per_batch
    )
    _finalize_hours(MicroBatch(PROGRESS.read(output), store), allowed_delay_hours)
    store.commit()
    return FINALIZED_HOURS.read(output)
