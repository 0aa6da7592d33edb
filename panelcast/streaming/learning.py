"""Online learning from a stream of design-matrix rows.

Each row is read once and merged into a persisted `ScatterMatrix` per series, or per series and day. Models
are fitted from these summaries, so no row is reprocessed for training.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.arrow import Group, KernelResult, apply_to_groups
from panelcast.functions.clock import utc_date
from panelcast.functions.scatter import ScatterMatrix, merge_by_label, scatter_by_label
from panelcast.functions.solvers import fit_linear_model
from panelcast.models.linear import coefficients
from panelcast.operators.chunks import aggregate_chunks
from panelcast.operators.panel import SERIES_KEYS, Panel
from panelcast.operators.readings import deduplicate_design_rows, filter_finite_prices
from panelcast.sources.sinks import OutputWriter
from panelcast.sources.tables import FEATURES, SCHEMAS
from panelcast.streaming.tables import (
    FILES_PER_BATCH,
    MicroBatch,
    StreamTable,
    process_available_batches,
)

COLUMNS = (*FEATURES, "price")
SERIES_DAY_KEYS = (*SERIES_KEYS, "batch_day")

SUMMARY_SCHEMA = "period int, n_rows bigint, mean array<double>, root array<double>"
MODEL_SCHEMA = "n_rows bigint, intercept double, weights array<double>"

SEEN_ROWS = StreamTable(
    "seen_rows",
    f"{SCHEMAS['model_inputs']}, batch_day date",
    (*SERIES_KEYS, "ts"),
    time="batch_day",
    append_only=True,
)
SUMMARIES = StreamTable(
    "summaries",
    f"series_id bigint, {SUMMARY_SCHEMA}",
    (*SERIES_KEYS, "period"),
    time="period",
)
MODELS = StreamTable("models", f"series_id bigint, {MODEL_SCHEMA}", SERIES_KEYS)


def ingest_new_rows(batch: MicroBatch) -> DataFrame:
    """Store and return the batch's new rows with finite prices, filling missing features with 0 and adding `batch_day`."""
    cleaned_df = deduplicate_design_rows(filter_finite_prices(batch.rows)).fillna(
        0.0, list(FEATURES)
    )
    return batch.add_unseen(SEEN_ROWS, cleaned_df.withColumn("batch_day", utc_date()))


def _serialize_summaries(summaries: dict[int, ScatterMatrix]) -> KernelResult:
    return [
        {
            "period": period,
            "n_rows": scatter.count,
            "mean": scatter.mean,
            "root": scatter.root.ravel(),
        }
        for period, scatter in summaries.items()
    ]


def deserialize_summaries(series: Group) -> dict[int, ScatterMatrix]:
    """Deserialize a series' summaries into one merged `ScatterMatrix` per period, sorted by period."""
    scatters_by_period = defaultdict(list)
    for period, count, mean, root in zip(
        series["period"], series["n_rows"], series["mean"], series["root"]
    ):
        scatters_by_period[int(period)].append(
            ScatterMatrix(int(count), mean, root.reshape(-1, len(mean)))
        )
    return {
        period: ScatterMatrix.merge(scatters_by_period[period])
        for period in sorted(scatters_by_period)
    }


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return apply_to_groups(
        summaries,
        SERIES_KEYS,
        lambda series: _serialize_summaries(deserialize_summaries(series)),
        SUMMARY_SCHEMA,
    )


def update_summaries(batch: MicroBatch, period: Column) -> DataFrame:
    """Merge the batch's new rows into the summaries by series and `period`, and return the updated summaries."""
    summaries_df = aggregate_chunks(
        Panel.of(ingest_new_rows(batch).withColumn("period", period)),
        [*COLUMNS, "period"],
        lambda chunk: scatter_by_label(chunk.matrix(COLUMNS), chunk["period"]),
        merge_by_label,
        _serialize_summaries,
        SUMMARY_SCHEMA,
    )
    return batch.merge(SUMMARIES, summaries_df, _merge_summaries)


def _fit_series(series: Group) -> KernelResult:
    (scatter,) = deserialize_summaries(series).values()
    model = fit_linear_model(scatter)
    return [
        {
            "n_rows": scatter.count,
            "intercept": model.intercept,
            "weights": model.weights,
        }
    ]


def stream_online_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally fit a ridge model per series, equivalent to a full refit but without reprocessing old rows.

    The `models` table is updated after every micro-batch.
    """

    def process_batch(batch: MicroBatch) -> None:
        changed_df = update_summaries(batch, period=F.lit(0))
        batch.replace(
            MODELS, apply_to_groups(changed_df, SERIES_KEYS, _fit_series, MODEL_SCHEMA)
        )

    output = OutputWriter(spark, output_dir)
    process_available_batches(
        output, data_dir, "model_inputs", process_batch, files_per_batch
    )
    return coefficients(MODELS.read(output), FEATURES).select(
        *SERIES_KEYS, "term", "coefficient", "n_rows"
    )
