"""Incremental, restartable ingest of newly landed log-value files into the readings store.

Each micro-batch is ingested like one hourly run over the batch's own event-time span:
``[least event time, greatest event time + 1 s)``. Progress is checkpointed, so a stop
and restart neither loses nor repeats a file; a batch re-run after a failure finds its
rows already merged, and the stored-wins merge leaves them as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lampyris import schema
from lampyris.functions.times import plus_seconds
from lampyris.plans.ingest import ingest_window
from lampyris.sinks.store import ParquetStore


def log_value_stream(
    spark: SparkSession, source: str, pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Log-value Parquet files landing in folder ``source`` (those matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema.LOG_VALUES)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_batch(spark: SparkSession, devices: DataFrame, store: ParquetStore, root: str | None = None):
    """The foreachBatch function: merge one micro-batch into the store over its span."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            span = batch.agg(
                F.min("event_time").alias("start"), plus_seconds(F.max("event_time"), 1).alias("end")
            ).first()
            if span is not None and span["start"] is not None:
                ingest_window(spark, batch, devices, store, span["start"], span["end"], root)
        finally:
            batch.unpersist()

    return run


def ingest_stream(
    spark: SparkSession,
    source: str,
    devices: DataFrame,
    store: ParquetStore,
    checkpoint: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    root: str | None = None,
) -> StreamingQuery:
    """Start ingesting every file now under ``source``; the query stops when all are done."""
    stream = log_value_stream(spark, source, pattern, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(ingest_batch(spark, devices, store, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
