"""The live status board: the last known value of every metric for each streetlight.

The state is one row per device. Each metric keeps the value with the greatest (event time,
upload time, value), which no order of arrival, repeat or late row can change. Every micro-batch
writes the whole board as a new snapshot, so readers open one version only, and a batch that
runs again after a restart writes the same board again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lampyris import schema
from lampyris.functions.values import conform, parse_number
from lampyris.operators import filters
from lampyris.plans.ingest import streetlights
from lampyris.sinks.snapshot import read_snapshot, write_snapshot
from lampyris.streaming.ingest import log_value_stream


def last_values(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Per streetlight with a usable value the latest event time and the last value of each metric.

    Works on a stream or a table. A value too wide for its column leaves the metric as it was.
    """
    rows = filters.only_metrics(log, schema.METRIC_FIELDS).where(F.col("update_time").isNotNull())
    rows = rows.join(streetlights(devices).select("device_id"), "device_id").withColumn("number", parse_number("value"))

    def last(field: str, column: str, kind):
        value = conform(F.when(F.col("field") == field, F.col("number")), kind)
        return F.max(F.when(value.isNotNull(), F.struct("event_time", "update_time", value.alias("value"))))["value"].alias(column)

    return rows.where(F.col("number").isNotNull()).groupBy("device_id").agg(
        F.max("event_time").alias("last_event_time"), *[last(*metric) for metric in schema.METRICS]
    )


def run_status(
    spark: SparkSession,
    source: str,
    devices: DataFrame,
    target: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Bring the board under ``target`` up to all log-value files now under ``source``, then stop."""

    def publish(board: DataFrame, batch_id: int) -> None:
        named = board.join(streetlights(devices), "device_id")
        columns = ["device_id", "zone_path", "lamp", "last_event_time", *schema.METRIC_COLUMNS]
        write_snapshot(named.select(*columns), target, order=("device_id",))

    stream = log_value_stream(spark, source, pattern, max_files_per_trigger)
    return (
        last_values(stream, devices)
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .outputMode("complete")
        .trigger(availableNow=True)
        .start()
    )


def read_status(spark: SparkSession, target: str) -> DataFrame:
    """The current board."""
    return read_snapshot(spark, target)
