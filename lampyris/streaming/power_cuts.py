"""The live log of power cuts: when the devices of a zone reported no mains voltage.

The stream only picks the reports of no voltage out of the landed log values and appends them to
a log of their own, each file once. Cuts are found when that log is read, so a report that
arrives late, however late, lengthens a cut or joins two like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lampyris import schema
from lampyris.functions.times import seconds_between
from lampyris.functions.values import conform, parse_number
from lampyris.operators import filters
from lampyris.operators.ranking import ordered_positions, with_previous
from lampyris.plans.ingest import streetlights
from lampyris.streaming.ingest import log_value_stream

GAP_SECONDS = 30 * 60
REPORTS = "zone_path string, device_id long, event_time timestamp_ntz"


def zero_reports(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Times at which a streetlight's mains voltage was 0 as stored; works on a stream or a table."""
    rows = filters.only_metrics(log, ["MainVoltage"]).join(streetlights(devices), "device_id")
    rows = filters.drop_incomplete(rows, ["zone_path", "event_time", "update_time", "value"])
    volts = conform(parse_number("value"), schema.METRIC_TYPES["main_voltage"])
    return rows.where(volts == 0).select("zone_path", "device_id", "event_time")


def power_cuts(reports: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Longest chains of a zone's reports in which each follows the last within the gap.

    Each report carries the number of chains begun up to it, so that a zone with very many
    reports spreads over many partitions.
    """
    order = ["event_time", "device_id"]
    series = with_previous(reports.distinct(), order, ["zone_path"], ["event_time"])
    near = seconds_between("previous_event_time", "event_time") <= gap_seconds
    begun = series.withColumn("begins", F.when(near, 0).otherwise(1).cast("long"))
    chains = ordered_positions(begun, order, ["zone_path"], weight="begins", position="cut")
    return chains.groupBy("zone_path", "cut").agg(
        F.min("event_time").alias("cut_start"),
        F.max("event_time").alias("last_report"),
        F.count("*").alias("report_count"),
        F.count_distinct("device_id").alias("device_count"),
    ).drop("cut")


def run_reports(
    spark: SparkSession,
    source: str,
    devices: DataFrame,
    target: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the reports of all log-value files now under ``source`` to the log under ``target``, then stop."""
    stream = log_value_stream(spark, source, pattern, max_files_per_trigger)
    return (
        zero_reports(stream, devices)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def read_cuts(spark: SparkSession, target: str) -> DataFrame:
    """The power cuts in all reports logged so far."""
    return power_cuts(spark.read.schema(REPORTS).parquet(target))
