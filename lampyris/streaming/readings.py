"""Streams of wide readings: late-data deduplication and hourly window averages.

Watermarks need instants, so each stream carries ``event_instant``: the wall-clock
event time read as UTC, an exact mapping that no session time zone can shift.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lampyris import schema
from lampyris.functions.stats import exact_mean
from lampyris.functions.times import from_instant, to_instant
from lampyris.operators.merge import keep_first
from lampyris.sinks.snapshot import read_snapshot, write_snapshot

LATENESS = "24 hours"
# Folder of the compacted windows beside the batches; its name hides it from plain reads.
COMPACTED = "_compacted"
WINDOW_COLUMNS = ("zone_path", "window_start", "window_end")


def readings_stream(
    spark: SparkSession, source: str, pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Readings Parquet files landing in folder ``source`` (those matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema.READINGS)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def with_instant(readings: DataFrame, lateness: str = LATENESS) -> DataFrame:
    return readings.withColumn("event_instant", to_instant("event_time")).withWatermark("event_instant", lateness)


def dedup_stream(readings: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each (zone, lamp, event time) once; rows later than ``lateness`` behind the watermark may drop.

    The state of a key is released once the watermark passes it.
    """
    unique = with_instant(readings, lateness).dropDuplicatesWithinWatermark(list(schema.READING_KEY))
    return unique.select(*schema.READING_COLUMNS)


def run_dedup(
    spark: SparkSession, source: str, target: str, checkpoint: str, pattern: str | None = None, lateness: str = LATENESS
) -> StreamingQuery:
    """Deduplicate every readings file now under ``source`` into Parquet at ``target``."""
    return (
        dedup_stream(readings_stream(spark, source, pattern), lateness)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def hourly_stream(readings: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Row count and metric means per zone and one-hour tumbling window, kept current.

    Windows more than ``lateness`` behind the greatest event time seen are final and
    their state is dropped.
    """
    timed = with_instant(readings, lateness)
    grouped = timed.groupBy("zone_path", F.window("event_instant", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"), *[exact_mean(m).alias("avg_" + m) for m in schema.METRIC_COLUMNS]
    )
    return grouped.select(
        "zone_path",
        from_instant(F.col("w.start")).alias("window_start"),
        from_instant(F.col("w.end")).alias("window_end"),
        "row_count",
        *["avg_" + m for m in schema.METRIC_COLUMNS],
    )


def upsert_batch(target: str):
    """foreachBatch sink: each micro-batch's updated windows as partition ``batch_id=<id>``.

    Rewriting a batch (after a restart) replaces only that batch's partition.
    """

    def run(updates: DataFrame, batch_id: int) -> None:
        (
            updates.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(target)
        )

    return run


def run_hourly(
    spark: SparkSession, source: str, target: str, checkpoint: str, pattern: str | None = None, lateness: str = LATENESS
) -> StreamingQuery:
    """Keep hourly window averages of every readings file under ``source`` at ``target``."""
    return (
        hourly_stream(readings_stream(spark, source, pattern), lateness)
        .writeStream.foreachBatch(upsert_batch(target))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )


def _versions(spark: SparkSession, target: str) -> DataFrame:
    """The compacted windows, and every version that later batches wrote."""
    batches = spark.read.parquet(target)
    try:
        compacted = read_snapshot(spark, f"{target}/{COMPACTED}", batches.schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return batches
    through = compacted.agg(F.max("batch_id")).first()[0]
    later = batches if through is None else batches.where(F.col("batch_id") > through)
    return compacted.unionByName(later)


def _latest(versions: DataFrame) -> DataFrame:
    return keep_first(versions, ["zone_path", "window_start"], [F.col("batch_id").desc()])


def current_windows(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of every window written by :func:`run_hourly`."""
    return _latest(_versions(spark, target)).drop("batch_id")


def compact_windows(spark: SparkSession, target: str) -> None:
    """Write one version of each window, so that readers skip the batches up to now.

    The newest batch is left out, since a running stream may still be writing it. The result
    counts only once it is complete; a compaction that stops midway changes nothing. Batches that
    it covers stay where they are, and whoever keeps the folder may delete them later.
    """
    versions = _versions(spark, target)
    newest = versions.agg(F.max("batch_id")).first()[0]
    if newest is not None:
        settled = _latest(versions.where(F.col("batch_id") < newest))
        write_snapshot(settled, f"{target}/{COMPACTED}", order=("zone_path", "window_start"))
