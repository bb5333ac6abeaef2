"""Jobs around the CSV store and snapshots: reading store files, exporting, snapshotting."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampyris import schema
from lampyris.functions.times import as_datetime
from lampyris.operators import filters
from lampyris.operators.merge import keep_first
from lampyris.plans.ingest import fetched_rows, new_readings
from lampyris.session import new_folder
from lampyris.sinks import csv_export, snapshot
from lampyris.sources import csv_store, tables

FILE_WINDOW = ("2015-06-01 10:00:00", "2015-06-02 12:00:00")
EXPORT_RANGE = ("2015-09-01 00:00:00", "2015-09-03 00:00:00")
HOURLY_END = "2015-06-02 00:00:00"


def read_store_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from every store file held as text lines, one row per data line."""
    return csv_store.parse_lines(tables.export_lines(spark, folder))


def store_files_in_window_job(spark: SparkSession, folder: str, start=FILE_WINDOW[0], end=FILE_WINDOW[1]) -> DataFrame:
    """Store files whose interval, from the file name, overlaps an event-time window."""
    files = tables.export_lines(spark, folder).select("path").distinct()
    return csv_store.overlapping(csv_store.with_interval(files), start, end).select("path", "file_start", "file_end")


STORE_FILES_IN_WINDOW_SQL = rf"""
WITH n AS (SELECT DISTINCT path, regexp_extract(path, '[^/]*$', 0) AS name FROM export_lines),
f AS (SELECT path, try_strptime(regexp_extract(name, '^store-(\d{{14}})-(\d{{14}})\.csv$', 1), '%Y%m%d%H%M%S') AS file_start,
             try_strptime(regexp_extract(name, '^store-(\d{{14}})-(\d{{14}})\.csv$', 2), '%Y%m%d%H%M%S') AS file_end
      FROM n WHERE regexp_full_match(name, 'store-\d{{14}}-\d{{14}}\.csv'))
SELECT * FROM f WHERE file_end > TIMESTAMP '{FILE_WINDOW[0]}' AND file_start < TIMESTAMP '{FILE_WINDOW[1]}'
"""


def export_range_csv_job(spark: SparkSession, folder: str, start=EXPORT_RANGE[0], end=EXPORT_RANGE[1]) -> DataFrame:
    """Export one range of readings as a headed CSV dataset and read it back."""
    path = csv_export.write_range(tables.readings(spark, folder), new_folder(spark, "export"), start, end)
    return csv_export.read_range(spark, path)


EXPORT_RANGE_CSV_SQL = f"""
SELECT * FROM readings WHERE event_time BETWEEN TIMESTAMP '{EXPORT_RANGE[0]}' AND TIMESTAMP '{EXPORT_RANGE[1]}'
"""


def export_hourly_files_job(spark: SparkSession, folder: str, end=HOURLY_END) -> DataFrame:
    """Export the 24 hours before ``end`` as one CSV file per non-empty hour; list the files."""
    return csv_export.write_hourly(tables.readings(spark, folder), new_folder(spark, "hourly"), end)


EXPORT_HOURLY_FILES_SQL = f"""
SELECT 'store-' || strftime(date_trunc('hour', event_time), '%Y%m%d%H%M%S') || '-'
       || strftime(date_trunc('hour', event_time) + INTERVAL 1 HOUR, '%Y%m%d%H%M%S') || '.csv' AS file_name,
       date_trunc('hour', event_time) AS hour_start, count(*) AS row_count
FROM readings WHERE event_time >= TIMESTAMP '{HOURLY_END}' - INTERVAL 24 HOUR AND event_time < TIMESTAMP '{HOURLY_END}'
GROUP BY 1, 2
"""


def snapshot_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take a full snapshot of the stored readings and read the current snapshot back."""
    root = new_folder(spark, "snapshots")
    snapshot.write_snapshot(tables.readings(spark, folder), root)
    return snapshot.read_snapshot(spark, root, schema.READINGS)


SNAPSHOT_READINGS_SQL = "SELECT * FROM readings"


def read_store_window(spark: SparkSession, folder: str, start, end) -> DataFrame:
    """Readings from only the store files under ``folder`` that overlap ``[start, end)``."""
    return csv_store.read_window(spark, folder, start, end).where(F.col("path").isNotNull())


def ingest_csv_store(spark: SparkSession, log: DataFrame, devices: DataFrame, root: str, end, hours: int = 24) -> DataFrame:
    """Merge the log values of ``[end - hours, end)`` into the CSV store under ``root``; returns the rows written.

    Only files whose interval overlaps the window are read, in whatever folder of the store they lie.
    Stored rows win, then the earliest update time, the least path and the earliest line. The
    kept rows of each clock hour become one file in a new folder of the store, which the next
    run reads too. Without a log value of a streetlight in the window nothing is written.
    """
    e = as_datetime(end)
    s = e - _dt.timedelta(hours=hours)
    if fetched_rows(filters.in_range(log, s, e, closed=False), devices).isEmpty():
        return csv_store.read_files(spark, [], keep=("file_name",))
    stored = csv_store.read_window(spark, root, s, e, keep=("path", "line")).withColumn("source", F.lit(0))
    rows = stored.unionByName(new_readings(log, devices, s, e).withColumn("source", F.lit(1)), allowMissingColumns=True)
    order = [F.col("source"), F.col("update_time").asc_nulls_last(), F.col("path"), F.col("line")]
    kept = filters.in_range(keep_first(rows, schema.READING_KEY, order), s, e, closed=False)
    folder = f"{root.rstrip('/')}/run-{s:%Y%m%d%H%M%S}-{e:%Y%m%d%H%M%S}-{uuid.uuid4().hex}"
    csv_export.write_hour_files(kept, folder)
    paths = [r["path"] for r in csv_store.list_files(spark, folder).collect()]  # one for each hour at most
    return csv_store.read_files(spark, paths, keep=("file_name",))
